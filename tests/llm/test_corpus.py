"""Corpus operators on small tables made up for the tests, against plain Python."""

import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablelearn.llm import jobs, mixing
from tablelearn.llm.embeddings import near_vectors
from tablelearn.llm.languages import fit_languages, language_of
from tablelearn.llm.mixing import mix_sources, share_out
from tablelearn.llm.near_duplicates import near_duplicates
from tablelearn.llm.outliers import reject_outliers
from tablelearn.llm.packing import pack_documents, plan_sequences
from tablelearn.llm.quality import fit_rules, rule_score, text_statistics
from tablelearn.llm.substrings import shared_passages
from tablelearn.llm.token_files import pack_bits, read_tokens, token_index, unpack_bits, write_tokens
from tablelearn.llm.tokens import TextEncoder, encoded
from tablelearn.llm.toxicity import best_cut, fit_chain, toxicity_of
from tablelearn.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, node string, size int"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, null and empty texts, a null id, a repeated row, clashing column names."""
    base, passage = prose(1, 200), prose(2, 60)
    texts = [base, base, base.replace(base.split()[50], "changed"), None, "", " \n ", "one", f"{prose(3, 90)} {passage}", f"{passage} {prose(4, 90)}", "x" * 100_000, prose(5, 9000)]
    rows = [(i, text, "en", None if i % 3 == 0 else f"s{i % 3}", "n", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, prose(6, 80), None, None, None, None), rows[7]], SCHEMA)


@pytest.fixture
def folder(spark):
    return run_dir(spark, "test", "made-up")


def test_near_duplicates(docs, folder):
    rows = near_duplicates(docs, folder).collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 13 and found[0] == found[1] == found[2] == 0
    assert all(found[i] == i for i in range(3, 11)) and {r.doc_id for r in rows if not r.kept} == {1, 2}


def test_passages_keep_one_copy(docs, folder):
    rows = shared_passages(docs.filter("doc_id in (7, 8)"), folder).collect()
    assert len({(r.doc_id, r.kept_doc_id) for r in rows}) == 1 and {r.n_words for r in rows} == {60}
    row, text = rows[0], {r.doc_id: r.text for r in docs.collect()}
    assert text[row.doc_id].encode()[row.begin : row.end].decode() == prose(2, 60)


def test_passages_around_a_common_line_are_found(spark, folder):
    # Made-up texts: each of 40 lines of 35 words is in 12 texts; two of them share 7 words before and 8 after it as well.
    texts = []
    for line in range(0, 4000, 100):
        for i in range(12):
            before, after = (line + 1, line + 2) if i < 2 else (line + 10 + i, line + 30 + i)
            texts.append(f"{prose(line + 50 + i, 60)} {prose(before, 7)} {prose(line, 35)} {prose(after, 8)} {prose(line + 70 + i, 60)}")
    rows = shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder).collect()
    assert {frozenset((r.doc_id, r.kept_doc_id)) for r in rows} == {frozenset((i, i + 1)) for i in range(0, len(texts), 12)}
    assert {r.n_words for r in rows} == {50}


def test_lines_far_apart_in_the_keeper_are_no_passage(spark, folder):
    # Made-up texts: two lines of 30 words stand together in one text of each pair and far apart in the other.
    texts = []
    for i in range(0, 800, 100):
        one, two = prose(i, 30), prose(i + 1, 30)
        texts += [f"{prose(i + 2, 60)} {one} {two} {prose(i + 3, 60)}", f"{one} {prose(i + 4, 200)} {two}"]
    assert not shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder).collect()


def test_mix_meets_targets(docs, folder):
    assert share_out([100, 100, 100], [3, 1, 2], 1.5, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    rows = mix_sources(docs, folder).collect()
    assert len(rows) == 13 and all(r.taken <= 2 * r["size"] for r in rows)


def test_mix_steps_read_stored_sums(spark, folder, monkeypatch):
    read, balance = [], mixing.balance
    monkeypatch.setattr(mixing, "balance", lambda cells, *rest: read.append(cells) or balance(cells, *rest))
    texts = [(i, "word " * (1 + i % 3), f"s{i % 2}") for i in range(300)]
    rows = mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string"), folder).collect()
    assert read[0].inputFiles() and read[0].count() == 6
    assert read[0].agg(F.sum("size")).first()[0] == sum(r["size"] for r in rows) == 600
    for source in (0, 1):
        own = [r for r in rows if r.doc_id % 2 == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17])
def test_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    assert (unpack_bits(pack_bits(ids, bits), bits, 137, 921) == ids[137:921]).all()


def test_token_files_and_packing_hold_the_tokenizers_ids(spark, docs, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(jobs.tokenizer_json())
    want = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in docs.collect()}
    write_tokens(docs, jobs.tokenizer_json(), folder, 1)
    rows = token_index(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda x: (x is None, x))
    assert all((r.n_tokens, r.ids_crc32) == (len(want[r.doc_id]), zlib.crc32(want[r.doc_id].tobytes())) for r in rows)
    assert (read_tokens(spark, folder, 10)[0] == want[10]).all()
    pieces = pack_documents(docs, jobs.tokenizer_json(), f"{folder}/packing", 1).orderBy("sequence_id", "offset").collect()
    assert sum(r.length for r in pieces) == sum(r.n_tokens for r in rows)
    at = {}
    for r in pieces:
        assert r.offset == at.get(r.sequence_id, 0) and r.ids_crc32 == zlib.crc32(want[r.doc_id][r.start : r.start + r.length].tobytes())
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 4096


def test_columns_of_text_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(jobs.tokenizer_json())
    # Texts made up for this test.
    texts = ["Day, light.\tday's day',. x-ray!?\n", "", None, " \n", "É e\u0301té. Straße; \u00a0a\u2003b 12,5%", "<|endoftext|> End. <|ENDOFTEXT|>, A.", "."] * 3
    want = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
    got = [ids[a:b].tolist() for _, ids, bounds in encoded(pa.array(texts), jobs.tokenizer_json(), 1) for a, b in pairwise(bounds)]
    assert got == want


def test_new_words_of_a_block_are_encoded_in_one_call(monkeypatch):
    encoder, calls = TextEncoder(jobs.tokenizer_json()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (calls.append(sorted(words)), learn(words)))
    encoder.ids(pa.array(["Day, light. day ", "light, DAY. night "]))
    encoder.ids(pa.array(["night, dawn. day "]))
    assert calls == [["", ",", ".", "day", "light", "night"], ["dawn"]]


def test_plan_finds_full_sequences():
    assert sum(times for times, _ in plan_sequences({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 10)) == 4
    assert plan_sequences({}, 10) == []


def test_embeddings_match_all_pairs(spark, folder):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 32))
    x[200:] = x[:100] + 0.12 * rng.standard_normal((100, 32))
    x[150] = x[151]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(300, None, 0), (301, [0.0] * 32, 0), (302, [float("nan")] * 32, 0), (303, x[0].tolist(), None)]
    found = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), folder).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    want = links.sum(1) - 1
    assert all(found[i] <= want[i] for i in range(300)) and sum(found.values()) >= 0.9 * want.sum()
    assert [found[i] for i in range(300, 304)] == [0] * 4


def test_outlier_counts(docs, folder):
    rows = {r.doc_id: r for r in reject_outliers(docs, folder).collect()}
    assert (rows[0].n_words, rows[0].word_chars, rows[3].n_words, rows[0].n_repeat_words) == (200, 1000, 0, 0)
    assert rows[3].base_failed and not rows[3].kept and rows[0].kept


def test_small_groups_have_their_own_idea_of_usual(spark, folder):
    # Made-up texts: 400 of prose, and 60 from another source that puts a mark after every word.
    rows = [(i, prose(i, 40), "en", "web") for i in range(400)] + [(i, prose(i, 40).replace(" ", "| "), "en", "tables") for i in range(400, 460)]
    found = reject_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), folder)
    assert found.filter("kept").count() == 460


def test_texts_stay_if_no_row_names_a_language(spark, docs):
    kept = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.count() == docs.filter("text rlike '[a-z]'").count() == 10


def test_languages(spark, docs):
    # Two made-up languages with letters of their own.
    rows = [(prose(i, 30).replace("a", "é") if i % 2 else prose(i, 30).upper(), "xx" if i % 2 else "yy") for i in range(60)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = {r.doc_id: r.p for r in docs.select("doc_id", language_of(model, F.col("text")).alias("p")).collect()}
    assert found[0].lang == "yy" and found[3].lang == found[4].lang == "und" and 0 <= found[0].score <= 1
    none = fit_languages(docs.limit(0))
    assert {r.p.lang for r in docs.select(language_of(none, F.col("text")).alias("p")).collect()} == {"und"}


def test_cut_separates_labels_below_one_half():
    assert best_cut(np.array([0.05, 0.4, 0.9, 0.1, 0.35]), np.array([0, 1, 1, 0, 1])) == pytest.approx(0.225)
    assert best_cut(np.array([0.2, 0.9]), np.array([0, 0])) == 0.5


def test_quality_and_toxicity_learn_from_labels(spark, docs, folder):
    # Made-up junk marks and a made-up insult.
    rows = [(prose(i, 40).replace(" ", "### " if i % 2 else " ") + (" zzinsult" if i % 3 == 0 else ""), 1 - i % 2, int(i % 3 == 0)) for i in range(120)]
    sample = spark.createDataFrame(rows, "text string, quality int, toxic int")
    score = rule_score(fit_rules(sample.select(text_statistics(F.col("text")).alias("v"), "quality"), "v", "quality"), "v")
    scored = sample.select("quality", text_statistics(F.col("text")).alias("v")).withColumn("s", score).collect()
    assert all((r.s >= 0.5) == (r.quality == 1) for r in scored)
    chain = fit_chain(sample.select("text", (1 - F.col("quality")).alias("junk"), "toxic"), "text", ["junk", "toxic"], folder)
    found = sample.select("toxic", toxicity_of(chain, F.col("text")).alias("p")).collect()
    assert all((r.p.toxic >= 0.5) == (r.toxic == 1) for r in found)
    assert docs.select(toxicity_of(chain, F.col("text")).alias("p")).count() == 13

"""Made-up tables that once stopped an operator or made it lose something."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablelearn.llm import jobs
from tablelearn.llm.languages import fit_languages, language_of
from tablelearn.llm.mixing import mix_sources
from tablelearn.llm.near_duplicates import near_duplicates, spanning_links
from tablelearn.llm.packing import pack_documents, plan_sequences
from tablelearn.llm.substrings import shared_passages
from tablelearn.session import run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture
def folder(spark):
    return run_dir(spark, "test", "made-up")


def test_many_short_pieces_fill_one_sequence(spark, folder):
    assert plan_sequences({1: 3000}, 4096) == [(1, {1: 3000})]
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    packed = pack_documents(docs, jobs.tokenizer_json(), folder, jobs.END_ID)
    assert packed.agg(F.count_distinct("sequence_id"), F.count_distinct("offset"), F.max("offset")).first()[:] == (1, 3000, 2999)


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_every_piece_and_are_close_to_the_least(seed):
    draw = np.random.default_rng(seed)
    lengths, counts = np.unique(np.minimum(4096, draw.lognormal(6, 1, 3000).astype(int) + 1), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    used, sequences = dict.fromkeys(histogram, 0), 0
    for times, inside in plan_sequences(histogram, 4096):
        assert sum(x * n for x, n in inside.items()) <= 4096
        sequences += times
        for x, n in inside.items():
            used[x] += times * n
    assert used == histogram and sequences <= 1 + -(-int((lengths * counts).sum()) // 4096)


def test_a_text_repeated_thousands_of_times_is_one_text(spark):
    rows = spark.range(20_000).select(F.lit(prose(900, 30).replace("a", "é")).alias("text"), F.lit("xx").alias("lang"))
    rows = rows.unionByName(spark.createDataFrame([(prose(i, 30).upper(), "yy") for i in range(200)], "text string, lang string"))
    model = fit_languages(rows)
    assert model.languages == ["xx", "yy"]
    found = rows.distinct().select("lang", language_of(model, F.col("text"))["lang"].alias("found")).collect()
    assert all(r.lang == r.found for r in found)


def test_empty_tables(spark, monkeypatch, folder):
    none = spark.createDataFrame([], DOCUMENTS)
    assert mix_sources(none, f"{folder}/mix").count() == 0
    monkeypatch.setattr(jobs, "documents", lambda spark, base: none)
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_links_hold_groups_together_as_all_pairs_would():
    for seed in range(30):
        draw = random.Random(seed)
        sets = [np.array(sorted(draw.sample(range(14), draw.randrange(1, 9)))) for _ in range(40)]
        enough = lambda x, y, common: 100 * common >= 60 * (x + y - common)
        group = list(range(40))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if enough(len(a), len(b), len(np.intersect1d(a, b))) and group[i] != group[j]:
                    group = [group[i] if g == group[j] else g for g in group]
        found = list(range(40))
        links = list(spanning_links(sets, enough))
        for i, j in links:
            assert found[i] != found[j]
            found = [found[i] if g == found[j] else g for g in found]
        assert len({*zip(group, found)}) == len(set(group)) == len(set(found))


def test_a_large_group_of_similar_texts(spark, folder):
    words = prose(1, 40).split()
    swap = F.concat_ws(" ", F.slice(F.lit(words), 1, 39), F.concat(F.lit("w"), F.col("id").cast("string")))
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), swap.alias("text"))
    assert near_duplicates(docs, folder).filter("component_id = 0").count() == 20_000


def test_near_repeats_around_a_common_line(spark, folder):
    # 60 lines of 35 words in 12 texts each; two of them share 13 words before and after as well, but for one word beside the line.
    texts, pairs = [], set()
    for line in range(0, 6000, 100):
        pairs.add(frozenset((len(texts), len(texts) + 1)))
        for i in range(12):
            before, after = (prose(line + k + (10 + i if i > 1 else 0), 13) for k in (1, 31))
            before = f"{before.rsplit(' ', 1)[0]} changed" if i == 1 else before
            texts.append(f"{prose(line + 70 + i, 60)} {before} {prose(line, 35)} {after} {prose(line + 84 + i, 60)}")
    rows = shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder).collect()
    found = {frozenset((r.doc_id, r.kept_doc_id)) for r in rows}
    assert found <= pairs and len(found) >= 57

"""The corpus operators applied to the stored tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.embeddings import near_vectors
from tablelearn.llm.languages import fit_languages, language_of
from tablelearn.llm.manifest import folded, prove, row_hash
from tablelearn.llm.mixing import mix_sources
from tablelearn.llm.near_duplicates import near_duplicates
from tablelearn.llm.outliers import reject_outliers
from tablelearn.llm.packing import pack_documents
from tablelearn.llm.pages import main_text
from tablelearn.llm.prefixes import prefix_trie, turns_of, with_common_starts
from tablelearn.llm.quality import fit_rules, rule_score, text_statistics
from tablelearn.llm.substrings import shared_passages
from tablelearn.llm.token_files import token_index, write_tokens
from tablelearn.llm.toxicity import fit_chain, toxicity_of
from tablelearn.session import run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Labelled documents that a model learns from at most.
LABELLED = 8000


def tokenizer_json(name: str = TOKENIZER) -> str:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by their 2-word shingles."""
    found = near_duplicates(documents(spark, sf_dir), run_dir(spark, "near_duplicates", sf_dir), width=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to packed files and index them from there."""
    folder = run_dir(spark, "token_files", sf_dir)
    write_tokens(documents(spark, sf_dir), tokenizer_json(), folder, END_ID)
    return token_index(spark, folder)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, sf_dir), tokenizer_json(), run_dir(spark, "packing", sf_dir), END_ID)


def _learned_from() -> Column:
    """Rows that models learn from: four in five documents; the others are held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0


def labelled_sample(spark: SparkSession, sf_dir: str, docs: DataFrame) -> DataFrame:
    """At most LABELLED labelled documents to learn from, drawn by a hash of their id.

    A document that has contradicting labels counts as unlabelled for them.
    """
    one = lambda name: F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(_learned_from()).groupBy("doc_id").agg(one("quality"), one("toxic"))
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document's text."""
    docs = documents(spark, sf_dir)
    model = fit_languages(docs.filter(_learned_from()))
    found = docs.select("doc_id", (~_learned_from()).alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; 0.3 and more counts as good."""
    docs = documents(spark, sf_dir)
    sample = labelled_sample(spark, sf_dir, docs).filter("quality is not null").select(text_statistics("text").alias("values"), "quality")
    score = rule_score(fit_rules(sample, "values", "quality"), "values")
    scored = docs.select("doc_id", (~_learned_from()).alias("held_out"), text_statistics("text").alias("values")).withColumn("score", score)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents found toxic, with the probabilities of both categories.

    The tables mark two kinds of unwanted text, junk and toxic; the chain
    predicts junk first.
    """
    docs = documents(spark, sf_dir)
    sample = labelled_sample(spark, sf_dir, docs).select("text", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = fit_chain(sample, "text", ["junk", "toxic"], run_dir(spark, "toxicity", sf_dir))
    found = docs.select("doc_id", toxicity_of(chain, F.col("text")).alias("p"))
    return found.filter(F.col("p.toxic") >= chain.cuts["toxic"]).select("doc_id", F.col("p.toxic").alias("toxic"), F.col("p.junk").alias("junk"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies of every document in a mix of sources weighed 3, 1, 2 that holds 150 % of the corpus's words."""
    mixed = mix_sources(documents(spark, sf_dir), run_dir(spark, "mixing", sf_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), run_dir(spark, "embeddings", sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words and more that a document shares with the one that keeps them."""
    found = shared_passages(documents(spark, sf_dir), run_dir(spark, "substrings", sf_dir))
    return found.select("doc_id", "kept_doc_id", "begin", "end", "n_words")


def document_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, fixed rules and outlier verdict of every document."""
    return reject_outliers(documents(spark, sf_dir), run_dir(spark, "outliers", sf_dir))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"), run_dir(spark, "pages", sf_dir))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every document against the manifest of all documents.

    Half of them, drawn by id, are presented without their line breaks, as a careless
    copy would have them; those that had any no longer lead to the root.
    """
    docs = documents(spark, sf_dir)
    careless = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    copied = F.when(careless, F.translate("text", "\n", "")).otherwise(F.col("text"))
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        F.col("source").cast("string").alias("group"), F.col("doc_id").cast("long").alias("key"), row_hash(*row, F.col("text")).alias("leaf"), row_hash(*row, copied).alias("claim")
    )
    proofs = prove(leaves, run_dir(spark, "manifest", sf_dir)).withColumn("folded_root", folded(F.col("claim"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    return proofs.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each of which takes up to three first turns from the one at the last multiple of 20."""
    rows = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    folder = run_dir(spark, "prefixes", sf_dir)
    turns_of(rows).write.parquet(f"{folder}/said")
    turns = spark.read.parquet(f"{folder}/said")
    shared = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(4))
    return prefix_trie(with_common_starts(turns, 20, shared), turns.select("conv_id").distinct(), folder)

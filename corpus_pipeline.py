"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept and returns a table
with the same columns; the last returns where each piece of each document lies in
the training sequences.  ``run`` writes each stage's result as Parquet and hands
the written table on, so a lost executor never costs more than one stage.

Documents have doc_id, text, lang, source and n_chars; further columns are carried
along, and names that begin with ``_`` are the stages' own.  An empty table passes
through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import jobs
from tablelearn.llm.languages import UNKNOWN, fit_languages, language_of
from tablelearn.llm.mixing import mix_sources
from tablelearn.llm.near_duplicates import near_duplicates
from tablelearn.llm.packing import pack_documents
from tablelearn.llm.substrings import shared_passages, without_passages
from tablelearn.session import run_dir


def row_key() -> Column:
    """Finds a row again after an operator has judged it; only exact repeats of a row share it."""
    return F.xxhash64("doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language; if no row names one to learn from, those without a letter."""
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike("\\p{L}"))
    found = language_of(model, F.col("text"))
    return docs.filter(found["lang"] != UNKNOWN)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows."""
    found = near_duplicates(docs, run_dir(spark, "pipeline-near-duplicates", sf_dir))
    kept = found.filter("kept").select(F.col("row_key").alias("_row")).distinct()
    return docs.withColumn("_row", row_key()).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that another document keeps; a document with nothing left goes."""
    found = shared_passages(docs, run_dir(spark, "pipeline-substrings", sf_dir))
    spans = found.groupBy(F.col("row_key").alias("_row")).agg(F.collect_set(F.struct("begin", "end")).alias("_spans"))
    cut = docs.withColumn("_row", row_key()).join(spans, "_row", "left").withColumn("text", without_passages(F.col("text"), F.col("_spans")))
    left = cut.filter(F.col("_spans").isNull() | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    chars = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return left.withColumn("n_chars", chars).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    found = mix_sources(docs, run_dir(spark, "pipeline-mixing", sf_dir))
    copies = found.filter("copies > 0").select(F.col("row_key").alias("_row"), F.sequence(F.lit(1), "copies").alias("_copies")).dropDuplicates(["_row"])
    return docs.withColumn("_row", row_key()).join(copies, "_row").withColumn("_copy", F.explode("_copies")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens."""
    return pack_documents(docs, jobs.tokenizer_json(), run_dir(spark, "pipeline-packing", sf_dir), jobs.END_ID)


STAGES = [
    ("language ID", known_language),
    ("near-duplicate documents", one_of_each),
    ("repeated passages", passages_once),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs, folder = jobs.documents(spark, sf_dir), run_dir(spark, "pipeline", sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

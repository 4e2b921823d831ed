"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  Each model sees which telling
words and word beginnings a text has, and the probabilities of all earlier
categories.  Telling are those whose share of texts differs most, for their
number, between texts with and without the category.
For training, those come from models fitted on the other folds, so a later model
learns from probabilities as good as it will meet.  They also set the category's
cut, the probability from which a text counts as having it: the one that best
balances missed and wrongly found texts (the highest F1).  A null or empty text has no
words and gets each category's base rate.  A category of which the sample has
one class only, or that no word tells apart, gets its share as a constant.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm import words

COLUMNS = 1 << 17
#: Beginnings of words, in bytes, that are features beside the whole word.
STEMS = (4, 6, 8)
#: Telling columns a category has at most, and the least chi-square of one.
TELLING, CHI_SQUARE = 2000, 12.0
FOLDS = 3
#: Partitions of the bounded sample.
PARTS = 8
PENALTY = 1e-3


def word_columns(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature columns present in each text, and where each text's first one is."""
    found, counts = [], []
    for _, data, offsets in words.blocks(texts):
        data = words.letters_only(data)
        start, end, first = words.find_words(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first)).astype(np.uint64)
        keys = [words.word_hashes(data, start, end)]
        for n in STEMS:
            longer = end - start > n
            keys.append(words.word_hashes(data, start, np.minimum(end, start + n)) + np.uint64(n))
            keys[-1][~longer] = keys[0][~longer]
        column = np.concatenate(keys) & np.uint64(COLUMNS - 1)
        each = np.unique(np.tile(text, len(keys)) * np.uint64(COLUMNS) + column)
        found.append((each & np.uint64(COLUMNS - 1)).astype(np.int32))
        counts.append(np.bincount((each // np.uint64(COLUMNS)).astype(np.int64), minlength=len(offsets) - 1))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return join(found, np.int32), np.concatenate(([0], np.cumsum(join(counts, np.int64)))).astype(np.int32)


def _columns(texts: pa.Array) -> pa.Array:
    column, cuts = word_columns(texts)
    return pa.ListArray.from_arrays(cuts, column)


@dataclass
class Chain:
    """Weights of each category: word columns, then earlier categories, then a constant."""

    categories: list[str]
    weights: list[np.ndarray] = field(default_factory=list)
    cuts: dict[str, float] = field(default_factory=dict)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        column, cuts = word_columns(texts)
        out = np.zeros((len(cuts) - 1, len(self.weights)))
        for k, w in enumerate(self.weights):
            total = np.concatenate(([0], np.cumsum(w[column])))
            z = total[cuts[1:]] - total[cuts[:-1]] + out[:, :k] @ w[COLUMNS : COLUMNS + k] + w[-1]
            out[:, k] = 1 / (1 + np.exp(-z))
        return out


def _telling(known: DataFrame, n: int, ones: int) -> list[int]:
    """The columns that differ most between labels, for their number."""
    counts = known.select(F.explode("columns").alias("column"), "label").groupBy("column").agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
    expected = F.col("n") * ones / n
    spread = expected * (1 - ones / n) * (1 - F.col("n") / (n + 1))
    ranked = counts.filter("n > 2").withColumn("chi", (F.abs(F.col("ones") - expected) - 0.5) ** 2 / spread).filter(F.col("chi") > CHI_SQUARE)
    return sorted(row.column for row in ranked.orderBy(F.desc("chi"), "column").limit(TELLING).collect())


def _features(chosen: list[int], earlier: int) -> Column:
    """Presence of the chosen columns, then the earlier probabilities."""
    place = {column: i for i, column in enumerate(chosen)}

    def joined(columns: list[int], before: list[float]) -> SparseVector:
        present = [place[c] for c in columns if c in place]
        size = len(place)
        return SparseVector(size + earlier, [*present, *range(size, size + earlier)], [1.0] * len(present) + before[:earlier])

    return F.udf(joined, VectorUDT())("columns", "before")


def best_cut(p: np.ndarray, label: np.ndarray) -> float:
    """The probability that separates the labels with the highest F1, half-way to the next lower one; 0.5 without both labels."""
    if not 0 < label.sum() < len(label):
        return 0.5
    order = np.argsort(-p, kind="stable")
    p, right = p[order], np.cumsum(label[order])
    score = 2 * right / (np.arange(1, len(p) + 1) + label.sum())
    score[:-1][p[:-1] == p[1:]] = 0  # equal probabilities stay together
    best = int(score.argmax())
    return float((p[best] + p[min(best + 1, len(p) - 1)]) / 2)


def fit_chain(sample: DataFrame, text_col: str, categories: list[str], folder: str) -> Chain:
    """Fit on a bounded labelled sample with a 0/1 column for each category; null labels are left out of that category.

    The sample's columns and each category's held-out probabilities are written
    to ``folder``, so that no plan holds those of the categories before it.
    """
    spark = sample.sparkSession
    rows = sample.select(
        F.arrow_udf(_columns, "array<int>")(text_col).alias("columns"),
        F.pmod(F.xxhash64(text_col), F.lit(FOLDS)).alias("fold"),
        F.array().cast("array<double>").alias("before"),
        *categories,
    )
    rows.repartition(PARTS).write.parquet(f"{folder}/sample")
    rows = spark.read.parquet(f"{folder}/sample")
    chain = Chain(categories)
    for k, name in enumerate(categories):
        data = rows.withColumn("label", F.col(name).cast("double"))
        n, ones = data.agg(F.count("label"), F.sum("label")).first()
        chosen = [] if not n or ones in (0, n) else _telling(data.filter("label is not null"), n, ones)
        if not n or ones in (0, n) or not (chosen or k):
            share = ((ones or 0) + 0.5) / (n + 1)
            chain.weights.append(np.concatenate((np.zeros(COLUMNS + k), [np.log(share / (1 - share))])))
            chain.cuts[name] = 0.5
            rows = rows.withColumn("before", F.concat("before", F.array(F.lit(share))))
            continue
        data = data.withColumn("features", _features(chosen, k)).cache()
        known = data.filter("label is not null")
        learner = LogisticRegression(regParam=PENALTY, maxIter=30, standardization=False, probabilityCol="p")
        with ThreadPoolExecutor(FOLDS + 1) as pool:
            whole = pool.submit(learner.fit, known)

            def held_out(fold: int) -> DataFrame:
                """The fold with probabilities of a model of the other folds.  Telling words are chosen anew, so that its own labels play no part."""
                other = data.filter((F.col("fold") != fold) & F.col("label").isNotNull())
                n, ones = other.agg(F.count("label"), F.sum("label")).first()
                inside = _telling(other, n, ones) if n and ones not in (0, n) else []
                if ones not in (None, 0, n) and (inside or k):
                    fitted = learner.fit(other.withColumn("features", _features(inside, k)))
                else:
                    inside, fitted = chosen, whole.result()
                left = data.filter(F.col("fold") == fold).withColumn("features", _features(inside, k))
                return fitted.transform(left).select(*rows.columns, vector_to_array("p")[1].alias("p"))

            parts = list(pool.map(held_out, range(FOLDS)))
            model = whole.result()
        weights, found = np.zeros(COLUMNS + k + 1), model.coefficients.toArray()
        weights[chosen], weights[COLUMNS : COLUMNS + k], weights[-1] = found[: len(chosen)], found[len(chosen) :], model.intercept
        chain.weights.append(weights)
        done = reduce(DataFrame.unionByName, parts)
        # Without coalesce each category would have three times the partitions of the one before.
        done.coalesce(PARTS).write.parquet(f"{folder}/held_out_{k}")
        data.unpersist()
        done = spark.read.parquet(f"{folder}/held_out_{k}")
        held = done.filter(F.col(name).isNotNull()).select("p", F.col(name).cast("double").alias("label")).toArrow()
        chain.cuts[name] = best_cut(held["p"].to_numpy(), held["label"].to_numpy())
        rows = done.withColumn("before", F.concat("before", F.array("p"))).drop("p")
    return chain


def toxicity_of(chain: Chain, text: Column) -> Column:
    """struct with the probability of each category."""
    schema = ", ".join(f"{name}: double" for name in chain.categories)

    @F.arrow_udf(f"struct<{schema}>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = chain.probabilities(texts)
        return pa.StructArray.from_arrays([pa.array(scores[:, k]) for k in range(len(chain.categories))], chain.categories)

    return predict(text)

"""Language identification with a string kernel.

The kernel of two texts is the blended overlap of their n-grams: for each n the
number of different n-grams present in both, over the geometric mean of the
numbers in each.  Nystroem landmarks, training texts spread over the languages,
turn the kernel into features, on which one ridge regression per language
against the rest is fitted.  As presence vectors are explicit, the landmarks and
weights fold into one matrix, and a block of texts is scored by one product.

Repeated texts are learned from once.  A text that is null or has no letter is ``und`` with score 0, as is every text
if no labelled rows exist.  Scores are the regression's output held to 0..1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm import words

GRAMS = (2, 3, 4)
BUCKETS = 1 << 13
#: Training rows drawn for each language, and how many of them become landmarks.
PER_LANGUAGE = 800
LANDMARKS = 100
RIDGE = 1e-2
#: Texts scored at a time; each takes 100 kB as a row of the n-gram matrix.
ROWS = 256
UNKNOWN = "und"


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """0/1 matrix of texts by hashed n-grams, each n in its own columns, scaled to unit length for each n."""
    data, texts = words.letters_only(data).astype(np.uint32), len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    out = np.zeros((texts, len(GRAMS), BUCKETS), bool)
    for k, n in enumerate(GRAMS):
        size = max(0, len(data) - n + 1)
        value = np.zeros(size, np.uint32)
        for j in range(n):
            value = (value << np.uint32(8)) | data[j : j + size]
        bucket = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        whole = owner[:size] == owner[n - 1 :]
        out[owner[:size][whole], k, bucket[whole]] = True
    scaled = out.astype(np.float32)
    scaled /= np.sqrt(np.maximum(1, out.sum(2, keepdims=True)))
    return scaled.reshape(texts, -1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram columns by languages

    def scores(self, texts: pa.Array) -> np.ndarray:
        parts = [presence(data, offsets) @ self.weights for _, data, offsets in words.blocks(texts, rows=ROWS)]
        return np.clip(np.concatenate(parts), 0, 1) if parts else np.zeros((0, len(self.languages)), np.float32)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on at most about ``PER_LANGUAGE`` different texts of each language, drawn by a hash of the text.

    However often a text is repeated, it counts once for each language that it is labelled with.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null and text rlike '\\\\p{L}'")
    labelled = labelled.withColumn("mark", F.xxhash64("text"))
    counts = {row.lang: row["count"] for row in labelled.select("lang", "mark").distinct().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((len(GRAMS) * BUCKETS, 0), np.float32))
    steps = 1 << 30
    limit = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(steps, steps * PER_LANGUAGE // n))])
    sample = labelled.filter(F.pmod("mark", F.lit(steps)) < limit[F.col("lang")]).dropDuplicates(["lang", "mark"])

    def bits(batches):
        for batch in batches:
            for rows, data, offsets in words.blocks(batch["text"], rows=ROWS):
                packed = [np.packbits(x > 0).tobytes() for x in presence(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch["lang"][rows], batch["mark"][rows], pa.array(packed, pa.binary())], ["lang", "mark", "grams"])

    rows = sorted(sample.mapInArrow(bits, "lang string, mark long, grams binary").collect())

    def vectors_of(part: list) -> np.ndarray:
        x = np.stack([np.unpackbits(np.frombuffer(row.grams, np.uint8)) for row in part]).astype(np.float32)
        x = x.reshape(len(part), len(GRAMS), BUCKETS)
        x /= np.sqrt(np.maximum(1, x.sum(2, keepdims=True)))
        return x.reshape(len(part), -1)

    lang = np.array([row.lang for row in rows])
    languages = sorted(set(lang))
    marks = np.concatenate([np.flatnonzero(lang == name)[:LANDMARKS] for name in languages])
    landmarks = vectors_of([rows[i] for i in marks])
    kernel = np.concatenate([vectors_of(rows[i : i + 200]) @ landmarks.T for i in range(0, len(rows), 200)])
    values, vectors = np.linalg.eigh(kernel[marks].astype(np.float64))
    useful = values > 1e-6 * values[-1]
    root = vectors[:, useful] / np.sqrt(values[useful])  # landmarks to Nystroem features
    features = kernel @ root
    # Each language counts the same, however many of its rows were drawn.
    share = 1 / np.array([(lang == name).sum() for name in lang])
    target = (lang[:, None] == np.array(languages)).astype(np.float64)
    gram = features.T @ (features * share[:, None]) + RIDGE / len(languages) * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (target * share[:, None]))
    # In parts, as the product in double precision needs a copy of the landmarks twice their size.
    weights = [(part.T @ (root @ solved)).astype(np.float32) for part in np.split(landmarks, 4 * len(GRAMS), axis=1)]
    return LanguageModel(languages, np.concatenate(weights))


def language_of(model: LanguageModel, text: Column) -> Column:
    """struct(lang string, score double) of a text column."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = model.scores(texts)
        best = scores.argmax(1)
        names = pa.array(model.languages).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(scores.max(1).astype(np.float64))], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike("\\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)

"""Repeatable splits and exact-size samples.

Both depend only on a key and a seed (see ``functions.hashing``), so repeated
runs, re-partitioned inputs and recomputed lost partitions give the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.hashing import hash32, part_of, unit_draw

SPLIT_SEED = 100
SAMPLE_PREFIX = "sample:"


def assign_parts(
    df: DataFrame,
    key: str,
    seed: int = SPLIT_SEED,
    weights: tuple[float, ...] = (0.7, 0.3),
    names: tuple[str, ...] = ("train", "test"),
    u_col: str = "u",
    part_col: str = "part",
) -> DataFrame:
    """Add the draw ``u`` of ``key`` and the part it falls in.  NULL keys are rejected."""
    df = _reject_null(df, key)
    u = unit_draw(F.col(key), seed)
    return df.withColumn(u_col, u).withColumn(part_col, part_of(F.col(u_col), list(weights), list(names)))


def split(
    df: DataFrame, key: str, seed: int = SPLIT_SEED, weights: tuple[float, float] = (0.7, 0.3)
) -> tuple[DataFrame, DataFrame]:
    """Train and test parts by the keyed draw: disjoint, complete and repeatable.
    NULL keys are rejected rather than silently left out of both parts."""
    df = _reject_null(df, key)
    u = unit_draw(F.col(key), seed)
    cut = weights[0] / float(sum(weights))
    return df.filter(u < cut), df.filter(u >= cut)


def random_split(df: DataFrame, weights: tuple[float, ...] = (0.7, 0.3), seed: int | None = None) -> list[DataFrame]:
    """Spark's own ``randomSplit`` for tables without a key.  Part sizes are
    approximate and, even with a seed, rows can change parts when the input
    is partitioned differently; prefer ``split`` whenever a key exists."""
    return df.randomSplit(list(weights), seed)


def _reject_null(df: DataFrame, key: str) -> DataFrame:
    if not df.schema[key].nullable:
        return df
    return df.withColumn(
        key, F.when(F.col(key).isNotNull(), F.col(key)).otherwise(F.raise_error(F.lit(f"NULL {key}")))
    )


def sample_size(fraction: float, total: int) -> int:
    """ceil(fraction * total) in double precision; everything when fraction >= 1."""
    if fraction >= 1.0:
        return total
    return min(total, int(math.ceil(float(fraction) * float(total))))


def exact_sample(df: DataFrame, key: str, fraction: float, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ``ceil(fraction * N)`` rows: those with the smallest draw of
    ``sample:<seed>:<key>``, ties broken by the key.

    The cut is found from two count tables of at most 65,536 rows each (the
    high and then the low 16 bits of the draw), so no task ever ranks more
    than the rows that share one exact draw.
    """
    h = hash32(F.col(key), seed, SAMPLE_PREFIX)
    scored = df.withColumn("_h", h)
    high = {
        r["b"]: r["n"]
        for r in scored.groupBy(F.shiftright("_h", 16).alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    total = sum(high.values())
    want = sample_size(fraction, total)
    if want >= total:
        return df
    if want <= 0:
        return df.limit(0)
    bucket, need = _boundary(high, want)
    low = {
        r["b"]: r["n"]
        for r in scored.filter(F.shiftright("_h", 16) == bucket)
        .groupBy(F.col("_h").bitwiseAND(0xFFFF).alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    cell, need = _boundary(low, need)
    cut = (bucket << 16) | cell
    below = scored.filter(F.col("_h") < cut)
    ties = scored.filter(F.col("_h") == cut).orderBy(key).limit(need)
    return below.unionByName(ties).drop("_h")


def _boundary(counts: dict[int, int], want: int) -> tuple[int, int]:
    """Smallest bucket b whose cumulative count reaches ``want``, and how many
    rows are still needed from b itself."""
    taken = 0
    for b in sorted(counts):
        if taken + counts[b] >= want:
            return b, want - taken
        taken += counts[b]
    raise ValueError("sample larger than the input")


#: Partitions of a stable layout at least, and the rows in each from there on.
LAYOUT_PARTITIONS, LAYOUT_ROWS = 32, 250_000


def stable_layout(df: DataFrame, key: str, rows: int = LAYOUT_ROWS) -> DataFrame:
    """Lay rows out by their key alone, whatever the cluster's settings.

    Learners that draw rows by partition, such as forests, then repeat their draws
    from run to run.  The number of partitions follows from the number of rows, with
    about ``rows`` in each at most.
    """
    partitions = max(LAYOUT_PARTITIONS, math.ceil(df.count() / rows))
    return df.repartition(partitions, key).sortWithinPartitions(key)

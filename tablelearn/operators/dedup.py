"""Duplicate handling and latest-report selection.

All of these are hash aggregations, which Spark combines map-side before the
shuffle, so a key that holds a large share of the rows does not pile up in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows with an equal key are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def count_by_key(df: DataFrame, key: str, count_name: str = "_copies") -> DataFrame:
    """One row per key with its number of stored copies, for tables where rows
    with an equal key are exact copies.  The result is hash-partitioned by the
    key, so a later join on the key needs no further shuffle of this side."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias(count_name))


def latest_per_key(
    df: DataFrame,
    key: str,
    order_col: str,
    columns: Sequence[str] | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """The row with the greatest ``order_col`` for each ``key``.

    Rows sharing ``(key, order_col)`` must be copies, so the choice among them
    does not matter.  ``columns`` limits the carried columns (all by default);
    ``count_name`` adds the number of distinct ``order_col`` values seen.
    """
    carried = [c for c in (columns or df.columns) if c not in (key, order_col)]
    aggs = [F.max(F.struct(order_col, *carried)).alias("_latest")]
    if count_name:
        aggs.append(F.count_distinct(order_col).alias(count_name))
    out = df.groupBy(key).agg(*aggs)
    order = [c for c in (columns or df.columns) if c != key]
    if order_col not in order:
        order.append(order_col)
    selected = [F.col(key)] + [F.col(f"_latest.{c}").alias(c) for c in order]
    if count_name:
        selected.append(F.col(count_name))
    return out.select(*selected)


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 1 << 20) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count below 1 vanish).

    Large counts are cut into chunks that are spread over tasks before they
    are expanded, so one row repeated a billion times does not land in one task.
    """
    n = F.col(count_col).cast("long")
    single = df.filter(n == 1)
    many = df.filter(n > 1)
    chunks = many.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    )
    spread = chunks.repartition(*[F.col(c) for c in chunks.columns])
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    expanded = spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "_chunk", "_i"
    )
    return single.unionByName(expanded)

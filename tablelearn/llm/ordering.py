"""Places of rows in a sorted order, counted without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: Sequence[Column | str], folder: str) -> DataFrame:
    """Add ``nth``, a row's place from 0 within its group, and ``total``, the group's size.

    ``group`` must not hold nulls.  Rows are dealt by ranges of the order and
    written to ``folder``, a new folder that all executors reach; a range holds a
    group's rows one after the other, so places follow from one count per group and
    range.  Rows that are equal in ``order`` take the places between them in any order.
    """
    keys = [F.col(group), *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    dealt.withColumn("_range", F.shiftright("_at", 33).cast("int")).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    runs = stored.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(W.partitionBy(group).orderBy("_range")) - F.col("_n")
    runs = runs.withColumn("_before", before).withColumn("total", F.sum("_n").over(W.partitionBy(group)))
    return stored.join(runs, [group, "_range"]).withColumn("nth", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_range", "_first", "_n", "_before")

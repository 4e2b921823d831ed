"""Connected components of a graph that is too large for one machine.

Alternating large-star and small-star steps: each step moves links towards the
smallest neighbour until every component is a star around its smallest node.
A step is one aggregation and one join, so a node with very many links is
combined before the shuffle and split by adaptive execution in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """One star step on links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = both.join(lowest, "a")
    if large:
        out = near.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(lowest.select("a", F.col("m").alias("b")))
    return out.filter("a > b").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being the smallest node reachable.

    Links to itself or with a null end are ignored.  Every round is written below
    ``folder``, a new folder that all executors reach, so a lost executor costs
    only the round at hand.
    """
    spark = links.sparkSession
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    seen, turn = None, 0
    while True:
        path = f"{folder}/round-{turn}"
        now.write.parquet(path)
        now = spark.read.parquet(path)
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen, turn = mark, turn + 1
        now = _stars(_stars(now, large=True), large=False)
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())

"""Near-duplicate documents: min-hash signatures, banding, verification, components.

A document is the set of its distinct word shingles.  Two documents are linked
if the Jaccard similarity of their sets reaches the threshold.  Documents with
equal sets are one node from the start, so groups of copies cost one row each.
Nodes that share a band of their signature fall into one cluster.  Clusters are
cut down to nodes whose signatures agree well enough, and these are confirmed on
their full sets, each with all that it shares a shingle with.  Each comparison returns
just the links that hold its nodes together, never all pairs of a group.

Defined results: null or blank texts have no shingles and are linked with
nothing; rows with a null id take part, but the smallest id ignores them; a
component without any id gives a null ``component_id``, and its rows are kept.
Repeated rows each get a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm import words
from tablelearn.llm.components import connected_components

ROWS = 4
BANDS = 28
#: Items compared in one task.
GROUP = 1 << 20


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Shingle count, set hash, band keys and a byte of each minimum for every text."""
    factors, shifts = words.multipliers(ROWS * BANDS, 1), words.multipliers(ROWS * BANDS, 2)
    weights = words.multipliers(ROWS, 3)[:, None]
    for batch in batches:
        for rows, data, offsets in words.blocks(batch["text"]):
            start, end, first = words.find_words(data, offsets)
            runs, at = words.shingles(words.word_hashes(data, start, end, lower=True), first, width)
            sets = [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:])]
            size = np.array([len(s) for s in sets])
            full = np.flatnonzero(size)
            set_id = np.zeros(len(sets), np.uint64)
            keys = np.zeros((len(full), BANDS), np.uint64)
            marks = np.zeros((len(full), ROWS * BANDS), np.uint8)
            if len(full):
                values = np.concatenate(sets)
                cuts = np.concatenate(([0], np.cumsum(size[full])[:-1]))
                set_id[full] = words.mix(np.add.reduceat(words.mix(values), cuts) + size[full].astype(np.uint64))
                low = np.stack([np.minimum.reduceat(values * a + b, cuts) for a, b in zip(factors, shifts)])
                for band in range(BANDS):
                    part = low[band * ROWS : (band + 1) * ROWS]
                    keys[:, band] = words.mix((part * weights).sum(0) + np.uint64(band))
                marks = (words.mix(low) & np.uint64(255)).astype(np.uint8).T
            per_text = np.zeros(len(sets) + 1, np.int32)
            per_text[full + 1] = BANDS
            signature = np.full(len(sets), b"", object)
            signature[full] = [m.tobytes() for m in marks]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row_key"][rows],
                    batch["doc_id"][rows],
                    pa.array(size.astype(np.int64)),
                    pa.array(set_id.view(np.int64)),
                    pa.ListArray.from_arrays(np.cumsum(per_text, dtype=np.int32), keys.view(np.int64).ravel()),
                    pa.array(signature, pa.binary()),
                ],
                ["row_key", "doc_id", "n_shingles", "set_id", "bands", "signature"],
            )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The full shingle set of every text."""
    for batch in batches:
        for rows, data, offsets in words.blocks(batch["text"]):
            start, end, first = words.find_words(data, offsets)
            runs, at = words.shingles(words.word_hashes(data, start, end, lower=True), first, width)
            sets = [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:])]
            cuts = np.cumsum([0] + [len(s) for s in sets], dtype=np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["cluster"][rows], batch["node"][rows], pa.ListArray.from_arrays(cuts, values)], ["cluster", "node", "items"])


def spanning_links(sets: list[np.ndarray], enough: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect the same sets as all pairs with ``enough(size, size, common)`` would.

    A set is compared with those that hold one of its values and aren't reached yet.
    In a group of near copies the first comparison reaches nearly all, and memory
    follows the number of values, never that of pairs.
    """
    size = np.array([len(s) for s in sets])
    begin = np.concatenate(([0], np.cumsum(size)))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), size)[np.argsort(column, kind="stable")]
    first = np.concatenate(([0], np.cumsum(times)))
    free = np.ones(len(sets), bool)
    left = len(sets)
    for root in range(len(sets)):
        if not free[root]:
            continue
        reached, free[root], left = [root], False, left - 1
        for x in reached:
            if not left:
                return
            values = column[begin[x] : begin[x + 1]]
            values = values[times[values] > 1]
            common = np.bincount(np.concatenate([holders[:0], *(holders[first[v] : first[v + 1]] for v in values)]), minlength=len(sets))
            near = np.flatnonzero(free & (common > 0))
            new = near[enough(size[x], size[near], common[near])]
            free[new], left = False, left - len(new)
            reached.extend(new)
            yield from ((x, y) for y in new)


def _group_links(table: pa.Table, enough: Callable) -> pa.Table:
    """Links between the sets of each cluster in the table."""
    cluster, node = table["cluster"].to_numpy(), table["node"].to_numpy()
    values = table["items"].combine_chunks()
    flat, cuts = values.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(pc.list_value_length(values).to_numpy())))
    order = np.argsort(cluster, kind="stable")
    found: list[tuple[int, int]] = []
    for members in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        found += ((node[members[x]], node[members[y]]) for x, y in spanning_links([flat[cuts[m] : cuts[m + 1]] for m in members], enough))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_within(nodes: DataFrame, enough: Callable) -> DataFrame:
    """Links (a, b) that connect the nodes of each cluster as all of its close pairs would.

    ``nodes`` has cluster, node and items (array of long).  Small clusters share a
    task; a large one is cut into blocks of about ``GROUP`` items, and every pair
    of its blocks is a task, so memory is bounded and no pairs are written but links.
    """
    held = F.size("items").cast("long")
    totals = nodes.groupBy("cluster").agg(F.sum(held).alias("total"), F.count("*").alias("n")).filter("n > 1")
    parts = 1 + int(totals.agg(F.sum("total")).first()[0] or 0) // GROUP
    cut = F.ceil(F.col("total") / GROUP)
    block = F.pmod(F.xxhash64("node"), cut)
    other = F.explode(F.when(cut <= 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_except(F.sequence(F.lit(0).cast("long"), cut - 1), F.array("block"))))
    tasks = (
        nodes.join(totals, "cluster")
        .withColumn("block", block)
        .withColumn("other", other)
        .select(
            F.when(cut <= 1, F.pmod(F.xxhash64("cluster"), F.lit(parts))).otherwise(F.col("cluster")).alias("part"),
            F.least("block", "other").alias("i"),
            F.greatest("block", "other").alias("j"),
            "cluster",
            "node",
            "items",
        )
    )
    return tasks.groupBy("part", "i", "j").applyInArrow(lambda t: _group_links(t, enough), "a long, b long")


def near_duplicates(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, and row_key = xxhash64(id, text).

    ``width`` is the words in a shingle, ``percent`` the similarity that links.
    ``folder`` is a new folder that all executors reach; it holds intermediate tables.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(
        F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    schema = "row_key long, doc_id long, n_shingles long, set_id long, bands array<long>, signature binary"
    rows = stored(texts.mapInArrow(lambda it: _signatures(it, width), schema), "rows")
    # One row of each distinct set stands for all of its copies.
    chosen = rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    members = rows.join(chosen, ["set_id", "row_key"]).select(F.col("set_id").alias("node"), F.explode("bands").alias("bucket"))
    members = stored(members, "members")
    lowest = members.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("top")).filter("b < top").drop("top")
    clusters = stored(connected_components(members.join(lowest, "bucket").select(F.col("node").alias("a"), "b"), f"{folder}/buckets"), "clusters")

    # The bytes of two minima also agree by chance; 5 standard deviations below the threshold lose no link.
    share, total = percent / 100, ROWS * BANDS
    least = int(total * share - 5 * (total * share * (1 - share)) ** 0.5)
    marks = F.transform(F.sequence(F.lit(1), F.lit(total)), lambda i: F.conv(F.hex(F.substring("signature", i, 1)), 16, 10).cast("long") + 256 * i)
    signed = rows.join(chosen, ["set_id", "row_key"]).select(F.col("set_id").alias("node"), "row_key", "signature").dropDuplicates(["node"])
    signed = signed.join(clusters.select("node", F.col("component").alias("cluster")), "node")
    likely = links_within(signed.select("cluster", "node", marks.alias("items")), lambda x, y, common: common >= least)
    likely = stored(connected_components(likely, f"{folder}/signatures").select("node", F.col("component").alias("cluster")), "likely")

    wanted = likely.join(chosen.withColumnRenamed("set_id", "node"), "node")
    sets = texts.join(wanted, "row_key").dropDuplicates(["node"]).select("cluster", "node", "text")
    sets = stored(sets.mapInArrow(lambda it: _sets(it, width), "cluster long, node long, items array<long>"), "sets")
    links = links_within(sets, lambda x, y, common: 100 * common >= percent * (x + y - common))
    groups = connected_components(links, f"{folder}/links")

    lowest = rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("low"))
    named = lowest.join(groups, lowest.set_id == groups.node, "left").select("set_id", "low", F.coalesce("component", "set_id").alias("component"))
    ids = named.groupBy("component").agg(F.min("low").alias("component_id"))
    sets = named.join(ids, "component").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        rows.select("row_key", "doc_id", "n_shingles", "set_id")
        .join(sets, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), "row_key")
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )

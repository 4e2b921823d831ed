"""Merkle manifest of a dataset: prove that a row belongs to it, unchanged.

Each row's hash is a leaf.  Leaves of a group ascend by key, every run of ``FAN``
nodes has one parent, and the tops of the groups are the leaves of one more tree,
whose top is the root of the dataset.

The trees lie in append logs.  Builders are aligned: each takes the leaves below one
ancestor, ``HEIGHT`` levels up, and appends nodes as they are completed, so children stand before their parent.  Where a node stands follows from
the sizes of the subtrees before it (``position``), and siblings for a proof are read
from there without an index.  The tops of one tier of segments are the leaves of
the next, so no task ever sees more than one segment.

Defined results: every hash input may be null.  Rows with a null or repeated key are
leaves like any other, null first and equal keys by leaf.  An empty table has an
empty log and no proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.ordering import numbered

#: Children of a node, and levels above the leaves in a segment of the log.
FAN, HEIGHT = 3, 7
PROOF = "array<struct<left: string, right: string>>"
SEGMENT = "group string, segment long, total long, keys array<long>, claims array<string>, log binary, top string"


def row_hash(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes in front, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def position(level: int, index: int, leaves: int) -> int:
    """Where the node ``index`` of a level stands in the log of a tree over so many leaves.

    It follows its last leaf, before which stand all earlier leaves and the nodes
    that were complete by then.
    """
    last = min(leaves, (index + 1) * FAN**level) - 1
    at, complete = last + level, last // FAN
    while complete:
        at, complete = at + complete, complete // FAN
    return at


def append(leaves: list[str], height: int) -> list[str]:
    """The nodes of a tree of ``height`` levels above its leaves, in the order in which they are completed."""
    log, open_ = [], [[] for _ in range(height + 1)]
    for count, node in enumerate(leaves, 1):
        log.append(node)
        open_[0].append(node)
        level = 0
        while level < height and (len(open_[level]) == FAN or count == len(leaves)):
            node, open_[level] = _digest("".join(open_[level])), []
            level += 1
            log.append(node)
            open_[level].append(node)
    return log


def size_of(segment: int, total: int, most: int) -> tuple[int, int]:
    """Leaves in a segment, and levels above them: ``most``, or fewer if the whole tree is lower."""
    height = next((h for h in range(most) if FAN**h >= total), most)
    return min(FAN**most, total - segment * FAN**most), height


def siblings(log: list[str], leaves: int, height: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each leaf, the digests left and right of it and of each of its ancestors; ``above`` is the top's own path."""
    paths = [above]
    for level in reversed(range(height)):
        width = -(-leaves // FAN**level)
        nodes = [log[position(level, i, leaves)] for i in range(width)]
        paths = [
            [("".join(nodes[i - i % FAN : i]), "".join(nodes[i + 1 : i - i % FAN + FAN])), *paths[i // FAN]]
            for i in range(width)
        ]
    return paths


def _build(key: tuple, rows: pa.Table, most: int) -> pa.Table:
    group, segment, total = (x.as_py() for x in key)
    rows = rows.sort_by("nth")
    log = append(rows["leaf"].to_pylist(), size_of(segment, total, most)[1])
    one = [group], [segment], [total], [rows["key"].to_pylist()], [rows["claim"].to_pylist()], [bytes.fromhex("".join(log))], [log[-1]]
    kinds = pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.binary(), pa.string()
    return pa.table([pa.array(v, k) for v, k in zip(one, kinds)], ["group", "segment", "total", "keys", "claims", "log", "top"])


def _extract(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Every leaf of the segments with its siblings up to the root."""
    for batch in batches:
        for row in batch.to_pylist():
            leaves, height = size_of(row["segment"], row["total"], most)
            log = [row["log"][i : i + 32].hex() for i in range(0, len(row["log"]), 32)]
            paths = siblings(log, leaves, height, [(p["left"], p["right"]) for p in row["above"]])
            own = [log[position(0, i, leaves)] for i in range(leaves)]
            proofs = pa.array([[{"left": a, "right": b} for a, b in p] for p in paths], pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
            same = [pa.array([row[c]] * leaves, t) for c, t in (("group", pa.string()), ("subroot", pa.string()))]
            first = row["segment"] * FAN**most
            yield pa.RecordBatch.from_arrays(
                [same[0], pa.array(range(first, first + leaves), pa.int64()), pa.array(row["keys"], pa.int64()), pa.array(own), pa.array(row["claims"], pa.string()), same[1], proofs],
                ["group", "nth", "key", "leaf", "claim", "subroot", "proof"],
            )


def _grow(nodes: DataFrame, folder: str, most: int) -> list[DataFrame]:
    """Write the logs of all groups' trees, tier by tier; ``nodes`` has group, nth, total, key, leaf and claim."""
    tiers: list[DataFrame] = []
    span = FAN**most
    while True:
        split = nodes.withColumn("segment", F.floor(F.col("nth") / span))
        split.groupBy("group", "segment", "total").applyInArrow(lambda key, rows: _build(key, rows, most), SEGMENT).write.parquet(f"{folder}/{len(tiers)}")
        tiers.append(nodes.sparkSession.read.parquet(f"{folder}/{len(tiers)}"))
        higher = tiers[-1].filter(F.col("total") > span)
        if higher.isEmpty():
            return tiers
        none = F.lit(None)
        nodes = higher.select("group", F.col("segment").alias("nth"), F.ceil(F.col("total") / span).alias("total"), none.cast("long").alias("key"), F.col("top").alias("leaf"), none.cast("string").alias("claim"))


def _proofs(tiers: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """Proofs of all leaves; ``above`` has group, subroot and proof of each group's top."""
    higher, span = None, FAN**most
    for tier in reversed(tiers):
        tops = tier.filter(F.col("total") <= span).join(above.withColumnRenamed("proof", "above"), "group")
        if higher is not None:
            inner = higher.select("group", F.col("nth").alias("segment"), "subroot", F.col("proof").alias("above"))
            tops = tops.unionByName(tier.filter(F.col("total") > span).join(inner, ["group", "segment"]))
        schema = f"group string, nth long, key long, leaf string, claim string, subroot string, proof {PROOF}"
        higher = tops.select("group", "segment", "total", "keys", "claims", "log", "subroot", "above").mapInArrow(lambda it: _extract(it, most), schema)
    return higher


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda x, p: F.sha2(F.concat(p["left"], x, p["right"]), 256))


def prove(leaves: DataFrame, folder: str, height: int = HEIGHT) -> DataFrame:
    """Build the manifest and return key, leaf, claim, subroot, root and proof of every row.

    ``leaves`` has group (string or null, which comes first), key (long), leaf, and
    claim, the hash of the row as somebody claims it to be.  ``height`` is the levels in
    a segment.  The logs stay below ``folder``, a new folder that all executors reach.
    """
    named = leaves.withColumn("group", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")))
    tiers = _grow(numbered(named, "group", ["key", "leaf"], f"{folder}/leaves"), f"{folder}/groups", height)
    tops = reduce(DataFrame.unionByName, tiers).filter(F.col("total") <= FAN**height)
    # The groups' tops are the leaves of one tree; a group's name takes the place of a claim there.
    none = F.lit(None).cast("long").alias("key")
    subroots = tops.select(F.lit("").alias("group"), F.col("group").alias("claim"), F.col("top").alias("leaf"), none)
    over = _grow(numbered(subroots, "group", ["claim"], f"{folder}/subroots"), f"{folder}/root", height)
    root = over[-1].select(F.lit("").alias("group"), F.col("top").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    named_tops = _proofs(over, root, height).select(F.col("claim").alias("group"), F.col("leaf").alias("subroot"), "proof")
    named_tops.write.parquet(f"{folder}/tops")
    found = _proofs(tiers, leaves.sparkSession.read.parquet(f"{folder}/tops"), height)
    top = over[-1].first()
    return found.select("key", "leaf", "claim", "subroot", F.lit(top and top["top"]).cast("string").alias("root"), "proof")

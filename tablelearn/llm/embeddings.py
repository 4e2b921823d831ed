"""Near-duplicate embeddings: iterative quantisation and multi-index Hamming tables.

A rotation learned on a bounded sample turns every vector into a balanced binary
code.  Codes are cut into pieces, each the key of one table; a vector finds those
whose piece equals its own or differs in one bit, and that are near enough over
the whole code.  The found pairs are compared by cosine on the original vectors
in double precision.  Only vectors with equal labels and dimension are compared.

Equal vectors are one node with a number of copies, so they cost one row.  A
vector that is null, zero, or holds null or non-finite values, and one with a
null label, is linked with nothing.  Every row gets a row; ``component_id`` is
null if no row of the component has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components

#: Vectors that the rotation is learned on, at most, and the steps taken.
SAMPLE, STEPS = 10_000, 30
PIECE = 16
#: Bits in which the codes of a pair may differ.  At cosine 0.98 a bit differs with probability 0.064.
DISTANCE = 14


def learn_rotation(sample: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) whose signs are the code: principal axes, then the rotation nearest to binary codes."""
    mean = sample.mean(0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :bits]
    reduced = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(STEPS):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return mean, axes @ rotation


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one dimension, each scaled to length 1."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _codes(batches: Iterator[pa.RecordBatch], models: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            mean, projection = models[int(size)]
            bits = np.zeros((rows.num_rows, 64), np.uint8)
            bits[:, : projection.shape[1]] = (_matrix(rows["vector"]) - mean) @ projection >= 0
            code = np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([rows["node"], pa.array(code)], ["node", "code"])


def _cosine(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            close = (_matrix(rows["x"]) * _matrix(rows["y"])).sum(1) >= least
            yield rows.select(["a", "b"]).filter(pa.array(close))


def near_vectors(
    table: DataFrame, folder: str, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.  ``folder`` is a new folder that all executors reach."""
    spark = table.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col(label_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    node = F.when(usable, F.xxhash64(label_col, vector))
    rows = stored(table.select(F.col(id_col).cast("long").alias("vec_id"), node.alias("node"), F.col(label_col).alias("label"), F.when(usable, vector).alias("vector")), "rows")
    copies = rows.filter("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("low"))
    nodes = rows.filter("node is not null").dropDuplicates(["node"]).select("node", "label", "vector", F.size("vector").alias("size"))
    nodes = stored(nodes.join(copies, "node"), "nodes")

    models = {}
    for row in nodes.select("size").distinct().collect():
        drawn = nodes.filter(F.col("size") == row.size).select("vector").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow()
        models[row["size"]] = learn_rotation(_matrix(drawn["vector"].combine_chunks()), min(64, row["size"]))
    codes = nodes.select("node", "size", "vector").mapInArrow(lambda it: _codes(it, models), "node long, code long")
    codes = stored(codes.join(nodes.select("node", "label", "size"), "node"), "codes")

    pieces = range(0, 64, PIECE)
    key = lambda at: F.shiftrightunsigned("code", at).bitwiseAND((1 << PIECE) - 1)
    flips = [0, *(1 << i for i in range(PIECE))]
    own = F.explode(F.array(*[F.struct(F.lit(at).alias("at"), key(at).alias("key")) for at in pieces]))
    near = F.explode(F.array(*[F.struct(F.lit(at).alias("at"), key(at).bitwiseXOR(F.lit(flip)).alias("key")) for at in pieces for flip in flips]))
    stand = codes.select("label", "size", F.col("node").alias("b"), F.col("code").alias("code_b"), own.alias("k")).select("*", "k.*").drop("k")
    ask = codes.select("label", "size", F.col("node").alias("a"), F.col("code").alias("code_a"), near.alias("k")).select("*", "k.*").drop("k")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("code_a").bitwiseXOR(F.col("code_b"))) <= DISTANCE)
    pairs = ask.join(stand, ["label", "size", "at", "key"]).filter(close).select("a", "b").distinct()
    vectors = nodes.select("node", "size", "vector")
    both = pairs.join(vectors.select(F.col("node").alias("a"), "size", F.col("vector").alias("x")), "a").join(
        vectors.select(F.col("node").alias("b"), F.col("vector").alias("y")), "b"
    )
    links = stored(both.select("a", "b", "size", "x", "y").mapInArrow(lambda it: _cosine(it, least), "a long, b long"), "links")

    groups = connected_components(links, f"{folder}/components")
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = ends.join(copies.select(F.col("node").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    named = nodes.select("node", "copies", "low").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.join(others, F.col("node") == F.col("a"), "left").join(named.groupBy("component").agg(F.min("low").alias("component_id")), "component")
    found = named.select("node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    out = rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()))

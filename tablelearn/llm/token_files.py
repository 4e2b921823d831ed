"""Token ids of a corpus in packed files: every id takes the vocabulary's minimum of bits.

The files are Parquet files of blocks.  A block holds the ids of some documents
as one packed byte string, the first token of each document, and where the block
stands in its shard; ``shards`` says where each shard stands in the corpus.  A
block decodes by itself with a few numpy operations, so a reader can fetch any
document or range without the rest, and a block can lie in any store that Spark
reads.  Documents are in ascending order of their id, null last, repeated ids by
text; a null or empty text holds the end id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelearn.llm.tokens import encoded

SCHEMA = "shard int, block int, first long, size long, doc_ids array<long>, starts array<long>, bits int, packed binary"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits as a string of ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = (ids[:, None].astype(np.uint32) >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(each.astype(np.uint8), bitorder="little").tobytes()


def unpack_bits(packed: bytes, bits: int, begin: int, end: int) -> np.ndarray:
    """Ids ``begin`` to ``end`` of a packed string, reading only their bytes."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", end - begin, begin * bits // 8).astype(np.uint32)
    low, high = begin * bits // 8, -(-end * bits // 8)
    each = np.unpackbits(np.frombuffer(packed, np.uint8, high - low, low), bitorder="little")
    skip = begin * bits - low * 8
    each = each[skip : skip + (end - begin) * bits].reshape(-1, bits).astype(np.uint32)
    return (each << np.arange(bits, dtype=np.uint32)).sum(1, dtype=np.uint32)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, bits: int) -> Iterator[pa.RecordBatch]:
    shard, block, first = TaskContext.get().partitionId(), 0, 0
    kinds = pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()
    names = ["shard", "block", "first", "size", "doc_ids", "starts", "bits", "packed"]
    for batch in batches:
        for rows, ids, bounds in encoded(batch["text"], tokenizer_json, end_id):
            row = shard, block, first, len(ids), batch["doc_id"][rows].to_pylist(), bounds[:-1], bits, pack_bits(ids, bits)
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], names)
            block, first = block + 1, first + len(ids)


def write_tokens(
    docs: DataFrame, tokenizer_json: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id``, and write the packed files to ``folder``, a new folder."""
    bits = max(1, max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.mapInArrow(lambda it: _encode(it, shared.value, end_id, bits), SCHEMA).write.parquet(f"{folder}/blocks")
    blocks = docs.sparkSession.read.parquet(f"{folder}/blocks")
    # One row per shard from here on.
    shards = blocks.groupBy("shard").agg(F.sum("size").alias("n_tokens"))
    before = F.coalesce(F.sum("n_tokens").over(W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    shards.withColumn("start", before).write.parquet(f"{folder}/shards")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            starts = [*row["starts"], row["size"]]
            ids = unpack_bits(row["packed"], row["bits"], 0, row["size"]).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["start"] + x for x in row["starts"]], pa.int64()),
                    pa.array(np.diff(starts), pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from the packed files: doc_id, start in the corpus, n_tokens, crc32 of its ids as 32-bit integers."""
    blocks, shards = (spark.read.parquet(f"{folder}/{name}") for name in ("blocks", "shards"))
    placed = blocks.join(shards.select("shard", F.col("start").alias("base")), "shard").withColumn("start", F.col("base") + F.col("first"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return placed.select("size", "doc_ids", "starts", "bits", "packed", "start").mapInArrow(_checksums, schema)


def read_tokens(spark: SparkSession, folder: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document (of each copy, if the id repeats), unpacking nothing else."""
    found = spark.read.parquet(f"{folder}/blocks").filter(F.array_contains("doc_ids", doc_id)).collect()
    out = []
    for row in found:
        starts = [*row.starts, row.size]
        out += [unpack_bits(row.packed, row.bits, starts[i], starts[i + 1]) for i, x in enumerate(row.doc_ids) if x == doc_id]
    return out

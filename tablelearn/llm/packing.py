"""Pack documents into fixed-length training sequences with as few sequences as possible.

Each document is its token ids and an end id; only documents longer than a
sequence are cut, into full pieces and a rest.  How to fill sequences depends on
piece lengths alone, so the plan is made on the histogram of lengths, which has
at most ``capacity`` entries whatever the size of the corpus.  It is bin
completion: around the longest piece left, a branch-and-bound search enumerates
fillings that no other dominates and prunes by the least waste they can still
reach, with the best-fit filling as first incumbent.  A filling is used as often
as its lengths last, so there are no more fillings than lengths.  Spark then
gives every piece its place by its rank among pieces of its length.

A null or empty text is the end id alone.  Repeated rows and null ids are pieces
like any other.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablelearn.llm.tokens import encoded

#: Fillings tried around one piece before the best one found is taken.
TRIES = 2000


def fill(free: int, lengths: list[int], left: dict[int, int]) -> dict[int, int]:
    """How many pieces of each length fill ``free`` tokens with the least waste found.

    ``lengths`` is sorted and ``left`` says how many pieces of each remain.  After
    ``TRIES`` fillings the best one so far is taken, so plans are valid but may need
    a few sequences more than the fewest possible.
    """
    best: dict[int, int] = {}
    waste, at = free, len(lengths)
    while at := min(at, bisect.bisect_right(lengths, waste)):  # best fit: the longest that still fit
        at -= 1
        count = min(left[lengths[at]], waste // lengths[at])
        if count:
            best[lengths[at]], waste = count, waste - count * lengths[at]
    tries, smallest, chosen = 0, lengths[0] if lengths else 0, []

    def search(room: int, below: int) -> None:
        """Try the lengths before ``below``; different lengths in one filling are few, so this never goes deep."""
        nonlocal best, waste, tries
        if room < waste:
            best, waste = dict(chosen), room
        at = min(below, bisect.bisect_right(lengths, room))
        while at and waste and tries < TRIES:
            at -= 1
            length = lengths[at]
            # Shorter pieces alone are dominated unless enough of them can beat the filling at hand.
            if length * (room // smallest) < room - waste:
                break
            for count in range(min(left[length], room // length), 0, -1):
                tries += 1
                chosen.append((length, count))
                search(room - count * length, at)
                chosen.pop()
                if not waste or tries >= TRIES:
                    break

    search(free, len(lengths))
    return best


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(times used, pieces of each length in it) of every filling, which together use up the histogram."""
    left = {length: count for length, count in histogram.items() if count}
    lengths, plan = sorted(left), []
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        inside = {longest: 1}
        for length, count in fill(capacity - longest, lengths, left).items():
            inside[length] = inside.get(length, 0) + count
        left[longest] += 1
        times = min(left[x] // n for x, n in inside.items())
        plan.append((times, inside))
        for x, n in inside.items():
            left[x] -= times * n
            if not left[x]:
                del left[x]
                lengths.pop(bisect.bisect_left(lengths, x))
    return plan


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, ids, bounds in encoded(batch["text"], tokenizer_json, end_id):
            pieces = [
                (at, i // capacity, i, min(capacity, end - begin - i), zlib.crc32(ids[begin + i : min(end, begin + i + capacity)]))
                for at, (begin, end) in enumerate(pairwise(bounds.tolist()))
                for i in range(0, end - begin, capacity)
            ]
            at, piece, start, length, crc = (pa.array(x, k) for x, k in zip(zip(*pieces), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"][rows].take(at), piece, start, length, crc], ["doc_id", "piece", "start", "length", "ids_crc32"])


def _places(batches: Iterator[pa.RecordBatch], first: dict[int, int], slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Turn each piece's rank among its length into a sequence and an offset."""
    for batch in batches:
        length = batch["length"].to_numpy()
        place = np.array([first[x] for x in length.tolist()], np.int64) + batch["rank"].to_numpy()
        slot = slots[np.searchsorted(slots[:, 0], place, "right") - 1]
        nth = place - slot[:, 0]
        sequence, offset = slot[:, 1] + nth // slot[:, 2], slot[:, 3] + nth % slot[:, 2] * length
        columns = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    folder: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``folder`` is a new folder that all executors reach; it holds intermediate tables.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts.mapInArrow(lambda it: _pieces(it, shared.value, end_id, capacity), schema).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    first, total = {}, 0
    for length, count in histogram.items():
        first[length], total = total, total + count
    used, slots, sequence = dict(first), [], 0
    for times, inside in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in inside.items():
            slots.append((used[length], sequence, copies, offset))
            used[length] += times * copies
            offset += copies * length
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)

    # Ranks within a length: pieces are dealt to parts, counted by part, then numbered within it.
    parts = max(1, total >> 16)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    counts = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    counts = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = dealt.withColumn("nth", within - 1).join(counts, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        lambda it: _places(it, first, table), schema + ", sequence_id long, offset long"
    )

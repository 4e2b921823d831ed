"""Passages that documents share, found with compact windows.

For one hash function, the runs of words whose smallest shingle hash is the same
form a compact window, and the windows of at least ``PASSAGE`` words are the wide
nodes of the Cartesian tree over the hashes.  They are read off the minima of all
runs of that length, without building the tree.  A passage shared by two texts
lies in a window with the same minimum in both, for every hash function if it is
repeated exactly and for most if it is nearly so.  Texts meet in these minima;
each is compared with one keeper per minimum, the text with the smallest hash, so
a passage shared by n texts costs n pairs.  Comparing words then confirms that a
run of the passage's length is similar enough to one stretch of the keeper, not to
pieces from all over it, and finds where it begins and ends.

A minimum may lie in a line that many texts hold, whose keeper has the line but
not the passage around it.  Windows that their keeper does not cover are therefore
compared again by their whole runs and by the minima of ``MORE`` further hash
functions.  Texts with an equal run meet in its hash, so every exactly repeated run
is found; nearly repeated ones meet as soon as one minimum lies beside the line.

The keeper's copy of a passage stays and all others are reported.  Documents with
equal texts keep the lowest id; the others are reported as a whole if they are
long enough.  Null, empty and shorter texts share nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm import words
from tablelearn.llm.bitmaps import bitmap, may_hold

#: Words in the shortest passage, words in a shingle, hash functions.
PASSAGE, WIDTH, HASHES = 50, 5, 3
#: Hash functions for windows that the first ones leave open.
MORE = 9
RUN = PASSAGE - WIDTH + 1
#: Shingles of a run that must be shared for a similarity of 0.8: 2 s / (1 + s) of them.
SHARED = int(np.ceil(RUN * 1.6 / 1.8))
#: A keeper is compared by stretches of ``REACH`` shingles that begin every ``STEP``, so each run lies in one with some room for added words.
REACH, STEP = RUN + 14, 8
#: Shingles of a text that are compared with a keeper at a time.
PART = 4096


def _text_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    start, end, first = words.find_words(data, offsets)
    runs, at = words.shingles(words.word_hashes(data, start, end, lower=True), first, WIDTH)
    return runs, at, start, end


def _smallest(runs: np.ndarray, k: int) -> np.ndarray:
    """The smallest hash in each run of ``RUN`` shingles, by hash function ``k``."""
    low, step = words.mix(runs ^ np.uint64(k + 1)), 1
    while 2 * step <= RUN:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    return np.minimum(low[: len(runs) - RUN + 1], low[RUN - step :])


def _smallest_at(runs: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """``_smallest`` of the runs that begin at ``first`` (ascending), looking at no other shingles."""
    if not len(first):
        return np.zeros(0, np.uint64)
    change = np.zeros(len(runs) + 1, np.int32)
    change[first] += 1
    change[first + RUN] -= 1
    inside = np.flatnonzero(np.cumsum(change[:-1]))
    return _smallest(runs[inside], k)[np.searchsorted(inside, first)]


def _windows(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """(key, node, span) of every wide compact window; span holds its first and last shingle.

    ``wanted`` is a bitmap of the keys to return.
    """
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for rows, data, offsets in words.blocks(batch["text"]):
            runs, at, _, _ = _text_shingles(data, offsets)
            if len(runs) < RUN:
                continue
            text = np.repeat(np.arange(len(at) - 1), np.diff(at))
            begins = len(runs) - RUN + 1
            whole = text[:begins] == text[RUN - 1 :]
            within = np.arange(len(runs)) - at[:-1][text]
            for k in range(HASHES):
                low = _smallest(runs, k)
                new = np.concatenate(([True], (low[1:] != low[:-1]) | (text[1:begins] != text[: begins - 1])))
                first = np.flatnonzero(new)
                last = np.concatenate((first[1:], [begins])) - 1
                # Runs that reach into the next text are no runs; they stand last in their text.
                first, last = first[whole[first]], last[whole[first]]
                last = np.minimum(last, at[1:][text[first]] - RUN)
                span = (within[first].astype(np.int64) << 32) | (within[last] + RUN - 1)
                if wanted is not None:
                    asked = may_hold(wanted, low[first])
                    first, span = first[asked], span[asked]
                columns = low[first].view(np.int64), nodes[rows][text[first]], span
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "node", "span"])


def _open_runs(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(key, node, span) of the runs whose minima are all in the bitmap ``wanted``.

    Keys are a hash of the whole run, and its minima by further hash functions.
    """
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for rows, data, offsets in words.blocks(batch["text"]):
            runs, at, _, _ = _text_shingles(data, offsets)
            if len(runs) < RUN:
                continue
            text = np.repeat(np.arange(len(at) - 1), np.diff(at))
            first = np.flatnonzero(text[: len(runs) - RUN + 1] == text[RUN - 1 :])
            for k in range(HASHES):
                first = first[may_hold(wanted, _smallest_at(runs, first, k))]
            found = [(words.run_hashes(runs, first, RUN), first, first)]
            for k in range(HASHES, HASHES + MORE) if len(first) else ():
                low = _smallest_at(runs, first, k)
                new = np.flatnonzero(np.concatenate(([True], (low[1:] != low[:-1]) | (first[1:] != first[:-1] + 1))))
                found.append((low[new], first[new], first[np.concatenate((new[1:], [len(first)])) - 1]))
            key, first, last = (np.concatenate(part) for part in zip(*found))
            begin = at[:-1][text[first]]
            span = ((first - begin).astype(np.int64) << 32) | (last - begin + RUN - 1)
            columns = key.view(np.int64), nodes[rows][text[first]], span
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "node", "span"])


def _one(text: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of a text, and the bytes where its words start and end."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    runs, _, start, end = _text_shingles(data, np.array([0, len(data)]))
    return runs.astype(np.uint32), start, end


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of text ``x`` within its spans: (place, hash, first byte, last byte) of each.

    Spans are a small part of most texts, and only they travel to the keeper.
    """
    last = None
    for batch in batches:
        parts, counts = [], []
        for a, text, spans in zip(batch["a"].to_pylist(), batch["x"], batch["spans"].to_pylist()):
            if a != last:  # the join returns a text's pairs one after the other
                (runs, start, end), last = _one(text), a
            change = np.zeros(len(runs) + 1, np.int64)
            for span in spans:
                change[span >> 32] += 1
                change[(span & 0xFFFFFFFF) + 1] -= 1
            at = np.flatnonzero(np.cumsum(change)[:-1])
            parts.append(np.stack([at, runs[at].view(np.int32), start[at], end[at + WIDTH - 1]]).astype(np.int32))
            counts.append(len(at))
        cuts = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        lists = [pa.ListArray.from_arrays(cuts, row) for row in (np.concatenate(parts, axis=1) if parts else np.zeros((4, 0), np.int32))]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["row_b"], *lists], ["a", "b", "row_b", "at", "hash", "begin", "end"])


def _stretches(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, stretch) for each different shingle of each stretch of a keeper, in order of the hash.

    Stretches with the same shingles count once, so a text that repeats itself has few.
    """
    place, runs = np.arange(len(runs)), runs.astype(np.int64)
    pairs = []
    for back in range(-(-REACH // STEP)):
        stretch = place // STEP - back
        inside = (stretch >= 0) & (place - stretch * STEP < REACH)
        pairs.append((stretch[inside] << 32) | runs[inside])
    pairs = np.unique(np.concatenate(pairs))
    stretch, held = pairs >> 32, pairs & 0xFFFFFFFF
    begin = np.flatnonzero(np.diff(stretch, prepend=-1))
    _, different = np.unique(np.add.reduceat(words.mix(held.view(np.uint64)), begin), return_index=True)
    kept = np.isin(stretch, stretch[begin[different]])
    order = np.argsort(held[kept], kind="stable")
    return held[kept][order], stretch[kept][order]


def _shared(runs: np.ndarray, at: np.ndarray, held: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Which shingles of a text lie in a run that one stretch of the keeper shares."""
    low, high = np.searchsorted(held, runs, "left"), np.searchsorted(held, runs, "right")
    change = np.zeros(len(runs) + 1, np.int64)
    for begin in range(0, len(runs), PART):
        part = slice(begin, begin + PART + RUN)
        n = (high - low)[part]
        own = np.repeat(np.arange(len(n)) + begin, n)
        pairs = np.sort((stretch[np.arange(len(own)) + np.repeat(low[part] - np.cumsum(n) + n, n)] << 32) | own)
        first, last = pairs[: 1 - SHARED], pairs[SHARED - 1 :]
        near = last - first < RUN  # also false if the stretches differ
        first, last = first[near] & 0xFFFFFFFF, last[near] & 0xFFFFFFFF
        whole = at[last] - at[first] == last - first
        change += np.bincount(first[whole], minlength=len(change)) - np.bincount(last[whole] + 1, minlength=len(change))
    return np.cumsum(change)[:-1] > 0


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages that are also in text ``y``, by first and last byte and first and last shingle."""
    keeper = None
    for batch in batches:
        found = []
        for a, b, y, *lists in zip(*(batch[c] for c in ("a", "b", "y", "at", "hash", "begin", "end"))):
            at, runs, begin, end = (x.values.to_numpy() for x in lists)
            if b.as_py() != keeper:  # pairs arrive keeper by keeper
                keeper, held = b.as_py(), _stretches(_one(y)[0])
            hit = np.flatnonzero(_shared(runs.view(np.uint32).astype(np.int64), at, *held))
            for part in np.split(hit, np.flatnonzero(np.diff(at[hit]) > 1) + 1) if len(hit) else []:
                first, last = part[0], part[-1]
                found.append((a.as_py(), b.as_py(), int(begin[first]), int(end[last]), int(at[first]), int(at[last])))
        columns = zip(*found) if found else ((),) * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "begin", "end", "first", "last"])


def _keepers(keys: DataFrame) -> DataFrame:
    """The text with the smallest hash, ``b``, for each key that several texts have."""
    return keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("top")).filter("b < top").drop("top")


def shared_passages(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages to remove: row_key = xxhash64(id, text), doc_id, begin and end byte, n_words, kept_doc_id.

    Applying them leaves one copy of each passage.  A null kept_doc_id means that
    the keeper has no id.  ``folder`` is a new folder that all executors reach.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def bits(keys: DataFrame, column: str) -> Broadcast:
        return spark.sparkContext.broadcast(bitmap(keys, column))

    texts = docs.filter(F.col(text_col).isNotNull()).select(
        F.xxhash64(text_col).alias("node"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    size, n_words = F.octet_length("text").cast("long"), F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
    rows = stored(texts.select("node", "row_key", "doc_id", size.alias("size"), n_words.alias("n_words")), "rows")
    first = stored(rows.groupBy("node").agg(F.min("doc_id").alias("kept_doc_id"), F.min("row_key").alias("row_key")), "texts")

    # Windows are cheap to find and many, so they are found twice: all keys, then the shared ones with their spans.
    keys = texts.select("node", "text").mapInArrow(lambda it: (b.select(["key", "node"]) for b in _windows(it)), "key long, node long")
    keepers = stored(_keepers(keys), "keepers")
    wanted = bits(keepers, "key")
    windows = texts.select("node", "text").mapInArrow(lambda it: _windows(it, wanted.value), "key long, node long, span long")

    def compared(windows: DataFrame, keepers: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Pairs of each text and the keepers of its windows, and the passages that they share."""
        met = windows.join(keepers, "key").filter("node > b").groupBy(F.col("node").alias("a"), "b").agg(F.collect_set(F.struct("key", "span")).alias("windows"))
        met = met.join(first.select(F.col("node").alias("a"), F.col("row_key").alias("row_a")), "a")
        pairs = stored(met.join(first.select(F.col("node").alias("b"), F.col("row_key").alias("row_b")), "b"), f"pairs-{name}")

        def texts_of(row: str, name: str) -> DataFrame:
            """Texts of one end of the pairs, one row standing for all copies of a text."""
            held = bits(pairs, row)
            some = lambda it: (b.filter(pa.array(may_hold(held.value, b["row_key"].to_numpy()))).rename_columns([row, name]) for b in it)
            return texts.select("row_key", "text").mapInArrow(some, f"{row} long, {name} string")

        asked = pairs.join(texts_of("row_a", "x"), "row_a").select("a", "b", "row_b", "x", F.array_distinct("windows.span").alias("spans"))
        asked = asked.mapInArrow(_asked, "a long, b long, row_b long, at array<int>, hash array<int>, begin array<int>, end array<int>")
        both = asked.join(texts_of("row_b", "y"), "row_b").select("a", "b", "y", "at", "hash", "begin", "end")
        found = both.mapInArrow(_passages, "a long, b long, begin long, end long, first long, last long")
        return pairs, stored(found, f"passages-{name}").distinct()

    pairs, near = compared(windows, keepers, "windows")
    # A run can only be missing if none of its minima has led to a passage that covers it.
    covers = near.groupBy("a", "b").agg(F.collect_list(F.struct("first", "last")).alias("covers"))
    left = pairs.select("a", "b", F.explode("windows").alias("w")).join(covers, ["a", "b"], "left")
    covered = F.exists("covers", lambda c: (c["first"] <= F.shiftright("w.span", 32)) & (c["last"] >= F.col("w.span").bitwiseAND(0xFFFFFFFF)))
    uncovered = bits(stored(left.filter(~F.coalesce(covered, F.lit(False))).select("w.key").distinct(), "uncovered"), "key")
    runs = stored(texts.select("node", "text").mapInArrow(lambda it: _open_runs(it, uncovered.value), "key long, node long, span long"), "runs")
    # Written, so that the join with them can split a key that very many texts have.
    _, exact = compared(runs, stored(_keepers(runs), "run-keepers"), "runs")
    found = near.unionByName(exact).distinct().withColumn("n_words", F.col("last") - F.col("first") + WIDTH)

    lowest = first.select("node", "kept_doc_id")
    parts = found.join(lowest.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "begin", "end", "n_words", "kept_doc_id")
    parts = rows.select("node", "row_key", "doc_id").join(parts, "node").select("row_key", "doc_id", "begin", "end", "n_words", "kept_doc_id")
    copies = rows.filter(F.col("n_words") >= PASSAGE).join(lowest, "node").filter("doc_id > kept_doc_id")
    return parts.unionByName(copies.select("row_key", "doc_id", F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"), "n_words", "kept_doc_id"))


def without_passages(text: Column, spans: Column) -> Column:
    """The text without the byte ranges of an array of (begin, end); null spans leave it as it is."""

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for value, parts in zip(texts, ranges.to_pylist()):
            data, at, kept = value.as_buffer().to_pybytes() if value.is_valid else b"", 0, []
            for part in sorted(parts or [], key=lambda p: (p["begin"], p["end"])):
                kept.append(data[at : max(at, part["begin"])])
                at = max(at, part["end"])
            out.append(b"".join([*kept, data[at:]]).decode())
        return pa.array(out, pa.string())

    return F.when(spans.isNull(), text).otherwise(F.arrow_udf(cut, "string")(text, spans))

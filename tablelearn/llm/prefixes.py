"""Prefix trie of conversations: which openings they share, and what sharing would save.

A node is a distinct sequence of first turns.  The turns of a conversation stand in
``BLOCK`` columns, one for each position, and a ROLLUP over these columns aggregates
all prefixes at once; ``grouping_id`` tells which one a row is.  A longer
conversation continues in further rows of columns, each keyed by the node that the
row before ends in, so width never limits length.

A second ROLLUP sums what the conversations below a node bring to it.  Every node
counts for its smallest member alone, so these sums count each node once.

Defined results: a null role or text counts as empty; rows without a conversation
are left out; turns with equal numbers come in order of role and text (of its hash
where the first 64 characters are equal).  Repeated rows are turns of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Turns side by side in one row.
BLOCK = 8
#: Conversation ids whose text is put together before it is hashed.
RUN = 4096


def turns_of(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """conv_id, place (from 1) and turn, which identifies what was said and holds its number of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    said = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
    named = rows.select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("number"), role.alias("role"), F.substring(text, 1, 64).alias("begin"), F.struct(said.alias("said"), words.alias("words")).alias("turn")
    ).filter("conv_id is not null")
    order = W.partitionBy("conv_id").orderBy(F.col("number").asc_nulls_first(), "role", "begin", "turn.said")
    return named.select("conv_id", F.row_number().over(order).cast("long").alias("place"), "turn")


def with_common_starts(turns: DataFrame, every: int, shared: Column) -> DataFrame:
    """Rebuild conversations so that each begins like the one at the last multiple of ``every``.

    ``shared``, at most ``every`` and made from conv_id, says how many turns a
    conversation takes from there; its own turns follow from that number on.
    """
    convs = turns.groupBy("conv_id").agg(F.max("place").alias("length"))
    base = F.col("conv_id") - F.pmod("conv_id", F.lit(every))
    wanted = convs.select("conv_id", shared.cast("long").alias("shared"), base.alias("base"))
    heads = turns.filter((F.pmod("conv_id", F.lit(every)) == 0) & (F.col("place") <= every)).withColumnRenamed("conv_id", "base")
    first = wanted.join(heads, "base").filter("place <= shared").select("conv_id", "place", "turn")
    held = wanted.join(convs.select(F.col("conv_id").alias("base"), "length"), "base", "left")
    moved = held.select("conv_id", "shared", F.least("shared", F.coalesce("length", F.lit(0))).alias("taken"))
    own = turns.join(moved, "conv_id").filter("place > shared").select("conv_id", (F.col("place") - F.col("shared") + F.col("taken")).alias("place"), "turn")
    return first.unionByName(own)


def _mark(turn: Column, place: Column, seed: int) -> Column:
    """Random bits of a turn at a place; a node is known by the XOR of its turns' bits, 128 in all."""
    return F.xxhash64(turn["said"], place, F.lit(seed))


def _blocks(turns: DataFrame, convs: DataFrame, *extra: str) -> DataFrame:
    """One row per conversation and ``BLOCK`` turns, keyed by the node before them: x, y, block, t1.., and ``extra`` by turn.

    A conversation without turns has one row without turns.
    """
    slot = F.pmod(F.col("place") - 1, F.lit(BLOCK)) + 1
    columns = [F.max(F.when(slot == i, F.col(c))).alias(f"{'t' if c == 'turn' else c}{i}") for c in ("turn", *extra) for i in range(1, BLOCK + 1)]
    marks = [F.bit_xor(_mark(F.col("turn"), F.col("place"), seed)).alias(name) for seed, name in ((1, "own_x"), (2, "own_y"))]
    rows = turns.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(*columns, *marks)
    before = W.partitionBy("conv_id").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    keyed = rows.select("*", *(F.coalesce(F.bit_xor(f"own_{c}").over(before), F.lit(0)).alias(c) for c in "xy"))
    silent = convs.join(rows.select("conv_id").distinct(), "conv_id", "left_anti").withColumns({c: F.lit(0).cast("long") for c in ("block", "x", "y", "own_x", "own_y")})
    return keyed.unionByName(silent, allowMissingColumns=True)


def _rolled_up(blocks: DataFrame, sums: str) -> DataFrame:
    """A row for every prefix, with ``sums``: its depth, x and y, those of its parent, and its last turn."""
    names = [f"t{i}" for i in range(1, BLOCK + 1)]
    columns = ", ".join(names)
    rolled = blocks.sparkSession.sql(
        f"SELECT x, y, block, {columns}, {sums}, {BLOCK} - bit_count(grouping_id()) AS level FROM {{blocks}} GROUP BY x, y, block, ROLLUP ({columns})",
        blocks=blocks,
    )
    last = F.coalesce(*(F.when(F.col("level") == i, F.col(f"t{i}")) for i in range(1, BLOCK + 1)))
    # A conversation that ended before a position has no prefix there; a further block's first node is the last one of the block before.
    real = rolled.withColumn("last", last).filter("last is not null or (level = 0 and block = 0)")
    place = lambda i: F.col("block") * BLOCK + i
    marks = {(seed, i): F.when(F.col("level") >= i, _mark(F.col(f"t{i}"), place(i), seed)).otherwise(F.lit(0)) for seed in (1, 2) for i in range(1, BLOCK + 1)}
    node = {name: reduce(lambda a, i: a.bitwiseXOR(marks[seed, i]), range(1, BLOCK + 1), F.col(name)) for seed, name in ((1, "x"), (2, "y"))}
    depth = place(F.col("level")).cast("long")
    up = {name: F.when(F.col("level") > 0, node[name].bitwiseXOR(_mark(F.col("last"), depth, seed))) for seed, name in ((1, "x"), (2, "y"))}
    others = [c for c in rolled.columns if c not in ("x", "y", "block", *names)]
    return real.select(node["x"].alias("x"), node["y"].alias("y"), up["x"].alias("up_x"), up["y"].alias("up_y"), depth.alias("depth"), F.col("last")["words"].alias("words"), *others)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive in order, run by run; a node's ids are never held together."""
    node, state = None, None
    done: list[tuple] = []
    for batch in batches:
        for row in batch.to_pylist():
            if (row["x"], row["y"]) != node:
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = (row["x"], row["y"]), sha256(row["ids"].encode())
            else:
                state.update(b"," + row["ids"].encode())
        yield _hashes(done)
        done = []
    yield _hashes([(*node, state.hexdigest())] if state else [])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["x", "y", "ends_sha256"])


def prefix_trie(turns: DataFrame, convs: DataFrame, folder: str) -> DataFrame:
    """One row per distinct prefix of ``turns`` (conv_id, place, turn), the empty one included.

    ``convs`` names every conversation once.  Returns conv_id (the smallest member),
    depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words of
    repeated turns below and in the node) and ends_sha256 (of the ids that end here).
    ``folder`` is a new folder that all executors reach.
    """
    spark = turns.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    turns = stored(turns, "turns")
    blocks = stored(_blocks(turns, convs), "blocks")
    nodes = stored(_rolled_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs"), "nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, ["x", "y"], "left").join(parents, ["up_x", "up_y"], "left").fillna(0, ["n_children"])
    nodes = stored(nodes.select("x", "y", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children"), "linked")

    # From depth ``first`` on, a conversation is the smallest member of its prefixes and brings nothing that could be saved.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    repeated = turns.join(own, "conv_id", "left").withColumn("repeated", F.when(F.coalesce(F.col("place") < F.col("first"), F.lit(True)), F.col("turn.words")).otherwise(0))
    onwards = F.sum("repeated").over(W.partitionBy("conv_id").orderBy(F.desc("place")))
    below = _blocks(repeated.select("conv_id", "place", "turn", onwards.alias("saved")), convs, "saved").join(own.select("conv_id", "leaf"), "conv_id", "left")
    sums = ", ".join(f"sum(saved{i}) AS saved{i}" for i in range(1, BLOCK + 1))
    rolled = _rolled_up(below, f"sum(coalesce(leaf, 0)) AS n_leaves, {sums}")
    saved = F.coalesce(*(F.when(F.col("level") == i, F.col(f"saved{i}")) for i in range(1, BLOCK + 1)), F.when(F.col("level") == 0, F.coalesce("saved1", F.lit(0))))
    totals = rolled.select("x", "y", "n_leaves", saved.alias("saved_tokens"))

    last = blocks.groupBy("conv_id").agg(F.bit_xor("own_x").alias("x"), F.bit_xor("own_y").alias("y"))
    runs = last.groupBy("x", "y", F.floor(F.col("conv_id") / RUN).alias("run")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = runs.repartition("x", "y").sortWithinPartitions("x", "y", "run").select("x", "y", "ids").mapInArrow(_ends, "x long, y long, ends_sha256 string")
    out = nodes.join(totals, ["x", "y"]).join(ends, ["x", "y"], "left")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))

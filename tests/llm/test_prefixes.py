"""The prefix trie against one built turn by turn in plain Python."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tablelearn.llm.prefixes import prefix_trie, turns_of, with_common_starts
from tablelearn.session import run_dir

SCHEMA = "conv_id long, turn int, role string, text string, place string"


def plain_trie(said: dict) -> dict:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) if below else 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(said[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[min(members[node]), len(node)] = parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()
    return out


def test_trie_equals_a_plain_one(spark):
    # Made-up chats of few different turns, so that openings repeat; some are longer than two rows of columns, one is a copy.
    draw = random.Random(3)
    said = {c: tuple((draw.choice(["user", "assistant"]), draw.choice(["yes", "no no", ""])) for _ in range(draw.choice([1, 2, 3, 8, 9, 20]))) for c in range(60)}
    said[60], said[7] = said[5], said[5][:4]
    rows = [(c, i if i else None, r, t or None, "x") for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    turns = turns_of(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], SCHEMA))
    found = prefix_trie(turns, turns.select("conv_id").distinct(), run_dir(spark, "test", "prefixes")).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(said)


def test_common_starts(spark):
    # Made-up chats: 4 takes one turn from 0, which has three; 5 takes three; 7 takes two and has no own turns left; 9 finds no chat 8.
    chats = {0: "abc", 4: "xyz", 5: "pqrst", 7: "m", 9: "uvw"}
    rows = [(c, i, "user", t, "x") for c, text in chats.items() for i, t in enumerate(text)]
    turns = turns_of(spark.createDataFrame(rows, SCHEMA))
    shared = F.when(F.col("conv_id") == 4, 1).when(F.col("conv_id") == 5, 3).when(F.col("conv_id") == 7, 2).when(F.col("conv_id") == 9, 1).otherwise(0)
    got = with_common_starts(turns, 4, shared).withColumn("said", F.hex("turn.said")).collect()
    name = {hashlib.md5(f"4:user{t}".encode()).hexdigest().upper(): t for text in chats.values() for t in text}
    texts = defaultdict(str)
    for row in sorted(got, key=lambda r: (r.conv_id, r.place)):
        assert row.place == len(texts[row.conv_id]) + 1
        texts[row.conv_id] += name[row.said]
    assert texts == {0: "abc", 4: "xyz", 5: "xyzst", 7: "xy", 9: "vw"}


def test_no_conversations(spark):
    turns = turns_of(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(turns, turns.select("conv_id").distinct(), run_dir(spark, "test", "prefixes")).count() == 0

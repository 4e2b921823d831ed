"""The Merkle manifest against trees built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tablelearn.llm import manifest
from tablelearn.session import run_dir


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list) -> list:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 28, 81, 100])
def test_every_node_stands_where_its_position_says(leaves):
    levels = tree([str(i) for i in range(leaves)])
    log = manifest.append(levels[0], len(levels) - 1)
    places = {manifest.position(k, i, leaves): node for k, level in enumerate(levels) for i, node in enumerate(level)}
    assert [places[i] for i in range(len(places))] == log


def test_row_hash_keeps_values_apart(spark):
    row = spark.createDataFrame([("a", None, 12)], "x string, y string, z int")
    assert row.select(manifest.row_hash(*(F.col(c) for c in "xyz"))).first()[0] == digest("1:a-2:12")


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_equal_a_plain_tree(spark, height):
    # Made-up rows: groups of 1, 2, 30 and 41 rows, one without a name; null and repeated keys. Low segments need several tiers.
    rows = [(g, k if k else None, digest(f"{g}{k}"), digest(f"{g}{k}" if k % 2 else "changed")) for g, n in ((None, 2), ("", 1), ("é", 41), ("z", 30)) for k in range(n)]
    rows += [rows[5]]
    leaves = spark.createDataFrame(rows, "group string, key long, leaf string, claim string")
    found = manifest.prove(leaves, run_dir(spark, "test", "manifest"), height).withColumn("end", manifest.folded(F.col("claim"), F.col("proof"))).collect()
    names = [None, "", "z", "é"]
    groups = [sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in names]
    trees = [tree([r[2] for r in g]) for g in groups]
    top = tree([t[-1][0] for t in trees])
    want = []
    for k, group in enumerate(groups):
        for i, row in enumerate(group):
            path = []
            for levels, at in ((trees[k], i), (top, k)):
                for level in levels[:-1]:
                    run = level[at - at % 3 : at - at % 3 + 3]
                    path.append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
                    at //= 3
            want.append((str(row[1]), row[2], trees[k][-1][0], top[-1][0], path, row[2] == row[3]))
    assert sorted((str(r.key), r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof], r.end == r.root) for r in found) == sorted(want)


def test_no_rows_no_proofs(spark):
    none = spark.createDataFrame([], "group string, key long, leaf string, claim string")
    assert manifest.prove(none, run_dir(spark, "test", "manifest")).count() == 0

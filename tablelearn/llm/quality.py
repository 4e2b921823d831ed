"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees on a labelled sample propose rules, each the conjunction of the
conditions on a path from the root.  Logistic regression with a lasso penalty
keeps few of them and weighs them, and the result is one Spark column expression
over the statistics.  A null text has the statistics of an empty one.  Without
labelled rows of both classes the score is the share of good rows, or 0.5.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm import words

STATISTICS = ["log_words", "word_bytes", "capitals", "symbols", "exclamations", "bars", "digits", "repeats", "distinct", "line_words"]
TREES, DEPTH, LASSO = 30, 3, 1e-3

_UPPER, _SYMBOL, _DIGIT = np.zeros((3, 256), bool)
_UPPER[65:91] = _SYMBOL[list(b"#$%&*<>@\\^_{}~")] = _DIGIT[48:58] = True


def text_statistics(text: Column) -> Column:
    """Array of the values of ``STATISTICS`` of a text column."""
    return F.arrow_udf(_statistics, "array<double>")(text)


def _statistics(texts: pa.Array) -> pa.Array:
    """Shares are per word, except capitals per byte."""
    out = []
    for _, data, offsets in words.blocks(texts):
        start, end, first = words.find_words(data, offsets)
        hashes = words.word_hashes(data, start, end, lower=True)
        n = np.diff(first)
        many = np.maximum(1, n)

        def marked(mask: np.ndarray) -> np.ndarray:
            total = np.concatenate(([0], np.cumsum(mask)))
            return total[offsets[1:]] - total[offsets[:-1]]

        same = np.concatenate(([False], hashes[1:] == hashes[:-1])) if len(hashes) else np.zeros(0, bool)
        same[first[:-1][n > 0]] = False
        repeated = np.concatenate(([0], np.cumsum(same)))
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])])
        size = np.concatenate(([0], np.cumsum(end - start)))
        out.append(
            np.stack(
                [
                    np.log1p(n),
                    (size[first[1:]] - size[first[:-1]]) / many,
                    marked(_UPPER[data]) / np.maximum(1, np.diff(offsets)),
                    marked(_SYMBOL[data]) / many,
                    marked(data == 33) / many,
                    marked(data == 124) / many,
                    marked(_DIGIT[data]) / many,
                    (repeated[first[1:]] - repeated[first[:-1]]) / many,
                    distinct / many,
                    n / (1 + marked(data == 10)),
                ],
                axis=1,
            )
        )
    values = np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS), pa.array(values.ravel()))


def tree_rules(description: str) -> list[tuple[tuple[int, str, float], ...]]:
    """Every path from a root, as (statistic, ``<=`` or ``>``, value) conditions, from a forest's printed trees."""
    rules, path = {}, []
    for line in description.splitlines():
        if not (found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)):
            continue
        depth = len(found[1])
        path = [(d, c) for d, c in path if d < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
        rules[tuple(sorted(c for _, c in path))] = None
    return list(rules)


def fit_rules(sample: DataFrame, statistics: str, label: str) -> list[tuple[tuple, float]]:
    """(rule, weight) pairs of a bounded labelled sample; the empty rule holds for every text."""
    sample = sample.select(F.col(statistics).alias("values"), F.col(label).cast("double").alias("label"))
    # The shuffle keeps the search for the sample parallel; one sorted partition makes refits agree.
    sample = sample.repartition(1).sortWithinPartitions("values", "label").cache()
    n, good = sample.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        share = (good + 1) / (n + 2) if n else 0.5
        sample.unpersist()
        return [((), float(np.log(share / (1 - share))))]
    rows = sample.withColumn("features", array_to_vector("values"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, subsamplingRate=0.7).fit(rows)
    rules = tree_rules(forest.toDebugString)
    matched = F.expr(f"array({', '.join(f'if({holds(rule, "values")}, 1D, 0D)' for rule in rules)})")
    model = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(
        sample.select("label", array_to_vector(matched).alias("features"))
    )
    sample.unpersist()
    return [((), model.intercept), *((r, w) for r, w in zip(rules, model.coefficients.toArray().tolist()) if w)]


def holds(rule: tuple, values: str) -> str:
    """The rule as a SQL condition on the array column ``values``."""
    return " and ".join(f"{values}[{i}] {sign} {x!r}D" for i, sign, x in rule) or "true"


def rule_score(rules: list[tuple[tuple, float]], values: str) -> Column:
    """Probability of label 1 as an expression over the array column of statistics."""
    terms = [f"if({holds(rule, values)}, {weight!r}D, 0D)" for rule, weight in rules]
    return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

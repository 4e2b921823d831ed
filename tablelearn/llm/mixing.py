"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the copies of it that the mix should hold on
average.  Rates stay as close as possible, in relative entropy counted by token,
to one common rate, while each source's tokens meet its target and the mix keeps
the corpus's mean text length: moving weight between sources must not turn into
a preference for short or long texts.  The solution tilts rates exponentially,
``rate = exp(a[source] + b * length)``, held to the most copies allowed.  Newton
steps on the convex dual find ``a`` and ``b``.  Rates depend on source and length
alone, so documents are summed by these once, and each step aggregates those sums.

Rates then become whole copies: the whole part always, one more for documents
whose hash falls below their source's threshold.  Thresholds are set on a
histogram of hashes, refined once, so that a source misses its target by less
than the documents in a sliver of it.

A null source is a source, last in order.  Null or blank texts have size 0 and
are never taken.  Repeated rows are drawn alike.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Pull of the length constraint towards no tilt, which keeps it solvable for any targets.
RIDGE = 1e-3
STEPS = 50
SLOTS = 4096


def n_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Targets by weight that sum to ``share`` of all sizes, none above ``most`` times its size."""
    limit, target = np.array(sizes, float) * most, np.zeros(len(sizes))
    weights, open_ = np.array(weights, float), np.array(sizes) > 0
    left = min(share * sum(sizes), limit.sum())
    while open_.any():
        part = left * weights / weights[open_].sum()
        over = open_ & (part >= limit)
        if not over.any():
            target[open_] = part[open_]
            break
        target[over] = limit[over]
        left -= limit[over].sum()
        open_ &= ~over
    return target.tolist()


def _by_source(values: dict[int, float]) -> Column:
    """The value of a row's source, looked up by its number."""
    return F.get(F.array(*[F.lit(values.get(i, 0.0)) for i in range(max(values) + 1)]), F.col("source_no"))


def balance(cells: DataFrame, target: dict, most: float) -> tuple[dict, float]:
    """Tilts ``a`` by source number and ``b`` of the rates.

    ``cells`` has source_no, length (centred) and the size of all documents with these.
    Every step reads it, so it should be a stored table.
    """
    if not target:
        return {}, 0.0
    numbers = sorted(target)
    goal = np.array([target[k] for k in numbers])
    total = cells.agg(F.sum("size")).first()[0] or 1
    held = {row.source_no: row.size for row in cells.groupBy("source_no").agg(F.sum("size").alias("size")).collect()}
    size = np.array([held[k] for k in numbers], float)
    fixed = goal >= most * size  # every document at the limit
    a, b = np.where(fixed, 40.0, np.log(np.maximum(goal, 1e-9) / size)), 0.0
    for _ in range(STEPS):
        # Both tilts are looked up: a number in the expression itself would have Spark compile every step anew.
        tilt = _by_source(dict(zip(numbers, a.tolist()))) + _by_source(dict.fromkeys(numbers, b)) * F.col("length")
        rate = F.exp(F.least(tilt, F.lit(50.0)))
        free = F.when(rate < most, rate * F.col("size")).otherwise(0.0)
        taken = F.least(rate, F.lit(most)) * F.col("size")
        sums = cells.groupBy("source_no").agg(
            F.sum(taken).alias("g"), F.sum(taken * F.col("length")).alias("gl"), F.sum(free).alias("h"), F.sum(free * F.col("length")).alias("hl"), F.sum(free * F.col("length") ** 2).alias("hll")
        )
        rows = {row.source_no: row for row in sums.collect()}
        g, gl, h, hl, hll = (np.array([rows[k][c] for k in numbers]) for c in ("g", "gl", "h", "hl", "hll"))
        miss = np.where(fixed, 0, g - goal)
        slope = gl.sum() + RIDGE * total * b
        if np.abs(miss).max(initial=0) <= 1e-6 * total and abs(slope) <= 1e-6 * total:
            break
        # One dense row beside a diagonal: eliminate the sources, solve for b, then the sources.
        inverse = np.where(fixed | (h <= 0), 0, 1 / np.maximum(h, 1e-12))
        curve = hll.sum() + RIDGE * total - (hl * hl * inverse).sum()
        step_b = -(slope - (hl * miss * inverse).sum()) / curve
        step_a = -(miss + hl * step_b) * inverse
        a, b = a + np.clip(step_a, -1, 1), b + float(np.clip(step_b, -1, 1))
    return dict(zip(numbers, a.tolist())), b


def _threshold(docs: DataFrame, need: DataFrame, width: float) -> DataFrame:
    """Narrow each source's threshold to one of SLOTS slots from ``low`` on; ``docs`` are those between low and low + width.

    Sizes are summed by source and slot first, so a source has at most SLOTS rows from there on.
    """
    slot = F.floor((F.col("draw") - F.col("low")) / width * SLOTS)
    sums = docs.groupBy("source_no", slot.alias("slot")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(W.partitionBy("source_no").orderBy("slot"))
    reached = sums.withColumn("upto", upto).join(need, "source_no").filter("upto <= need").groupBy("source_no").agg(F.max("slot").alias("slot"), F.max("upto").alias("upto"))
    return need.join(reached, "source_no", "left").select(
        "source_no",
        (F.col("low") + (F.coalesce("slot", F.lit(-1)) + 1) * (width / SLOTS)).alias("low"),
        (F.col("need") - F.coalesce("upto", F.lit(0))).alias("need"),
    )


def thresholds(docs: DataFrame, need: DataFrame) -> DataFrame:
    """The draw up to which each source's documents are taken: the slot where its need is met, then a slot within that one."""
    width, fine = 4.0, 4.0 / SLOTS
    coarse = _threshold(docs.withColumn("low", F.lit(0.0)), need.withColumn("low", F.lit(0.0)), width)
    at = lambda column: F.floor(F.col(column) / fine).alias("at")
    # Joined by source and slot: a large source is dealt over as many keys as there are slots.
    inside = docs.select("source_no", "size", "draw", at("draw")).join(coarse.select("source_no", "low", at("low")), ["source_no", "at"])
    return _threshold(inside, coarse, fine)


def mix_sources(
    docs: DataFrame,
    folder: str,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, rate, copies, taken, row_key = xxhash64(id, text).

    Sources in code-point order weigh ``weights``, repeating.  ``folder`` is a new
    folder that all executors reach.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(id_col, text_col).alias("row_key"),
        F.col(source_col).cast("string").alias("source"),
        n_words(F.col(text_col)).alias("size"),
    )
    sized.write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    log_size = F.log1p(F.col("size").cast("double"))
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.sum(F.col("size") * log_size).alias("length")).collect()
    found.sort(key=lambda row: (row.source is None, (row.source or "").encode("utf-32-be")))
    target = share_out([row["size"] for row in found], [weights[i % len(weights)] for i in range(len(found))], share, most)
    mean = sum(row.length for row in found) / max(1, sum(row["size"] for row in found))
    table = spark.createDataFrame(
        [(row.source, i, row["size"], float(t)) for i, (row, t) in enumerate(zip(found, target))],
        "source string, source_no int, source_size long, target double",
    )
    numbered = sized.join(table, sized.source.eqNullSafe(table.source)).drop("source").withColumn("length", log_size - mean)
    cells = numbered.filter("size > 0").groupBy("source_no", "length").agg(F.sum("size").alias("size"))
    cells.write.parquet(f"{folder}/cells")
    a, b = balance(spark.read.parquet(f"{folder}/cells"), {i: t for i, t in enumerate(target) if t > 0}, most)
    if not a:
        return numbered.select("doc_id", "size", "source_size", "target", F.lit(0.0).alias("rate"), F.lit(0).alias("copies"), F.lit(0).cast("long").alias("taken"), "row_key")

    rate = F.when(F.col("size") > 0, F.least(F.exp(F.least(_by_source(a) + b * F.col("length"), F.lit(50.0))), F.lit(float(most)))).otherwise(0.0)
    rated = numbered.withColumn("rate", rate).withColumn("whole", F.floor("rate"))
    # A document's draw is uniform over its fraction: below 1 it would get one more copy by chance alone.
    uniform = (F.pmod(F.xxhash64("row_key", F.lit(11)), F.lit(1 << 52)) + 1) / (1 << 52)
    drawn = rated.withColumn("draw", F.try_divide(uniform, F.col("rate") - F.col("whole")))
    open_ = drawn.filter("size > 0 and rate > whole").select("source_no", "size", "draw")
    need = rated.groupBy("source_no").agg(F.greatest(F.max("target") - F.sum(F.col("whole") * F.col("size")), F.lit(0.0)).alias("need"))
    thresholds(open_, need).write.parquet(f"{folder}/thresholds")
    edges = spark.read.parquet(f"{folder}/thresholds").select("source_no", F.col("low").alias("edge"))
    copies = (F.col("whole") + F.coalesce(F.col("draw") < F.col("edge"), F.lit(False)).cast("int")).cast("int")
    out = drawn.join(edges, "source_no", "left").withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
    return out.select("doc_id", "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "row_key")

"""Quality rules with robust multivariate outliers.

Fixed rules reject texts that are too short or repeat themselves.  Beyond them,
each language and source has its own idea of usual: the centre and covariance of
its transformed text statistics, estimated on the most concentrated three
quarters of its documents (minimum covariance determinant), so that outliers do
not shape it.  A text is rejected if its Mahalanobis distance is out of reach for
any usual one.  Each estimate is blended with that of all documents, which counts
as much as ``PRIOR`` documents: small groups lean on it, large ones hardly do, and
no verdict hangs on a group reaching some size.

All of it is DataFrame expressions.  Texts are read once; the estimates use the
stored statistics.  Null texts have no words and fail the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\\x20\\x09-\\x0D"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Documents that the estimate of all counts as in a group's, the share that shapes an estimate, and refinement steps.
PRIOR, CORE, STEPS = 50, 0.75, 3
#: Chi-square with 4 degrees of freedom: the median, and the value that one in 10 million exceeds.
MEDIAN, LIMIT = 3.357, 38.2
#: Least standard deviation of each measure; a measure that is nearly always 0 would otherwise reject any other value.
SPREAD = {"m0": 0.1, "m1": 0.1, "m2": 0.25, "m3": 0.1}
MEASURES = list(SPREAD)


def _repeated_words(order: Column) -> Column:
    """Words within runs that occur twice or more, given (hash, position) of the runs in order."""
    same = F.filter(
        F.transform(order, lambda x, k: F.when((F.get(order, k - 1)["h"] == x["h"]) | (F.get(order, k + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull(),
    )
    return F.aggregate(
        F.sort_array(same),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, i: F.struct((seen["n"] + WINDOW - F.greatest(F.lit(0), seen["end"] - i)).alias("n"), (i + WINDOW).alias("end")),
        lambda seen: seen["n"],
    )


def text_measures(docs: DataFrame, text: Column) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long) of a text."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(1), F.size("_words") - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    added = docs.withColumns({"_words": words, "_lines": lines})
    added = added.withColumn("_runs", F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    # Few texts repeat a run; only those are put in order.
    order = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    added = added.withColumn("_order", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), order))
    return added.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(_repeated_words(F.col("_order")), F.lit(0)).cast("long"),
        }
    ).drop("_words", "_lines", "_runs", "_order")


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(MEASURES)) for j in range(i + 1)]


def _factor(table: DataFrame) -> DataFrame:
    """Cholesky factor l_ij of the covariance c_ij, with the least spread added."""
    for i, j in _pairs():
        rest = F.col(f"c{i}{j}") + (SPREAD[f"m{i}"] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        table = table.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    return table.select("part", "scale", *MEASURES_AT, *[f"l{i}{j}" for i, j in _pairs()])


MEASURES_AT = [f"at_{m}" for m in MEASURES]
COVARIANCE = [f"c{i}{j}" for i, j in _pairs()]


def _of_part(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Add each row's numbers from a table of parts.

    Those of all documents (part 0) are one broadcast row, so that no join key holds half of the rows.
    """
    everyone = table.filter("part = 0").drop("part")
    return rows.filter("part <> 0").join(table, "part").unionByName(rows.filter("part = 0").crossJoin(F.broadcast(everyone)))


def _distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance to each row's group."""
    rows = _of_part(rows, estimate)
    for i, m in enumerate(MEASURES):
        rest = F.col(m) - F.col(f"at_{m}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"z{k}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    total = sum((F.col(f"z{i}") ** 2 for i in range(len(MEASURES))), F.lit(0.0))
    return rows.withColumn("distance", total / F.col("scale"))


def _estimate(rows: DataFrame) -> DataFrame:
    moments = [F.avg(m).alias(f"at_{m}") for m in MEASURES]
    moments += [F.coalesce(F.covar_pop(f"m{i}", f"m{j}"), F.lit(0.0)).alias(f"c{i}{j}") for i, j in _pairs()]
    return rows.groupBy("part").agg(*moments)


def _blended(table: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each group's numbers moved towards those of all documents (part 0), the more the smaller the group.

    Covariances become those of the mixture, so they also hold the distance between the two centres.
    """
    names = [c for c in table.columns if c != "part"]
    pooled = table.filter("part = 0").select(*[F.col(c).alias(f"all_{c}") for c in names])
    own = F.when(F.col("part") == 0, 1.0).otherwise(F.col("size") / (F.col("size") + PRIOR))
    mixed = {c: own * F.col(c) + (1 - own) * F.col(f"all_{c}") for c in names}
    if COVARIANCE[0] in mixed:
        apart = [F.col(c) - F.col(f"all_{c}") for c in MEASURES_AT]
        for i, j in _pairs():
            mixed[f"c{i}{j}"] += own * (1 - own) * apart[i] * apart[j]
    return table.join(sizes, "part").crossJoin(F.broadcast(pooled)).select("part", *[value.alias(c) for c, value in mixed.items()])


def reject_outliers(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document with its counts, base_failed, distance and kept.  ``folder`` is a new folder that all executors reach."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(*by).alias("own"), F.col(text_col).alias("text"))
    n = F.greatest(F.col("n_words"), F.lit(1))
    rows = stored(
        text_measures(named, F.col("text"))
        .drop("text")
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumns({"m0": F.log1p(F.col("word_chars") / n), "m1": F.sqrt(F.col("n_symbols") / n), "m2": F.log1p("n_dup_lines"), "m3": F.sqrt(F.col("n_repeat_words") / n)}),
        "measures",
    )
    # Every document shapes the estimate of all (part 0) and that of its own group.
    placed = rows.filter("not base_failed").withColumn("part", F.col("own"))
    core = placed.withColumn("part", F.explode(F.array(F.lit(0).cast("long"), "own")))
    sizes = stored(core.groupBy("part").agg(F.count("*").alias("size")), "sizes")

    middle = core.groupBy("part").agg(*[F.percentile_approx(m, 0.5).alias(f"at_{m}") for m in MEASURES])
    spread = _of_part(core, stored(middle, "middle")).groupBy("part", *MEASURES_AT).agg(*[(1.4826 * F.percentile_approx(F.abs(F.col(m) - F.col(f"at_{m}")), 0.5)).alias(f"s_{m}") for m in MEASURES])
    start = spread.withColumns({f"c{i}{j}": F.col(f"s_m{i}") ** 2 if i == j else F.lit(0.0) for i, j in _pairs()})
    estimate = stored(_factor(_blended(start.select("part", *MEASURES_AT, *COVARIANCE), sizes).withColumn("scale", F.lit(1.0))), "estimate-0")
    for step in range(1, STEPS + 1):
        far = _distance(core, estimate)
        edge = far.groupBy("part").agg(F.percentile_approx("distance", CORE).alias("edge"))
        near = _of_part(far, stored(edge, f"edge-{step}")).filter("distance <= edge")
        estimate = stored(_factor(_blended(_estimate(near), sizes).withColumn("scale", F.lit(1.0))), f"estimate-{step}")
    # The core is narrower than the whole: scale distances so that their median is that of normal data.
    scale = _distance(core, estimate).groupBy("part").agg(F.greatest(F.percentile_approx("distance", 0.5) / MEDIAN, F.lit(1.0)).alias("scale"))
    estimate = stored(estimate.drop("scale").join(_blended(stored(scale, "scale"), sizes), "part"), "estimate")
    judged = _distance(placed, estimate)
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    failed = rows.filter("base_failed").select(*counts, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.select(*counts, "distance", (F.col("distance") <= LIMIT).alias("kept")).unionByName(failed)

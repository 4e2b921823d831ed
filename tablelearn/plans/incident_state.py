"""Current state of incidents, kept in keyed tables as reports arrive in any order and batches.

``current`` holds each incident's latest report and how many reports it had, and
``reports`` the identity of every report merged so far, so re-sent ones count once.
``counts`` follows from the changes of ``labels``, the day and category under which an
incident counts.  ``predictions`` holds the classifier's view of the latest report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.text import label_text
from tablelearn.operators import dedup
from tablelearn.sources.keyed import Keyed, KeyedTables
from tablelearn.sources.tables import INCIDENTS

KEY, ORDER = "incident_id", "reported_at"
COLUMNS = [f.name for f in INCIDENTS.fields]

CURRENT = {
    "current": Keyed([KEY], T.StructType([*INCIDENTS.fields, T.StructField("report_count", T.LongType())])),
    "reports": Keyed([KEY, ORDER], "incident_id long, reported_at timestamp_ntz"),
}
DAILY = {
    "labels": Keyed([KEY], "incident_id long, reported_at timestamp_ntz, day date, category string"),
    "counts": Keyed(["day", "category"], "day date, category string, incidents long"),
}
PREDICTIONS = {
    "predictions": Keyed([KEY], "incident_id long, reported_at timestamp_ntz, category string, predicted_category string, probability double"),
}

Batch = tuple[str, int] | None


def _newer(tables: KeyedTables, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the stored row of their key as ``old``, where they are newer than it."""
    stored = tables.near(name, rows)
    old = stored.select(F.col(KEY), F.struct(*stored.columns).alias("old"))
    return rows.join(old, KEY, "left").filter(F.col("old").isNull() | (F.col(ORDER) > F.col(f"old.{ORDER}")))


def merge_reports(tables: KeyedTables, reports: DataFrame, batch: Batch = None) -> None:
    """Merge reports into ``current``; repeats and late reports change only what they should."""
    distinct = dedup.distinct_by_key(reports.select(*COLUMNS), [KEY, ORDER]).persist()
    new = distinct.join(tables.near("reports", distinct), [KEY, ORDER], "left_anti").persist()
    latest = dedup.latest_per_key(new, KEY, ORDER, columns=COLUMNS, count_name="report_count")
    stored = tables.near("current", latest).join(latest.select(KEY), KEY, "left_semi")
    both = stored.unionByName(latest.select(*stored.columns))
    others = [c for c in COLUMNS if c not in (KEY, ORDER)]
    merged = both.groupBy(KEY).agg(F.max(F.struct(ORDER, *others)).alias("_r"), F.sum("report_count").alias("report_count"))
    tables.commit({"current": merged.select(KEY, "_r.*", "report_count"), "reports": new.select(KEY, ORDER)}, batch)
    new.unpersist(), distinct.unpersist()


def merge_daily_counts(tables: KeyedTables, reports: DataFrame, batch: Batch = None) -> None:
    """Move each incident with a newer report from its old day and category to the new ones."""
    rows = reports.select(KEY, ORDER, F.to_date("dates").alias("day"), label_text("category").alias("category"))
    newer = _newer(tables, "labels", dedup.latest_per_key(rows, KEY, ORDER)).persist()
    move = lambda source, step: newer.select(f"{source}day", f"{source}category", F.lit(step).cast("long").alias("incidents"))
    moves = move("", 1).unionByName(move("old.", -1)).dropna()
    touched = moves.groupBy("day", "category").agg(F.sum("incidents").alias("incidents")).filter("incidents != 0")
    stored = tables.near("counts", touched).join(touched.select("day", "category"), ["day", "category"], "left_semi")
    counts = stored.unionByName(touched).groupBy("day", "category").agg(F.sum("incidents").alias("incidents"))
    tables.commit({"labels": newer.drop("old"), "counts": counts}, batch)
    newer.unpersist()


def merge_predictions(tables: KeyedTables, scored: DataFrame, batch: Batch = None) -> None:
    """Keep the prediction for each incident's latest report."""
    tables.commit({"predictions": _newer(tables, "predictions", dedup.latest_per_key(scored, KEY, ORDER)).drop("old")}, batch)


def current_incidents(spark: SparkSession, folder: str) -> KeyedTables:
    return KeyedTables(spark, folder, CURRENT)


def daily_counts(spark: SparkSession, folder: str) -> KeyedTables:
    return KeyedTables(spark, folder, DAILY)


def predictions(spark: SparkSession, folder: str) -> KeyedTables:
    return KeyedTables(spark, folder, PREDICTIONS)

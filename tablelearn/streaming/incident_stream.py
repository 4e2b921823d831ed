"""Incident report streams: ingest with validation, current state, daily
category counts, watermarked hourly counts and continuous scoring.

Each job has a ``start_*`` function that takes a streaming DataFrame of raw
reports and an output folder and returns the running query, and a
``*_result`` function that reads the job's current table.  The public jobs
of ``(spark, base)`` run a stream over the stored reports until everything
available is processed; given the output folder of a run that was stopped,
they carry on from its saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelearn.operators.validation import reasons_array
from tablelearn.plans import incident_state
from tablelearn.plans import incidents as batch_jobs
from tablelearn.plans.incidents import KEY, ORDER, TextClassifier
from tablelearn.session import run_dir
from tablelearn.sources.tables import read_stream
from tablelearn.streaming.batches import BatchTable, run_available

HOUR_DELAY = "2 hours"


def _start(df: DataFrame, out: str, handler, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", f"{out}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- ingest

def start_ingest(reports: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Drop re-sent copies (across batches), append clean reports to
    ``out/clean`` and rejected ones, with reasons, to ``out/quarantine``."""
    spark = reports.sparkSession
    clean = BatchTable(spark, f"{out}/clean")
    rejected = BatchTable(spark, f"{out}/quarantine")
    unique = reports.dropDuplicates([KEY, ORDER])

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("reasons", reasons_array(batch_jobs.report_checks())).persist()
        clean.write(judged.filter(F.size("reasons") == 0).drop("reasons"), batch_id)
        rejected.write(judged.filter(F.size("reasons") > 0), batch_id)
        judged.unpersist()

    return _start(unique, out, handle, available_now=available_now)


def ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchTable(spark, f"{out}/clean").read().drop("batch_id")


def stream_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "incident_stream_ingest", base)
    run_available(start_ingest(read_stream(spark, base, "incidents"), out))
    return ingest_result(spark, out)


# ---------------------------------------------------------------- current state

def start_latest(reports: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into the keyed table of current incidents under ``out/state``."""
    tables = incident_state.current_incidents(reports.sparkSession, f"{out}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        incident_state.merge_reports(tables, batch, ("stream", batch_id))

    return _start(reports, out, handle, available_now=available_now)


def latest_result(spark: SparkSession, out: str) -> DataFrame:
    return incident_state.current_incidents(spark, f"{out}/state").read("current")


def stream_latest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "incident_stream_latest", base)
    run_available(start_latest(read_stream(spark, base, "incidents"), out))
    return latest_result(spark, out)


# ---------------------------------------------------------------- daily category counts

def start_daily_counts(reports: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table of daily counts per category under ``out/state`` up to date.

    An incident counts by its latest report.  A correction moves it, an older report
    that arrives late moves nothing, and nothing is ever dropped.
    """
    tables = incident_state.daily_counts(reports.sparkSession, f"{out}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        incident_state.merge_daily_counts(tables, batch, ("stream", batch_id))

    return _start(reports, out, handle, available_now=available_now)


def daily_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return incident_state.daily_counts(spark, f"{out}/state").read("counts").filter(F.col("incidents") > 0)


def stream_daily_category_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "incident_stream_daily_category_counts", base)
    run_available(start_daily_counts(read_stream(spark, base, "incidents"), out))
    return daily_counts_result(spark, out)


# ---------------------------------------------------------------- watermarked hourly counts

def start_hourly_counts(
    reports: DataFrame, out: str, delay: str = HOUR_DELAY, available_now: bool = True
) -> StreamingQuery:
    """Incidents per district and hour of ``dates``.  An hour closes once the
    newest event time seen is ``delay`` past its end; reports arriving for a
    closed hour are dropped.  Each incident counts once."""
    spark = reports.sparkSession
    hours = BatchTable(spark, f"{out}/hours")
    events = (
        reports.filter(F.col("dates").isNotNull())
        .withColumn("event_time", F.col("dates").cast("timestamp"))
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark([KEY])
    )
    counts = events.groupBy(F.window("event_time", "1 hour"), "pddistrict").agg(
        F.count(F.lit(1)).alias("incidents")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        hours.write(
            batch.select(
                F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
                "pddistrict",
                F.col("incidents").cast("long"),
            ),
            batch_id,
        )

    return _start(counts, out, handle, mode="append", available_now=available_now)


def hourly_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchTable(spark, f"{out}/hours").read().drop("batch_id")


def hourly_counts_watermarked(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "incident_hourly_counts_watermarked", base)
    run_available(start_hourly_counts(read_stream(spark, base, "incidents"), out))
    return hourly_result(spark, out)


# ---------------------------------------------------------------- scoring

def start_scoring(
    reports: DataFrame, classifier: TextClassifier, out: str, available_now: bool = True
) -> StreamingQuery:
    """Score every arriving report; the keyed table under ``out/state`` holds the prediction for each incident's latest."""
    tables = incident_state.predictions(reports.sparkSession, f"{out}/state")
    scored = classifier.predict(reports).select(
        KEY, ORDER, F.col("label_text").alias("category"), "predicted_category", "probability"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        incident_state.merge_predictions(tables, batch, ("stream", batch_id))

    return _start(scored, out, handle, available_now=available_now)


def scoring_result(spark: SparkSession, out: str) -> DataFrame:
    return incident_state.predictions(spark, f"{out}/state").read("predictions")


def stream_scoring(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit and save the classifier on the stored reports, then load it once
    and score the report stream with it.  A resumed run uses the saved one."""
    if out is None:
        out = run_dir(spark, "incident_stream_scoring", base)
        clf, _ = batch_jobs.fit_classifier(batch_jobs.incidents(spark, base), out)
        clf.save(f"{out}/classifier")
    loaded = TextClassifier.load(f"{out}/classifier")
    run_available(start_scoring(read_stream(spark, base, "incidents"), loaded, out))
    return scoring_result(spark, out)

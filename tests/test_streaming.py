"""Streams over report files arriving in several batches, in shuffled order,
with a restart in the middle: the final tables equal the batch jobs."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tables import data_dir
from oracle import assert_same
from tablelearn.plans import digits, incidents
from tablelearn.plans.sql import oracle_queries
from tablelearn.sources.tables import read_stream
from tablelearn.streaming import digit_stream, incident_stream
from tablelearn.streaming.batches import BatchTable, run_available


def _write_parts(spark, base, name, folder, parts, seed=7):
    """Split a stored table into ``parts`` files in shuffled row order."""
    pdf = spark.read.parquet(os.path.join(base, f"{name}.parquet")).toPandas()
    pdf = pdf.sample(frac=1.0, random_state=seed).reset_index(drop=True)
    arrow_schema = pq.read_schema(os.path.join(base, f"{name}.parquet"))
    size = -(-len(pdf) // parts)
    paths = []
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        path = os.path.join(folder, f"{name}_{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=arrow_schema, preserve_index=False), path)
        paths.append(path)
    return paths


@pytest.fixture()
def arriving(spark):
    """A folder where report files arrive in two waves, and a stream reader."""
    src = tempfile.mkdtemp(prefix="arrive-", dir="/tmp")
    hold = tempfile.mkdtemp(prefix="held-", dir="/tmp")
    _write_parts(spark, data_dir("odd"), "incidents", hold, 4)
    held = sorted(os.listdir(hold))

    def release(n):
        for name in held[:n]:
            if not os.path.exists(os.path.join(src, name)):
                os.link(os.path.join(hold, name), os.path.join(src, name))

    return src, release


def _run_in_two_waves(spark, src, release, start, out):
    release(2)
    run_available(start(read_stream(spark, src, "incidents", files_per_batch=1), out))
    release(4)
    run_available(start(read_stream(spark, src, "incidents", files_per_batch=1), out))
    # A third start after everything was processed must change nothing.
    run_available(start(read_stream(spark, src, "incidents", files_per_batch=1), out))


def test_stream_ingest_keeps_each_clean_report_once(spark, arriving):
    src, release = arriving
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    _run_in_two_waves(spark, src, release, incident_stream.start_ingest, out)
    assert_same(incident_stream.ingest_result(spark, out), data_dir("odd"), oracle_queries()["incident_stream_ingest"])
    clean = incident_stream.ingest_result(spark, out).count()
    rejected = BatchTable(spark, f"{out}/quarantine").read().count()
    distinct = spark.read.parquet(os.path.join(data_dir("odd"), "incidents.parquet")).distinct().count()
    assert clean + rejected == distinct


def test_stream_daily_counts_move_corrections(spark, arriving):
    src, release = arriving
    out = tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    _run_in_two_waves(spark, src, release, incident_stream.start_daily_counts, out)
    assert_same(
        incident_stream.daily_counts_result(spark, out), data_dir("odd"),
        oracle_queries()["incident_stream_daily_category_counts"],
    )


def test_hourly_counts_close_hours_and_count_incidents_once(spark, arriving):
    src, release = arriving
    out = tempfile.mkdtemp(prefix="hourly-", dir="/tmp")
    _run_in_two_waves(spark, src, release, incident_stream.start_hourly_counts, out)
    hours = incident_stream.hourly_result(spark, out)
    assert hours.count() > 0
    assert hours.groupBy("hour_start", "pddistrict").count().filter("count > 1").count() == 0
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "incidents.parquet"))
    exact = raw.filter(F.col("dates").isNotNull()).groupBy(
        F.date_trunc("hour", "dates").alias("hour_start"), "pddistrict"
    ).agg(F.count_distinct("incident_id").alias("n")).withColumnRenamed("hour_start", "h").withColumnRenamed(
        "pddistrict", "d"
    )
    on = (hours["hour_start"] == exact["h"]) & hours["pddistrict"].eqNullSafe(exact["d"])
    joined = hours.join(exact, on, "left")
    assert joined.filter(F.col("n").isNull() | (F.col("incidents") > F.col("n"))).count() == 0


def test_stream_scoring_equals_batch_scoring_with_the_same_model(spark, arriving):
    src, release = arriving
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="score-", dir="/tmp")
    clf, _ = incidents.fit_classifier(incidents.incidents(spark, base), out)
    clf.save(f"{out}/classifier")
    loaded = incidents.TextClassifier.load(f"{out}/classifier")

    def start(stream, folder):
        return incident_stream.start_scoring(stream, loaded, folder)

    _run_in_two_waves(spark, src, release, start, out)
    streamed = incident_stream.scoring_result(spark, out)
    batch = loaded.predict(incidents.latest_reports(incidents.incidents(spark, base))).select(
        "incident_id", F.col("label_text").alias("category"), "predicted_category", "probability"
    )
    a = sorted((r[0], r[1], r[2], round(r[3], 9)) for r in streamed.drop("reported_at").collect())
    b = sorted((r[0], r[1], r[2], round(r[3], 9)) for r in batch.collect())
    assert a == b


def test_digit_stream_equals_training_table(spark):
    base = data_dir("odd")
    src = tempfile.mkdtemp(prefix="digits-", dir="/tmp")
    _write_parts(spark, base, "digit_images", src, 3)
    out = tempfile.mkdtemp(prefix="digit-stream-", dir="/tmp")
    labels = digits.label_table(spark, base)
    run_available(digit_stream.start_training_rows(read_stream(spark, src, "digit_images", 1), labels, out))
    streamed = digit_stream.training_result(spark, out)
    table = digits.training_table(spark, base)
    assert streamed.count() == table.count()
    a = streamed.select("image_id", "split", "pixels", "label").exceptAll(table.select("image_id", "split", "pixels", "label"))
    assert a.count() == 0
    rejected = BatchTable(spark, f"{out}/quarantine").read()
    assert rejected.filter(F.size("reasons") == 0).count() == 0


def test_batch_table_commits_each_batch_once(spark):
    root = tempfile.mkdtemp(prefix="batches-", dir="/tmp")
    t = BatchTable(spark, root)
    df = spark.createDataFrame([(1,), (2,)], "v int")
    t.write(df, 0)
    t.write(df, 0)
    t.write(df, 1)
    assert t.read().count() == 4
    # A half-written attempt (no commit marker) is ignored.
    os.makedirs(os.path.join(root, "batch=2-deadbeef"))
    assert sorted(t.complete()) == [0, 1]


def test_upsert_is_idempotent_and_order_free(spark, odd):
    raw = incidents.incidents(spark, odd)
    root = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    incidents.upsert(spark, f"{root}/t", b)
    incidents.upsert(spark, f"{root}/t", a)
    last = incidents.upsert(spark, f"{root}/t", raw)
    assert_same(last, odd, oracle_queries()["incident_latest_upsert"])


@pytest.fixture(scope="module")
def folders(spark):
    """Tables that are folders of part files, whose names don't tell the table."""
    src = tempfile.mkdtemp(prefix="folders-", dir="/tmp")
    for name in ("incidents", "digit_images", "digit_labels"):
        spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet")).repartition(2).write.parquet(f"{src}/{name}.parquet")
    return src


def test_ingest_reads_part_files_and_those_that_arrive_later(spark, odd, folders):
    out = f"{tempfile.mkdtemp(prefix='seen-', dir='/tmp')}/out"
    first = incident_stream.stream_ingest(spark, folders, out).count()
    assert first == incident_stream.stream_ingest(spark, odd).count() > 0
    later = spark.read.parquet(os.path.join(odd, "incidents.parquet")).withColumn("incident_id", F.col("incident_id") + 10**9)
    later.coalesce(1).write.mode("append").parquet(f"{folders}/incidents.parquet")
    assert incident_stream.stream_ingest(spark, folders, out).count() == 2 * first


def test_hourly_counts_read_part_files(spark, folders):
    hours = incident_stream.hourly_counts_watermarked(spark, folders)
    assert hours.agg(F.sum("incidents")).first()[0] > 0


def test_digit_rows_from_part_files(spark, odd, folders):
    rows = digit_stream.stream_training_rows(spark, folders).select("image_id", "label")
    assert sorted(rows.collect()) == sorted(digits.training_table(spark, odd).select("image_id", "label").collect()) != []

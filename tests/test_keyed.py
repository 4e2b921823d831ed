"""Keyed tables: one row per key after each commit, whole commits or none."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablelearn.plans import incident_state, incidents
from tablelearn.sources.keyed import Keyed, KeyedTables
from tablelearn.streaming import incident_stream

TABLES = {"a": Keyed(["k"], "k long, v string"), "b": Keyed(["k", "l"], "k long, l string, n long")}


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="keyed-", dir="/tmp")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rows_replace_those_with_their_key(spark, root):
    tables = KeyedTables(spark, root, TABLES, buckets=4)
    assert rows(tables.read("a")) == []
    tables.commit({"a": spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k long, v string")})
    tables.commit({"a": spark.createDataFrame([(2, "new"), (3, None), (None, "zz")], "k long, v string")})
    want = [(1, "x"), (2, "new"), (3, None), (None, "zz")]
    assert rows(tables.read("a")) == sorted(want, key=str)
    assert rows(KeyedTables(spark, root, TABLES, buckets=9).read("a")) == sorted(want, key=str)


def test_only_touched_buckets_are_rewritten(spark, root):
    tables = KeyedTables(spark, root, TABLES, buckets=8)
    tables.commit({"a": spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"))})
    before = tables._state()["folders"]["a"]
    tables.commit({"a": spark.createDataFrame([(5, "new")], "k long, v string")})
    after = tables._state()["folders"]["a"]
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert tables.read("a").count() == 100 and tables.read("a").filter("v = 'new'").count() == 1


def test_a_repeated_batch_changes_nothing(spark, root):
    tables = KeyedTables(spark, root, TABLES)
    change = lambda n: {"a": spark.createDataFrame([(1, str(n))], "k long, v string"), "b": spark.createDataFrame([(1, "l", n)], "k long, l string, n long")}
    tables.commit(change(0), ("stream", 0))
    tables.commit(change(1), ("stream", 1))
    tables.commit(change(2), ("stream", 1))
    assert rows(tables.read("a")) == [(1, "1")] and rows(tables.read("b")) == [(1, "l", 1)] and tables.last_batch("stream") == 1


def test_a_stopped_commit_leaves_the_tables_as_they_were(spark, root):
    tables = KeyedTables(spark, root, TABLES)
    tables.commit({"a": spark.createDataFrame([(1, "x")], "k long, v string")})
    fails = spark.createDataFrame([(1, "l", 0)], "k long, l string, n long").withColumn("n", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        tables.commit({"a": spark.createDataFrame([(1, "half")], "k long, v string"), "b": fails}, ("stream", 0))
    assert rows(tables.read("a")) == [(1, "x")] and rows(tables.read("b")) == [] and tables.last_batch("stream") == -1


def test_of_two_writers_the_later_fails(spark, root):
    tables = KeyedTables(spark, root, TABLES)
    state = tables._state()
    tables.commit({"a": spark.createDataFrame([(1, "x")], "k long, v string")})
    with pytest.raises(Exception, match="[Ee]xist"):
        tables._publish(state | {"buckets": 16})
    assert rows(tables.read("a")) == [(1, "x")]


def test_daily_counts_follow_corrections_and_ignore_late_reports(spark, root):
    # Made-up reports of two incidents: a correction, then an older report that arrives late.
    def batch(*reports):
        return spark.createDataFrame(reports, "incident_id long, reported_at string, dates string, category string").withColumns(
            {c: F.col(c).cast("timestamp_ntz") for c in ("reported_at", "dates")}
        )

    tables = incident_state.daily_counts(spark, root)
    day = "2019-01-01 10:00:00"
    incident_state.merge_daily_counts(tables, batch((1, "2019-01-02", day, "theft "), (2, "2019-01-02", day, "THEFT")), ("s", 0))
    incident_state.merge_daily_counts(tables, batch((1, "2019-01-05", day, "fraud"), (2, "2019-01-01", None, "fraud")), ("s", 1))
    incident_state.merge_daily_counts(tables, batch((1, "2019-01-03", day, "arson"), (2, "2019-01-09", day, None)), ("s", 2))
    assert {(r.category, r.incidents) for r in tables.read("counts").collect() if r.incidents} == {("FRAUD", 1)}


def test_jobs_resume_in_the_folder_of_an_earlier_run(spark, sf001, root):
    first = incidents.latest_upsert(spark, sf001, root).collect()
    assert sorted(first) == sorted(incidents.latest_upsert(spark, sf001, root).collect())
    out = os.path.join(root, "stream")
    counts = rows(incident_stream.stream_daily_category_counts(spark, sf001, out))
    assert counts and counts == rows(incident_stream.stream_daily_category_counts(spark, sf001, out))

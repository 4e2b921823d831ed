"""Operators against brute-force versions on small rows the tests build."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tablelearn.operators import dedup, features, metrics, profiles, sampling, validation
from tablelearn.operators.linear import fit_least_squares


def test_latest_per_key_keeps_greatest_order_and_counts_distinct(spark):
    rows = [(1, 10, "a"), (1, 30, "c"), (1, 30, "c"), (1, 20, "b"), (2, 5, None), (3, 7, "x")]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    got = {r["k"]: (r["t"], r["v"], r["n"]) for r in dedup.latest_per_key(df, "k", "t", count_name="n").collect()}
    assert got == {1: (30, "c", 3), 2: (5, None, 1), 3: (7, "x", 1)}


def test_replicate_rows_emits_each_row_its_count_times(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 7), ("d", 3)], "v string, n long")
    got = sorted(r["v"] for r in dedup.replicate_rows(df, "n", chunk=2).collect())
    assert got == ["a"] + ["c"] * 7 + ["d"] * 3


def test_flag_rows_marks_later_copies_and_keeps_first_copy_reasons(spark):
    rows = [(1, None), (1, None), (1, None), (2, 5.0), (2, 5.0), (3, 1.0), (4, None)]
    df = spark.createDataFrame(rows, "id long, v double")
    out = validation.flag_rows(df, [("missing", F.col("v").isNull())], ["id"])
    got = sorted((r["id"], tuple(r["reasons"])) for r in out.collect())
    assert got == [
        (1, ("missing",)),
        (1, ("repeated_row", "missing")),
        (1, ("repeated_row", "missing")),
        (2, ("repeated_row",)),
        (4, ("missing",)),
    ]


def _draw(seed, key, prefix=""):
    import hashlib

    return int(hashlib.md5(f"{prefix}{seed}:{key}".encode()).hexdigest()[:8], 16)


def test_split_is_disjoint_complete_and_independent_of_partitioning(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    a = sampling.assign_parts(df, "k")
    b = sampling.assign_parts(df.repartition(7).orderBy(F.rand(3)), "k")
    ra = {r["k"]: r["part"] for r in a.collect()}
    rb = {r["k"]: r["part"] for r in b.collect()}
    assert ra == rb and len(ra) == 3000
    for k, part in ra.items():
        assert part == ("train" if _draw(100, k) / 2**32 < 0.7 else "test")
    train, test = sampling.split(df, "k")
    assert train.count() + test.count() == 3000
    assert train.join(test, "k").count() == 0


def test_exact_sample_is_the_smallest_draws(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    for p in [0.07, 0.5, 0.0001, 1.0, 1.5]:
        got = sorted(r["k"] for r in sampling.exact_sample(df.repartition(5), "k", p, seed=100).collect())
        n = 5000 if p >= 1 else math.ceil(p * 5000)
        want = sorted(sorted(range(5000), key=lambda k: (_draw(100, k, "sample:"), k))[:n])
        assert got == want


def test_sample_size_is_computed_in_double():
    assert sampling.sample_size(0.07, 70000) == 4901
    assert sampling.sample_size(0.07, 100) == 8
    assert sampling.sample_size(1.0, 10) == 10


def test_frequency_index_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("z",), ("z",), (None,)], "v string")
    got = {r["v"]: r["index"] for r in features.frequency_index(df, "v").collect()}
    assert got == {"z": 0.0, "a": 1.0, "b": 2.0}


def test_vocabulary_matches_brute_force(spark):
    random.seed(4)
    words = [f"w{i}" for i in range(40)]
    docs = [(i, [random.choice(words[: 5 + i % 30]) for _ in range(random.randint(0, 12))]) for i in range(300)]
    df = spark.createDataFrame(docs, "d long, t array<string>")
    counts = features.term_counts(df, "d", "t")
    got = [(r["term"], r["term_index"], r["doc_freq"], r["total_count"])
           for r in features.fit_vocabulary(counts, min_df=5, size=12).orderBy("term_index").collect()]
    total, dfreq = {}, {}
    for _, toks in docs:
        for t in toks:
            total[t] = total.get(t, 0) + 1
        for t in set(toks):
            dfreq[t] = dfreq.get(t, 0) + 1
    kept = sorted((t for t in total if dfreq[t] >= 5), key=lambda t: (-total[t], t))[:12]
    assert got == [(t, i, dfreq[t], total[t]) for i, t in enumerate(kept)]


def test_vocabulary_and_counts_small_case(spark):
    docs = [(0, "a b b b".split()), (1, "a b".split()), (2, "a c c c c c c".split()), (3, [])]
    df = spark.createDataFrame(docs, "d long, t array<string>")
    counts = features.term_counts(df, "d", "t")
    vocab = features.fit_vocabulary(counts, min_df=2)
    assert features.vocabulary_list(vocab) == ["b", "a"]
    entries = sorted(tuple(r) for r in features.count_entries(counts, vocab, "d").collect())
    assert entries == [(0, 0, 3), (0, 1, 1), (1, 0, 1), (1, 1, 1), (2, 1, 1)]


def test_terms_are_counted_within_their_row(spark):
    docs = [(None, ["b", "a", "b"]), (1, None), (2, ["é", "z", "é", "é"]), (3, [])]
    counts = features.term_counts(spark.createDataFrame(docs, "d long, t array<string>"), "d", "t")
    assert {tuple(r) for r in counts.collect()} == {(None, "a", 1), (None, "b", 2), (2, "z", 1), (2, "é", 3)}
    assert "Aggregate" not in counts._jdf.queryExecution().toString()


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 3)) * [1.0, 100.0, 0.01] + [0, 400, 1]
    y = x @ [2.0, -0.5, 30.0] + 7 + rng.normal(size=500)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)], "a double, b double, c double, y double")
    model = fit_least_squares(df, ["a", "b", "c"], "y")
    design = np.column_stack([x, np.ones(500)])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(model.weights, want[:3], rtol=1e-8, atol=1e-8)
    assert math.isclose(model.intercept, want[3], rel_tol=1e-8)


def test_least_squares_small_case_and_collinear_minimum_norm(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (2.0, 4.0), (3.0, 8.0)], "x double, y double")
    m = fit_least_squares(df, ["x"], "y")
    assert math.isclose(m.weights[0], 2.2) and math.isclose(m.intercept, 0.7, abs_tol=1e-12)
    twice = df.withColumn("x2", F.col("x"))
    m2 = fit_least_squares(twice, ["x", "x2"], "y")
    assert np.allclose(m2.weights, [1.1, 1.1]) and math.isclose(m2.intercept, 0.7, abs_tol=1e-9)
    pred = twice.withColumn("p", m2.prediction())
    row = metrics.regression_metrics(pred, "y", "p").first()
    assert math.isclose(row["mae"], 0.55) and math.isclose(row["rmse"], 0.670820, rel_tol=1e-6)
    assert math.isclose(row["r2"], 0.930769, rel_tol=1e-6)


def test_r2_is_null_for_a_constant_label(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "y double, p double")
    assert metrics.regression_metrics(df, "y", "p").first()["r2"] is None


def test_classification_metrics_small_case(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 0)]
    df = spark.createDataFrame(rows, "y int, p int")
    m = metrics.classification_metrics(metrics.confusion_counts(df, "y", "p")).first()
    assert math.isclose(m["accuracy"], 0.5)
    assert math.isclose(m["weighted_precision"], 0.416667, rel_tol=1e-5)
    assert math.isclose(m["weighted_recall"], 0.5)


def test_exact_roc_auc_gives_ties_half_credit(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 1)], "s double, y int")
    assert math.isclose(metrics.roc_auc(df, "s", "y"), 0.583333, rel_tol=1e-5)
    one_class = spark.createDataFrame([(0.9, 1), (0.1, 1)], "s double, y int")
    assert metrics.roc_auc(one_class, "s", "y") is None


def test_exact_roc_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(5)
    s = np.round(rng.random(400), 2)
    y = (rng.random(400) < s).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y int").repartition(4)
    pos, neg = s[y == 1], s[y == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert math.isclose(metrics.roc_auc(df, "s", "y"), want, rel_tol=1e-9)
    assert abs(metrics.roc_auc(df, "s", "y", bins=50) - want) < 0.02


def test_distinct_estimate_is_exact_for_small_groups_and_close_for_large(spark):
    rows = [("a", i % 50) for i in range(2000)] + [("b", i) for i in range(30000)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: (r["rows"], r["distinct"]) for r in profiles.distinct_estimate(df, ["g"], "v").collect()}
    assert got["a"] == (2000, 50)
    assert got[None] == (2, 2)
    assert abs(got["b"][1] - 30000) <= 0.05 * 30000
    overall = profiles.distinct_estimate(df.filter(F.col("g") == "a"), [], "v").first()
    assert overall["distinct"] == 50


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(2)
    vals = rng.lognormal(size=20000)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "v double")
    ps = [0.01, 0.5, 0.99]
    got = {r["p"]: r["value"] for r in profiles.approx_quantiles(df, ["v"], ps, accuracy=10000).collect()}
    srt = np.sort(vals)
    for p in ps:
        rank = np.searchsorted(srt, got[p]) + 1
        assert abs(rank - math.ceil(p * len(vals))) <= 0.001 * len(vals)
        assert got[p] in set(vals)


def test_numeric_profile_counts_nulls_and_nans(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "v double")
    r = profiles.numeric_profile(df, ["v"]).first()
    assert (r["row_count"], r["nulls"], r["nans"], r["mean"], r["min"], r["max"]) == (4, 1, 1, 2.0, 1.0, 3.0)
    single = profiles.numeric_profile(spark.createDataFrame([(1.0,)], "v double"), ["v"]).first()
    assert single["stddev"] is None


def test_imputer_uses_untruncated_mean_of_known_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (float("nan"),)], "v double")
    got = [r["o"] for r in features.fit_mean_imputer(df, "v", "o").transform(df.withColumn("v", F.col("v"))).collect()]
    assert got == [1.0, 2.0, 1.5, 1.5]
    ints = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    model = features.fit_mean_imputer(ints, "v", "o")
    got = [r["o"] for r in model.transform(ints.withColumn("v", F.col("v").cast("double"))).collect()]
    assert got == [1.0, 2.0, 1.5]


def test_one_hot_width_is_largest_value_plus_one(spark):
    df = spark.createDataFrame([(0,), (3,)], "label int")
    enc = features.fit_one_hot(df, "label", "vec")
    got = [r["vec"].toArray().tolist() for r in enc.transform(df.withColumn("label", F.col("label").cast("double"))).collect()]
    assert got == [[1, 0, 0, 0], [0, 0, 0, 1]]


def test_column_selection_helpers(spark):
    from tablelearn.operators import columns

    df = spark.createDataFrame([(1, 2, 3, 4)], "Key long, a int, B int, y int")
    assert columns.select_columns(df, ["y", "a"]).columns == ["y", "a"]
    assert columns.exclude_columns(df, ["b", "a", "nope"]).columns == ["Key", "B", "y"]
    assert columns.slice_columns(df, 1, 3).columns == ["a", "B"]
    assert columns.feature_columns(df, exclude=["Key"]) == ["a", "B"]
    assert [r["a"] for r in columns.preview(spark.range(50).withColumnRenamed("id", "a"), "a", 3, show=False)] == [0, 1, 2]
    assert columns.union_parts(df, df).count() == 2


def test_local_frame_names_become_strings(spark):
    import pandas as pd

    from tablelearn.sources.frames import from_local_frame

    df = from_local_frame(spark, pd.DataFrame({0: [1.0], 1: [2.0], "label": [3]}))
    assert df.columns == ["0", "1", "label"]


def test_csv_round_trip_keeps_null_empty_and_awkward_text(spark, tmp_path):
    from pyspark.sql import types as T

    from tablelearn.sources import csv as csv_io

    # Made-up rows with the characters a CSV writer tends to lose.
    rows = [
        (1, None, None), (2, "", 0.0), (3, "  padded  ", -1.5), (4, 'say "hi", twice', 2.0),
        (5, "line one\nline two\r\n", None), (6, "tab\tand ünïcödé", float("nan")), (7, "\\N", 1e-300), (8, "\u0001", 3.0),
    ]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    csv_io.write_csv(df.repartition(3), str(tmp_path / "out"))
    back = csv_io.read_typed_csv(spark, str(tmp_path / "out"), schema)
    norm = lambda r: (r[0], r[1], "nan" if isinstance(r[2], float) and r[2] != r[2] else r[2])
    assert sorted(map(norm, back.collect())) == sorted(map(norm, rows))


def test_typed_csv_sets_aside_malformed_records(spark, tmp_path):
    from pyspark.sql import types as T

    from tablelearn.sources import csv as csv_io

    path = tmp_path / "in.csv"
    path.write_text('id,v\n1,2.5\nx,3\n2,"oops\n3,4.0,extra\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.DoubleType())])
    parsed = csv_io.read_typed_csv(spark, str(path), schema, with_rejects=True)
    parsed.write.parquet(str(tmp_path / "parsed"))
    good, bad = csv_io.split_rejects(spark.read.parquet(str(tmp_path / "parsed")))
    assert [tuple(r) for r in good.collect()] == [(1, 2.5)]
    assert bad.count() >= 1


def test_one_hot_rejects_negative_labels(spark):
    import pytest

    df = spark.createDataFrame([(1,), (-1,)], "label int")
    with pytest.raises(Exception):
        enc = features.fit_one_hot(df, "label", "vec")
        enc.transform(df.withColumn("label", F.col("label").cast("double"))).collect()


def test_mean_imputer_fails_without_known_values(spark):
    import pytest

    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    with pytest.raises(Exception):
        features.fit_mean_imputer(df, "v", "o").transform(df).collect()


def test_split_rejects_null_keys(spark):
    import pytest

    df = spark.createDataFrame([(1,), (None,)], "k long")
    with pytest.raises(Exception):
        sampling.split(df, "k")[0].collect()


def test_pipeline_estimators_fit_stable_models(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel

    docs = [("a b b b", "x"), ("a b", "y"), ("a c c c c c c", "x"), ("", "z")]
    df = spark.createDataFrame([(t.split(), c) for t, c in docs], "tokens array<string>, cls string")
    pipe = Pipeline(stages=[
        features.StableVocabulary(inputCol="tokens", outputCol="vec", minDF=2),
        features.FrequencyIndexer(inputCol="cls", outputCol="idx"),
    ])
    model = pipe.fit(df.repartition(3))
    model.write().save(str(tmp_path / "m"))
    loaded = PipelineModel.load(str(tmp_path / "m"))
    assert list(loaded.stages[0].vocabulary) == ["b", "a"]
    assert list(loaded.stages[1].labels) == ["x", "y", "z"]
    got = [(r["vec"].toArray().tolist(), r["idx"]) for r in loaded.transform(df).collect()]
    assert got == [([3.0, 1.0], 0.0), ([1.0, 1.0], 1.0), ([0.0, 1.0], 0.0), ([0.0, 0.0], 2.0)]
    unfitted = tmp_path / "p"
    pipe.write().save(str(unfitted))
    assert len(Pipeline.load(str(unfitted)).getStages()) == 2


def test_random_split_covers_all_rows(spark):
    a, b = sampling.random_split(spark.range(1000), (0.7, 0.3), seed=100)
    assert a.count() + b.count() == 1000

"""Laws of the jobs whose result is not fixed to a single table: fitted models
against brute-force solutions, metrics against their definitions, quality
floors on held-out rows, and repeatability."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tables import data_dir
from tablelearn.plans import digits, housing, incidents, passengers
from tablelearn.sources.tables import TRACT_FEATURES


def _u(key, seed=100, prefix=""):
    return int(hashlib.md5(f"{prefix}{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linear_fit_solves_least_squares_on_training_tracts(spark, folder):
    base = data_dir(folder)
    terms = {r["term"]: r["weight"] for r in housing.linear_fit(spark, base).collect()}
    rows = housing.usable_tracts(housing.tracts(spark, base)).collect()
    train = [r for r in rows if _u(r["tract_id"]) < 0.7]
    x = np.array([[float(r[c]) for c in TRACT_FEATURES] for r in train])
    y = np.array([r["medv"] for r in train])
    w = np.array([terms[c] for c in TRACT_FEATURES])
    resid = y - x @ w - terms["intercept"]
    assert abs(resid.sum()) < 1e-6 * len(y) * max(1.0, abs(y).mean())
    scale = np.abs(x).max(axis=0) * len(y)
    assert np.all(np.abs(x.T @ resid) <= 1e-6 * scale * max(1.0, abs(y).mean()))
    want = np.linalg.lstsq(np.column_stack([x, np.ones(len(y))]), y, rcond=None)[0]
    assert np.allclose(np.append(w, terms["intercept"]), want, rtol=1e-6, atol=1e-6)


def test_regression_metrics_and_holdout_predictions_agree(spark, sf01):
    m = housing.value_regression(spark, sf01).first()
    assert m["rmse"] >= m["mae"] and m["r2"] <= 1
    preds = housing.holdout_predictions(spark, sf01)
    assert preds.count() == m["test_rows"]
    err = preds.select(F.avg(F.abs(F.col("medv") - F.col("prediction")))).first()[0]
    assert math.isclose(err, m["mae"], rel_tol=1e-9)
    baseline = housing.mean_baseline_metrics(spark, sf01).first()
    assert m["mae"] < baseline["mae"] and baseline["r2"] <= 1e-12


def test_value_scoring_flags_parts_and_residuals(spark, sf001):
    scores = housing.value_scoring(spark, sf001)
    for r in scores.collect():
        assert r["part"] == ("train" if _u(r["tract_id"]) < 0.7 else "test")
        assert math.isclose(r["residual"], r["medv"] - r["prediction"], abs_tol=1e-9)


def test_housing_feature_vectors_hold_the_columns(spark, odd):
    vecs = {r["tract_id"]: r["features"].toArray() for r in housing.feature_vectors(spark, odd).collect()}
    rows = housing.usable_tracts(housing.tracts(spark, odd)).collect()
    assert len(vecs) == len(rows)
    for r in rows:
        assert np.array_equal(vecs[r["tract_id"]], [float(r[c]) for c in TRACT_FEATURES])


def test_housing_quantiles_are_stored_values_in_order(spark, odd):
    q = housing.value_quantiles(spark, odd).collect()
    by_col = {}
    for r in q:
        by_col.setdefault(r["column_name"], []).append((r["p"], r["value"]))
    for vals in by_col.values():
        ordered = [v for _, v in sorted(vals)]
        assert ordered == sorted(ordered)
    assert all(5 <= v <= 50 for _, v in by_col["medv"])


def test_text_classifier_beats_the_majority_class(spark, sf01):
    m = incidents.category_classifier(spark, sf01).first()
    base = incidents.majority_baseline(spark, sf01).first()
    assert m["weighted_recall"] == pytest.approx(m["accuracy"])
    assert m["test_rows"] >= 1000 and m["accuracy"] >= 0.7 and m["accuracy"] > base["accuracy"]


def test_confusion_and_class_report_laws(spark, sf001):
    conf = incidents.confusion_counts(spark, sf001).collect()
    report = incidents.class_report(spark, sf001).collect()
    preds = incidents.holdout_predictions(spark, sf001)
    n = preds.count()
    acc = preds.filter(F.col("category") == F.col("predicted_category")).count() / n
    assert sum(r["row_count"] for r in conf) == n
    assert sum(r["row_count"] for r in conf if r["category"] == r["predicted_category"]) / n == pytest.approx(acc)
    assert sum(r["support"] for r in report) == n
    assert sum(r["support"] * (r["recall"] or 0) for r in report) / n == pytest.approx(acc)
    assert all(0 < r["probability"] <= 1 for r in preds.collect())


def test_text_features_agree_with_count_entries(spark, odd):
    feats = {r["incident_id"]: r["features"] for r in incidents.text_features(spark, odd).collect()}
    entries = incidents.descript_count_vectors(spark, odd).collect()
    from_entries = {}
    for r in entries:
        from_entries.setdefault(r["incident_id"], {})[r["term_index"]] = float(r["count"])
    for k, v in feats.items():
        assert {int(i): float(x) for i, x in zip(v.indices, v.values)} == from_entries.get(k, {})
    labels = {r["category"]: r["label_index"] for r in incidents.category_index(spark, odd).collect()}
    assert sorted(labels.values()) == [float(i) for i in range(len(labels))]


def test_batch_scoring_covers_every_incident(spark, sf01):
    scored = incidents.batch_scoring(spark, sf01)
    n = incidents.incidents(spark, sf01).select("incident_id").distinct().count()
    assert scored.count() == n
    labelled = scored.filter(F.col("category").isNotNull())
    hits = labelled.filter(F.col("category") == F.col("predicted_category")).count()
    assert hits >= 0.7 * labelled.count()


def test_train_only_vocabulary_is_a_subset_of_training_terms(spark, odd):
    part = incidents.with_part(incidents.labelled(incidents.documents(incidents.incidents(spark, odd)))).filter("part = 'train'")
    seen = {r["t"] for r in part.select(F.explode("filtered").alias("t")).distinct().collect()}
    train = incidents.descript_vocabulary_train_only(spark, odd).collect()
    assert all(r["doc_freq"] >= 5 and r["total_count"] >= r["doc_freq"] for r in train)
    assert train and {r["term"] for r in train} <= seen
    m = incidents.text_classifier_train_vocab(spark, odd).first()
    assert m["vocabulary_size"] == len(train)


def test_logistic_passenger_fit_has_zero_gradient(spark, sf001):
    terms = {r["term"]: r["weight"] for r in passengers.logistic_fit(spark, sf001).collect()}
    rows = passengers.feature_vectors(spark, sf001).collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["survived"] for r in rows], dtype=float)
    w = np.array([terms[f] for f in passengers.FEATURES])
    b = terms["intercept"]
    p = 1 / (1 + np.exp(-(x @ w + b)))
    s = x.std(axis=0, ddof=1)
    grad_w = x.T @ (p - y) / len(y) + 0.3 * s**2 * w
    grad_b = (p - y).mean()
    assert abs(grad_b) < 1e-5
    assert np.all(np.abs(grad_w * np.where(s > 0, 1 / np.maximum(s, 1e-12), 1)) < 1e-4)


def test_survival_forest_quality_and_scores(spark, sf01):
    m = passengers.survival_forest(spark, sf01).first()
    assert m["row_count"] >= 1000 and m["auc"] >= 0.75
    scores = passengers.survival_scores(spark, sf01).collect()
    assert len(scores) == m["row_count"]
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in scores)


def test_forest_is_repeatable_under_repartitioning(spark, sf001):
    kept = passengers.usable(passengers.distinct_passengers(passengers.passengers(spark, sf001)))
    a = passengers.score(passengers.fit_forest(kept), kept).select("passenger_id", "p1")
    b = passengers.score(passengers.fit_forest(kept.repartition(5)), kept).select("passenger_id", "p1")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_binned_auc_is_close_to_exact(spark, sf01):
    r = passengers.holdout_auc_binned(spark, sf01).first()
    assert abs(r["auc_binned"] - r["auc_exact"]) <= 0.01
    h = passengers.holdout_auc(spark, sf01).first()
    assert h["auc"] == pytest.approx(r["auc_exact"]) and h["auc"] >= 0.75


def test_passenger_feature_vectors_in_order(spark, odd):
    rows = passengers.feature_vectors(spark, odd).collect()
    idx = {r["passenger_id"]: r["gender_index"] for r in passengers.gender_index(spark, odd).collect()}
    ages = {r["passenger_id"]: r["age"] for r in passengers.distinct_passengers(passengers.passengers(spark, odd)).collect()}
    for r in rows[:200]:
        v = r["features"].toArray()
        assert v[5] == idx[r["passenger_id"]]
        if ages[r["passenger_id"]] is not None and not math.isnan(ages[r["passenger_id"]]):
            assert v[4] == ages[r["passenger_id"]]


def test_fare_quantiles_in_order(spark, odd):
    q = passengers.fare_quantiles(spark, odd).collect()
    by_class = {}
    for r in q:
        by_class.setdefault(r["pclass"], []).append((r["p"], r["fare_q"]))
    for vals in by_class.values():
        ordered = [v for _, v in sorted(vals)]
        assert ordered == sorted(ordered)


def test_digit_sample_has_exact_size_and_smallest_draws(spark, odd):
    table = digits.training_table(spark, odd)
    ids = [r["image_id"] for r in table.select("image_id").collect()]
    sample = digits.training_sample(spark, odd)
    got = sorted(r["image_id"] for r in sample.select("image_id").collect())
    n = math.ceil(0.07 * len(ids))
    want = sorted(sorted(ids, key=lambda k: (_u(k, 100, "sample:"), k))[:n])
    assert got == want


def test_digit_training_table_vectors(spark, odd):
    for r in digits.training_table(spark, odd).limit(50).collect():
        assert len(r["pixels"]) == 784 and all(-1 <= v <= 1 for v in r["pixels"])
        assert np.allclose(r["features"].toArray(), np.array(r["pixels"], dtype=np.float32))
        assert r["label_vec"].size == 10 and r["label_vec"][r["label"]] == 1.0 and r["label_vec"].toArray().sum() == 1


def test_digit_csv_staging_round_trips(spark, sf001):
    staged = {r["image_id"]: r["pixels"] for r in digits.csv_staging(spark, sf001).collect()}
    table = {r["image_id"]: r["pixels"] for r in digits.training_table(spark, sf001).collect()}
    assert staged.keys() == table.keys()
    for k, v in table.items():
        assert np.allclose(staged[k], v, rtol=1e-6, atol=1e-7)


def test_digit_one_hot_sums_to_one(spark, odd):
    for r in digits.label_one_hot(spark, odd).collect():
        assert r["label_vec"].toArray().sum() == 1.0 and r["label_vec"][r["label"]] == 1.0


def test_digit_classifiers_beat_majority(spark, sf01):
    lr = digits.logistic_classifier(spark, sf01).first()
    rf = digits.forest_classifier(spark, sf01).first()
    for m in (lr, rf):
        assert m["accuracy"] > m["majority_share"]
    preds = digits.holdout_predictions(spark, sf01)
    acc = preds.filter(F.col("prediction") == F.col("label")).count() / preds.count()
    assert acc == pytest.approx(lr["accuracy"])


def test_forest_feature_importances_sum_to_one(spark, odd):
    rows = passengers.forest_feature_importance(spark, odd).collect()
    assert [r["feature"] for r in rows] == passengers.FEATURES
    assert all(r["importance"] >= 0 for r in rows)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)


def test_digit_confusion_counts_match_accuracy(spark, sf01):
    conf = digits.confusion_counts(spark, sf01).collect()
    acc = digits.logistic_classifier(spark, sf01).first()
    n = sum(r["row_count"] for r in conf)
    assert n == acc["test_rows"]
    assert sum(r["row_count"] for r in conf if r["label"] == r["prediction"]) / n == pytest.approx(acc["accuracy"])


def test_incident_logistic_fit_reproduces_the_model_scores(spark, sf001):
    from tablelearn.session import run_dir

    base = sf001
    weights = incidents.logistic_fit(spark, base).collect()
    cats = sorted({(r["label_index"], r["category"]) for r in weights})
    terms = sorted({(r["term_index"], r["term"]) for r in weights if r["term"] != "intercept"})
    assert [i for i, _ in cats] == [float(i) for i in range(len(cats))]
    assert [i for i, _ in terms] == list(range(len(terms)))
    assert len(weights) == len(cats) * (len(terms) + 1)
    coef = np.zeros((len(cats), len(terms)))
    icpt = np.zeros(len(cats))
    for r in weights:
        if r["term"] == "intercept":
            icpt[int(r["label_index"])] = r["weight"]
        else:
            coef[int(r["label_index"]), r["term_index"]] = r["weight"]
    clf, reports = incidents.fit_classifier(incidents.incidents(spark, base), run_dir(spark, "test_logit", base))
    # A second fit sums partition results in task completion order, so after 20
    # iterations its scores agree closely but not bit for bit.
    scored = clf.predict(reports.limit(200)).select("features", "prediction", "probability").collect()
    agree = 0
    for r in scored:
        margins = coef @ r["features"].toArray() + icpt
        p = np.exp(margins - margins.max())
        p /= p.sum()
        agree += int(np.argmax(p)) == int(r["prediction"])
        assert p.max() == pytest.approx(r["probability"], abs=0.02)
    assert agree >= 0.98 * len(scored)


def test_passenger_forest_fit_returns_twenty_trees_of_depth_five(spark, sf001):
    nodes = passengers.forest_fit(spark, sf001).collect()
    trees = {}
    for r in nodes:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = r
    assert sorted(trees) == list(range(20))
    for tree in trees.values():
        depth = {0: 0}
        for nid in sorted(tree):
            n = tree[nid]
            if n["left_child"] is not None:
                assert n["feature"] in passengers.FEATURES
                assert (n["threshold"] is None) != (n["left_categories"] is None)
                depth[n["left_child"]] = depth[n["right_child"]] = depth[nid] + 1
        assert max(depth.values()) <= 5


def test_fare_quantiles_rank_error(spark, odd):
    q = passengers.fare_quantiles(spark, odd).collect()
    rows = passengers.dedup.distinct_by_key(passengers.passengers(spark, odd), "passenger_id").collect()
    by_class = {}
    for r in rows:
        if r["fare"] is not None and not math.isnan(r["fare"]):
            by_class.setdefault(r["pclass"], []).append(r["fare"])
    for r in q:
        fares = sorted(by_class[r["pclass"]])
        n = len(fares)
        lo = fares.index(r["fare_q"]) + 1
        hi = n - fares[::-1].index(r["fare_q"])
        target = math.ceil(r["p"] * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_residual_profile_against_numpy(spark, folder):
    base = data_dir(folder)
    terms = {r["term"]: r["weight"] for r in housing.linear_fit(spark, base).collect()}
    groups = {}
    for r in housing.usable_tracts(housing.tracts(spark, base)).collect():
        if _u(r["tract_id"]) >= 0.7:
            pred = terms["intercept"] + sum(terms[c] * float(r[c]) for c in TRACT_FEATURES)
            groups.setdefault(r["x9"], []).append(r["medv"] - pred)
    got = housing.residual_profile(spark, base).collect()
    assert {r["x9"] for r in got} == set(groups)
    assert len(got) == len(groups) * len(housing.RESIDUAL_PROBABILITIES)
    for r in got:
        res = sorted(groups[r["x9"]])
        n = len(res)
        assert r["test_rows"] == n
        assert math.isclose(r["mean_residual"], sum(res) / n, rel_tol=1e-6, abs_tol=1e-6)
        # Fewer than 10,000 rows per group: the summary is exact.
        want = res[max(0, math.ceil(r["p"] * n) - 1)]
        assert math.isclose(r["residual"], want, rel_tol=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fare_by_outcome_against_brute_force(spark, folder):
    base = data_dir(folder)
    rows = passengers.dedup.distinct_by_key(passengers.passengers(spark, base), "passenger_id").collect()
    groups = {}
    for r in rows:
        if r["fare"] is not None and not math.isnan(r["fare"]):
            groups.setdefault((r["pclass"], r["survived"]), []).append(r["fare"])
    got = passengers.fare_by_outcome(spark, base).collect()
    assert {(r["pclass"], r["survived"]) for r in got} == set(groups)
    assert len(got) == len(groups)
    for r in got:
        fares = sorted(groups[(r["pclass"], r["survived"])])
        n = len(fares)
        assert r["passengers"] == n
        assert math.isclose(r["mean_fare"], sum(fares) / n, rel_tol=1e-9, abs_tol=1e-9)
        # Fewer than 10,000 rows per group: the summary is exact.
        for col, p in zip(["fare_q1", "fare_median", "fare_q3"], passengers.FARE_QUARTILES):
            assert r[col] == fares[max(0, math.ceil(p * n) - 1)]


def test_partitions_of_digit_vectors_grow_with_their_number(spark, monkeypatch):
    monkeypatch.setattr(digits, "FIT_ROWS", 2)
    table = spark.range(100).selectExpr("id AS image_id", "'train' AS split", "array(0.0D) AS features", "1 AS label").coalesce(1)
    rows = digits.fit_rows(table)
    assert rows.rdd.getNumPartitions() == 50 and rows.count() == 100

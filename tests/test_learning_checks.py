"""Jobs that check or choose models: against numpy, or by what must hold for any data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.history import prior_events
from tablelearn.operators.linear import moments, significance, two_sided_p
from tablelearn.plans import digit_components, digits, housing, housing_features, incidents
from tablelearn.sources.tables import TRACT_FEATURES


def test_prior_events_across_slices(spark):
    # Made-up times of events at two places, some at the same time, some exactly a range apart.
    times = {"a": [0, 0, 1, 24, 25, 48, 49, 100], "b": [24], None: [3, 5]}
    rows = [(i, place, hour) for i, (place, hour) in enumerate((p, h) for p, hs in times.items() for h in hs)]
    events = spark.createDataFrame(rows, "id long, place string, hour int").withColumn("t", F.expr("timestamp_ntz'2020-03-28 12:00:00' + make_dt_interval(0, hour)"))
    found = {r.id: (r.day, r.since) for r in prior_events(events, "id", "place", "t", {"day": 24}, "since").collect()}
    for i, place, hour in rows:
        earlier = [h for h in times[place] if h < hour]
        assert found[i] == (sum(h >= hour - 24 for h in earlier), hour - max(earlier) if earlier else None)


@pytest.fixture(scope="module")
def training(spark, sf01):
    rows = housing.with_part(housing.usable_tracts(housing.tracts(spark, sf01))).select(*TRACT_FEATURES, "medv", "part").toPandas()
    x, y = rows[TRACT_FEATURES].to_numpy(float), rows["medv"].to_numpy(float)
    return x, y, (rows["part"] == "train").to_numpy()


def test_ablation_equals_separate_fits(spark, sf01, training):
    x, y, train = training
    found = {r.feature_set: r for r in housing_features.feature_ablation(spark, sf01).collect()}
    assert len(found) == 26
    one = lambda cols: np.column_stack([x[:, cols], np.ones(len(x))])
    for name, cols in {"all": range(13), "without_x6": [i for i in range(13) if i != 5], "first_3": range(3)}.items():
        a = one(list(cols))
        error = y - a @ np.linalg.lstsq(a[train], y[train], rcond=None)[0]
        row = found[name]
        assert row.train_rmse == pytest.approx(np.sqrt((error[train] ** 2).mean())) and row.rmse == pytest.approx(np.sqrt((error[~train] ** 2).mean()))
        assert row.mae == pytest.approx(np.abs(error[~train]).mean()) and row.feature_count == len(cols)
    steps = [found[f"first_{k}"].train_rmse for k in range(1, 13)] + [found["all"].train_rmse]
    assert all(b <= a + 1e-9 for a, b in zip(steps, steps[1:]))
    whole = housing.value_regression(spark, sf01).first()
    assert (found["all"].mae, found["all"].rmse, found["all"].r2) == pytest.approx((whole.mae, whole.rmse, whole.r2))


def test_significance_equals_the_normal_equations(spark, sf01, training):
    x, y, train = training
    a = np.column_stack([x[train], np.ones(train.sum())])
    inverse = np.linalg.inv(a.T @ a)
    w = inverse @ a.T @ y[train]
    error = np.sqrt(((y[train] - a @ w) ** 2).sum() / (len(a) - 14) * np.diag(inverse))
    rows = housing_features.weight_significance(spark, sf01).collect()
    assert [r.term for r in rows] == [*TRACT_FEATURES, "intercept"]
    assert [r.weight for r in rows] == pytest.approx(w.tolist(), rel=1e-5) and [r.std_error for r in rows] == pytest.approx(error.tolist(), rel=1e-5)
    for i, row in enumerate(rows[:-1]):
        others = np.delete(a, i, axis=1)
        rest = a[:, i] - others @ np.linalg.lstsq(others, a[:, i], rcond=None)[0]
        assert row.vif == pytest.approx(a[:, i].var() / rest.var(), rel=1e-5) and row.vif >= 1
    assert rows[-1].vif is None


def test_two_sided_p():
    # One degree of freedom is the Cauchy distribution, two have a closed form, many are normal.
    for t in (0.0, 0.3, 1.0, 2.5, 40.0):
        assert two_sided_p(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi)
        assert two_sided_p(-t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t))
        assert two_sided_p(t, 5_000_000) == pytest.approx(math.erfc(t / math.sqrt(2)), abs=1e-6)
        assert two_sided_p(t, 20_000_000) == pytest.approx(math.erfc(t / math.sqrt(2)), abs=1e-6)


def test_no_significance_without_rows_or_with_collinear_features(spark):
    rows = [(float(i), 2.0 * i, i % 3 + 0.5, float(i * i)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    for data, features in ((df, ["a", "b"]), (df.limit(3), ["a", "c"])):
        assert all(row[2:] == (None,) * 4 and row[1] is not None for row in significance(moments(data, [*features, "y"]), features, "y"))


def test_pixel_components_equal_those_of_numpy(spark, sf001):
    rows = digit_components.pixel_components(spark, sf001).collect()
    table = digits.training_table(spark, sf001).filter("split = 'train'").select("pixels").toPandas()
    values = np.linalg.eigvalsh(np.cov(np.stack(table["pixels"]).astype(float), rowvar=False))[::-1]
    want = values[: len(rows)]
    assert [r.component for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 50
    assert [r.variance for r in rows] == pytest.approx(want.tolist(), rel=1e-6)
    assert [r.cumulative_share for r in rows] == pytest.approx((np.cumsum(want) / values.sum()).tolist(), rel=1e-6)

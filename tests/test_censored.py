"""Regression on cut-off labels: by the likelihood that it maximises, and by what must hold for any data."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from tablelearn.operators.censored import fit_censored, log_normal_tail
from tablelearn.operators.linear import fit_least_squares
from tablelearn.plans import housing_features
from tablelearn.sources.tables import TRACT_FEATURES

NORMAL = NormalDist()


def table(spark, x, y):
    rows = [(*map(float, line), float(value)) for line, value in zip(x, y)]
    return spark.createDataFrame(rows, ", ".join([f"f{i} double" for i in range(x.shape[1])] + ["y double"]))


def plain_likelihood(x, y, low, high, weights, intercept, sigma):
    total = 0.0
    for line, value in zip(x, y):
        centre = intercept + float(line @ weights)
        if value >= high:
            total += math.log(1 - NORMAL.cdf((high - centre) / sigma))
        elif value <= low:
            total += math.log(NORMAL.cdf((low - centre) / sigma))
        else:
            total += math.log(NORMAL.pdf((value - centre) / sigma) / sigma)
    return total


@pytest.fixture(scope="module")
def sample():
    """Made-up rows with y = 20 + 3 f0 - 0.02 f1 + noise of 4."""
    draw = np.random.default_rng(5)
    x = np.column_stack([draw.normal(2, 3, 600), draw.normal(500, 200, 600)])
    return x, 20 + x @ [3, -0.02] + draw.normal(0, 4, 600)


def test_no_other_weights_are_likelier(spark, sample):
    x, y = sample[0], np.clip(sample[1], 8, 25)
    found = fit_censored(table(spark, x, y), ["f0", "f1"], "y", 8.0, 25.0)
    point = np.array([*found.linear.weights, found.linear.intercept, found.sigma])
    value = lambda p: plain_likelihood(x, y, 8, 25, p[:2], p[2], p[3])
    for i in range(4):
        step = np.eye(4)[i] * abs(point[i]) * 1e-4
        assert value(point) > max(value(point + step), value(point - step))
        assert (value(point + step) - value(point - step)) / 2e-4 == pytest.approx(0, abs=1e-3)
    assert point == pytest.approx([3, -0.02, 20, 4], rel=0.15)
    flattened = fit_least_squares(table(spark, x, y), ["f0", "f1"], "y")
    assert flattened.weights[0] < 0.8 * point[0]


def test_labels_beyond_a_limit_count_as_cut_off_there(spark, sample):
    x, y = sample
    one, other = (fit_censored(table(spark, x, v), ["f0", "f1"], "y", 8.0, 25.0) for v in (y, np.clip(y, 8, 25)))
    # The raw labels only change the starting point.
    assert one.linear.weights == pytest.approx(other.linear.weights, rel=1e-6) and one.sigma == pytest.approx(other.sigma, rel=1e-6)


def test_without_cut_off_labels_it_is_least_squares(spark, sample):
    rows = table(spark, *sample)
    found, plain = fit_censored(rows, ["f0", "f1"], "y", -1e6, 1e6), fit_least_squares(rows, ["f0", "f1"], "y")
    assert [*found.linear.weights, found.linear.intercept] == pytest.approx([*plain.weights, plain.intercept], rel=1e-8)
    assert found.sigma == pytest.approx(np.std(sample[1] - sample[0] @ plain.weights))


def test_no_unique_maximum(spark, sample):
    x, y = sample[0][:60], sample[1][:60]
    fit = lambda x, y, low=8.0, high=25.0: fit_censored(table(spark, x, y), [f"f{i}" for i in range(x.shape[1])], "y", low, high)
    assert fit(np.column_stack([x, x @ [1, 2]]), y) is None
    assert fit(np.column_stack([x, np.ones(60)]), y) is None
    assert fit(x, np.full(60, 25.0)) is None
    assert fit(x, x @ [1, 0.01], -1e6, 1e6) is None
    # All rows with the flag lie at the upper limit, so its weight could grow for ever.
    flag = (np.arange(60) % 5 == 0).astype(float)
    assert fit(np.column_stack([x, flag]), np.where(flag > 0, 25.0, np.clip(y, 8, 24))) is None
    assert fit_censored(table(spark, x, y).limit(0), ["f0", "f1"], "y", 8.0, 25.0) is None


def test_far_tail():
    u = np.array([-300.0, -20.0, -6.0001, -5.9999, 0.0, 3.0, 40.0])
    value, slope = log_normal_tail(u)
    assert value[4:] == pytest.approx([math.log(0.5), math.log(NORMAL.cdf(3)), 0]) and value[2:4] == pytest.approx(math.log(NORMAL.cdf(-6)), rel=1e-4)
    step = 1e-5
    assert slope == pytest.approx((log_normal_tail(u + step)[0] - log_normal_tail(u - step)[0]) / (2 * step), rel=1e-5, abs=1e-9)
    assert value[0] == pytest.approx(-45000 - math.log(300 * math.sqrt(2 * math.pi)), rel=1e-8)


def test_capped_tracts(spark, sf01):
    rows = housing_features.capped_value_fit(spark, sf01).collect()
    assert [r.term for r in rows] == [*TRACT_FEATURES, "intercept", "sigma"]
    assert all(r.weight is not None and math.isfinite(r.weight) for r in rows) and rows[-1].weight > 0

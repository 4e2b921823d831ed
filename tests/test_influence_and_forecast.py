"""Influence of tracts, extended forest and weekly forecast: against numpy, or by what must hold for any data."""

import numpy as np
import pytest

from tablelearn.operators.linear import influence, moments
from tablelearn.plans import housing, housing_features, incident_places, passenger_features, passengers
from tablelearn.sources.tables import TRACT_FEATURES


def test_influence_equals_the_hat_matrix(spark, sf01):
    rows = housing.with_part(housing.usable_tracts(housing.tracts(spark, sf01))).filter("part = 'train'").toPandas().set_index("tract_id")
    a = np.column_stack([np.ones(len(rows)), rows[TRACT_FEATURES].to_numpy(float)])
    y = rows["medv"].to_numpy(float)
    h = np.einsum("ij,jk,ik->i", a, np.linalg.inv(a.T @ a), a)
    error = y - a @ np.linalg.lstsq(a, y, rcond=None)[0]
    student = error / np.sqrt((error**2).sum() / (len(y) - 14) * (1 - h))
    found = housing_features.influential_tracts(spark, sf01).toPandas().set_index("tract_id").loc[rows.index]
    assert len(found) == len(rows) and found["leverage"].sum() == pytest.approx(14)
    for name, values in {"residual": error, "leverage": h, "studentized_residual": student, "cooks_distance": student**2 * h / (14 * (1 - h))}.items():
        np.testing.assert_allclose(found[name], values, rtol=1e-5, atol=1e-8)


def test_influence_without_a_unique_fit(spark):
    # b is twice a; in the second table one row alone decides the weight of b; the third is fitted exactly.
    same = spark.createDataFrame([(float(i), 2.0 * i, float(i % 3)) for i in range(9)], "a double, b double, y double")
    row = influence(same, moments(same, ["a", "b", "y"]), ["a", "b"], "y").first()
    assert row.residual is not None and row.leverage is None and row.cooks_distance is None
    alone = spark.createDataFrame([(float(i), float(i == 4), float(i % 3)) for i in range(9)], "a double, b double, y double")
    found = {r.a: r for r in influence(alone, moments(alone, ["a", "b", "y"]), ["a", "b"], "y").collect()}
    assert found[4.0].leverage == pytest.approx(1) and found[4.0].cooks_distance is None and found[3.0].cooks_distance is not None


def test_extended_forest_beside_the_standard_one(spark, sf01):
    found = {r.feature_set: r for r in passenger_features.extended_forest(spark, sf01).collect()}
    alone = passengers.holdout_auc(spark, sf01).first()
    assert (found["standard"].feature_count, found["extended"].feature_count) == (6, 12)
    assert all((r.train_rows, r.test_rows) == (alone.train_rows, alone.test_rows) for r in found.values())
    assert found["standard"].auc == pytest.approx(alone.auc, abs=1e-9) and found["extended"].auc > 0.7


def test_weekly_forecast_equals_least_squares(spark, sf01):
    found = incident_places.weekly_forecast(spark, sf01).toPandas()
    counts = incident_places.weekly_counts(incident_places.latest(incident_places.incidents(spark, sf01))).toPandas()
    table = counts.pivot(index="week", columns="pddistrict", values="incidents").sort_index()
    assert len(table) == 260 and (found.groupby("pddistrict").size() == 51).all() and found["pddistrict"].nunique() == table.shape[1]
    values, weeks = table.to_numpy(float), list(table.index)
    start, end = weeks.index(incident_places.FIT_FROM), weeks.index(incident_places.FORECAST_FROM)
    inputs = lambda w: np.column_stack([np.ones(values.shape[1]), *[values[w - k] for k in incident_places.LAGS]])
    weights = np.linalg.lstsq(np.vstack([inputs(w) for w in range(start, end)]), values[start:end].ravel(), rcond=None)[0]
    forecast = found.pivot(index="week", columns="pddistrict", values="forecast").sort_index()[table.columns].to_numpy()
    np.testing.assert_allclose(forecast, np.array([inputs(w) @ weights for w in range(end, len(weeks))]), rtol=1e-6)

"""Ordinary least squares with an intercept.

The fit needs only the feature means and the covariance matrix of features and
label.  Spark computes them as vector aggregates (partial sums are combined
map-side), and the driver solves a system the size of the feature count, for as
many sets of features as a job asks for.  The solve drops collinear directions,
which gives the minimum-norm solution.  Predictions are a plain column expression
``b + sum(w_j * x_j)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    rows: int

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for name, w in zip(self.features, self.weights):
            expr = expr + F.lit(w) * F.col(name).cast("double")
        return expr

    def terms(self, spark: SparkSession) -> DataFrame:
        """One row per term: the features in order, then ``intercept``."""
        rows = [(f, float(w)) for f, w in zip(self.features, self.weights)]
        rows.append(("intercept", float(self.intercept)))
        schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the terms, with their positions, as a one-file Parquet table."""
        rows = [(i, f, float(w)) for i, (f, w) in enumerate(zip(self.features, self.weights))]
        rows.append((len(rows), "intercept", float(self.intercept)))
        schema = "position int, term string, weight double"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        rows = spark.read.parquet(path).orderBy("position").collect()
        feats = [r for r in rows if r["term"] != "intercept"]
        intercept = next(r["weight"] for r in rows if r["term"] == "intercept")
        return LinearModel(
            tuple(r["term"] for r in feats), tuple(r["weight"] for r in feats), intercept, -1
        )


def _solve(cov: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimum-norm solution; rank is judged on correlations, so a feature's unit does not matter."""
    scale = np.sqrt(np.diag(cov))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(cov / np.outer(scale, scale))
    kept = values > 1e-10 * max(1.0, values[-1]) if len(values) else values > 0
    weights = vectors[:, kept] @ (vectors[:, kept].T @ (target / scale) / values[kept]) / scale
    # Directions that change no prediction, in the features' own units.
    free = np.linalg.qr(vectors[:, ~kept] / scale[:, None])[0]
    return weights - free @ (free.T @ weights)


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance of some columns: all that least squares needs of the data."""

    columns: tuple[str, ...]
    rows: int
    means: np.ndarray
    cov: np.ndarray

    def fit(self, features: Sequence[str], label: str) -> LinearModel:
        """Least squares of ``label`` on any of the columns; no further pass over the data."""
        at, y = [self.columns.index(f) for f in features], self.columns.index(label)
        weights = _solve(self.cov[np.ix_(at, at)], self.cov[at, y])
        intercept = float(self.means[y] - weights @ self.means[at])
        return LinearModel(tuple(features), tuple(float(w) for w in weights), intercept, self.rows)

    def inverse(self, features: Sequence[str]) -> np.ndarray | None:
        """Inverse covariance of some columns; None if one is constant or they are collinear."""
        at = [self.columns.index(f) for f in features]
        cov = self.cov[np.ix_(at, at)]
        scale = np.sqrt(np.diag(cov))
        if not scale.all() or np.linalg.eigvalsh(cov / np.outer(scale, scale))[0] < 1e-10:
            return None
        return np.linalg.inv(cov / np.outer(scale, scale)) / np.outer(scale, scale)

    def squared_error(self, model: LinearModel, label: str) -> float:
        """Mean squared error of a model on the rows behind these moments."""
        at, y = [self.columns.index(f) for f in model.features], self.columns.index(label)
        change = np.zeros(len(self.columns))
        change[at], change[y] = model.weights, -1.0
        return max(0.0, float(change @ self.cov @ change)) + float(change @ self.means + model.intercept) ** 2


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Moments of numeric columns, as one vector aggregate each for means and correlations."""
    vector = lambda values: array_to_vector(F.array(*values)).alias("v")
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    names = data.columns
    stats = data.select(Summarizer.metrics("count", "mean", "std").summary(vector([F.col(c) for c in names])).alias("s")).first()["s"]
    rows = int(stats["count"]) if stats else 0
    if not rows:
        raise ValueError("no rows")
    means, std = stats["mean"].toArray(), stats["std"].toArray()
    cov = np.zeros((len(names), len(names)))
    if rows > 1 and std.any():
        # Standard units keep the sums exact for columns of any size.
        unit = [(F.col(c) - F.lit(float(m))) / F.lit(float(d or 1.0)) for c, m, d in zip(names, means, std)]
        corr = np.nan_to_num(Correlation.corr(data.select(vector(unit)), "v").first()[0].toArray())
        cov = corr * np.outer(std, std) * (rows - 1) / rows
    return Moments(tuple(columns), rows, means, cov)


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Least squares of ``label`` on ``features`` with an intercept and no penalty."""
    return moments(df, [*features, label]).fit(features, label)


def two_sided_p(t: float, freedom: int) -> float:
    """Probability of a value at least as far from 0 as ``t`` under Student's t.

    This is the regularised incomplete beta function, by its continued fraction.
    """
    if freedom > 10_000_000:  # normal to more digits than the beta function would keep
        return math.erfc(abs(t) / math.sqrt(2))
    a, b, x, rest = freedom / 2, 0.5, freedom / (freedom + t * t), t * t / (freedom + t * t)
    if not x or not rest:
        return x
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(rest))
    if x > (a + 1) / (a + b + 2):
        return 1.0 - front * _beta_fraction(b, a, rest) / b
    return front * _beta_fraction(a, b, x) / a


def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / ...)), evaluated from its far end."""
    value = 1.0
    for m in range(200 + 2 * int(math.sqrt(a + b)), 0, -1):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        value = 1.0 + odd / (1.0 + even / value)
    return 1.0 / value


def significance(fitted: Moments, features: Sequence[str], label: str) -> list[tuple]:
    """(term, weight, std_error, t_value, p_value, vif) of each feature, then of the intercept.

    All but the weight are None if rows are too few or features collinear.
    """
    model = fitted.fit(features, label)
    at = [fitted.columns.index(f) for f in features]
    terms = [*zip(features, model.weights), ("intercept", model.intercept)]
    freedom = fitted.rows - len(features) - 1
    cov, means = fitted.cov[np.ix_(at, at)], fitted.means[at]
    inverse = fitted.inverse(features)
    if freedom <= 0 or inverse is None:
        return [(term, weight, None, None, None, None) for term, weight in terms]
    noise = fitted.squared_error(model, label) * fitted.rows / freedom
    errors = np.sqrt(noise / fitted.rows * np.append(np.diag(inverse), 1.0 + means @ inverse @ means)).tolist()
    inflation = [*np.maximum(1.0, np.diag(inverse) * np.diag(cov)).tolist(), None]
    out = []
    for (term, weight), error, vif in zip(terms, errors, inflation):
        t = weight / error if error else None
        out.append((term, weight, error, t, None if t is None else round(two_sided_p(t, freedom), 6), vif))
    return out


def influence(rows: DataFrame, fitted: Moments, features: Sequence[str], label: str) -> DataFrame:
    """Add how strongly each row that was fitted on pulls the fit: residual, leverage, studentized_residual and cooks_distance.

    Leverage needs the moments alone, so every row is judged by an expression over its own
    columns.  All but the residual are NULL if rows are too few or features collinear, the
    last two also where the fit is exact or a row alone decides a weight.
    """
    model, inverse, size = fitted.fit(features, label), fitted.inverse(features), len(features) + 1
    rows = rows.withColumn("residual", F.col(label) - model.prediction())
    nothing = F.lit(None).cast("double")
    if inverse is None or fitted.rows <= size:
        return rows.withColumns({"leverage": nothing, "studentized_residual": nothing, "cooks_distance": nothing})
    means = [float(fitted.means[fitted.columns.index(f)]) for f in features]
    # In these directions the covariance is the identity, so the distance from the centre is a sum of squares.
    directions = np.linalg.cholesky(inverse).T
    centred = [F.col(f).cast("double") - F.lit(m) for f, m in zip(features, means)]
    parts = [sum((F.lit(float(w)) * x for w, x in zip(line[i:], centred[i:])), F.lit(0.0)) for i, line in enumerate(directions)]
    rows = rows.withColumn("leverage", F.least(F.lit(1.0), (1.0 + sum((p * p for p in parts), F.lit(0.0))) / float(fitted.rows)))
    noise = math.sqrt(fitted.squared_error(model, label) * fitted.rows / (fitted.rows - size))
    left = F.when(1.0 - F.col("leverage") >= 1e-9, 1.0 - F.col("leverage"))
    rows = rows.withColumn("studentized_residual", F.col("residual") / (F.lit(noise or None).cast("double") * F.sqrt(left)))
    return rows.withColumn("cooks_distance", F.col("studentized_residual") ** 2 * F.col("leverage") / (size * left))

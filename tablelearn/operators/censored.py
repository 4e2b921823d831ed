"""Linear regression on labels that are cut off at a lower and an upper limit.

A label at a limit says only that the true value lies there or beyond.  The fit
maximises the likelihood of all rows: the normal density at each exact label and the
probability of lying beyond the limit for each other one.  Divided by the error's
standard deviation, the weights make this a concave function, so Newton's steps reach
its one maximum.  Exact rows enter through their moments, which are summed once; only
rows at a limit are read again in each step, and a step sends one sum per pair of
features to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.linear import LinearModel, Moments, moments

STEPS = 100
#: Smallest error and curvature, in units of the label's spread, that still count as a maximum.
LEAST_ERROR, LEAST_CURVATURE = 1e-6, 1e-10

_erfc = np.frompyfunc(math.erfc, 1, 1)


@dataclass(frozen=True)
class CensoredModel:
    linear: LinearModel
    sigma: float


def log_normal_tail(u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the standard normal distribution function at u, and its derivative."""
    log_density = -u * u / 2 - math.log(2 * math.pi) / 2
    far = u < -6
    x = np.where(far, -u, 6.0)
    fraction = x
    for k in range(60, 0, -1):  # density over tail probability, as a continued fraction
        fraction = x + k / fraction
    near = np.log(_erfc(np.where(far, 0.0, -u) / math.sqrt(2)).astype(float) / 2)
    value = np.where(far, log_density - np.log(fraction), near)
    return value, np.exp(log_density - value)


def _limit_sums(rows: DataFrame, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log likelihood of the rows at a limit, its gradient and its negated second derivatives."""
    size = len(theta)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            a = batch.column(0).flatten().to_numpy().reshape(-1, size)
            u = a @ theta
            value, slope = log_normal_tail(u)
            bend = np.maximum(slope * (u + slope), 0.0)
            total += np.concatenate(([value.sum()], slope @ a, ((a * bend[:, None]).T @ a).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    parts = rows.mapInArrow(partial, "sums array<double>").select(F.posexplode("sums").alias("at", "part"))
    total = np.zeros(1 + size + size * size)
    for at, value in parts.groupBy("at").agg(F.sum("part")).collect():
        total[at] = value
    return total[0], total[1 : 1 + size], total[1 + size :].reshape(size, size)


def _squares(exact: Moments, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Sums of products of (-1, -features, label) over the exact rows, in standard units."""
    mean, cov = (exact.means - centre) / spread, exact.cov / np.outer(spread, spread)
    one = np.concatenate(([1.0], mean))
    products = np.outer(one, one)
    products[1:, 1:] += cov
    sign = np.append(-np.ones(len(mean)), 1.0)
    return exact.rows * products * np.outer(sign, sign)


def fit_censored(rows: DataFrame, features: Sequence[str], label: str, low: float, high: float) -> CensoredModel | None:
    """Weights, intercept and standard deviation of the error; labels at or beyond a limit count as cut off there.

    None if there is no unique maximum: features are constant or collinear, no label is
    exact, or some weights fit the labels without any error.  ``rows`` is read several
    times, so pass a stored table.
    """
    columns, inside = [*features, label], (F.col(label) > low) & (F.col(label) < high)
    counts = rows.agg(F.count_if(inside), F.count_if(~inside)).first()
    if not counts[0]:
        return None
    whole = moments(rows, columns)
    if whole.inverse(features) is None:
        return None
    exact, n = moments(rows.filter(inside), columns), whole.rows
    centre, spread = whole.means, np.sqrt(np.diag(whole.cov))
    spread = np.where(spread > 0, spread, 1.0)
    squares = _squares(exact, centre, spread)

    unit = [(F.col(c).cast("double") - float(m)) / float(s) for c, m, s in zip(features, centre, spread)]
    limits = [F.lit(float((limit - centre[-1]) / spread[-1])) for limit in (low, high)]
    below = F.array(F.lit(-1.0), *[-x for x in unit], limits[0])
    above = F.array(F.lit(1.0), *unit, -limits[1])
    beyond = rows.filter(~inside).select(F.when(F.col(label) <= low, below).otherwise(above).alias("a"))

    def likelihood(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, slope, bend = _limit_sums(beyond, theta) if counts[1] else (0.0, 0.0, 0.0)
        slope, bend = slope - squares @ theta, bend + squares
        slope[-1] += exact.rows / theta[-1]
        bend[-1, -1] += exact.rows / theta[-1] ** 2
        return value + exact.rows * math.log(theta[-1]) - theta @ squares @ theta / 2, slope, bend

    # Least squares that takes the limits for exact values is a good start.
    start = whole.fit(features, label)
    error = max(math.sqrt(whole.squared_error(start, label)) / spread[-1], 1e-3)
    theta = np.array([0.0, *(np.array(start.weights) * spread[:-1] / spread[-1]), 1.0]) / error
    at, best, step = theta, -math.inf, np.zeros(len(theta))
    for _ in range(STEPS):
        value, slope, bend = likelihood(theta)
        if value < best - 1e-12 * abs(best):
            step = step / 2
            theta = at + step
            continue
        if theta[-1] * LEAST_ERROR > 1 or np.linalg.eigvalsh(bend / n)[0] < LEAST_CURVATURE:
            return None
        at, best, step = theta, value, np.linalg.solve(bend, slope)
        if slope @ step < 1e-18 * n:
            break
        while at[-1] + step[-1] <= 0:
            step = step / 2
        theta = at + step
    else:
        return None
    sigma = spread[-1] / at[-1]
    weights = at[1:-1] * sigma / spread[:-1]
    intercept = float(centre[-1] + at[0] * sigma - weights @ centre[:-1])
    return CensoredModel(LinearModel(tuple(features), tuple(weights.tolist()), intercept, n), float(sigma))

"""Column profiles, approximate quantiles and distinct-count estimates.

Each profile is one aggregation pass over the table: many aggregate
expressions side by side, combined map-side, then the one-row result is
turned into one row per column with ``stack``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _usable(c: str, dtype: T.DataType) -> Column:
    """The value when neither NULL nor NaN, else NULL."""
    col = F.col(c).cast("double")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def _unpivot(row_df: DataFrame, names: Sequence[str], metrics: Sequence[str], name_col: str) -> DataFrame:
    """Turn one wide row (``<metric>__<i>``) into one row per name."""
    parts = []
    for i, name in enumerate(names):
        parts.append(F.struct(F.lit(name).alias(name_col), *[F.col(f"{m}__{i}").alias(m) for m in metrics]))
    return row_df.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: row_count, nulls, nans, mean, stddev (n - 1), min, max.

    Statistics cover values neither NULL nor NaN and are NULL when there are
    none (stddev also with one value).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        v = _usable(c, types[c])
        is_nan = F.isnan(F.col(c).cast("double")) if isinstance(types[c], (T.DoubleType, T.FloatType)) else F.lit(False)
        aggs += [
            F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"nulls__{i}"),
            F.sum(F.when(F.col(c).isNotNull() & is_nan, 1).otherwise(0)).cast("long").alias(f"nans__{i}"),
            F.avg(v).alias(f"mean__{i}"),
            F.stddev_samp(v).alias(f"stddev__{i}"),
            F.min(v).alias(f"min__{i}"),
            F.max(v).alias(f"max__{i}"),
        ]
    wide = df.agg(*aggs)
    metrics = ["nulls", "nans", "mean", "stddev", "min", "max"]
    wide = wide.select(
        "rows", *[F.col(f"{m}__{i}") for i in range(len(columns)) for m in metrics]
    )
    parts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").cast("long").alias("row_count"),
            *[F.col(f"{m}__{i}").alias(m) for m in metrics],
        )
        for i, c in enumerate(columns)
    ]
    out = wide.select(F.explode(F.array(*parts)).alias("r")).select("r.*")
    return out.withColumn(
        "stddev", F.when(~F.isnan("stddev"), F.col("stddev"))
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: row_count, missing (NULL, NaN or blank text) and distinct
    non-missing values (text compared exactly as stored).

    Distinct values are counted exactly, one shuffle per column's distinct
    values; the counts are model-sized per column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        dtype = types[c]
        if isinstance(dtype, T.StringType):
            missing = col.isNull() | (F.btrim(col, F.lit(" \t\n\u000b\f\r")) == "")
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            missing = col.isNull() | F.isnan(col)
        else:
            missing = col.isNull()
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias(f"missing__{i}"))
        aggs.append(F.count_distinct(F.when(~missing, col)).cast("long").alias(f"distinct_values__{i}"))
    wide = df.agg(*aggs)
    parts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").cast("long").alias("row_count"),
            F.col(f"missing__{i}").alias("missing"),
            F.col(f"distinct_values__{i}").alias("distinct_values"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 10000,
    group_by: Sequence[str] = (),
    name_col: str = "column_name",
    value_col: str = "value",
) -> DataFrame:
    """Approximate quantiles per column (and group) with ``percentile_approx``.

    The result for p is a stored value whose rank is within ``n / accuracy``
    of ``ceil(p * n)``.  NULL and NaN are ignored.  Each group keeps one
    Greenwald-Khanna summary per column, merged map-side, so memory does
    not grow with the row count.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [
        F.percentile_approx(_usable(c, types[c]), ps, accuracy).alias(f"q__{i}")
        for i, c in enumerate(columns)
    ]
    wide = df.groupBy(*group_by).agg(*aggs)
    parts = []
    for i, c in enumerate(columns):
        for j, p in enumerate(probabilities):
            parts.append(
                F.struct(
                    F.lit(c).alias(name_col),
                    F.lit(float(p)).alias("p"),
                    F.col(f"q__{i}")[j].cast("double").alias(value_col),
                )
            )
    return wide.select(*group_by, F.explode(F.array(*parts)).alias("r")).select(*group_by, "r.*")


def distinct_estimate(df: DataFrame, group_by: Sequence[str], value: str, log_size: int = 14) -> DataFrame:
    """Distinct non-NULL ``value`` count per group (NULL keys form their own group).

    One theta sketch per group of at most ``2 ** log_size`` hashes: exact while a
    group has fewer distinct values, and within about 1 % beyond.  Sketches are
    combined map-side.  Returns ``group_by..., rows, distinct``.
    """
    sketch = F.call_function("theta_sketch_agg", F.col(value), F.lit(log_size))
    counts = df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("rows"), sketch.alias("_sketch"))
    distinct = F.coalesce(F.call_function("theta_sketch_estimate", "_sketch"), F.lit(0))
    return counts.select(*group_by, F.col("rows").cast("long"), distinct.cast("long").alias("distinct"))

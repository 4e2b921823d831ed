"""Home-value regression on housing tracts.

Thirteen numeric features ``x1..x13`` predict the median value ``medv``.
Exact repeats count once (rows with an equal ``tract_id`` are copies); a tract
is usable when every feature and the label are neither NULL nor NaN.  Tracts
are split 70/30 by a keyed MD5 draw, least squares is fitted on the training
part, and the hold-out part is scored.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.operators import columns, dedup, metrics, profiles, sampling, validation
from tablelearn.operators.linear import LinearModel, fit_least_squares
from tablelearn.session import run_dir
from tablelearn.sources.tables import TRACT_FEATURES, read_table

LABEL = "medv"
KEY = "tract_id"
COLUMNS = TRACT_FEATURES + [LABEL]
QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _bad(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, T.DoubleType):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def tracts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tracts")


def _usable(types: dict):
    ok = None
    for c in COLUMNS:
        cond = ~_bad(c, types[c])
        ok = cond if ok is None else ok & cond
    return ok


def usable_tracts(raw: DataFrame) -> DataFrame:
    """Distinct tracts whose features and label are all present and not NaN."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    return dedup.distinct_by_key(raw, KEY).filter(_usable(types))


def with_part(df: DataFrame) -> DataFrame:
    return sampling.assign_parts(df, KEY, seed=sampling.SPLIT_SEED)


def split_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Training or hold-out part of every distinct tract, from the seed-100 draw."""
    ids = tracts(spark, base).select(KEY).distinct()
    return with_part(ids).select(KEY, "u", "part")


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """One feature vector per usable tract, with its label.  The features are
    every column but the key and the label, in stored order."""
    df = usable_tracts(tracts(spark, base))
    names = columns.feature_columns(df, LABEL, exclude=[KEY])
    vec = array_to_vector(F.array(*[F.col(c).cast("double") for c in names]))
    return df.select(KEY, LABEL, vec.alias("features"))


def fit(spark: SparkSession, base: str) -> LinearModel:
    train = with_part(usable_tracts(tracts(spark, base))).filter(F.col("part") == "train")
    return fit_least_squares(train, TRACT_FEATURES, LABEL)


def linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Weights and intercept of least squares on the training tracts; the
    model is saved and the returned table is read back from it."""
    out = run_dir(spark, "housing_linear_fit", base)
    fit(spark, base).save(spark, f"{out}/model")
    return spark.read.parquet(f"{out}/model").orderBy("position").select("term", "weight")


def scored(spark: SparkSession, base: str, model: LinearModel) -> DataFrame:
    df = with_part(usable_tracts(tracts(spark, base)))
    pred = model.prediction()
    return df.select(KEY, "part", LABEL, pred.alias("prediction"))


def value_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Every usable tract scored by the saved model, with its part and residual."""
    out = run_dir(spark, "housing_value_scoring", base)
    fit(spark, base).save(spark, f"{out}/model")
    model = LinearModel.load(spark, f"{out}/model")
    scores = scored(spark, base, model).withColumn("residual", F.col(LABEL) - F.col("prediction"))
    scores.write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def holdout_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predictions for the hold-out tracts; written to a table and previewed."""
    out = run_dir(spark, "housing_holdout_predictions", base)
    model = fit(spark, base)
    preds = scored(spark, base, model).filter(F.col("part") == "test").select(KEY, LABEL, "prediction")
    preds.write.parquet(f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    columns.preview(result, KEY)
    return result


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows the regression cannot use, with reasons and bad columns."""
    raw = tracts(spark, base)
    checks, output = _row_checks(raw)
    return validation.flag_rows(raw, checks, output, by_output=True).select(KEY, "reasons", "bad_columns")


def _row_checks(raw: DataFrame):
    types = {f.name: f.dataType for f in raw.schema.fields}
    features_null = [F.col(c).isNull() for c in TRACT_FEATURES]
    features_nan = [F.isnan(c) for c in TRACT_FEATURES if isinstance(types[c], T.DoubleType)]
    checks = [
        ("missing_feature", _any(features_null)),
        ("nan_feature", _any(features_nan)),
        ("missing_label", _bad(LABEL, types[LABEL])),
    ]
    bad_columns = F.filter(
        F.array(*[F.when(_bad(c, types[c]), F.lit(c)) for c in sorted(COLUMNS)]), lambda x: x.isNotNull()
    )
    return checks, [KEY, bad_columns.alias("bad_columns")]


def _any(conds):
    out = None
    for c in conds:
        out = c if out is None else out | c
    return F.coalesce(out, F.lit(False))


def housing_validation(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "housing_validation", base)
    quarantine(spark, base).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def value_regression(spark: SparkSession, base: str) -> DataFrame:
    """The regression job: quarantine unusable rows, fit on 70%, save the
    weights, score the other 30% and write the metrics row."""
    out = run_dir(spark, "housing_value_regression", base)
    raw = tracts(spark, base)
    # One shuffle: distinct rows with their copy counts feed both the
    # quarantine and the model, read back from storage.
    validation.count_copies(raw).write.parquet(f"{out}/distinct_rows")
    counted = spark.read.parquet(f"{out}/distinct_rows")
    checks, output = _row_checks(raw)
    validation.flag_counted(counted, checks, output).select(KEY, "reasons", "bad_columns").write.parquet(
        f"{out}/quarantine"
    )
    types = {f.name: f.dataType for f in raw.schema.fields}
    rows = with_part(counted.filter(_usable(types)).drop(validation.COPIES))
    model = fit_least_squares(rows.filter(F.col("part") == "train"), TRACT_FEATURES, LABEL)
    model.save(spark, f"{out}/model")
    test = rows.filter(F.col("part") == "test").select(KEY, LABEL, model.prediction().alias("prediction"))
    m = metrics.regression_metrics(test, LABEL, "prediction")
    row = m.select(
        F.lit(model.rows).cast("long").alias("train_rows"),
        F.col("rows").cast("long").alias("test_rows"),
        "mae",
        "rmse",
        "r2",
    )
    row.write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def mean_baseline_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out error of predicting the training mean for every test tract."""
    df = with_part(usable_tracts(tracts(spark, base)))
    train_mean = df.filter(F.col("part") == "train").agg(F.avg(LABEL)).first()[0]
    test = df.filter(F.col("part") == "test").withColumn("train_mean", F.lit(train_mean).cast("double"))
    m = metrics.regression_metrics(test, LABEL, "train_mean")
    return m.select(F.lit(train_mean).cast("double").alias("train_mean"), "mae", "rmse", "r2")


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing counts and basic statistics of every feature and the label."""
    return profiles.numeric_profile(tracts(spark, base), COLUMNS)


def value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles of every feature and the label (rank error 1e-4 * n)."""
    return profiles.approx_quantiles(tracts(spark, base), COLUMNS, QUANTILE_PROBABILITIES, accuracy=10000)


RESIDUAL_PROBABILITIES = [0.05, 0.25, 0.5, 0.75, 0.95]


def residual_profile(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out residuals (value minus prediction) of the regression, profiled
    per value of the highway-access index ``x9``: row count, mean residual and
    approximate residual quantiles (rank error at most n / 10,000 per group).
    Shows where the linear model under- or over-predicts.  Each group keeps one
    bounded quantile summary merged map-side, so a hot index value costs no
    more memory than a rare one."""
    model = fit(spark, base)
    df = with_part(usable_tracts(tracts(spark, base))).filter(F.col("part") == "test")
    resid = df.select("x9", (F.col(LABEL) - model.prediction()).alias("residual"))
    ps = F.array(*[F.lit(p) for p in RESIDUAL_PROBABILITIES])
    wide = resid.groupBy("x9").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("residual").alias("mean_residual"),
        F.percentile_approx("residual", ps, 10000).alias("q"),
    )
    return wide.select(
        "x9", "test_rows", "mean_residual", F.posexplode("q").alias("i", "residual")
    ).select("x9", "test_rows", "mean_residual", ps[F.col("i")].alias("p"), "residual")

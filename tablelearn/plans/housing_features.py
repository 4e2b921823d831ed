"""Which features and tracts shape the home-value regression: ablation, significance, influence and capped values.

Least-squares fits of a job are solved from the moments of one pass over the training tracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import columns
from tablelearn.operators.censored import fit_censored
from tablelearn.operators.linear import influence, moments, significance
from tablelearn.plans.housing import KEY, LABEL, tracts, usable_tracts, with_part
from tablelearn.session import run_dir
from tablelearn.sources.tables import TRACT_FEATURES

#: Home values are recorded as these limits where they lie beyond them.
LOWEST, HIGHEST = 5.0, 50.0


def _parts(spark: SparkSession, base: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Training and hold-out tracts, written once because a job reads them several times."""
    out = run_dir(spark, job, base)
    with_part(usable_tracts(tracts(spark, base))).drop("u").write.parquet(f"{out}/tracts")
    rows = spark.read.parquet(f"{out}/tracts")
    return rows.filter("part = 'train'").drop("part"), rows.filter("part = 'test'").drop("part")


def feature_sets(table: DataFrame) -> dict[str, list[str]]:
    """All feature columns of a table, all but each one, and the first 1, 2, ... of them."""
    names = columns.exclude_columns(table, [KEY, LABEL]).columns
    sets = {"all": names} | {f"without_{name}": columns.exclude_columns(table, [KEY, LABEL, name]).columns for name in names}
    return sets | {f"first_{k}": columns.slice_columns(table.select(*names), 0, k).columns for k in range(1, len(names))}


def feature_ablation(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out error of the regression without each column, and with the first k columns only."""
    train, test = _parts(spark, base, "housing_feature_ablation")
    sets = feature_sets(train)
    fitted = moments(train, [*sets["all"], LABEL])
    models = {name: fitted.fit(features, LABEL) for name, features in sets.items()}
    errors = [F.col(LABEL) - model.prediction() for model in models.values()]
    # The hold-out tracts are read once for all models.
    sums = test.agg(F.var_pop(LABEL).alias("spread"), F.array(*[F.avg(F.abs(e)) for e in errors]).alias("mae"), F.array(*[F.avg(e * e) for e in errors]).alias("mse")).first()
    rows = []
    for (name, model), mae, mse in zip(models.items(), sums["mae"], sums["mse"]):
        r2 = 1.0 - mse / sums["spread"] if sums["spread"] else None
        rows.append((name, len(model.features), fitted.squared_error(model, LABEL) ** 0.5, mae, None if mse is None else mse**0.5, r2))
    return spark.createDataFrame(rows, "feature_set string, feature_count int, train_rmse double, mae double, rmse double, r2 double")


def weight_significance(spark: SparkSession, base: str) -> DataFrame:
    """Standard error, t value, p value and variance inflation of each weight of the regression."""
    train = with_part(usable_tracts(tracts(spark, base))).filter(F.col("part") == "train")
    rows = significance(moments(train, [*TRACT_FEATURES, LABEL]), TRACT_FEATURES, LABEL)
    return spark.createDataFrame(rows, "term string, weight double, std_error double, t_value double, p_value double, vif double")


def influential_tracts(spark: SparkSession, base: str) -> DataFrame:
    """Residual, leverage and Cook's distance of every training tract: a doubtful tract with
    a high distance is worth a check before it distorts the weights."""
    train, _ = _parts(spark, base, "housing_influential_tracts")
    judged = influence(train, moments(train, [*TRACT_FEATURES, LABEL]), TRACT_FEATURES, LABEL)
    return judged.select(KEY, "residual", "leverage", "studentized_residual", "cooks_distance")


def capped_value_fit(spark: SparkSession, base: str) -> DataFrame:
    """Weights of the regression, and the error's standard deviation, if values at the limits
    count as "at least" and "at most" and so no longer flatten the weights.

    Every weight is NULL if the training tracts leave more than one best answer, or none."""
    train, _ = _parts(spark, base, "housing_capped_value_fit")
    model = fit_censored(train, TRACT_FEATURES, LABEL, LOWEST, HIGHEST)
    weights = [*model.linear.weights, model.linear.intercept, model.sigma] if model else [None] * (len(TRACT_FEATURES) + 2)
    return spark.createDataFrame(list(zip([*TRACT_FEATURES, "intercept", "sigma"], weights)), "term string, weight double")

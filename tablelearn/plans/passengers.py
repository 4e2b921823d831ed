"""Passenger survival: impute age, index gender, train a random forest and
score it with ROC AUC, plus the data checks around it.

Exact repeats count once (rows with an equal ``passenger_id`` are copies).
Gender is trimmed and lower-cased; passengers without a gender or a fare are
left out of the models.  Features, in this order: pclass, sibsp, parch, fare,
age_imputed (mean of the known ages), gender_index (falling count, ties
alphabetical, treated as categorical by the forest).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.text import clean_trim
from tablelearn.operators import columns, dedup, features, metrics, profiles, sampling, validation
from tablelearn.session import run_dir
from tablelearn.sources.tables import read_table

KEY = "passenger_id"
LABEL = "survived"
FEATURES = ["pclass", "sibsp", "parch", "fare", "age_imputed", "gender_index"]
NUMERIC = ["pclass", "age", "sibsp", "parch", "fare"]
FARE_PROBABILITIES = [0.1, 0.25, 0.5, 0.75, 0.9]
TREES = 20
DEPTH = 5
BINS = 32
SEED = 42


def passengers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "passengers")


def normalized_gender() -> F.Column:
    g = F.lower(clean_trim("gender"))
    return F.when(g != "", g)


def distinct_passengers(raw: DataFrame) -> DataFrame:
    return dedup.distinct_by_key(raw, KEY).withColumn("gender_norm", normalized_gender())


def staged_passengers(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Distinct passengers written once under ``out`` and read back, so the
    quarantine, the fitted stages, the forest and the scoring of one run share
    a single dedup shuffle instead of each recomputing it."""
    distinct_passengers(passengers(spark, base)).write.parquet(f"{out}/distinct")
    return spark.read.parquet(f"{out}/distinct")


def usable(df: DataFrame) -> DataFrame:
    """Passengers the models can use: a gender and a fare."""
    return df.filter(F.col("gender_norm").isNotNull() & F.col("fare").isNotNull())


def gender_indexer(df: DataFrame, handle_invalid: str = "error"):
    table = features.frequency_index(df, "gender_norm", "passengers", "gender_index")
    return features.indexer_from_table(
        table, "gender_norm", "gender_index", "gender_norm", "gender_index", handle_invalid=handle_invalid
    )


def prepare_stages(df: DataFrame, handle_invalid: str = "error") -> PipelineModel:
    """Imputer, gender index and assembler fitted on ``df``.  With
    ``handle_invalid="keep"`` a gender unseen in ``df`` gets its own index
    instead of failing, for scoring rows the stages were not fitted on."""
    imputer = features.fit_mean_imputer(df, "age", "age_imputed")
    indexer = gender_indexer(df, handle_invalid=handle_invalid)
    return PipelineModel(stages=[imputer, indexer, features.assembler(FEATURES)])


def age_impute(spark: SparkSession, base: str) -> DataFrame:
    """Missing ages filled with the mean known age; the fitted mean is saved."""
    out = run_dir(spark, "passenger_age_impute", base)
    df = distinct_passengers(passengers(spark, base))
    model = features.fit_mean_imputer(df, "age", "age_imputed")
    model.write().save(f"{out}/imputer")
    return model.transform(df).select(KEY, "age", "age_imputed")


def gender_index(spark: SparkSession, base: str) -> DataFrame:
    """Normalized gender numbered from 0 by falling count; the index is saved."""
    out = run_dir(spark, "passenger_gender_index", base)
    df = distinct_passengers(passengers(spark, base))
    indexer = gender_indexer(df, handle_invalid="keep")
    indexer.write().save(f"{out}/indexer")
    return indexer.transform(df).select(
        KEY,
        F.col("gender_norm").alias("gender"),
        F.when(F.col("gender_norm").isNotNull(), F.col("gender_index")).alias("gender_index"),
    )


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The six-value feature vector of each usable passenger."""
    df = usable(distinct_passengers(passengers(spark, base)))
    return prepare_stages(df).transform(df).select(KEY, LABEL, "features")


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values and distinct values per column of the distinct rows."""
    df = dedup.distinct_by_key(passengers(spark, base), KEY)
    return profiles.missing_profile(df)


def passenger_validation(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows the forest cannot use as stored, with the reasons."""
    out = run_dir(spark, "passenger_validation", base)
    raw = passengers(spark, base)
    norm = F.lower(clean_trim("gender"))
    checks = [
        ("bad_gender", F.coalesce(~norm.isin("male", "female"), F.lit(True))),
        ("gender_not_clean", norm.isin("male", "female") & ~F.col("gender").isin("male", "female")),
        ("bad_class", F.coalesce(~F.col("pclass").isin(1, 2, 3), F.lit(True))),
        ("no_fare", F.col("fare").isNull() | (F.col("fare") < 0)),
        ("no_age", F.col("age").isNull() | F.isnan("age")),
    ]
    flagged = validation.flag_rows(raw, checks, [KEY], by_output=True)
    flagged.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def fare_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate fare quantiles per class (rank error at most 1e-4 * n)."""
    df = dedup.distinct_by_key(passengers(spark, base), KEY)
    q = profiles.approx_quantiles(df, ["fare"], FARE_PROBABILITIES, accuracy=10000, group_by=["pclass"],
                                  value_col="fare_q")
    return q.filter(F.col("fare_q").isNotNull()).select("pclass", "p", "fare_q")


def feature_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of each numeric column used alone as the survival score."""
    df = dedup.distinct_by_key(passengers(spark, base), KEY).persist()
    rows = []
    for c in NUMERIC:
        col = F.col(c).cast("double")
        used = df.filter(col.isNotNull() & ~F.isnan(col)).select(col.alias("score"), F.col(LABEL))
        counts = metrics.class_balance(used, LABEL).first()
        auc = metrics.roc_auc(used, "score", LABEL)
        rows.append((c, int(counts["rows"]), int(counts["positives"] or 0), auc))
    df.unpersist()
    return spark.createDataFrame(rows, "feature string, row_count bigint, positives bigint, auc double")


# ---------------------------------------------------------------- forest

def forest() -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol=LABEL, numTrees=TREES, maxDepth=DEPTH, maxBins=BINS,
        impurity="gini", featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0, seed=SEED,
    )


def fit_forest(train: DataFrame, handle_invalid: str = "error") -> PipelineModel:
    """Imputer, gender index, assembler and forest fitted on ``train``."""
    prep = prepare_stages(train, handle_invalid)
    prepared = sampling.stable_layout(prep.transform(train).withColumn(LABEL, F.col(LABEL).cast("double")), KEY)
    model = forest().fit(prepared)
    return PipelineModel(stages=list(prep.stages) + [model])


def _of_class_1(vector: str) -> Column:
    """Class 1's entry; a model trained without survivors knows class 0 only."""
    return F.coalesce(F.get(vector_to_array(vector), F.lit(1)), F.lit(0.0))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df.withColumn(LABEL, F.col(LABEL).cast("double")))
    return scored.withColumn("p1", _of_class_1("probability")).withColumn(
        "score1", _of_class_1("rawPrediction")
    )


def survival_forest(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine rows without gender or fare, fit and save the forest
    pipeline on all usable passengers, and write its in-sample ROC AUC."""
    out = run_dir(spark, "passenger_survival_forest", base)
    df = staged_passengers(spark, base, out)
    df.filter(F.col("gender_norm").isNull() | F.col("fare").isNull()).drop("gender_norm").write.parquet(
        f"{out}/quarantine"
    )
    kept = usable(df)
    model = fit_forest(kept)
    model.write().save(f"{out}/model")
    scored = score(model, kept).persist()
    counts = metrics.class_balance(scored, LABEL).first()
    auc = metrics.roc_auc(scored, "score1", LABEL)
    scored.unpersist()
    row = metrics.one_row(spark, [("row_count", T.LongType(), int(counts["rows"])), ("auc", T.DoubleType(), auc)])
    row.write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def survival_scores(spark: SparkSession, base: str) -> DataFrame:
    """In-sample predictions and class-1 probabilities of the forest."""
    out = run_dir(spark, "passenger_survival_scores", base)
    kept = usable(staged_passengers(spark, base, out))
    model = fit_forest(kept)
    scored = score(model, kept).select(
        KEY,
        F.col(LABEL).cast("int").alias(LABEL),
        "age_imputed",
        "gender_index",
        F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0).alias("prediction"),
        F.col("p1").alias("probability"),
    )
    scored.write.parquet(f"{out}/scores")
    result = spark.read.parquet(f"{out}/scores")
    columns.preview(result, KEY)
    return result


def forest_fit(spark: SparkSession, base: str) -> DataFrame:
    """The forest's trees, one row per node, read back from the saved model."""
    out = run_dir(spark, "passenger_forest_fit", base)
    kept = usable(staged_passengers(spark, base, out))
    model = fit_forest(kept)
    model.stages[-1].write().save(f"{out}/forest")
    nodes = spark.read.parquet(f"{out}/forest/data")
    names = F.array(*[F.lit(f) for f in FEATURES])
    split = F.col("nodeData.split")
    leaf = F.col("nodeData.leftChild") < 0
    return nodes.select(
        F.col("treeID").alias("tree_id"),
        F.col("nodeData.id").alias("node_id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurity").alias("impurity"),
        F.col("nodeData.gain").alias("gain"),
        F.col("nodeData.rawCount").alias("rows"),
        F.when(~leaf, F.col("nodeData.leftChild")).alias("left_child"),
        F.when(~leaf, F.col("nodeData.rightChild")).alias("right_child"),
        F.when(~leaf, F.element_at(names, split.featureIndex + 1)).alias("feature"),
        F.when(~leaf & (split.numCategories < 0), split.leftCategoriesOrThreshold[0]).alias("threshold"),
        F.when(~leaf & (split.numCategories >= 0), split.leftCategoriesOrThreshold).alias("left_categories"),
    )


def _holdout(spark: SparkSession, base: str, name: str) -> tuple[DataFrame, int, int]:
    out = run_dir(spark, name, base)
    df = sampling.assign_parts(usable(staged_passengers(spark, base, out)), KEY)
    train = df.filter(F.col("part") == "train")
    test = df.filter(F.col("part") == "test")
    model = fit_forest(train, handle_invalid="keep")
    scored = score(model, test).select("score1", LABEL).persist()
    return scored, train.count(), scored.count()


def holdout_auc(spark: SparkSession, base: str) -> DataFrame:
    """Forest trained on 70% of passengers, exact ROC AUC on the other 30%."""
    scored, train_rows, test_rows = _holdout(spark, base, "passenger_holdout_auc")
    auc = metrics.roc_auc(scored, "score1", LABEL)
    scored.unpersist()
    return metrics.one_row(
        spark,
        [("train_rows", T.LongType(), train_rows), ("test_rows", T.LongType(), test_rows),
         ("auc", T.DoubleType(), auc)],
    )


def holdout_auc_binned(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out ROC AUC over at most 1,000 score bins, beside the exact value."""
    scored, _, test_rows = _holdout(spark, base, "passenger_holdout_auc_binned")
    binned = metrics.roc_auc(scored, "score1", LABEL, bins=1000)
    exact = metrics.roc_auc(scored, "score1", LABEL)
    scored.unpersist()
    return metrics.one_row(
        spark,
        [("test_rows", T.LongType(), test_rows), ("auc_binned", T.DoubleType(), binned),
         ("auc_exact", T.DoubleType(), exact)],
    )


def logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    """L2 logistic regression of survival on the six features, to convergence;
    the penalty is on standardized weights and the intercept is free."""
    out = run_dir(spark, "passenger_logistic_fit", base)
    df = usable(staged_passengers(spark, base, out))
    prepared = prepare_stages(df).transform(df).withColumn(LABEL, F.col(LABEL).cast("double"))
    lr = LogisticRegression(
        featuresCol="features", labelCol=LABEL, family="binomial", regParam=0.3, elasticNetParam=0.0,
        standardization=True, maxIter=1000, tol=1e-12,
    )
    model = lr.fit(prepared)
    model.write().save(f"{out}/model")
    rows = [(f, float(w)) for f, w in zip(FEATURES, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, weight double")


def forest_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Importance of each of the six features in the forest fitted on all
    usable passengers (mean impurity decrease, normalised to sum to 1)."""
    kept = usable(distinct_passengers(passengers(spark, base)))
    model = fit_forest(kept).stages[-1]
    values = model.featureImportances.toArray()
    rows = [(f, float(v)) for f, v in zip(FEATURES, values)]
    return spark.createDataFrame(rows, "feature string, importance double")


def survival_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Passengers, survivors and survival rate per class and normalized gender
    of the distinct passengers (an unknown gender is its own NULL group): the
    plain table the forest's feature importances should agree with."""
    df = distinct_passengers(passengers(spark, base))
    return df.groupBy("pclass", F.col("gender_norm").alias("gender")).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.sum(F.col(LABEL).cast("long")).alias("survivors"),
        F.avg(F.col(LABEL).cast("double")).alias("survival_rate"),
    )


FARE_QUARTILES = [0.25, 0.5, 0.75]


def fare_by_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Fare quartiles of survivors against non-survivors per class, over the
    distinct passengers with a known fare: passenger count, mean fare and the
    approximate first quartile, median and third quartile (rank error at most
    n / 10,000 per group).  Shows how much of the fare signal the class
    already explains.  Each group keeps one bounded quantile summary merged
    map-side, so a class holding most passengers costs no more memory than a
    small one."""
    df = dedup.distinct_by_key(passengers(spark, base), KEY)
    df = df.filter(F.col("fare").isNotNull() & ~F.isnan("fare"))
    ps = F.array(*[F.lit(p) for p in FARE_QUARTILES])
    wide = df.groupBy("pclass", LABEL).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.avg("fare").alias("mean_fare"),
        F.percentile_approx("fare", ps, 10000).alias("q"),
    )
    return wide.select(
        "pclass", LABEL, "passengers", "mean_fare",
        F.col("q")[0].alias("fare_q1"), F.col("q")[1].alias("fare_median"), F.col("q")[2].alias("fare_q3"),
    )

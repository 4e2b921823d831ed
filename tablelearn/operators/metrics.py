"""Evaluation metrics returned as DataFrames.

Regression metrics come from one aggregation pass.  Classification metrics
come from the confusion counts, a table of at most classes x classes rows.
ROC AUC uses MLlib's distributed evaluator, which sorts the distinct scores
across the cluster instead of ranking rows in one task.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, mae, rmse, r2 (SST about the evaluated rows' own mean; NULL if 0)."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop(F.col(label).cast("double")).alias("var"),
    )
    return stats.select(
        "rows",
        "mae",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"),
    )


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row per (label, prediction) pair that occurs, with its row count."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def class_report(confusion: DataFrame) -> DataFrame:
    """Per class: support, predicted, correct, precision (0.0 if never predicted)
    and recall (NULL if no support).  Input: ``label, prediction, row_count``."""
    support = confusion.groupBy(F.col("label").alias("cls")).agg(F.sum("row_count").alias("support"))
    predicted = confusion.groupBy(F.col("prediction").alias("cls")).agg(F.sum("row_count").alias("predicted"))
    correct = (
        confusion.filter(F.col("label") == F.col("prediction"))
        .groupBy(F.col("label").alias("cls"))
        .agg(F.sum("row_count").alias("correct"))
    )
    classes = support.select("cls").unionByName(predicted.select("cls")).distinct()
    joined = (
        classes.join(support, "cls", "left")
        .join(predicted, "cls", "left")
        .join(correct, "cls", "left")
        .fillna(0, ["support", "predicted", "correct"])
    )
    return joined.select(
        "cls",
        F.col("support").cast("long").alias("support"),
        F.col("predicted").cast("long").alias("predicted"),
        F.col("correct").cast("long").alias("correct"),
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0)).alias("precision"),
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"),
    )


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """One row: rows, accuracy, weighted_precision, weighted_recall.

    Weights are each true class's share of the rows; a class that is never
    predicted has precision 0.  Weighted recall always equals accuracy.
    """
    report = class_report(confusion)
    return report.agg(
        F.sum("support").alias("rows"),
        F.sum("correct").alias("_correct"),
        F.sum(F.col("support") * F.col("precision")).alias("_wp"),
        F.sum(F.col("support") * F.coalesce(F.col("recall"), F.lit(0.0))).alias("_wr"),
    ).select(
        F.col("rows").cast("long").alias("rows"),
        (F.col("_correct") / F.col("rows")).alias("accuracy"),
        (F.col("_wp") / F.col("rows")).alias("weighted_precision"),
        (F.col("_wr") / F.col("rows")).alias("weighted_recall"),
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Row count, positives and negatives of a 0/1 label in one pass."""
    y = F.col(label).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(y == 1.0, 1).otherwise(0)).alias("positives"),
        F.sum(F.when(y == 0.0, 1).otherwise(0)).alias("negatives"),
    )


def roc_auc(df: DataFrame, score: str, label: str, bins: int = 0) -> float | None:
    """Area under the ROC curve of ``score`` for ``label`` = 1.

    ``bins=0`` is exact: every distinct score is a point of the curve and
    tied scores get half credit.  ``bins > 0`` groups the sorted distinct
    scores into at most that many points.  None when a class is absent.
    """
    counts = class_balance(df, label).first()
    if not counts["positives"] or not counts["negatives"]:
        return None
    data = df.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=bins
    )
    return float(evaluator.evaluate(data))


def one_row(spark: SparkSession, fields: list[tuple[str, T.DataType, object]]) -> DataFrame:
    """A one-row DataFrame from already-computed scalars ``(name, type, value)``."""
    schema = T.StructType([T.StructField(name, dtype) for name, dtype, _ in fields])
    return spark.createDataFrame([tuple(value for _, _, value in fields)], schema)

"""Principal components of digit images, so that classifiers train on few values instead of 784."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.plans.digits import KEY, build_training_table
from tablelearn.session import run_dir

COMPONENTS = 50
#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-9


def fit_components(table: DataFrame, count: int = COMPONENTS) -> PipelineModel:
    """Centre the features on their means, then project them; one covariance matrix gives all components."""
    centre = StandardScaler(inputCol="features", outputCol="centred", withMean=True, withStd=False).fit(table)
    return PipelineModel(stages=[centre, PCA(k=count, inputCol="centred", outputCol="projected").fit(centre.transform(table))])


def pixel_components(spark: SparkSession, base: str) -> DataFrame:
    """Variance along each of the first 50 components of the training images.

    The components and means are saved, and every image of both splits is written
    with its component values.
    """
    out = run_dir(spark, "digit_pixel_components", base)
    table = build_training_table(spark, base, out)
    train = table.filter(F.col("split") == "train")
    fit_components(train).write().save(f"{out}/components")
    model = PipelineModel.load(f"{out}/components")
    shares = model.stages[1].explainedVariance.toArray().tolist()
    kept = [share for share in shares if share >= LEAST_SHARE]
    values = F.slice(vector_to_array("projected"), 1, len(kept))
    model.transform(table).select(KEY, "split", "label", values.alias("components")).write.parquet(f"{out}/images")
    total = float(train.select(Summarizer.variance(F.col("features")).alias("v")).first()["v"].toArray().sum())
    rows, reached = [], 0.0
    for number, share in enumerate(kept, 1):
        reached = min(1.0, reached + share)
        rows.append((number, share * total, share, reached))
    return spark.createDataFrame(rows, "component int, variance double, share double, cumulative_share double")

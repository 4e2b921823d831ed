"""Handwritten digits: build the labelled training table from stored images
and labels, check it, sample and stage it, and train classifiers on it.

Images are ``ARRAY<ARRAY<INT>>`` (28 rows of 28 grey values).  Exact repeats
count once in both tables (rows with an equal ``image_id`` are copies).  An
image is usable when it is non-NULL, 28 x 28 with every value in 0..255, and
has a label.  Pixels are flattened row by row and scaled to -1..1.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoderModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions import images
from tablelearn.operators import dedup, features, sampling, validation
from tablelearn.session import run_dir
from tablelearn.sources import csv as csv_io
from tablelearn.sources.tables import read_table

KEY = "image_id"
PIXELS = images.HEIGHT * images.WIDTH
SAMPLE_FRACTION = 0.07
REG_PARAM = 0.3
MAX_ITER = 20
SEED = 42
#: Images in one partition of the rows that the logistic model learns from, about 100 MB of vectors.
FIT_ROWS = 16_384


def image_table(spark: SparkSession, base: str) -> DataFrame:
    return dedup.distinct_by_key(read_table(spark, base, "digit_images"), KEY)


def label_table(spark: SparkSession, base: str) -> DataFrame:
    return dedup.distinct_by_key(read_table(spark, base, "digit_labels"), KEY)


def pixel_rows(imgs: DataFrame) -> DataFrame:
    """Valid images as ``image_id, split, pixels`` (784 floats in -1..1)."""
    return imgs.filter(images.is_valid_image(F.col("image"))).select(
        KEY, "split", images.scaled_pixels(F.col("image")).alias("pixels")
    )


def pixel_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Flattened, scaled pixels of every valid image."""
    return pixel_rows(image_table(spark, base))


def label_one_hot_encoder(labels: DataFrame) -> OneHotEncoderModel:
    return features.fit_one_hot(labels, "label", "label_vec")


def label_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Full-width indicator vector of each label; the fitted width is saved."""
    out = run_dir(spark, "digit_label_one_hot", base)
    labels = label_table(spark, base)
    encoder = label_one_hot_encoder(labels)
    encoder.write().save(f"{out}/encoder")
    loaded = OneHotEncoderModel.load(f"{out}/encoder")
    return loaded.transform(labels.withColumn("_l", F.col("label").cast("double"))
                            .select(KEY, "label", F.col("_l"))
                            .withColumnRenamed("label", "_orig").withColumnRenamed("_l", "label")
                            ).select(KEY, F.col("_orig").alias("label"), "label_vec")


def label_attach(spark: SparkSession, base: str) -> DataFrame:
    """Each image paired with its label by id; unmatched rows on either side are left out."""
    # The height is taken before copies are removed, so no image crosses the shuffle.
    imgs = read_table(spark, base, "digit_images").select(KEY, "split", F.size("image").alias("height"))
    imgs = dedup.distinct_by_key(imgs, KEY)
    return imgs.join(label_table(spark, base), KEY).select(
        KEY, "split", "label", F.when(F.col("height") >= 0, F.col("height")).cast("int").alias("height")
    )


def image_checks(labelled: F.Column) -> list:
    image = F.col("image")
    return [
        ("null_image", image.isNull()),
        ("bad_height", image.isNotNull() & ~images.has_height(image)),
        ("bad_width", image.isNotNull() & ~images.rows_have_width(image)),
        ("bad_value", image.isNotNull() & ~images.values_in_range(image)),
        ("no_label", ~labelled),
    ]


def inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every stored image id with its copy count, next to every label.

    Images are counted per id (copies share an id), labels are made distinct,
    and the two meet in one full outer join on the id; both sides are already
    partitioned by the id, so the image table is shuffled once.  Label-only
    rows have a NULL ``_copies``.
    """
    imgs = dedup.count_by_key(read_table(spark, base, "digit_images"), KEY)
    return imgs.join(label_table(spark, base), KEY, "full_outer")


def rejected_from(inv: DataFrame) -> DataFrame:
    """Quarantine rows: flagged stored images (one per stored copy) and labels naming no image."""
    stored = inv.filter(F.col(validation.COPIES).isNotNull())
    checks = image_checks(F.col("label").isNotNull())
    flagged = validation.flag_counted(stored, checks, [KEY])
    orphans = inv.filter(F.col(validation.COPIES).isNull()).select(
        KEY, F.array(F.lit("orphan_label")).alias("reasons")
    )
    return flagged.unionByName(orphans)


def training_from(inv: DataFrame, encoder: OneHotEncoderModel) -> DataFrame:
    """Usable labelled images with pixels, label, feature vector and one-hot label."""
    usable = inv.filter(
        F.col(validation.COPIES).isNotNull() & F.col("label").isNotNull() & images.is_valid_image(F.col("image"))
    )
    rows = usable.select(KEY, "split", images.scaled_pixels(F.col("image")).alias("pixels"), "label")
    return encode(rows.withColumn("features", array_to_vector("pixels")), encoder)


def encode(rows: DataFrame, encoder: OneHotEncoderModel) -> DataFrame:
    coded = encoder.transform(
        rows.withColumnRenamed("label", "_int_label").withColumn("label", F.col("_int_label").cast("double"))
    )
    return coded.select(KEY, "split", "pixels", F.col("_int_label").alias("label"), "features", "label_vec")


def training_rows(imgs: DataFrame, labels: DataFrame, encoder: OneHotEncoderModel) -> DataFrame:
    """Training rows from already validated images and a label table."""
    joined = pixel_rows(imgs).join(labels, KEY)
    return encode(joined.withColumn("features", array_to_vector("pixels")), encoder)


def rejected_images(spark: SparkSession, base: str) -> DataFrame:
    """Every stored image row with a problem, plus labels naming no image."""
    return rejected_from(inventory(spark, base))


def image_validation(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine table of rejected images, with reasons."""
    out = run_dir(spark, "digit_image_validation", base)
    rejected_images(spark, base).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def ten_digit_encoder(spark: SparkSession) -> OneHotEncoderModel:
    """One-hot encoder of width 10, also where some digit has no label."""
    return label_one_hot_encoder(spark.range(10).select(F.col("id").alias(KEY), F.col("id").cast("int").alias("label")))


def build_training_table(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Validate, quarantine rejects, and write the training table under ``out``.

    The inventory is written once and both outputs are read from it, so the
    image table is scanned and shuffled once.  The table depends only on the
    input, so a rerun writes the same rows.
    """
    inventory(spark, base).write.parquet(f"{out}/inventory")
    inv = spark.read.parquet(f"{out}/inventory")
    rejected_from(inv).write.parquet(f"{out}/quarantine")
    encoder = ten_digit_encoder(spark)
    encoder.write().save(f"{out}/label_encoder")
    training_from(inv, encoder).write.parquet(f"{out}/training")
    return spark.read.parquet(f"{out}/training")


def training_table(spark: SparkSession, base: str) -> DataFrame:
    """The labelled digit training table."""
    return build_training_table(spark, base, run_dir(spark, "digit_training_table", base))


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    """Usable labelled images per split and digit, with the share of the split."""
    stored = read_table(spark, base, "digit_images").filter(images.is_valid_image(F.col("image")))
    rows = dedup.distinct_by_key(stored.select(KEY, "split"), KEY).join(label_table(spark, base), KEY)
    counts = rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("images"))
    total = F.sum("images").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("images") / total)


def training_sample(spark: SparkSession, base: str) -> DataFrame:
    """Exact-size sample (7%, seed 100) of the training table."""
    table = training_table(spark, base)
    return sampling.exact_sample(table, KEY, SAMPLE_FRACTION, seed=sampling.SPLIT_SEED)


def csv_staging(spark: SparkSession, base: str) -> DataFrame:
    """Stage the training table as CSV (pixel columns '0'..'783') and read it
    back with a header and inferred types."""
    out = run_dir(spark, "digit_training_csv_staging", base)
    table = build_training_table(spark, base, out)
    wide = table.select(KEY, *[F.col("pixels")[i].alias(str(i)) for i in range(PIXELS)], "label")
    wide.write.mode("overwrite").option("header", "true").csv(f"{out}/csv")
    back = csv_io.read_inferred_csv(spark, f"{out}/csv")
    return back.select(
        F.col(KEY).cast("long").alias(KEY),
        F.array(*[F.col(f"`{i}`").cast("double") for i in range(PIXELS)]).alias("pixels"),
        F.col("label").cast("int").alias("label"),
    )


def _split_counts(table: DataFrame) -> tuple[int, int, float]:
    counts = {r["split"]: r["n"] for r in table.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    top = (
        table.filter(F.col("split") == "test").groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.max("n").alias("n")).first()["n"]
    )
    test = counts.get("test", 0)
    return counts.get("train", 0), test, (top / test) if test and top else None


def _accuracy_row(spark: SparkSession, table: DataFrame, predictions: DataFrame) -> DataFrame:
    train_rows, test_rows, majority = _split_counts(table)
    acc = predictions.agg(F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0))).first()[0]
    return spark.createDataFrame(
        [(train_rows, test_rows, acc, majority)],
        "train_rows bigint, test_rows bigint, accuracy double, majority_share double",
    )


def fit_rows(table: DataFrame) -> DataFrame:
    """Training rows in partitions of at most about ``FIT_ROWS``.

    Pixels compress well, so one part of a file holds more vectors than a task should.
    """
    train = table.filter(F.col("split") == "train").select(KEY, "features", F.col("label").cast("double"))
    return sampling.stable_layout(train, KEY, FIT_ROWS)


def fit_logistic(table: DataFrame) -> LogisticRegressionModel:
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", regParam=REG_PARAM,
        elasticNetParam=0.0, maxIter=MAX_ITER,
    )
    return lr.fit(fit_rows(table))


def logistic_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Multinomial logistic regression on the train split; test-split accuracy."""
    out = run_dir(spark, "digit_logistic_classifier", base)
    table = build_training_table(spark, base, out)
    model = fit_logistic(table)
    model.write().save(f"{out}/model")
    preds = model.transform(table.filter(F.col("split") == "test").withColumn("label", F.col("label").cast("double")))
    return _accuracy_row(spark, table, preds)


def holdout_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predicted digit and its probability for every test-split image, from the saved model."""
    out = run_dir(spark, "digit_holdout_predictions", base)
    table = build_training_table(spark, base, out)
    fit_logistic(table).write().save(f"{out}/model")
    model = LogisticRegressionModel.load(f"{out}/model")
    test = table.filter(F.col("split") == "test").select(KEY, "label", "features")
    scored = model.transform(test).select(
        KEY,
        "label",
        F.col("prediction").cast("int").alias("prediction"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
    scored.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def forest_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Random forest on the train split; test-split accuracy."""
    out = run_dir(spark, "digit_forest_classifier", base)
    table = build_training_table(spark, base, out)
    train = (
        table.filter(F.col("split") == "train").select(KEY, "features", F.col("label").cast("double"))
        .transform(lambda df: sampling.stable_layout(df, KEY))
    )
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=20, maxDepth=5, maxBins=32, impurity="gini",
        featureSubsetStrategy="sqrt", bootstrap=True, seed=SEED,
    )
    model = rf.fit(train)
    model.write().save(f"{out}/model")
    preds = model.transform(table.filter(F.col("split") == "test").withColumn("label", F.col("label").cast("double")))
    return _accuracy_row(spark, table, preds)


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    """True against predicted digit counts on the test split for the
    multinomial logistic classifier."""
    out = run_dir(spark, "digit_confusion_counts", base)
    table = build_training_table(spark, base, out)
    model = fit_logistic(table)
    test = table.filter(F.col("split") == "test").select("label", "features")
    preds = model.transform(test.withColumn("label", F.col("label").cast("double")))
    return preds.groupBy(
        F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("row_count"))

"""Declared schemas of the raw tables and readers that enforce them.

Reading with a declared schema skips inference and fails fast when a file does
not match what the jobs expect.  Timestamps are stored without a time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("dates", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
        T.StructField("descript", T.StringType()),
        T.StructField("dayofweek", T.StringType()),
        T.StructField("pddistrict", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

TRACT_FEATURES = [f"x{i}" for i in range(1, 14)]
TRACT_INT_FEATURES = {"x4", "x9", "x10"}

TRACTS = T.StructType(
    [T.StructField("tract_id", T.LongType())]
    + [
        T.StructField(c, T.IntegerType() if c in TRACT_INT_FEATURES else T.DoubleType())
        for c in TRACT_FEATURES
    ]
    + [T.StructField("medv", T.DoubleType())]
)

PASSENGERS = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("survived", T.IntegerType()),
        T.StructField("pclass", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("sibsp", T.IntegerType()),
        T.StructField("parch", T.IntegerType()),
        T.StructField("ticket", T.StringType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("cabin", T.StringType()),
        T.StructField("embarked", T.StringType()),
    ]
)

DIGIT_IMAGES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("image", T.ArrayType(T.ArrayType(T.IntegerType()))),
    ]
)

DIGIT_LABELS = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)

SCHEMAS = {
    "incidents": INCIDENTS,
    "tracts": TRACTS,
    "passengers": PASSENGERS,
    "digit_images": DIGIT_IMAGES,
    "digit_labels": DIGIT_LABELS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base`` as a stream of arriving files.

    The stream picks up ``name.parquet``, be it a file or a folder of part files, and
    whatever is added later: files in that folder, and files or folders named
    ``name*.parquet`` beside it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{base.rstrip('/')}/{name}*.parquet")

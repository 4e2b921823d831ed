"""Small side tables built on the driver.

Only for inputs that are small by construction (code lists, hand-made
fixtures): the rows pass through the driver once and are then distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def from_local_frame(spark: SparkSession, pdf, schema=None) -> DataFrame:
    """A DataFrame from a pandas frame; non-string column names become strings."""
    frame = pdf.rename(columns={c: str(c) for c in pdf.columns})
    return spark.createDataFrame(frame, schema=schema)

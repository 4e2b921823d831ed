"""CSV sources and sinks.

Writers keep text exactly: fields are quoted when needed with doubled inner
quotes, surrounding white space is kept, NULL is an empty field and empty text
is a quoted empty field, so a write followed by ``read_typed_csv`` returns the
same rows.  Records that do not parse under a declared schema are set aside
with their raw text instead of failing the job or being silently dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Options shared by the writer and the typed reader so a round trip is exact.
ROUND_TRIP_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

CORRUPT = "_corrupt_record"

# Spark reads both an empty unquoted field and a quoted empty field as the
# empty string, so NULL and empty text would collapse.  The reader maps a
# quoted empty field to a mark drawn anew for each read, which no text equals,
# and turns it back into empty text afterwards; an empty unquoted field stays
# NULL.


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder with a header; text round-trips exactly."""
    writer = df.write.mode(mode)
    for k, v in ROUND_TRIP_OPTIONS.items():
        writer = writer.option(k, v)
    writer.option("quoteAll", "false").csv(path)


def read_typed_csv(
    spark: SparkSession, path: str | list[str], schema: T.StructType, with_rejects: bool = False
) -> DataFrame:
    """Read a CSV folder with a header under a declared schema, no inference.

    Multi-line quoted fields are allowed.  With ``with_rejects`` the result
    keeps a ``_corrupt_record`` column holding the raw text of records whose
    field count or values do not fit the schema (NULL for good records).
    """
    reader = spark.read.option("multiLine", "true").option("mode", "PERMISSIVE")
    for k, v in ROUND_TRIP_OPTIONS.items():
        reader = reader.option(k, v)
    empty_mark = uuid.uuid4().hex
    reader = reader.option("emptyValue", empty_mark)
    fields = list(schema.fields)
    if with_rejects:
        schema = T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    df = reader.schema(schema).csv(path)
    restored = [
        F.when(F.col(f.name) == empty_mark, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in fields
    ]
    if with_rejects:
        restored.append(F.col(CORRUPT))
    return df.select(*restored)


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows (without the raw-text column) and rejected raw records.

    Spark does not allow a query over a raw CSV scan to refer to the
    corrupt-record column alone, so pass a parsed table that was written
    and read back (which also cuts the lineage to the text files).
    """
    good = df.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = df.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_record"))
    return good, bad


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder with a header, inferring column types from the values
    (an extra pass over the data).  Empty fields are NULL; ``NaN`` is NaN."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("nanValue", "NaN")
        .option("multiLine", "false")
        .csv(path)
    )


def write_plain_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a numeric table as CSV with a header: NULL empty, NaN as ``NaN``."""
    df.write.mode(mode).option("header", "true").option("nullValue", "").csv(path)

"""The past of incidents: what an address had on file, and how each report changed an incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators import dedup
from tablelearn.operators.history import prior_events
from tablelearn.plans.incidents import KEY, ORDER, incidents
from tablelearn.session import run_dir


def address_history(spark: SparkSession, base: str) -> DataFrame:
    """For each incident, how many incidents its address had in the 30 and 365 days
    before it was first reported.  Later reports never change a row, so the counts
    can train a model without telling it what came afterwards."""
    first = incidents(spark, base).groupBy(KEY).agg(F.min(F.struct(ORDER, "address")).alias("f"))
    events = first.select(KEY, "f.address", F.col(f"f.{ORDER}").alias("first_reported_at"))
    ranges = {"prior_30_days": 720, "prior_365_days": 8760}
    return prior_events(events, KEY, "address", "first_reported_at", ranges, "hours_since_previous")


def versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each incident, the time at which the next one replaced it, and
    the columns that it changed: the table as of any date is the rows current then."""
    out = run_dir(spark, "incident_versions", base)
    reports = dedup.distinct_by_key(incidents(spark, base), [KEY, ORDER])
    columns = reports.columns
    order = Window.partitionBy(KEY).orderBy(ORDER)
    compared = [c for c in columns if c not in (KEY, ORDER)]
    dated = reports.withColumn("version", F.row_number().over(order)).withColumn("valid_to", F.lead(ORDER).over(order))
    dated = dated.withColumn("_before", F.lag(F.struct(*compared)).over(order))
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared])
    names = F.when(F.col("version") > 1, F.array_compact(changed)).otherwise(F.array().cast("array<string>"))
    dated.select(*columns, "version", "valid_to", names.alias("changed_columns")).write.parquet(f"{out}/versions")
    return spark.read.parquet(f"{out}/versions")

"""What was already on file for an entity at the time of each event.

Counts over a time range before each event, without putting one entity's events in
one task: events are cut into slices of time, every event asks one question at the
start of each range and one at its own time, and a question is answered from its
slice alone plus the totals of earlier slices.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def prior_events(events: DataFrame, key: str, entity: str, time: str, ranges: Mapping[str, int], since: str, slice_hours: int = 24) -> DataFrame:
    """``key, entity, time`` of each event and how many events of its entity came before.

    ``ranges`` maps a column name to the hours that it looks back; events at the same
    time are not earlier, those exactly that many hours back count.  ``since`` is the
    column with the hours since the previous event, NULL if there is none.  ``key``
    must be unique.
    """
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    rows = events.select(key, entity, time, at.alias("_t"))
    asked = [F.struct(F.lit("").alias("_range"), F.col("_t").alias("_at"))]
    asked += [F.struct(F.lit(name).alias("_range"), (F.col("_t") - hours * HOUR).alias("_at")) for name, hours in ranges.items()]
    points = rows.select(key, entity, time, F.explode(F.array(*asked)).alias("q")).select(key, entity, time, "q.*")
    points = points.withColumn("_slice", F.floor(F.col("_at") / (slice_hours * HOUR))).withColumn("_event", F.when(F.col("_range") == "", F.col("_at")))

    earlier = Window.partitionBy(entity, "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    within = points.withColumn("_n", F.count("_event").over(earlier)).withColumn("_last", F.max("_event").over(earlier))
    slices = points.groupBy(entity, "_slice").agg(F.count("_event").alias("n"), F.max("_event").alias("last"))
    before = Window.partitionBy(entity).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col(entity).alias("_entity"), F.col("_slice").alias("_s"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"), F.max("last").over(before).alias("_last_before"))

    same = within[entity].eqNullSafe(slices["_entity"]) & (within["_slice"] == slices["_s"])
    answers = within.join(slices, same).select(key, entity, time, "_range", "_at", (F.col("_n") + F.col("_before")).alias("n"), F.coalesce("_last", "_last_before").alias("last"))
    count_at = lambda name: F.max(F.when(F.col("_range") == name, F.col("n")))
    hours = F.max(F.when(F.col("_range") == "", (F.col("_at") - F.col("last")) / F.lit(float(HOUR))))
    return answers.groupBy(key, entity, time).agg(*[(count_at("") - count_at(name)).alias(name) for name in ranges], hours.alias(since))

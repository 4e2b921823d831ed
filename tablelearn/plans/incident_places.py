"""Where and when incidents gather: hot spots on the map and weekly forecasts per district."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators.linear import moments
from tablelearn.plans.incidents import KEY, ORDER, incidents, latest
from tablelearn.session import run_dir

#: Map cells per degree.
CELLS = 200
FIRST_WEEK, LAST_WEEK = dt.date(2015, 1, 5), dt.date(2019, 12, 23)
#: The model learns from the weeks from the first date until before the second, and forecasts from there on.
FIT_FROM, FORECAST_FROM = dt.date(2016, 1, 4), dt.date(2019, 1, 7)
#: A week is forecast from the counts of so many weeks earlier.
LAGS = (1, 2, 3, 4, 52)


def hot_spots(spark: SparkSession, base: str) -> DataFrame:
    """Incidents of each map cell and of its block with the neighbouring cells, and how far the
    block lies above chance (Getis-Ord z score).

    Incidents are counted per cell first; only cells meet their neighbours, each by sending
    its count to the nine blocks that it belongs to.
    """
    out = run_dir(spark, "incident_hot_spots", base)
    x, y = F.col("x"), F.col("y")
    placed = latest(incidents(spark, base), columns=[KEY, "x", "y", ORDER]).filter(x.between(-180, 180) & y.between(-90, 90) & ~((x == 0) & (y == 0)))
    cell = lambda value: F.floor(value * CELLS).cast("int")
    placed.groupBy(cell(x).alias("cell_x"), cell(y).alias("cell_y")).agg(F.count("*").alias("incidents")).write.parquet(f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")

    near = F.array(*[F.struct((F.col("cell_x") + i).alias("cell_x"), (F.col("cell_y") + j).alias("cell_y"), F.lit(i == j == 0).alias("own")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    sent = cells.select("incidents", F.explode(near).alias("to")).select("incidents", "to.*")
    blocks = sent.groupBy("cell_x", "cell_y").agg(F.max(F.when(F.col("own"), F.col("incidents"))).alias("incidents"), F.sum("incidents").alias("block_incidents"), F.count("*").alias("w"))
    whole = cells.agg(F.count("*").alias("n"), F.avg("incidents").alias("m"), F.when(F.min("incidents") < F.max("incidents"), F.stddev_pop("incidents")).alias("s"))
    spread = F.col("s") * F.sqrt((F.col("n") * F.col("w") - F.col("w") * F.col("w")) / (F.col("n") - 1))
    z = F.when((F.col("n") > 1) & (F.col("w") < F.col("n")), (F.col("block_incidents") - F.col("m") * F.col("w")) / spread)
    return blocks.filter("incidents is not null").crossJoin(F.broadcast(whole)).select("cell_x", "cell_y", "incidents", "block_incidents", z.alias("z_score"))


def weekly_counts(reports: DataFrame) -> DataFrame:
    """Incidents per district and week, weeks without any included."""
    week = F.date_trunc("week", "dates").cast("date").alias("week")
    counts = reports.select("pddistrict", week).filter(F.col("pddistrict").isNotNull() & F.col("week").between(FIRST_WEEK, LAST_WEEK)).groupBy("pddistrict", "week").agg(F.count("*").alias("n"))
    weeks = F.sequence(F.lit(FIRST_WEEK), F.lit(LAST_WEEK), F.expr("interval 7 days"))
    every = counts.select("pddistrict").distinct().withColumn("week", F.explode(weeks))
    return every.join(counts, ["pddistrict", "week"], "left").select("pddistrict", "week", F.coalesce("n", F.lit(0)).cast("long").alias("incidents"))


def weekly_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each district's incidents per week of the last year beside what a model of earlier years forecast from the weeks before."""
    out = run_dir(spark, "incident_weekly_forecast", base)
    past = Window.partitionBy("pddistrict").orderBy("week")
    names = [f"weeks_{k}" for k in LAGS]
    counts = weekly_counts(latest(incidents(spark, base), columns=[KEY, "dates", "pddistrict", ORDER]))
    counts.withColumns({name: F.lag("incidents", k).over(past) for name, k in zip(names, LAGS)}).write.parquet(f"{out}/weeks")
    weeks = spark.read.parquet(f"{out}/weeks")
    known = weeks.filter((F.col("week") >= FIT_FROM) & (F.col("week") < FORECAST_FROM))
    forecast = F.lit(None).cast("double")
    if not known.isEmpty():
        fitted = moments(known, [*names, "incidents"])
        if fitted.inverse(names) is not None:
            model = fitted.fit(names, "incidents")
            model.save(spark, f"{out}/model")
            forecast = model.prediction()
    return weeks.filter(F.col("week") >= FORECAST_FROM).select("pddistrict", "week", "incidents", forecast.alias("forecast"))

"""Survival features hidden in the passengers' name, cabin and ticket, and whether they help the forest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.text import clean_trim
from tablelearn.operators import features, metrics, sampling
from tablelearn.plans.passengers import BINS, FEATURES, KEY, LABEL, distinct_passengers, fit_forest, forest, passengers, prepare_stages, score, staged_passengers, usable
from tablelearn.session import run_dir

DERIVED = ["title", "deck", "family_size", "ticket_group_size", "fare_per_person"]
CATEGORIES = ["title", "deck", "embarked"]


def with_derived(df: DataFrame) -> DataFrame:
    """Add title, deck, family_size, ticket_group_size and fare_per_person to distinct passengers.

    Passengers per ticket are counted before the shuffle and joined back, so a ticket that
    very many hold is not put in one task.
    """
    groups = df.groupBy(F.col("ticket").alias("_ticket")).agg(F.count("*").alias("ticket_group_size"))
    df = df.join(groups, F.col("ticket").eqNullSafe(F.col("_ticket"))).drop("_ticket")
    df = df.withColumns({"title": F.regexp_extract("name", r"^[^,]*,([^.]*)\.", 1), "deck": F.col("cabin")})
    df = df.withColumns({"title": F.lower(clean_trim("title")), "deck": F.upper(F.substring(clean_trim("deck"), 1, 1))})
    return df.withColumns(
        {
            "title": F.when(F.col("title") != "", F.col("title")),
            "deck": F.when(F.col("deck") != "", F.col("deck")),
            "family_size": (F.col("sibsp") + F.col("parch") + 1).cast("int"),
            "fare_per_person": F.when(~F.isnan("fare"), F.col("fare") / F.col("ticket_group_size")),
        }
    )


def derived_features(spark: SparkSession, base: str) -> DataFrame:
    """Title, deck, family size, ticket group size and fare per person of every passenger."""
    return with_derived(distinct_passengers(passengers(spark, base))).select(KEY, *DERIVED)


def fit_extended_forest(train: DataFrame) -> PipelineModel:
    """The survival forest on its six features, the derived ones and the port.

    Title, deck and port are categories; missing and unseen values share one further category.
    """
    indexers, most = [], 0
    for name in CATEGORIES:
        table = features.frequency_index(train, name)
        indexers.append(features.indexer_from_table(table, name, "index", name, f"{name}_index", handle_invalid="keep"))
        most = max(most, len(indexers[-1].labels) + 1)
    stages = [*prepare_stages(train, "keep").stages[:-1], *indexers]
    numeric = [name for name in DERIVED if name not in CATEGORIES]
    stages.append(features.assembler([*FEATURES, *numeric, *[f"{name}_index" for name in CATEGORIES]]))
    prepared = PipelineModel(stages=stages).transform(train).withColumn(LABEL, F.col(LABEL).cast("double"))
    # Every category needs a bin of its own.
    model = forest().setMaxBins(max(BINS, most)).fit(sampling.stable_layout(prepared, KEY))
    return PipelineModel(stages=[*stages, model])


def extended_forest(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out ROC AUC of the survival forest with its six features and with the derived ones too; both models are saved."""
    out = run_dir(spark, "passenger_extended_forest", base)
    with_derived(sampling.assign_parts(usable(staged_passengers(spark, base, out)), KEY)).write.parquet(f"{out}/features")
    rows = spark.read.parquet(f"{out}/features")
    train, test = rows.filter("part = 'train'"), rows.filter("part = 'test'")
    sizes, found = (train.count(), test.count()), []
    fits = {"standard": lambda: fit_forest(train, handle_invalid="keep"), "extended": lambda: fit_extended_forest(train)}
    for name, fit in fits.items():
        model = fit()
        model.write().save(f"{out}/{name}")
        scored = score(model, test).select("score1", LABEL).persist()
        found.append((name, model.stages[-1].numFeatures, *sizes, metrics.roc_auc(scored, "score1", LABEL)))
        scored.unpersist()
    return spark.createDataFrame(found, "feature_set string, feature_count int, train_rows bigint, test_rows bigint, auc double")

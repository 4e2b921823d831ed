"""Incident reports: text classification of the category from the description,
plus the data checks, audits and current-state tables around it.

An incident can be reported several times; the current state of an incident
is its report with the greatest ``reported_at`` (rows sharing
``(incident_id, reported_at)`` are copies).  The classifier works on each
incident's latest report: the label is the category trimmed and upper-cased,
the features are bag-of-words counts of the description.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.text import filtered_sql, filtered_tokens, is_blank, label_sql, label_text, word_tokens
from tablelearn.operators import dedup, features, metrics, profiles, sampling, validation
from tablelearn.plans import incident_state
from tablelearn.session import run_dir
from tablelearn.sources import csv as csv_io
from tablelearn.sources.tables import INCIDENTS, read_table

KEY = "incident_id"
ORDER = "reported_at"
MIN_DF = 5
VOCAB_SIZE = 10000
MAX_ITER = 20
REG_PARAM = 0.3
LATE_HOURS = 48.0

# Stage that derives the label text and the filtered tokens from raw reports.
PREP_STATEMENT = (
    f"SELECT *, {label_sql('category')} AS label_text, "
    f"{filtered_sql('descript')} AS filtered FROM __THIS__"
)


def incidents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "incidents")


def latest(raw: DataFrame, columns: list[str] | None = None, count_name: str | None = None) -> DataFrame:
    """Each incident's latest report (greatest reported_at)."""
    return dedup.latest_per_key(raw, KEY, ORDER, columns=columns, count_name=count_name)


def documents(raw: DataFrame) -> DataFrame:
    """Latest report per incident with its label text and filtered tokens."""
    docs = latest(raw, columns=[KEY, "category", "descript", "pddistrict", ORDER])
    return docs.withColumn("label_text", label_text("category")).withColumn(
        "filtered", filtered_tokens("descript")
    )


def labelled(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("label_text").isNotNull())


def with_part(df: DataFrame) -> DataFrame:
    return sampling.assign_parts(df, KEY, seed=sampling.SPLIT_SEED)


# ---------------------------------------------------------------- tokens

def descript_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Lower-case word tokens of each incident's latest description."""
    docs = latest(incidents(spark, base), columns=[KEY, "descript", ORDER])
    return docs.select(KEY, word_tokens("descript").alias("tokens"))


def descript_filtered_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each latest description without the job's stop words."""
    docs = latest(incidents(spark, base), columns=[KEY, "descript", ORDER])
    return docs.select(KEY, filtered_tokens("descript").alias("filtered"))


# ---------------------------------------------------------------- vocabulary and label index

def vocabulary_of(docs: DataFrame) -> DataFrame:
    return features.vocabulary_of_tokens(docs, "filtered", MIN_DF, VOCAB_SIZE)


def descript_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary over all labelled latest descriptions, saved for scoring."""
    out = run_dir(spark, "descript_vocabulary", base)
    vocabulary_of(labelled(documents(incidents(spark, base)))).write.parquet(f"{out}/vocabulary")
    return spark.read.parquet(f"{out}/vocabulary")


def descript_vocabulary_train_only(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary over the training incidents only."""
    docs = with_part(labelled(documents(incidents(spark, base)))).filter(F.col("part") == "train")
    return vocabulary_of(docs)


def descript_count_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Sparse term counts ``(incident_id, term_index, count)`` over the vocabulary."""
    docs = labelled(documents(incidents(spark, base)))
    counts = features.term_counts(docs, KEY, "filtered")
    vocab = features.fit_vocabulary(counts, MIN_DF, VOCAB_SIZE)
    return features.count_entries(counts, vocab, KEY)


def label_index_of(docs: DataFrame) -> DataFrame:
    idx = features.frequency_index(labelled(docs), "label_text", "incidents", "label_index")
    return idx.select(F.col("label_text").alias("category"), "incidents", "label_index")


def category_index(spark: SparkSession, base: str) -> DataFrame:
    """Categories numbered from 0 by falling incident count; saved for decoding."""
    out = run_dir(spark, "category_index", base)
    label_index_of(documents(incidents(spark, base))).write.parquet(f"{out}/label_index")
    return spark.read.parquet(f"{out}/label_index")


# ---------------------------------------------------------------- classifier

@dataclass
class TextClassifier:
    """Fitted text stages (prep, term counts, label index) and the logistic model."""

    stages: PipelineModel
    model: LogisticRegressionModel
    labels: list[str]
    vocabulary_size: int
    train_rows: int

    def features(self, reports: DataFrame) -> DataFrame:
        return self.stages.transform(reports)

    def predict(self, reports: DataFrame) -> DataFrame:
        """Adds ``prediction``, ``predicted_category``, its ``probability``, and ``label_probability``, that of the
        report's own category (0 if the model doesn't know it)."""
        scored = self.model.transform(self.features(reports))
        named = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=self.labels).transform(scored)
        each = vector_to_array("probability")
        own = F.coalesce(F.get(each, F.col("label").cast("int")), F.lit(0.0))
        return named.withColumn("label_probability", own).withColumn("probability", F.array_max(each))

    def save(self, path: str) -> None:
        self.stages.write().save(f"{path}/stages")
        self.model.write().save(f"{path}/model")

    @staticmethod
    def load(path: str) -> "TextClassifier":
        stages = PipelineModel.load(f"{path}/stages")
        model = LogisticRegressionModel.load(f"{path}/model")
        labels = list(stages.stages[-1].labels)
        return TextClassifier(stages, model, labels, len(stages.stages[1].vocabulary), -1)


def fit_stages(label_docs: DataFrame, vocab_docs: DataFrame) -> tuple[PipelineModel, list[str], int]:
    """Fit the vocabulary on ``vocab_docs`` and the label index on ``label_docs``."""
    vocab = features.vocabulary_list(vocabulary_of(vocab_docs))
    cv = features.count_vectorizer(vocab, "filtered", "features")
    indexer = features.indexer_from_table(
        label_index_of(label_docs), "category", "label_index", "label_text", "label", handle_invalid="keep"
    )
    prep = SQLTransformer(statement=PREP_STATEMENT)
    return PipelineModel(stages=[prep, cv, indexer]), list(indexer.labels), len(vocab)


def latest_reports(raw: DataFrame) -> DataFrame:
    """Latest report per incident with the raw columns the stages read."""
    return latest(raw, columns=[KEY, "category", "descript", "pddistrict", ORDER])


def training_rows(stages: PipelineModel, reports: DataFrame) -> DataFrame:
    """Features and label of the labelled reports, as learners take them."""
    rows = stages.transform(reports).filter(F.col("label_text").isNotNull())
    # A plain number: the index's metadata counts a class for unknown labels, which training never sees.
    return rows.select(KEY, "features", (F.col("label") + 0.0).alias("label"))


def fit_logistic(train: DataFrame, penalty: float = REG_PARAM) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=MAX_ITER, regParam=penalty,
        elasticNetParam=0.0, family="multinomial",
    ).fit(train)


def fit_classifier(raw: DataFrame, out: str, vocabulary_from: str = "all") -> tuple[TextClassifier, DataFrame]:
    """Fit the text classifier; returns it and the latest reports with their part.

    ``vocabulary_from`` is ``"all"`` (every labelled incident) or ``"train"``
    (training incidents only, so hold-out text cannot leak into features).
    The label index is always fitted on every labelled incident.  The latest
    reports feed the vocabulary, the label index, training and scoring, so
    they are written once under ``out`` and read back rather than
    re-aggregated from the raw table each time.
    """
    spark = raw.sparkSession
    with_part(latest_reports(raw)).write.parquet(f"{out}/latest_reports")
    reports = spark.read.parquet(f"{out}/latest_reports")
    docs = labelled(reports.withColumn("label_text", label_text("category")).withColumn(
        "filtered", filtered_tokens("descript")))
    vocab_docs = docs if vocabulary_from == "all" else docs.filter(F.col("part") == "train")
    stages, labels, vocab_size = fit_stages(docs, vocab_docs)
    model = fit_logistic(training_rows(stages, reports.filter(F.col("part") == "train")))
    rows = docs.filter(F.col("part") == "train").count()
    clf = TextClassifier(stages, model, labels, vocab_size, rows)
    return clf, reports


def holdout_scored(raw: DataFrame, out: str, vocabulary_from: str = "all") -> tuple[TextClassifier, DataFrame]:
    clf, reports = fit_classifier(raw, out, vocabulary_from)
    test = reports.filter(F.col("part") == "test")
    scored = clf.predict(test).filter(F.col("label_text").isNotNull())
    return clf, scored.select(
        KEY, F.col("label_text").alias("category"), "predicted_category", "probability"
    )


def _metrics_row(clf: TextClassifier, preds: DataFrame) -> DataFrame:
    conf = metrics.confusion_counts(preds, "category", "predicted_category")
    return metrics.classification_metrics(conf).select(
        F.lit(clf.train_rows).cast("long").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        F.lit(clf.vocabulary_size).cast("int").alias("vocabulary_size"),
        "accuracy",
        "weighted_precision",
        "weighted_recall",
    )


def category_classifier(spark: SparkSession, base: str) -> DataFrame:
    """The text classification job: quarantine unlabelled reports, fit and save
    the stages and model, and write hold-out accuracy, weighted precision and
    weighted recall."""
    out = run_dir(spark, "incident_category_classifier", base)
    raw = incidents(spark, base)
    clf, preds = holdout_scored(raw, out)
    staged = spark.read.parquet(f"{out}/latest_reports")
    staged.filter(label_text("category").isNull()).drop("u", "part").write.parquet(f"{out}/quarantine")
    clf.save(f"{out}/classifier")
    preds.write.parquet(f"{out}/holdout_predictions")
    preds = spark.read.parquet(f"{out}/holdout_predictions")
    _metrics_row(clf, preds).drop("vocabulary_size").write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def text_classifier_train_vocab(spark: SparkSession, base: str) -> DataFrame:
    """The text job with the vocabulary fitted on training incidents only."""
    out = run_dir(spark, "incident_text_classifier_train_vocab", base)
    clf, preds = holdout_scored(incidents(spark, base), out, vocabulary_from="train")
    preds.write.parquet(f"{out}/holdout_predictions")
    return _metrics_row(clf, spark.read.parquet(f"{out}/holdout_predictions"))


def holdout_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out predictions with the predicted category name and its probability."""
    out = run_dir(spark, "incident_holdout_predictions", base)
    _, preds = holdout_scored(incidents(spark, base), out)
    preds.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    """True against predicted category counts on the hold-out rows."""
    out = run_dir(spark, "incident_confusion_counts", base)
    _, preds = holdout_scored(incidents(spark, base), out)
    return metrics.confusion_counts(preds, "category", "predicted_category").select(
        F.col("label").alias("category"), F.col("prediction").alias("predicted_category"), "row_count"
    )


def class_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-category hold-out support, predictions, precision and recall."""
    out = run_dir(spark, "incident_class_report", base)
    _, preds = holdout_scored(incidents(spark, base), out)
    conf = metrics.confusion_counts(preds, "category", "predicted_category")
    return metrics.class_report(conf).select(
        F.col("cls").alias("category"), "support", "predicted", "precision", "recall"
    )


def batch_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Every incident's latest report scored by the saved classifier."""
    out = run_dir(spark, "incident_batch_scoring", base)
    raw = incidents(spark, base)
    clf, _ = fit_classifier(raw, out)
    clf.save(f"{out}/classifier")
    loaded = TextClassifier.load(f"{out}/classifier")
    reports = spark.read.parquet(f"{out}/latest_reports").drop("u", "part")
    scored = loaded.predict(reports).select(
        KEY, F.col("label_text").alias("category"), "predicted_category", "probability"
    )
    scored.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    """Coefficient matrix of the fitted model in long form: one row per
    (category, term) plus one ``intercept`` row per category."""
    clf, _ = fit_classifier(incidents(spark, base), run_dir(spark, "incident_logistic_fit", base))
    vocab = list(clf.stages.stages[1].vocabulary)
    coef = clf.model.coefficientMatrix.toArray()
    intercepts = clf.model.interceptVector.toArray()
    rows = []
    for k, label in enumerate(clf.labels):
        for j, term in enumerate(vocab):
            rows.append((label, float(k), term, j, float(coef[k, j])))
        rows.append((label, float(k), "intercept", -1, float(intercepts[k])))
    schema = "category string, label_index double, term string, term_index int, weight double"
    return spark.createDataFrame(rows, schema)


def majority_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out accuracy of always predicting the most frequent training label."""
    docs = with_part(latest(incidents(spark, base), columns=[KEY, "category", ORDER]))
    docs = docs.withColumn("label_text", label_text("category")).filter(F.col("label_text").isNotNull())
    top = (
        docs.filter(F.col("part") == "train")
        .groupBy("label_text")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("label_text"))
        .first()
    )
    majority = top["label_text"]
    test = docs.filter(F.col("part") == "test")
    acc = F.avg(F.when(F.col("label_text") == majority, 1.0).otherwise(0.0))
    return test.agg(F.count(F.lit(1)).alias("test_rows"), acc.alias("accuracy")).select(
        F.lit(majority).alias("majority_category"),
        "test_rows",
        "accuracy",
        (F.col("accuracy") * F.col("accuracy")).alias("weighted_precision"),
        F.col("accuracy").alias("weighted_recall"),
    )


def text_features(spark: SparkSession, base: str) -> DataFrame:
    """Label index and term-count vector of every labelled incident.  The
    stages (prep, vocabulary, label index) are fitted in order as one
    ``Pipeline`` on all labelled incidents and saved as one unit."""
    out = run_dir(spark, "incident_text_features", base)
    reports = latest_reports(incidents(spark, base))
    labelled_reports = reports.filter(label_text("category").isNotNull())
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=PREP_STATEMENT),
        features.StableVocabulary(inputCol="filtered", outputCol="features", minDF=MIN_DF, vocabSize=VOCAB_SIZE),
        features.FrequencyIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
    ])
    pipeline.fit(labelled_reports).write().save(f"{out}/stages")
    loaded = PipelineModel.load(f"{out}/stages")
    table = loaded.transform(labelled_reports).select(KEY, "label", "features")
    table.write.parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def split_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Training or hold-out part of every incident from the seed-100 draw."""
    ids = incidents(spark, base).select(KEY).distinct()
    return with_part(ids).select(KEY, "u", "part")


# ---------------------------------------------------------------- checks and audits

def row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows at each preparation stage and the largest share of one address."""
    raw = incidents(spark, base)
    per_incident = raw.groupBy(KEY).agg(
        F.count_distinct(ORDER).alias("reports"),
        F.max(F.struct(ORDER, "category")).alias("last"),
    )
    stats = per_incident.agg(
        F.sum("reports").alias("distinct_rows"),
        F.count(F.lit(1)).alias("incidents"),
        F.sum(F.when(F.col("reports") > 1, 1).otherwise(0)).alias("revised_incidents"),
        F.sum(F.when(label_text("last.category").isNotNull(), 1).otherwise(0)).alias("labelled_incidents"),
    ).first()
    addr = raw.groupBy("address").agg(F.count(F.lit(1)).alias("n")).agg(
        F.max("n").alias("top"), F.sum("n").alias("stored")
    ).first()
    stored = int(addr["stored"] or 0)
    return metrics.one_row(
        spark,
        [
            ("stored_rows", T.LongType(), stored),
            ("distinct_rows", T.LongType(), int(stats["distinct_rows"] or 0)),
            ("incidents", T.LongType(), int(stats["incidents"] or 0)),
            ("revised_incidents", T.LongType(), int(stats["revised_incidents"] or 0)),
            ("labelled_incidents", T.LongType(), int(stats["labelled_incidents"] or 0)),
            ("hot_address_share", T.DoubleType(), (addr["top"] / stored) if stored else None),
        ],
    )


def report_checks() -> list:
    return [
        ("no_category", is_blank("category")),
        ("no_text", is_blank("descript")),
        ("no_date", F.col("dates").isNull()),
        ("bad_location", F.col("x").isNull() | F.col("y").isNull() | ((F.col("x") == 0) & (F.col("y") == 0))),
    ]


def quarantine(raw: DataFrame) -> DataFrame:
    return validation.flag_rows(raw, report_checks(), [KEY, ORDER], by_output=True)


def incident_validation(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows unfit for training or mapping, with every reason."""
    out = run_dir(spark, "incident_validation", base)
    quarantine(incidents(spark, base)).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def late_report_audit(spark: SparkSession, base: str) -> DataFrame:
    """Reporting delay per month and district, to size stream lateness."""
    raw = incidents(spark, base)
    reports = dedup.distinct_by_key(raw, [KEY, ORDER])
    first = raw.groupBy(KEY).agg(F.min(ORDER).alias("first_report"))
    dated = reports.filter(F.col("dates").isNotNull()).join(first, KEY)
    delay = F.timestamp_diff("MICROSECOND", F.col("dates"), F.col(ORDER)).cast("double") / F.lit(3.6e9)
    rows = dated.select(
        F.trunc(F.to_date("dates"), "month").alias("month"),
        "pddistrict",
        delay.alias("delay"),
        (F.col(ORDER) > F.col("first_report")).alias("revised"),
    )
    return rows.groupBy("month", "pddistrict").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.when(F.col("delay") > LATE_HOURS, 1).otherwise(0)).cast("long").alias("late_reports"),
        F.max("delay").alias("max_delay_hours"),
        F.sum(F.when(F.col("revised"), 1).otherwise(0)).cast("long").alias("revised"),
    )


def address_distinct_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct addresses per district and year (exact below 1,000)."""
    raw = incidents(spark, base).filter(F.col("dates").isNotNull())
    rows = raw.select("pddistrict", F.year("dates").alias("year"), "address")
    est = profiles.distinct_estimate(rows, ["pddistrict", "year"], "address")
    return est.select("pddistrict", "year", F.col("rows").alias("row_count"), F.col("distinct").alias("addresses"))


def distinct_terms_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct description terms per district and overall."""
    docs = documents(incidents(spark, base))
    # explode_outer keeps districts whose descriptions have no terms (count 0).
    terms = docs.select("pddistrict", F.explode_outer("filtered").alias("term"))
    per_district = profiles.distinct_estimate(terms.filter(F.col("pddistrict").isNotNull()), ["pddistrict"], "term")
    overall = profiles.distinct_estimate(terms, [], "term").select(
        F.lit(None).cast("string").alias("pddistrict"), "rows", "distinct"
    )
    return per_district.unionByName(overall).select("pddistrict", F.col("distinct").alias("distinct_terms"))


# ---------------------------------------------------------------- current state

def upsert(spark: SparkSession, target_dir: str, reports: DataFrame) -> DataFrame:
    """Merge ``reports`` into the current-state table under ``target_dir`` and return it.

    Merging the same rows again, in any order or batches, changes nothing, so a
    stopped run is resumed by running it again with the same folder.
    """
    tables = incident_state.current_incidents(spark, target_dir)
    incident_state.merge_reports(tables, reports)
    return tables.read("current")


def latest_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current-state table after merging all reports; into an empty target unless ``out`` names an earlier one."""
    out = out or run_dir(spark, "incident_latest_upsert", base)
    return upsert(spark, f"{out}/state", incidents(spark, base))


# ---------------------------------------------------------------- CSV round trip

def csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Write every report to a CSV folder with a header and read it back."""
    out = run_dir(spark, "incident_csv_export", base)
    csv_io.write_csv(incidents(spark, base), f"{out}/csv", mode="overwrite")
    return csv_io.read_typed_csv(spark, f"{out}/csv", INCIDENTS)


def csv_ingest(spark: SparkSession, csv_paths: str | list[str], out: str) -> DataFrame:
    """Read incident CSV files under the declared schema; malformed records go
    to ``out/quarantine`` with their raw text, typed rows to ``out/incidents``."""
    parsed = csv_io.read_typed_csv(spark, csv_paths, INCIDENTS, with_rejects=True)
    parsed.write.parquet(f"{out}/parsed")
    good, bad = csv_io.split_rejects(spark.read.parquet(f"{out}/parsed"))
    bad.write.parquet(f"{out}/quarantine")
    good.write.parquet(f"{out}/incidents")
    return spark.read.parquet(f"{out}/incidents")


def category_mix(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per category within each district and year of the latest
    labelled reports, with the category's share of that district-year; a
    drift check before retraining the text classifier."""
    docs = latest(incidents(spark, base), columns=[KEY, "dates", "category", "pddistrict", ORDER])
    rows = docs.filter(F.col("dates").isNotNull()).select(
        "pddistrict", F.year("dates").alias("year"), label_text("category").alias("category")
    ).filter(F.col("category").isNotNull())
    counts = rows.groupBy("pddistrict", "year", "category").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("pddistrict", "year"))
    return counts.withColumn("share", F.col("incidents") / total)


def resolution_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Share of each resolution within each category of the latest labelled
    reports: which outcomes the classifier's categories lead to."""
    docs = latest(incidents(spark, base), columns=[KEY, "category", "resolution", ORDER])
    rows = docs.select(label_text("category").alias("category"), "resolution").filter(
        F.col("category").isNotNull()
    )
    counts = rows.groupBy("category", "resolution").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("incidents") / total)

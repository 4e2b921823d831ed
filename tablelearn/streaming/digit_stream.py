"""Digit images arriving as a stream become labelled training rows.

Re-sent copies of an image count once across batches.  Each batch is joined
with the fixed label table; usable images are appended to ``out/training``
with the columns of the batch training table, rejected ones to
``out/quarantine`` with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelearn.operators.validation import reasons_array
from tablelearn.plans import digits
from tablelearn.plans.digits import KEY
from tablelearn.session import run_dir
from tablelearn.sources.tables import read_stream
from tablelearn.streaming.batches import BatchTable, run_available


def start_training_rows(
    images: DataFrame, labels: DataFrame, out: str, available_now: bool = True
) -> StreamingQuery:
    spark = images.sparkSession
    encoder = digits.ten_digit_encoder(spark)
    training = BatchTable(spark, f"{out}/training")
    quarantine = BatchTable(spark, f"{out}/quarantine")
    label_ids = labels.select(KEY, F.lit(True).alias("_labelled"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.join(label_ids, KEY, "left").withColumn("_labelled", F.coalesce("_labelled", F.lit(False)))
        judged = tagged.withColumn("reasons", reasons_array(digits.image_checks(F.col("_labelled")))).persist()
        good = judged.filter(F.size("reasons") == 0).select(KEY, "split", "image")
        training.write(digits.training_rows(good, labels, encoder), batch_id)
        quarantine.write(judged.filter(F.size("reasons") > 0).select(KEY, "split", "reasons"), batch_id)
        judged.unpersist()

    unique = images.dropDuplicates([KEY])
    writer = unique.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def training_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchTable(spark, f"{out}/training").read().drop("batch_id")


def stream_training_rows(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "digit_stream_training_rows", base)
    labels = digits.label_table(spark, base)
    run_available(start_training_rows(read_stream(spark, base, "digit_images"), labels, out))
    return training_result(spark, out)

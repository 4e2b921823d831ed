"""Inputs at the edge of what the learning jobs accept."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tables import data_dir
from tablelearn.operators.linear import fit_least_squares
from tablelearn.plans import digits, incidents, passengers
from tablelearn.session import run_dir
from tablelearn.sources.tables import read_stream
from tablelearn.streaming import digit_stream


def test_least_squares_keeps_features_of_any_unit(spark):
    rng = np.random.default_rng(5)
    small, large = rng.normal(0, 1e-5, 400), rng.normal(0, 1e4, 400)
    rows = [(float(a), float(b), float(300_000 * a + 2e-4 * b + 1)) for a, b in zip(small, large)]
    model = fit_least_squares(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"], "y")
    assert np.allclose(model.weights, (300_000, 2e-4), rtol=1e-6) and np.isclose(model.intercept, 1)


def test_text_classifier_has_one_class_per_label(spark):
    base = data_dir("sf0.001")
    clf, _ = incidents.fit_classifier(incidents.incidents(spark, base), run_dir(spark, "classes", base))
    assert clf.model.numClasses == len(clf.labels)


def test_passenger_forest_without_survivors_has_no_auc(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/passengers.parquet").withColumn("survived", F.lit(0))
    rows.write.parquet(f"{tmp_path}/passengers.parquet")
    assert passengers.survival_forest(spark, str(tmp_path)).first()["auc"] is None


def test_digit_stream_restarts_and_labels_have_width_ten(spark, tmp_path):
    base = data_dir("sf0.001")
    images = pq.read_table(f"{base}/digit_images.parquet")
    out = run_dir(spark, "digit_restart", base)
    labels = digits.label_table(spark, base).filter("label < 9")
    for part in (0, 1):
        pq.write_table(images.filter(pc.equal(pc.bit_wise_and(images["image_id"], 1), part)), tmp_path / f"digit_images-{part}.parquet")
        digit_stream.start_training_rows(read_stream(spark, str(tmp_path), "digit_images"), labels, out).awaitTermination()
    rows = digit_stream.training_result(spark, out)
    once = run_dir(spark, "digit_once", base)
    digit_stream.start_training_rows(read_stream(spark, base, "digit_images"), labels, once).awaitTermination()
    assert rows.count() > 0
    assert {r[0] for r in rows.select("image_id").collect()} == {r[0] for r in digit_stream.training_result(spark, once).select("image_id").collect()}
    assert all(r["label_vec"].size == 10 for r in rows.select("label_vec").collect())

"""Output locations for jobs.

Jobs that save models, quarantine rows or write result tables put them under
the shared folder the cluster names in ``spark.checkpoint.dir``.  That setting
is read from the running session; a job never invents a machine-local folder.
Every run gets its own folder, so a job never deletes output it did not make.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A fresh folder for one run of ``job`` over the input at ``source``."""
    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:10]
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_dir(spark)}/tablelearn/{job}/{tag}/run-{stamp}-{uuid.uuid4().hex[:8]}"

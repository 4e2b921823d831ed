"""Append-only tables written one micro-batch at a time.

Each micro-batch goes to its own folder ``batch=<id>-<attempt>``.  A folder
counts once Spark's ``_SUCCESS`` marker is in it.  When a restarted stream
replays a batch whose folder is already complete, the write is skipped; a
half-written attempt is ignored by readers and never deleted.  Readers union
the complete folders, one per batch id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def complete(self) -> dict[int, str]:
        """Complete folder of each committed batch id."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("batch="):
                continue
            batch_id = int(name[len("batch="):].split("-")[0])
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.setdefault(batch_id, status.getPath().toString())
        return found

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch unless that batch is already committed."""
        if batch_id in self.complete():
            return
        path = f"{self.root}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(path)

    def read(self, schema_hint: DataFrame | None = None) -> DataFrame:
        """Rows of every committed batch, with their ``batch_id``."""
        paths = [p for _, p in sorted(self.complete().items())]
        if not paths:
            if schema_hint is None:
                raise ValueError(f"no committed batches under {self.root}")
            return schema_hint.limit(0).withColumn("batch_id", F.lit(None).cast("long"))
        return self.spark.read.parquet(*paths)


def run_available(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

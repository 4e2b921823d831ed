"""Tables with one row per key that jobs update batch by batch.

Rows lie in hash buckets of their key.  A commit rewrites only the buckets that its
rows touch and then publishes one small file that names the current folder of every
bucket, so readers see all of a commit or nothing, and several tables change
together.  A commit may carry the number of the batch it came from; a job that
resumes after a stop repeats its last batch, and the repeat changes nothing.

One writer at a time: of two commits on the same state, the later one fails.
Folders of earlier states stay, for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"


@dataclass(frozen=True)
class Keyed:
    """What one table holds: its key columns and all of its columns."""

    key: Sequence[str]
    schema: T.StructType | str


class KeyedTables:
    """The tables below ``root``; choose ``buckets`` so that one bucket fits a task well."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, Keyed], buckets: int = 16):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), dict(tables)
        self.buckets = self._state()["buckets"] or buckets

    # ------------------------------------------------------------ published states

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _conf(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    def _state(self) -> dict:
        """The last published state; ``number`` is -1 before the first commit."""
        folder = self._path("commits")
        fs = folder.getFileSystem(self._conf())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit()]
        if not numbers:
            return {"number": -1, "buckets": None, "folders": {}, "batches": {}}
        stream = fs.open(self._path(f"commits/{max(numbers):012}.json"))
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text) | {"number": max(numbers)}

    def _publish(self, state: dict) -> None:
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        draft, final = self._path(f"commits/draft-{uuid.uuid4().hex}"), self._path(f"commits/{state.pop('number') + 1:012}.json")
        out = draft.getFileSystem(self._conf()).create(draft)
        out.write(json.dumps(state).encode())
        out.close()
        # Fails if the file exists, that is if another writer was faster.
        fs = jvm.org.apache.hadoop.fs
        fs.FileContext.getFileContext(draft.getFileSystem(self._conf()).getUri(), self._conf()).rename(draft, final, gateway.new_array(getattr(fs, "Options$Rename"), 0))

    def last_batch(self, source: str) -> int:
        """Number of the last batch committed from ``source``, -1 if there is none."""
        return self._state()["batches"].get(source, -1)

    # ------------------------------------------------------------ rows

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(*self.tables[name].key), F.lit(self.buckets)).cast("int")

    def _folders(self, name: str, state: dict, buckets: Sequence[int] | None = None) -> DataFrame:
        held = state["folders"].get(name, {})
        folders = [f"{self.root}/{folder}/{BUCKET}={b}" for b, folder in held.items() if buckets is None or int(b) in buckets]
        schema = self.tables[name].schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _touched(self, name: str, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self._bucket(name)).distinct().collect()]

    def read(self, name: str) -> DataFrame:
        """All rows of a table, as of the last commit."""
        return self._folders(name, self._state())

    def near(self, name: str, rows: DataFrame) -> DataFrame:
        """The stored rows in the buckets of ``rows``, among them all that have one of their keys."""
        state = self._state()
        return self._folders(name, state, self._touched(name, rows) if state["folders"].get(name) else [])

    def commit(self, changes: Mapping[str, DataFrame], batch: tuple[str, int] | None = None) -> None:
        """Put rows into their tables, in place of stored rows with the same key.

        Each of ``changes`` has at most one row per key.  ``batch`` is (source, number);
        a batch that is not newer than the source's last one is left out.
        """
        state = self._state()
        if batch and batch[1] <= state["batches"].get(batch[0], -1):
            return
        run = uuid.uuid4().hex
        for name, rows in changes.items():
            table, names = self.tables[name], self._folders(name, state, []).columns
            rows.select(*names).write.parquet(f"{self.root}/changes/{run}/{name}")
            new = self.spark.read.schema(table.schema).parquet(f"{self.root}/changes/{run}/{name}")
            touched = self._touched(name, new)
            if not touched:
                continue
            merged = new
            if state["folders"].get(name):
                replaced = new.select(*[F.col(c).alias(f"_{c}") for c in table.key])
                same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in table.key]
                merged = self._folders(name, state, touched).join(replaced, same, "left_anti").unionByName(new)
            merged = merged.withColumn(BUCKET, self._bucket(name))
            merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{self.root}/{name}/{run}")
            state["folders"].setdefault(name, {}).update({str(b): f"{name}/{run}" for b in touched})
        if batch:
            state["batches"][batch[0]] = batch[1]
        self._publish(state | {"buckets": self.buckets})

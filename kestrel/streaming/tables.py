"""Durable tables written by micro-batches, and the file-stream sources that feed them.

A ``VersionedTable`` is a folder of numbered Parquet versions, ``v=<batch id>``.  Micro-batch
``b`` reads the newest complete version below ``b`` and writes version ``b`` in overwrite
mode, so re-running a batch after a failure (Spark replays the same ``batch_id`` with the same
rows) rewrites the same version: exactly-once state and output without a transaction log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.session import remove_path

_PREFIX = "v="
#: Micro-batches between two merges of a change log.
COMPACT_EVERY = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so that joins with it cost nothing."""
    return spark.createDataFrame([], schema).where(F.lit(False))


class VersionedTable:
    """A table whose versions are written by micro-batches (see module docstring)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.written: set[int] = set()

    def _complete_versions(self) -> list[int]:
        fs, jpath = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return []
        out = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(done):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def newest(self, before: int | None = None) -> int | None:
        """The newest complete version below ``before`` (of all when None), or None."""
        return max((v for v in self._complete_versions() if before is None or v < before), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of the newest complete version below ``before``; empty if there is none."""
        version = self.newest(before)
        if version is None:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{_PREFIX}{version}")

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/{_PREFIX}{version}"
        )
        self.written.add(version)

    def forget(self, before: int) -> None:
        """Delete the versions under ``before`` that this run wrote: no replay needs them."""
        for version in sorted(v for v in self.written if v < before):
            remove_path(self.spark, f"{self.path}/{_PREFIX}{version}")
            self.written.remove(version)


class BatchLog:
    """An append-only output: one Parquet folder per micro-batch, rewritten when replayed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.written: set[int] = set()

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )
        self.written.add(batch_id)

    def read(self, first: int = 0, before: int | None = None) -> DataFrame:
        """The rows of the micro-batches from ``first`` on and below ``before``."""
        if not path_exists(self.spark, self.path):
            return no_rows(self.spark, self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self.path).where(F.col("batch") >= first)
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        return rows.select(*[f.name for f in self.schema.fields])


class ChangeLog:
    """A table kept as the changes of each micro-batch and merged when read.

    ``merge`` folds rows of the schema into one per key; it must give the same for any grouping
    of the changes.  A micro-batch writes what it changes.  Every ``COMPACT_EVERY`` micro-batches
    all earlier changes are merged into a base, so reading does not slow down with time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        self.changes = BatchLog(spark, path, schema)
        self.bases = VersionedTable(spark, f"{path.rstrip('/')}_merged", schema)
        self.merge = merge

    def read(self, before: int | None = None) -> DataFrame:
        """The table after all micro-batches below ``before`` (all when None)."""
        newest = self.bases.newest(None if before is None else before + 1)
        changes = self.changes.read(newest or 0, before)
        return self.merge(changes if newest is None else self.bases.read(newest + 1).unionByName(changes))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Add the changes of a micro-batch; base ``b`` holds all micro-batches below ``b``."""
        if batch_id and batch_id % COMPACT_EVERY == 0 and self.bases.newest(batch_id + 1) != batch_id:
            self.bases.write(self.read(before=batch_id), batch_id)
            self._forget(before=batch_id - COMPACT_EVERY)
        self.changes.write(df, batch_id)

    def _forget(self, before: int) -> None:
        """Delete what this run wrote and the last two bases replace."""
        self.bases.forget(before)
        for batch_id in sorted(b for b in self.changes.written if b < before):
            remove_path(self.changes.spark, f"{self.changes.path}/batch={batch_id}")
            self.changes.written.remove(batch_id)


_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stateful(spark: SparkSession, start):
    """Start a stateful query with the RocksDB state store, restoring the session's setting.

    ``start()`` returns a started query; this waits for it and raises its failure.  The
    provider is recorded in the checkpoint when a query first runs.
    """
    before = spark.conf.get(_PROVIDER_KEY, None)
    spark.conf.set(_PROVIDER_KEY, ROCKSDB)
    try:
        query = start()
        query.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER_KEY)
        else:
            spark.conf.set(_PROVIDER_KEY, before)
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def run_updates(spark: SparkSession, updates: DataFrame, log: ChangeLog, checkpoint: str) -> None:
    """Run an update-mode stateful query to the end of the available input, appending each
    micro-batch's changed rows to ``log`` (rewritten, not duplicated, when a batch replays)."""
    run_stateful(
        spark,
        lambda: updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.write)
        .trigger(availableNow=True)
        .start(),
    )


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over table ``name`` of ``data_dir``: a folder of Parquet files, or one
    ``<name>.parquet`` file among others (then selected by a file-name filter)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(data_dir)


def run_to_end(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop.

    Progress and source offsets live in ``checkpoint``; a later call resumes after the last
    committed batch.  ``name`` only labels errors.
    """
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {name} failed: {err}")

"""Keyed upsert streams: each keeps a table of the latest row per key, current as the log
streams in, and resumes from its checkpoint without losing or re-applying rows.

Each is a streaming aggregation whose state (RocksDB) holds the latest row per key; each
micro-batch appends the rows it changed to a change log, rewritten rather than duplicated
when a batch replays.  The rule is a maximum over a total order (``seq`` or arrival), so
rows may arrive in any order and a repeated row changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import keyed as K
from kestrel.operators.rooms import parse_capacities
from kestrel.session import fresh_dir
from kestrel.streaming.tables import ChangeLog, run_updates, table_stream


def _latest_per_key(df: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    best = F.max_by(F.struct(*values), order)
    return df.groupBy(key).agg(best.alias("_b"), F.max(order).alias(order)).select(
        key, *[F.col(f"_b.{v}").alias(v) for v in values], order
    )


def upsert_latest_stream(
    spark: SparkSession,
    stream: DataFrame,
    key: str,
    order: str,
    values: list[str],
    schema: T.StructType,
    work_dir: str,
) -> DataFrame:
    """Keep ``(key, *values, order)`` with the largest ``order`` per key from ``stream``.

    A streaming aggregation keeps the latest row per key in the state store (RocksDB); in
    update mode each micro-batch emits only the keys it changed, appended to a change log.
    The table is the log read back with the latest row per key, so a micro-batch costs what
    it changes, not the size of the table.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return _latest_per_key(rows, key, order, values)

    log = ChangeLog(spark, f"{work_dir}/changes", schema, latest)
    run_updates(spark, latest(stream), log, f"{work_dir}/checkpoint")
    return log.read()


def kv_snapshot_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The primary's table kept current from the put log read as a stream."""
    work = work_dir or fresh_dir(spark, "kv_snapshot_stream")
    schema = T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ])
    stream = table_stream(spark, data_dir, "kv_writes", max_files_per_trigger).select(
        "key", "value", F.col("seq").alias("version")
    )
    return upsert_latest_stream(spark, stream, "key", "version", ["value"], schema, work)


def student_current_room_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each student's latest room, upserted as moves stream in."""
    work = work_dir or fresh_dir(spark, "student_current_room_stream")
    schema = T.StructType([
        T.StructField("student", T.StringType()), T.StructField("room", T.StringType()),
        T.StructField("seq", T.LongType()),
    ])
    stream = table_stream(spark, data_dir, "student_moves", max_files_per_trigger).select("student", "room", "seq")
    return upsert_latest_stream(spark, stream, "student", "seq", ["room"], schema, work)


def room_capacity_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each room's latest capacity, upserted as capacity records stream in."""
    work = work_dir or fresh_dir(spark, "room_capacity_stream")
    schema = T.StructType([
        T.StructField("room", T.StringType()), T.StructField("capacity", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ])
    stream = parse_capacities(
        table_stream(spark, data_dir, "room_capacities", max_files_per_trigger).select("seq", "room", "capacity")
    )
    return upsert_latest_stream(spark, stream, "room", "seq", ["capacity"], schema, work)


_PARTIAL_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("v_best", T.StructType([
        T.StructField("version", T.LongType()), T.StructField("arrival", T.LongType()),
        T.StructField("value", T.StringType()),
    ])),
    T.StructField("n_last", T.StructType([T.StructField("arrival", T.LongType()), T.StructField("value", T.StringType())])),
    T.StructField("first", T.StructType([T.StructField("arrival", T.LongType()), T.StructField("value", T.StringType())])),
])


def kv_backup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The backup's table kept current as replication and transfer messages stream in.

    The state is the per-key summary of ``backup_partials`` (a streaming aggregation of
    maxima and minima), equal to applying the rows in arrival order; changed summaries are
    appended to a change log and the table is derived from the latest summary per key.
    """
    work = work_dir or fresh_dir(spark, "kv_backup_stream")
    log = ChangeLog(spark, f"{work}/changes", _PARTIAL_SCHEMA, K.merge_backup_partials)
    stream = table_stream(spark, data_dir, "kv_updates", max_files_per_trigger).select(
        "arrival", "kind", "key", "value", "version"
    )
    run_updates(spark, K.backup_partials(stream), log, f"{work}/checkpoint")
    return K.backup_from_partials(log.read())

"""Pairing a client-history log that arrives as a stream, in any row order.

Events are grouped by operation: ``(thread_id, seq)`` of the invocation, which is ``seq - 1``
for a response.  A streaming aggregation keeps, per operation, the first invocation and the
first response seen (exact duplicates are copies, so any copy will do), in the RocksDB state
store; in update mode each micro-batch appends the operations it touched to a change log.
The table is the latest state per operation: completed once both halves arrived, pending
(no end) before.  Duplicates arriving late rewrite an operation with the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import fresh_dir
from kestrel.streaming.tables import ChangeLog, run_updates, table_stream


def _pair_state(events: DataFrame) -> DataFrame:
    """Per operation: the invocation's fields and the response's time and value."""
    inv = F.col("phase") == "invoke"
    resp = F.col("phase") == "response"
    return events.groupBy("thread_id", "op_seq").agg(
        F.max(F.when(inv, F.struct("op", "key", "value", F.col("ts_us").alias("start_us")))).alias("i"),
        F.max(F.when(resp, F.struct(F.col("ts_us").alias("end_us"), "value"))).alias("r"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("thread_id", "op_seq").agg(F.max("i").alias("i"), F.max("r").alias("r"))


_STATE = T.StructType([
    T.StructField("thread_id", T.LongType()), T.StructField("op_seq", T.LongType()),
    T.StructField("i", T.StructType([
        T.StructField("op", T.StringType()), T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()), T.StructField("start_us", T.LongType()),
    ])),
    T.StructField("r", T.StructType([T.StructField("end_us", T.LongType()), T.StructField("value", T.StringType())])),
])


def pair_operations_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Operations ``(thread_id, seq, op, key, value, start_us, end_us)`` paired from the
    streamed ``op_events``; equal to the batch pairing once the whole log has arrived."""
    work = work_dir or fresh_dir(spark, "pair_operations_stream")
    events = table_stream(spark, data_dir, "op_events", max_files_per_trigger).select(
        "thread_id",
        F.when(F.col("phase") == "response", F.col("seq") - 1).otherwise(F.col("seq")).alias("op_seq"),
        "ts_us", "phase", "op", "key", "value",
    )
    log = ChangeLog(spark, f"{work}/changes", _STATE, _merge_states)
    run_updates(spark, _pair_state(events), log, f"{work}/checkpoint")
    ops = log.read().where(F.col("i").isNotNull())
    value = F.when(F.col("i.op") == "read", F.col("r.value")).otherwise(F.col("i.value"))
    return ops.select(
        "thread_id", F.col("op_seq").alias("seq"), F.col("i.op").alias("op"), F.col("i.key").alias("key"),
        value.alias("value"), F.col("i.start_us").alias("start_us"), F.col("r.end_us").alias("end_us"),
    )

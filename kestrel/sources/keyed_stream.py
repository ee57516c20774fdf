"""Keyed string records on streams: ``(key, value, seq)`` in, ``(key, value)`` out.

A Kafka topic gives binary ``key``/``value`` and a per-partition ``offset``; the offset
becomes ``seq``.  File streams carry ``seq`` as a column.  Sinks append ``key, value``
strings to Kafka or to files, with progress kept in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

KEYED_SCHEMA = "key string, value string, seq long"


def kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source rows as ``(key, value, seq)``: strings, and the offset as ``seq``.
    Offsets order records within one partition only."""
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("offset").cast("long").alias("seq"),
    )


def stream_source_keyed(spark: SparkSession, fmt: str, options: dict[str, str], path: str | None = None) -> DataFrame:
    """A stream of ``(key, value, seq)`` records from ``fmt`` (``kafka``, or a file format
    whose files hold those columns)."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        return kafka_records(reader.load())
    return reader.schema(KEYED_SCHEMA).load(path) if path else reader.schema(KEYED_SCHEMA).load()


def stream_sink_keyed(
    df: DataFrame,
    fmt: str,
    options: dict[str, str],
    checkpoint: str,
    path: str | None = None,
    until_read: bool = False,
    keep_seq: bool = False,
) -> StreamingQuery:
    """Append ``df``'s ``key`` and ``value`` as strings to ``fmt`` (``kafka`` or files).

    Files have no offsets; with ``keep_seq`` they also hold ``seq``, which puts their records in order.  With ``until_read`` the query ends once it
    has read all input at hand.
    """
    order = ["seq"] if keep_seq and fmt != "kafka" else []
    out = df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), *order)
    writer = out.writeStream.format(fmt).outputMode("append").options(**options).option("checkpointLocation", checkpoint)
    if until_read:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()

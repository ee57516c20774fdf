"""Changelog operators over keyed record logs ``(key, value, seq)``.

``latest_by_key`` turns a log of records into an upsert changelog (each record with the key's
previous value); ``stream_table_join`` attaches to each record of one log the value a keyed
table held at that moment, the table being built from another log.  Both are chunked prefix
scans, so one hot key never sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.prefix import Running, keyed_prefix


def latest_by_key(
    records: DataFrame, chunk_span: int, key: str = "key", value: str = "value", seq: str = "seq"
) -> DataFrame:
    """``(key, seq, old_value, value)``: every record with the key's previous value (NULL on
    the key's first record), in ``seq`` order.  The last record per key is the current table."""
    prior = keyed_prefix(
        records.select(key, seq, value),
        keys=[key],
        order=[F.col(seq)],
        span=F.col(seq),
        aggs=[Running("_prev", "max", F.struct(F.col(seq).alias("s"), F.col(value).alias("v")))],
        chunk_span=chunk_span,
    )
    return prior.select(key, seq, F.col("_prev.v").alias(f"old_{value}"), value)


def stream_table_join(
    records: DataFrame,
    table_log: DataFrame,
    chunk_span: int,
    key: str = "key",
    seq: str = "seq",
    columns: Sequence[str] = ("value",),
    inner: bool = True,
) -> DataFrame:
    """Each row of ``records`` with ``columns`` of the latest ``table_log`` row of its key
    at or before its ``seq`` (a table row wins a tie).  Only records produce rows; with
    ``inner`` a record whose key has no table row yet produces none."""
    cols = list(columns)
    rec_cols = [c for c in records.columns]
    tagged_records = records.select(
        *[F.col(c) for c in rec_cols],
        *[F.lit(None).cast(table_log.schema[c].dataType).alias(f"_t_{c}") for c in cols],
        F.lit(1).alias("_is_record"),
    )
    tagged_table = table_log.select(
        *[
            F.col(c) if c in (key, seq) else F.lit(None).cast(records.schema[c].dataType).alias(c)
            for c in rec_cols
        ],
        *[F.col(c).alias(f"_t_{c}") for c in cols],
        F.lit(0).alias("_is_record"),
    )
    state = F.when(F.col("_is_record") == 0, F.struct(F.col(seq).alias("_s"), *[F.col(f"_t_{c}").alias(c) for c in cols]))
    asof = keyed_prefix(
        tagged_records.unionByName(tagged_table),
        keys=[key],
        order=[F.col(seq), F.col("_is_record")],
        span=F.col(seq),
        aggs=[Running("_asof", "max", state)],
        chunk_span=chunk_span,
    )
    out = asof.where(F.col("_is_record") == 1)
    if inner:
        out = out.where(F.col("_asof").isNotNull())
    return out.select(*rec_cols, *[F.col(f"_asof.{c}").alias(c) for c in cols])

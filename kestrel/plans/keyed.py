"""Key-value store jobs over the primary's put log ``kv_writes``, the backup's received
messages ``kv_updates`` and the client history ``op_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import keyed as K
from kestrel.operators.prefix import chunk_span_for
from kestrel.session import fresh_dir
from kestrel.sources import sinks
from kestrel.sources.tables import read_table


def _writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_writes").select("seq", "key", "value")


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_updates").select("arrival", "kind", "key", "value", "version")


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kv_snapshot(_writes(spark, data_dir))


def kv_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The primary's table, written as a keyed table (replacing earlier output) and returned."""
    out = out_dir or fresh_dir(spark, "kv_snapshot")
    return sinks.materialize(_snapshot(spark, data_dir), out)


def kv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``get`` of every key the clients read, against the primary's snapshot."""
    events = read_table(spark, data_dir, "op_events")
    keys = events.where((F.col("op") == "read") & (F.col("phase") == "invoke")).select("key").distinct()
    return K.kv_lookup(keys, _snapshot(spark, data_dir))


def kv_backup_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The backup replica's table rebuilt from its messages, written as a keyed table."""
    out = out_dir or fresh_dir(spark, "kv_backup_state")
    return sinks.materialize(K.backup_state(_updates(spark, data_dir)), out)


def kv_merge_versioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The primary's snapshot with the backup's versioned updates merged in, upserted into a
    new version of the snapshot table."""
    out = out_dir or fresh_dir(spark, "kv_merge_versioned")
    base = sinks.materialize(_snapshot(spark, data_dir), f"{out}/v0")
    return sinks.materialize(K.kv_merge_versioned(base, _updates(spark, data_dir)), f"{out}/v1")


def kv_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The backup's table filled from the primary's snapshot without overwriting anything."""
    out = out_dir or fresh_dir(spark, "kv_backfill")
    target = sinks.materialize(K.backup_state(_updates(spark, data_dir)), f"{out}/v0")
    return sinks.materialize(K.kv_backfill(target, _snapshot(spark, data_dir)), f"{out}/v1")


def replica_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on which the primary's and the backup's tables disagree."""
    return K.replica_divergence(_snapshot(spark, data_dir), K.backup_state(_updates(spark, data_dir)))


def ignored_replications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replication messages the backup discarded because it held a higher version."""
    updates = _updates(spark, data_dir)
    span = chunk_span_for(read_table(spark, data_dir, "kv_updates"), "arrival")
    return K.ignored_replications(updates, span)


def kv_snapshot_incremental(
    spark: SparkSession, data_dir: str, split_seq: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Snapshot of the puts up to ``split_seq``, then the later puts merged in as an upsert
    (twice, to show that a repeated merge changes nothing).  ``split_seq`` defaults to the
    middle of the seq range."""
    out = out_dir or fresh_dir(spark, "kv_snapshot_incremental")
    writes = _writes(spark, data_dir)
    if split_seq is None:
        lo_hi = writes.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        split_seq = 0 if lo_hi["lo"] is None else (int(lo_hi["lo"]) + int(lo_hi["hi"])) // 2
    early = K.kv_snapshot(writes.where(F.col("seq") <= split_seq))
    table = sinks.materialize(early, f"{out}/v0")
    later = K.kv_snapshot(writes.where(F.col("seq") > split_seq))
    table = sinks.materialize(K.upsert_latest(table, later), f"{out}/v1")
    return sinks.materialize(K.upsert_latest(table, later), f"{out}/v2")


KV_SNAPSHOT_SQL = """
SELECT key, arg_max(value, seq) AS value, max(seq) AS version FROM kv_writes GROUP BY key
"""

KV_LOOKUP_SQL = f"""
WITH k AS (SELECT DISTINCT key FROM op_events WHERE op = 'read' AND phase = 'invoke'),
     s AS ({KV_SNAPSHOT_SQL})
SELECT k.key, coalesce(s.value, '') AS value, s.key IS NOT NULL AS found
FROM k LEFT JOIN s ON s.key = k.key
"""

_REPLAY_SQL = """
WITH u AS (
  SELECT *,
         max(CASE WHEN kind = 'replicate' THEN version END) OVER w AS rec,
         count(*) OVER w AS n_before
  FROM kv_updates
  WHERE kind IN ('replicate', 'transfer')
  WINDOW w AS (PARTITION BY key ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
applied AS (
  SELECT * FROM u
  WHERE (kind = 'replicate' AND (rec IS NULL OR version >= rec))
     OR (kind = 'transfer' AND n_before = 0))
"""

KV_BACKUP_STATE_SQL = _REPLAY_SQL + """
SELECT key, arg_max(value, arrival) AS value,
       max(CASE WHEN kind = 'replicate' THEN version END) AS version
FROM applied GROUP BY key
"""

IGNORED_REPLICATIONS_SQL = _REPLAY_SQL + """
SELECT arrival, key, value, version, rec AS stored_version
FROM u
WHERE kind = 'replicate' AND rec IS NOT NULL AND (version IS NULL OR version < rec)
"""

KV_MERGE_VERSIONED_SQL = f"""
WITH c AS (
  SELECT key, value, version, 0 AS src, CAST(NULL AS BIGINT) AS arr FROM ({KV_SNAPSHOT_SQL})
  UNION ALL
  SELECT key, value, version, 1, arrival FROM kv_updates WHERE kind = 'replicate' AND version IS NOT NULL)
SELECT key, arg_max(value, (version, src, coalesce(arr, -9223372036854775808))) AS value, max(version) AS version
FROM c GROUP BY key
"""

KV_BACKFILL_SQL = f"""
WITH t AS (SELECT * FROM ({KV_BACKUP_STATE_SQL})), s AS ({KV_SNAPSHOT_SQL})
SELECT key, value, version FROM t
UNION ALL
SELECT s.key, s.value, CAST(NULL AS BIGINT) FROM s WHERE s.key NOT IN (SELECT key FROM t)
"""

REPLICA_DIVERGENCE_SQL = f"""
WITH p AS ({KV_SNAPSHOT_SQL}), b AS (SELECT * FROM ({KV_BACKUP_STATE_SQL}))
SELECT coalesce(p.key, b.key) AS key, p.value AS primary_value, b.value AS backup_value
FROM p FULL OUTER JOIN b ON p.key = b.key
WHERE p.key IS NULL OR b.key IS NULL OR p.value IS DISTINCT FROM b.value
"""

KV_SNAPSHOT_INCREMENTAL_SQL = KV_SNAPSHOT_SQL

"""Keyed-table operators: snapshots of a put log, lookups, versioned merges and backfills.

A snapshot is ``(key, value, version)``.  All of these are per-key aggregations or
equi-joins on ``key``: partial aggregation folds a hot key map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.prefix import Running, keyed_prefix


def kv_snapshot(writes: DataFrame, seq: str = "seq") -> DataFrame:
    """The table a log of puts leaves: the value with the largest ``seq`` per key wins."""
    return writes.groupBy("key").agg(F.max_by("value", seq).alias("value"), F.max(seq).alias("version"))


def kv_lookup(keys: DataFrame, snapshot: DataFrame, default: str = "") -> DataFrame:
    """``get(key)`` for a table of keys: ``(key, value, found)``; a missing key gives ``default``."""
    found = snapshot.select("key", "value", F.lit(True).alias("_hit"))
    return keys.select("key").join(found, "key", "left").select(
        "key",
        F.coalesce("value", F.lit(default)).alias("value"),
        F.coalesce("_hit", F.lit(False)).alias("found"),
    )


def _replicate(c: str = "kind"):
    return F.col(c) == "replicate"


def backup_partials(updates: DataFrame) -> DataFrame:
    """Per key, the mergeable summary from which the backup's final row follows.

    Rules: a ``replicate`` row applies unless the key's recorded version is greater (a NULL
    version applies only while none is recorded); a ``transfer`` row fills a key that has no
    value and records no version.  The recorded version is therefore the running maximum of
    replicate versions, and the final row per key follows in closed form:

    * with any versioned replicate row: the last arrival among rows at the maximum version;
    * else the last unversioned replicate row, or else the key's first row (a transfer).

    The summary holds those candidates with their arrivals; summaries of disjoint row sets
    merge with ``merge_backup_partials``, so a stream can fold micro-batches into it.
    """
    rep = _replicate()
    known = updates.where(F.col("kind").isin("replicate", "transfer"))
    versioned = rep & F.col("version").isNotNull()
    return known.groupBy("key").agg(
        F.max(F.when(versioned, F.struct("version", "arrival", "value"))).alias("v_best"),
        F.max(F.when(rep & F.col("version").isNull(), F.struct("arrival", "value"))).alias("n_last"),
        F.min(F.struct("arrival", "value")).alias("first"),
    )


def merge_backup_partials(partials: DataFrame) -> DataFrame:
    """Fold several summaries of the same key into one."""
    return partials.groupBy("key").agg(
        F.max("v_best").alias("v_best"), F.max("n_last").alias("n_last"), F.min("first").alias("first")
    )


def backup_from_partials(partials: DataFrame) -> DataFrame:
    """``(key, value, version)`` from per-key summaries."""
    value = F.when(F.col("v_best").isNotNull(), F.col("v_best.value")).otherwise(
        F.when(F.col("n_last").isNotNull(), F.col("n_last.value")).otherwise(F.col("first.value"))
    )
    return partials.select("key", value.alias("value"), F.col("v_best.version").alias("version"))


def backup_state(updates: DataFrame) -> DataFrame:
    """The backup replica's table after applying ``updates`` in ``arrival`` order: one
    aggregation per key (see ``backup_partials``), never ordering a key's rows in one task."""
    return backup_from_partials(backup_partials(updates))


def ignored_replications(updates: DataFrame, chunk_span: int) -> DataFrame:
    """Replicate rows the backup discarded: ``(arrival, key, value, version, stored_version)``.

    ``stored_version`` is the key's recorded version just before the row: the running maximum
    of earlier replicate versions, computed by the chunked prefix scan (hot keys split).
    """
    rep = _replicate()
    with_prior = keyed_prefix(
        updates.select("arrival", "kind", "key", "value", "version"),
        keys=["key"],
        order=[F.col("arrival")],
        span=F.col("arrival"),
        aggs=[Running("stored_version", "max", F.when(rep, F.col("version")))],
        chunk_span=chunk_span,
    )
    ignored = rep & F.col("stored_version").isNotNull() & (
        F.col("version").isNull() | (F.col("version") < F.col("stored_version"))
    )
    return with_prior.where(ignored).select("arrival", "key", "value", "version", "stored_version")


def kv_merge_versioned(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge versioned ``replicate`` updates into ``snapshot``: per key the largest version
    wins; on equal versions an update beats the snapshot and a later arrival an earlier one.
    Transfer rows and rows without a version are ignored."""
    base = snapshot.select("key", "value", "version", F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_arr"))
    incoming = updates.where(_replicate() & F.col("version").isNotNull()).select(
        "key", "value", "version", F.lit(1).alias("_src"), F.col("arrival").alias("_arr")
    )
    rank = F.struct("version", "_src", "_arr")
    return (
        base.unionByName(incoming)
        .groupBy("key")
        .agg(F.max_by("value", rank).alias("value"), F.max("version").alias("version"))
    )


def kv_backfill(target: DataFrame, source: DataFrame) -> DataFrame:
    """Bulk insert-if-absent: ``target`` unchanged plus ``source`` keys it lacks, unversioned."""
    added = source.select("key", "value").join(target.select("key"), "key", "left_anti")
    return target.select("key", "value", "version").unionByName(
        added.select("key", "value", F.lit(None).cast("bigint").alias("version"))
    )


def replica_divergence(primary: DataFrame, backup: DataFrame) -> DataFrame:
    """Keys missing on one side or holding different values: ``(key, primary_value, backup_value)``."""
    p = primary.select("key", F.col("value").alias("primary_value"), F.lit(True).alias("_p"))
    b = backup.select("key", F.col("value").alias("backup_value"), F.lit(True).alias("_b"))
    joined = p.join(b, "key", "full")
    differs = F.col("_p").isNull() | F.col("_b").isNull() | ~F.col("primary_value").eqNullSafe(F.col("backup_value"))
    return joined.where(differs).select("key", "primary_value", "backup_value")


def upsert_latest(table: DataFrame, changes: DataFrame, order: str = "version") -> DataFrame:
    """Upsert ``changes`` into ``table`` (both ``key, value, version``): the larger version wins
    per key, so applying the same changes twice gives the same table."""
    both = table.select("key", "value", order).unionByName(changes.select("key", "value", order))
    return both.groupBy("key").agg(F.max_by("value", order).alias("value"), F.max(order).alias(order))

"""Key-value snapshots, lookups, versioned merges, backfills and the backup's replay."""

from __future__ import annotations

import random

import pytest

from kestrel.operators import keyed as K
from kestrel.plans import keyed as P
from tests.conftest import folder_path
from tests.oracle import check_against_sql

LOG = "key string, value string, seq long"
SNAP = "key string, value string, version long"
UPD = "arrival long, kind string, key string, value string, version long"


def as_dict(df, cols=("value", "version")):
    return {r.key: tuple(r[c] for c in cols) for r in df.collect()}


def test_snapshot_lookup_merge_backfill(spark):
    writes = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "z", 3)], LOG)
    snap = K.kv_snapshot(writes)
    assert as_dict(snap) == {"a": ("y", 2), "b": ("z", 3)}
    keys = spark.createDataFrame([("a",), ("c",)], "key string")
    assert as_dict(K.kv_lookup(keys, snap), ("value", "found")) == {"a": ("y", True), "c": ("", False)}
    upd = spark.createDataFrame(
        [(1, "replicate", "a", "old", 1), (2, "replicate", "b", "tie", 3), (3, "replicate", "c", "new", 0)], UPD
    )
    assert as_dict(K.kv_merge_versioned(snap, upd)) == {"a": ("y", 2), "b": ("tie", 3), "c": ("new", 0)}
    target = spark.createDataFrame([("a", "live", 9)], SNAP)
    assert as_dict(K.kv_backfill(target, snap)) == {"a": ("live", 9), "b": ("z", None)}


def replay(rows):
    """Apply backup messages one by one, as the replica does."""
    state, ignored = {}, []
    for arrival, kind, key, value, version in sorted(rows):
        has = key in state
        rec = state[key][1] if has else None
        if kind == "replicate":
            ok = rec is None if version is None else (rec is None or version >= rec)
            if ok:
                state[key] = (value, version)
            else:
                ignored.append((arrival, key, value, version, rec))
        elif kind == "transfer" and not has:
            state[key] = (value, None)
    return state, ignored


@pytest.mark.parametrize("seed", range(5))
def test_backup_replay_matches_sequential(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(200):
        kind = "transfer" if rng.random() < 0.2 else "replicate"
        version = None if kind == "transfer" or rng.random() < 0.1 else rng.randint(0, 12)
        rows.append((i * 2 + rng.randint(0, 1), kind, f"k{rng.randint(0, 6)}", f"v{i}", version))
    df = spark.createDataFrame(rows, UPD)
    state, ignored = replay(rows)
    assert as_dict(K.backup_state(df)) == state
    got = sorted(tuple(r) for r in K.ignored_replications(df, chunk_span=5).collect())
    assert got == sorted(ignored)


def test_upsert_is_idempotent(spark):
    table = spark.createDataFrame([("a", "x", 1), ("b", "y", 5)], SNAP)
    later = spark.createDataFrame([("a", "z", 4), ("b", "old", 2), ("c", "n", 3)], SNAP)
    once = K.upsert_latest(table, later)
    twice = K.upsert_latest(once, later)
    assert as_dict(once) == as_dict(twice) == {"a": ("z", 4), "b": ("y", 5), "c": ("n", 3)}


CASES = [
    (P.kv_snapshot, P.KV_SNAPSHOT_SQL),
    (P.kv_lookup, P.KV_LOOKUP_SQL),
    (P.kv_backup_state, P.KV_BACKUP_STATE_SQL),
    (P.kv_merge_versioned, P.KV_MERGE_VERSIONED_SQL),
    (P.kv_backfill, P.KV_BACKFILL_SQL),
    (P.replica_divergence, P.REPLICA_DIVERGENCE_SQL),
    (P.ignored_replications, P.IGNORED_REPLICATIONS_SQL),
    (P.kv_snapshot_incremental, P.KV_SNAPSHOT_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    d = folder_path(data_root, folder)
    check_against_sql(job(spark, d), d, sql)


@pytest.mark.parametrize("split", [-1, 0, 10**12])
def test_incremental_any_split(spark, sf_small, split):
    check_against_sql(P.kv_snapshot_incremental(spark, sf_small, split_seq=split), sf_small, P.KV_SNAPSHOT_SQL)

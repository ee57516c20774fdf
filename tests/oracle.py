"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = (
    "rating_lines", "edge_lines", "vertex_labels", "password_requests", "op_events",
    "kv_writes", "kv_updates", "student_moves", "room_capacities",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    def one(x):
        if isinstance(x, float):
            x = round(x, 3)
        return (x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x))

    return tuple(one(x) for x in row)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert _same(x, y), f"first differing rows: {x} vs {y}"


def check_against_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    con = duck(data_dir)
    expected = rows_of_sql(con, sql)
    actual = rows_of_spark(df)
    assert_same_rows(actual, expected)
    return len(actual)

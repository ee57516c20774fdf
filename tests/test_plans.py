"""Physical plans: filters and column pruning reach the scans, per-row reports do not shuffle."""

from __future__ import annotations
from kestrel.plans import keyed, ratings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lookup_pushes_filters_and_prunes_columns(spark, sf_small):
    text = formatted(keyed.kv_lookup(spark, sf_small))
    assert "EqualTo(op,read)" in text and "EqualTo(phase,invoke)" in text
    assert "written_at" not in text
    assert "ts_us" not in text

"""The chunked keyed prefix scan equals a plain window, whatever the chunk width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators.prefix import Running, chunk_span_for, keyed_prefix


@pytest.mark.parametrize("span", [1, 2, 7, 1000])
@pytest.mark.parametrize("inclusive", [False, True])
def test_matches_window(spark, span, inclusive):
    rng = random.Random(span)
    rows = [(rng.choice("aab"), i * 3 + rng.randint(0, 2), rng.choice([None, 1, 2, -5])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, v int")
    got = keyed_prefix(
        df, ["k"], [F.col("t")], F.col("t"),
        [Running("s", "sum", F.col("v")), Running("m", "max", F.struct("t", "v")), Running("lo", "min", F.col("v"))],
        chunk_span=span, inclusive=inclusive,
    )
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, end)
    want = df.select(
        "k", "t", "v",
        F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"),
        F.max(F.struct("t", "v")).over(w).alias("m"),
        F.min("v").over(w).alias("lo"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_chunk_span_for(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "seq")
    assert chunk_span_for(df, "seq", target_rows=100) == 100
    assert chunk_span_for(df.where("seq < 0"), "seq") == 1
    stray = df.union(spark.createDataFrame([(-(10**15),), (10**15,)], "seq long"))
    assert chunk_span_for(stray, "seq", target_rows=100) <= 110

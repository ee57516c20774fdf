"""Token operators: tokenization, exact counts, distinct estimates and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.tokens import comma_tokens
from kestrel.session import ship_package


def tokenize(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line_id, pos, token)``: one row per comma token, ``pos`` its 0-based place."""
    return lines.select("line_id", F.posexplode(comma_tokens(F.col(line_col))).alias("pos", "token")).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "token"
    )


def token_counts(tokens: DataFrame) -> DataFrame:
    """``(token, n)``: exact occurrences, partial counts combined map-side before the shuffle."""
    return tokens.groupBy("token").agg(F.count("*").alias("n"))


def approx_distinct(tokens: DataFrame, rsd: float = 0.004) -> DataFrame:
    """One row ``(estimate DOUBLE)``: a HyperLogLog++ estimate of the distinct tokens."""
    return tokens.agg(F.approx_count_distinct("token", rsd=rsd).cast("double").alias("estimate"))


def _frequent_items(counters: int):
    """Per partition, a Misra-Gries summary of at most ``counters`` tokens.

    Any token whose share of the partition exceeds ``1 / (counters + 1)`` survives, so a token
    above a global share ``s >= 1 / (counters + 1)`` survives in at least one partition.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["token"].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"token": summary.index.astype(object), "weight": summary.to_numpy(dtype="int64")})

    return summarize


def heavy_tokens(tokens: DataFrame, k: int = 100, min_share: float = 0.001, counters: int | None = None) -> DataFrame:
    """The most frequent tokens in bounded memory: ``(token, estimate DOUBLE)``, at most ``k``.

    Misra-Gries summaries of at most ``counters`` tokens per partition (default ``2 / min_share``) are added up.  A
    token's weight falls short of its count by at most ``1 / (counters + 1)`` of all tokens, so those that can reach
    ``min_share`` are known: by default at most ``2 / min_share``, however many partitions there are.  They are then counted
    exactly in one more pass.
    """
    ship_package(tokens.sparkSession)
    counters = counters or math.ceil(2 / min_share)
    only = tokens.select("token")
    total = only.count()
    weights = only.mapInPandas(_frequent_items(counters), "token string, weight long").groupBy("token").agg(F.sum("weight").alias("weight"))
    candidates = weights.where(F.col("weight") >= total * (min_share - 1 / (counters + 1))).select("token")
    # The few candidates go to the tokens: a shuffle would send all copies of a frequent token to one task.
    counted = only.join(F.broadcast(candidates), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    return (
        counted.where(F.col("n") >= F.lit(total * min_share))
        .orderBy(F.desc("n"), "token")
        .limit(k)
        .select("token", F.col("n").cast("double").alias("estimate"))
    )

"""Two-way difference of two tables as multisets, the way an output-comparison tool works."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_tables(a: DataFrame, b: DataFrame, left: str = "a_only", right: str = "b_only") -> DataFrame:
    """``(side, ...)``: rows of ``a`` left after matching each against an equal row of ``b``,
    and the other way round.  Order is ignored and duplicates count."""
    only_a = a.exceptAll(b).select(F.lit(left).alias("side"), *a.columns)
    only_b = b.exceptAll(a).select(F.lit(right).alias("side"), *b.columns)
    return only_a.unionByName(only_b)

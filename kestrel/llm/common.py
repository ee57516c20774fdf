"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import fresh_dir
from kestrel.sources.sinks import materialize

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table: it is computed
    once, and what reads it does not depend on the executors that made it."""
    return materialize(df, fresh_dir(df.sparkSession, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """A double in [0, 1), evenly spread over distinct values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def source_key(source: Column) -> Column:
    """A join key without nulls: a null source and an empty one stay apart."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def positions(rows: DataFrame, keys: Sequence[str], point: str, ties: Sequence[str], buckets: int) -> DataFrame:
    """Add ``position`` (from 0) of each row among the rows that share ``keys``, in order of
    ``point`` and then ``ties``, and ``group_rows``, how many they are.

    ``point`` is a double in [0, 1), roughly evenly spread.  Rows are ranked inside ``buckets``
    equal ranges of it, and the ranges' row counts are added up, so no task holds a whole key.
    """
    cut = rows.withColumn("_range", F.floor(F.col(point) * buckets))
    counts = cut.groupBy(*keys, "_range").agg(F.count("*").alias("_n"))
    of_key = Window.partitionBy(*keys)
    before = counts.select(
        *keys,
        "_range",
        (F.sum("_n").over(of_key.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(of_key).alias("group_rows"),
    )
    inside = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(point, *ties))
    return (
        cut.withColumn("_inside", inside)
        .join(before, [*keys, "_range"])
        .withColumn("position", F.col("_before") + F.col("_inside") - 1)
        .drop("_range", "_before", "_inside")
    )


def ranked(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``rows`` as a stored table with ``position`` (from 0) of each among the rows that share ``keys``, in the order of
    the columns ``order``, and ``group_rows``, how many they are.

    Rows are sorted over all tasks by key and order, so a key of any size is spread out, and so are equal rows.  Each
    row's place in its part is a number that rises over the parts; the counts of a key's earlier parts do the rest.
    """
    sort = [*keys, *order, "_row"]
    numbered = (
        rows.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .drop("_row")
        .withColumn("_at", F.monotonically_increasing_id())
    )
    placed = stored(numbered, name).withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy(*keys, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    of_key = Window.partitionBy(*keys)
    before = parts.select(
        *keys,
        "_part",
        (F.sum("_n").over(of_key.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(of_key).alias("group_rows"),
    )
    return placed.join(before, [*keys, "_part"]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")

"""Writers: delimited text reports and typed tables that later jobs read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _field_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``value`` string per row: the columns joined by ``sep`` without quoting.

    Array columns are flattened into the line, so an empty array adds no field; NULL
    scalars become empty fields, because ``concat_ws`` would silently drop them.
    """
    pieces = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "array":
            joined = F.array_join(F.transform(c, _field_text), sep)
            piece = joined if i == 0 else F.when(F.size(c) > 0, F.concat(F.lit(sep), joined)).otherwise(F.lit(""))
        else:
            piece = _field_text(c) if i == 0 else F.concat(F.lit(sep), _field_text(c))
        pieces.append(piece)
    return df.select(F.concat(*pieces).alias("value"))


def sink_delimited(df: DataFrame, path: str, sep: str = ",", compression: str | None = None) -> None:
    """Write ``df`` as unquoted delimited part files, replacing earlier output at ``path``.

    Spark reads files with a ``compression`` such as ``gzip`` back like plain ones.
    """
    delimited_lines(df, sep).write.mode("overwrite").text(path, compression=compression)


def sink_single_sorted(df: DataFrame, path: str, order_by: Sequence[str], sep: str = ",") -> None:
    """Write a report as one text file in key order.

    One task sorts and writes the whole report, so this is for small ones.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order_by)
    delimited_lines(ordered, sep).write.mode("overwrite").text(path)


def sink_sorted(df: DataFrame, path: str, order_by: Sequence[str], sep: str = ",") -> None:
    """Write a report of any size in key order: each part file is sorted and goes on where the one before it ends."""
    delimited_lines(df.orderBy(*order_by), sep).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a typed Parquet table, replacing earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a typed table and return the table, cutting its lineage."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)

"""Parsers for raw text lines: rating-matrix lines and edge-list lines.

Every parser validates each row inside the plan with ``raise_error`` in a filter, so a bad
line fails the job (naming its ``line_id``) whatever columns a later step keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A rating field: an optionally signed decimal integer, no spaces.  ``\z`` is the very end, while
# ``$`` would also match before a last line end.
_RATING_FIELD = r"^[+-]?[0-9]+\z"
# An edge-list line: two signed 64-bit integers separated by white space.
_WS = r"[ \t\r\n\f\u000B]"
# Most lines hold two numbers that fit whatever their digits are; one look tells that.
_SHORT_EDGE = rf"\A{_WS}*[+-]?[0-9]{{1,18}}{_WS}+[+-]?[0-9]{{1,18}}{_WS}*\z"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line: ``(value)``."""
    return spark.read.text(path)


def _fail_unless(ok: Column, message: Column) -> Column:
    """A filter predicate that is true when ``ok`` and fails the job otherwise."""
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def rating_fields(line: Column) -> Column:
    """All comma-separated fields of a line, trailing empty ones kept."""
    return F.split(line, ",", -1)


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line_id, line)`` -> ``(line_id, title, ratings ARRAY<INT>)``.

    The first field is the title, kept exactly.  Field ``i + 1`` is user ``i``'s rating:
    NULL when empty, else an integer.  The array length equals the number of commas.
    """
    fields = rating_fields(F.col(line_col))
    cells = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    bad = F.exists(
        cells,
        lambda x: (x != "") & (~x.rlike(_RATING_FIELD) | x.try_cast("int").isNull()),
    )
    checked = lines.where(
        _fail_unless(
            ~bad,
            F.concat(F.lit("malformed rating field on line_id "), F.col("line_id").cast("string")),
        )
    )
    return checked.select(
        "line_id",
        F.element_at(fields, 1).alias("title"),
        F.transform(cells, lambda x: F.nullif(x, F.lit("")).cast("int")).alias("ratings"),
    )


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line_id, line)`` -> ``(line_id, src, dst)``: two signed 64-bit integers per line.

    Leading and trailing white space is stripped and runs of white space separate the two
    numbers.  Any other line fails the job, naming its ``line_id``.
    """
    stripped = F.regexp_replace(F.col(line_col), f"^{_WS}+|{_WS}+$", "")
    parts = F.split(stripped, f"{_WS}+")
    src = F.element_at(parts, 1)
    dst = F.element_at(parts, 2)
    number = r"^[+-]?[0-9]+\z"
    ok = (
        (F.size(parts) == 2)
        & src.rlike(number)
        & dst.rlike(number)
        & src.try_cast("bigint").isNotNull()
        & dst.try_cast("bigint").isNotNull()
    )
    checked = lines.where(
        _fail_unless(
            F.col(line_col).rlike(_SHORT_EDGE) | ok,
            F.concat(F.lit("malformed edge line, line_id "), F.col("line_id").cast("string")),
        )
    )
    numbers = F.split(F.btrim(F.col(line_col), F.lit(" \t\r\n\f\v")), f"{_WS}+")
    return checked.select(
        "line_id",
        F.element_at(numbers, 1).cast("bigint").alias("src"),
        F.element_at(numbers, 2).cast("bigint").alias("dst"),
    )

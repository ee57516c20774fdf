"""Comma tokenization as the word-count job sees it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def comma_tokens(line: Column) -> Column:
    """The tokens of a line: split at every comma, trailing empty fields dropped.

    A line without a comma is one token (itself, even when empty); a line of only commas has
    none; empty fields before the last non-empty one stay as empty tokens.
    """
    return F.when(line.rlike(r"^,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)
    )

"""Running aggregates per key that do not put a hot key into one task.

A window ``partitionBy(key).orderBy(o)`` sends every row of a key to one task, so a key that
holds a third of the data serialises a third of the job.  ``keyed_prefix`` computes the same
running aggregates as a two-level scan:

1. rows are cut into chunks of at most ``chunk_span`` consecutive ``span`` values per key;
2. each chunk is aggregated (map-side partial aggregation, tiny output);
3. a window over the chunk totals of a key gives the prefix before each chunk;
4. rows join their chunk's prefix and finish with a window per ``(key, chunk)``.

Steps 3 and 4 run on bounded groups: chunk totals are one row per chunk, and a chunk holds at
most ``chunk_span`` distinct ``span`` values.  The aggregate kinds are associative: sum, min,
max (also of structs, which gives "value of the latest row" as ``max(struct(order, value))``).
"""

from __future__ import annotations

import itertools
import math
import statistics
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind`` of ``expr`` over earlier rows."""

    name: str
    kind: str
    expr: Column

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "max":
        return F.greatest(before, within)
    return F.least(before, within)


def chunk_span_for(df: DataFrame, span: str, target_rows: int = 1 << 20) -> int:
    """A chunk width in ``span`` units giving about ``target_rows`` rows per chunk where rows lie as densely as they mostly do.

    The density is taken between twentieths of the rows, so a few stray values far from the others don't widen the
    chunks.  Meant for a raw table column (a cheap scan of one column); returns at least 1.
    """
    parts = 20
    edges = F.percentile_approx(span, [i / parts for i in range(parts + 1)], 1000)
    row = df.agg(edges.alias("edges"), F.count(span).alias("n")).first()
    widths = [int(b) - int(a) for a, b in itertools.pairwise(row["edges"] or []) if b > a]
    if not widths:
        return 1
    return max(1, math.ceil(statistics.median(widths) * parts * target_rows / int(row["n"])))


def keyed_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    span: Column,
    aggs: Sequence[Running],
    chunk_span: int,
    inclusive: bool = False,
) -> DataFrame:
    """Add each running aggregate of ``aggs`` to every row of ``df``.

    ``order`` totally orders the rows of a key; ``span`` is a numeric column that never
    decreases along ``order`` and cuts the chunks.  With ``inclusive=False`` a row's value
    covers the rows strictly before it (sum 0 and min/max NULL when there are none); with
    ``inclusive=True`` it covers the row itself too.
    """
    keys = list(keys)
    chunked = df.withColumn("_chunk", F.floor(span / F.lit(chunk_span)).cast("bigint"))

    totals = chunked.groupBy(*keys, "_chunk").agg(
        *[_KINDS[a.kind](a.expr).alias(f"_tot_{a.name}") for a in aggs]
    )
    before_chunk = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *keys,
        "_chunk",
        *[_KINDS[a.kind](F.col(f"_tot_{a.name}")).over(before_chunk).alias(f"_pre_{a.name}") for a in aggs],
    )

    joined = chunked.join(prefix, [*keys, "_chunk"], "left")
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[_combine(a.kind, F.col(f"_pre_{a.name}"), _KINDS[a.kind](a.expr).over(within)).alias(a.name) for a in aggs],
    )
    return out

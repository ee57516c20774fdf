"""Mix sources to target token counts by entropy balancing.

Of all document rates that make each source contribute its target, the balanced ones stay
closest, in relative entropy, to taking every document once.  They are exponentially tilted:
``rate = min(limit, exp(tilt * size))`` with one tilt per source, found by Newton's method on the
convex dual.  A rate depends on a document's source and size alone, so the iterations run over a
table of (source, size, documents), which is exact and small.  Rates are then rounded into whole
copies such that each source's total stays at its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import WORD, free_name, positions, source_key, stored, unit_hash
from kestrel.sources.tables import read_table

COPY_LIMIT = 2
SHARE = 1.5
WEIGHTS = (3, 1, 2)
TOLERANCE = 1e-6
ROWS_PER_RANGE = 200_000


def word_count(text: Column) -> Column:
    """Words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, limit: int = COPY_LIMIT
) -> DataFrame:
    """``(source_key, source_size, target)`` from ``(source_key, source, size, documents)`` rows.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times
    all sizes; none gets more than ``limit`` times its own size, and what it can't take goes to
    the others by weight.  In the order of size per weight the capped sources come first, so
    running sums show where the caps end.
    """
    totals = sizes.groupBy("source_key", "source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighted = totals.withColumn(
        "weight", F.element_at(cycle, (F.row_number().over(in_order) - 1) % len(weights) + 1)
    ).withColumn("cap", F.col("source_size") * F.lit(float(limit)))
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    spread = weighted.select(
        "*",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(by_need), F.lit(0.0))).alias("left"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_need), F.lit(0.0))).alias("open"),
    ).withColumn("level", F.col("left") / F.col("open"))
    # The level at the first source that its cap does not hold back is the level of all open ones.
    open_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "source_key", "level")))
    return spread.withColumn("final", open_level.over(everything)["level"]).select(
        "source_key",
        "source_size",
        F.least(F.col("cap"), F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def solve_tilts(sizes: DataFrame, targets: DataFrame, limit: int = COPY_LIMIT, max_steps: int = 60) -> DataFrame:
    """``targets`` with the ``tilt`` of each source, by a Newton iteration kept inside a bracket.

    Every step is one aggregation over the size table; its few rows are written and read again.
    A source whose target is all it can give has no finite tilt: null, every rate at the limit.
    """
    scale = sizes.groupBy("source_key").agg(F.max("size").cast("double").alias("scale"))
    state = stored(
        targets.join(scale, "source_key").select(
            "*",
            F.lit(0.0).alias("tilt"),
            F.lit(None).cast("double").alias("low"),
            F.lit(None).cast("double").alias("high"),
            (F.col("target") >= limit * F.col("source_size")).alias("done"),
        ),
        "tilts",
    )
    for _ in range(max_steps):
        if state.where(~F.col("done")).isEmpty():
            return state.select("source_key", "source_size", "target", "scale", "tilt")
        x = F.col("size") / F.col("scale")
        rate = F.least(F.exp(F.least(F.col("tilt") * x, F.lit(700.0))), F.lit(float(limit)))
        mass = F.col("documents") * F.col("size") * rate
        steps = (
            sizes.join(state.where(~F.col("done")), "source_key")
            .groupBy("source_key")
            .agg(F.sum(mass).alias("taken"), F.sum(F.when(rate < limit, mass * x).otherwise(0.0)).alias("slope"))
        )
        over = F.col("taken") > F.col("target")
        low, high = F.when(~over, F.col("tilt")).otherwise(F.col("low")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        moved = (
            state.join(steps, "source_key", "left")
            .withColumn("done", F.col("done") | (F.abs(F.col("taken") - F.col("target")) <= TOLERANCE * F.col("target")))
            .withColumns({"low": low, "high": high})
        )
        newton = F.col("tilt") + F.try_divide(F.col("target") - F.col("taken"), F.col("slope"))
        wider = F.when(F.col("low").isNull(), F.col("high") * 2 - 1).otherwise(F.col("low") * 2 + 1)
        middle = F.coalesce((F.col("low") + F.col("high")) / 2, wider)
        fits = (newton > F.coalesce("low", F.lit(-1e9))) & (newton < F.coalesce("high", F.lit(1e9)))
        state = stored(
            moved.withColumn("tilt", F.when(F.col("done"), F.col("tilt")).when(fits, newton).otherwise(middle)).select(
                *state.columns
            ),
            "tilts",
        )
    return state.select("source_key", "source_size", "target", "scale", "tilt")


def whole_copies(sizes: DataFrame, tilts: DataFrame, limit: int = COPY_LIMIT) -> DataFrame:
    """``(source_key, source_size, target, size, copies, extra)``: each document of that source and size is taken
    ``copies`` times, and ``extra`` of them once more.

    Running sums of the rates, largest size first, are rounded, which leaves a source at most
    half its largest document off target; a second pass down the sizes makes up the rest.
    """
    full = F.col("target") >= limit * F.col("source_size")
    rate = F.when(F.col("size") == 0, F.lit(1.0)).when(full, F.lit(float(limit))).otherwise(
        F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(700.0))), F.lit(float(limit)))
    )
    down = Window.partitionBy("source_key").orderBy(F.col("size").desc())
    rounded = sizes.join(tilts, "source_key").withColumn("_sum", F.round(F.sum(F.col("documents") * rate).over(down)))
    taken = rounded.withColumn(
        "taken", F.least((F.col("_sum") - F.coalesce(F.lag("_sum").over(down), F.lit(0.0))).cast("long"), F.col("documents") * limit)
    )
    # One array per source, of its distinct sizes: bounded by the longest document, not by rows.
    per_source = taken.groupBy("source_key", "target").agg(
        F.sort_array(F.collect_list(F.struct("size", "documents", "taken")), asc=False).alias("classes"),
        F.sum(F.col("size") * F.col("taken")).alias("total"),
    )
    mended = per_source.withColumn(
        "mends",
        F.expr(
            f"""aggregate(classes,
                named_struct('gap', cast(round(target) as bigint) - total, 'mends', cast(array() as array<struct<size:bigint,more:bigint>>)),
                (s, c) -> if(c.size = 0 or abs(s.gap) < c.size, s, named_struct(
                    'gap', s.gap - c.size * greatest(-c.taken, least(c.documents * {limit} - c.taken, s.gap div c.size)),
                    'mends', concat(s.mends, array(named_struct('size', c.size,
                        'more', greatest(-c.taken, least(c.documents * {limit} - c.taken, s.gap div c.size)))))))).mends"""
        ),
    )
    mends = mended.select("source_key", F.inline("mends"))
    copies = F.col("taken") + F.coalesce("more", F.lit(0))
    return taken.join(mends, ["source_key", "size"], "left").select(
        "source_key",
        "source_size",
        "target",
        "size",
        F.floor(copies / F.col("documents")).cast("int").alias("copies"),
        (copies % F.col("documents")).alias("extra"),
    )


def mix(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0 to 2) to ``rows (doc_id, source, size)``.

    Which documents of one source and size are taken once more is decided by a seeded hash of
    ``doc_id``, so reruns agree.  Null sources form one source; empty documents count nothing and
    are taken once; repeated rows are documents of their own.
    """
    names = rows.columns
    keyed = stored(rows.withColumn("source_key", source_key(F.col("source"))), "mix_rows")
    sizes = stored(keyed.groupBy("source_key", "source", "size").agg(F.count("*").alias("documents")), "mix_sizes")
    targets = stored(source_targets(sizes), "mix_targets")
    plan = stored(whole_copies(sizes, solve_tilts(sizes, targets)), "mix_copies")
    ranges = -(-keyed.count() // ROWS_PER_RANGE) or 1
    placed = positions(keyed.withColumn("_u", unit_hash("doc_id", seed=seed)), ["source_key", "size"], "_u", ["doc_id"], ranges)
    return placed.join(plan, ["source_key", "size"]).select(
        *names,
        "source_size",
        "target",
        (F.col("copies") + (F.col("position") < F.col("extra")).cast("int")).alias("copies"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mixture takes of every row of ``documents``."""
    documents = read_table(spark, data_dir, "documents")
    mixture = mix(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixture.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def take_mixture(documents: DataFrame) -> DataFrame:
    """``documents`` as the mixture takes them: each row as often as its copies say, or not at all."""
    row, times = free_name(documents, "row"), free_name(documents, "times")
    marked = stored(documents.withColumn(row, F.monotonically_increasing_id()), "mix_marked")
    sizes = marked.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.col(row).alias("row"))
    copies = mix(sizes).where("copies > 0").select(F.col("row").alias(row), F.col("copies").alias(times))
    return (
        marked.join(copies, row)
        .select(*documents.columns, F.explode(F.array_repeat(F.lit(0), F.col(times))).alias(times))
        .drop(times)
    )

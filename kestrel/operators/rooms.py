"""Room occupancy as a changelog: students move between rooms, rooms get capacities, and
alerts fire when a room is over capacity.

Inputs are the move log ``(seq, student, room)`` and the capacity log ``(seq, room,
capacity)``, merged in increasing ``seq``.  Each move retracts the student from their old
room (step 0) and adds them to the new one (step 1); a capacity row is a step-1 change.
All running state (a student's previous room, a room's count and capacity) is a keyed prefix
aggregate computed by ``keyed_prefix``, so a hot room is split into bounded chunks instead of
being ordered in one task.  Batch results equal what a record-at-a-time stream emits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.changelog import latest_by_key, stream_table_join
from kestrel.operators.prefix import Running, keyed_prefix

_DECIMAL = r"^[0-9]+\z"
# Seq given to carried-over state rows: before every real change.
SEED_SEQ = -(1 << 62)
#: Microseconds in an hour.
HOUR = 3_600_000_000


def parse_capacities(capacities: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(room, seq, capacity INT)`` and the columns ``keep``; text that is not a non-negative decimal integer
    (leading zeros allowed, nothing trimmed) fails the job."""
    text = F.col("capacity")
    ok = text.rlike(_DECIMAL) & text.try_cast("int").isNotNull()
    checked = capacities.where(
        F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("capacity is not a decimal integer at seq "), F.col("seq").cast("string")))
            .cast("boolean")
        )
    )
    return checked.select("room", "seq", text.cast("int").alias("capacity"), *keep)


def current_room(moves: DataFrame, chunk_span: int, seed: DataFrame | None = None) -> DataFrame:
    """``(seq, student, old_room, room)``: the room of the student's previous move.

    ``seed`` (``student, room``) carries each student's room from earlier input, as a stream
    does between micro-batches.
    """
    rows = moves.select("seq", "student", "room")
    if seed is not None:
        rows = rows.unionByName(seed.select(F.lit(SEED_SEQ).cast("bigint").alias("seq"), "student", "room"))
    changes = latest_by_key(rows, chunk_span, key="student", value="room", seq="seq")
    return changes.where(F.col("seq") != SEED_SEQ).select("seq", "student", "old_room", "room")


def occupancy_deltas(changes: DataFrame) -> DataFrame:
    """``(room, seq, step, delta)``: -1 for the room left (step 0), +1 for the room entered.
    Both rows come from one pass over ``changes``."""
    pair = F.array(
        F.struct(F.col("old_room").alias("room"), F.lit(0).alias("step"), F.lit(-1).alias("delta")),
        F.struct(F.col("room").alias("room"), F.lit(1).alias("step"), F.lit(1).alias("delta")),
    )
    return (
        changes.select("seq", F.inline(pair))
        .where(F.col("room").isNotNull())
        .select("room", "seq", "step", "delta")
    )


def occupancy_changes(changes: DataFrame, chunk_span: int) -> DataFrame:
    """``(room, seq, step, occupancy)``: the room's count right after each change."""
    running = keyed_prefix(
        occupancy_deltas(changes),
        keys=["room"],
        order=[F.col("seq"), F.col("step")],
        span=F.col("seq"),
        aggs=[Running("occupancy", "sum", F.col("delta"))],
        chunk_span=chunk_span,
        inclusive=True,
    )
    return running.select("room", "seq", F.col("step").cast("int").alias("step"),
                          F.col("occupancy").cast("bigint").alias("occupancy"))


def room_timeline(
    changes: DataFrame, capacities: DataFrame, chunk_span: int, seed: DataFrame | None = None
) -> DataFrame:
    """Every status change of every room with the state before and after it.

    ``(room, seq, step, occupancy, capacity, prev_excess, excess)``: occupancy and capacity
    right after the change (capacity NULL while unknown), ``excess = occupancy - capacity``
    and ``prev_excess`` the excess after the room's previous change.  One prefix scan gives
    everything: the sum of earlier deltas is the previous occupancy, and the latest earlier
    capacity row is the previous capacity.  ``seed`` (``room, occupancy, capacity``) is
    each room's state after earlier input, as a stream carries it between micro-batches.
    """
    deltas = occupancy_deltas(changes).select(
        "room", "seq", "step", "delta", F.lit(None).cast("int").alias("cap")
    )
    caps = capacities.select("room", "seq", F.lit(1).alias("step"), F.lit(0).alias("delta"),
                             F.col("capacity").alias("cap"))
    rows = deltas.unionByName(caps)
    if seed is not None:
        rows = rows.unionByName(seed.select(
            "room", F.lit(SEED_SEQ).cast("bigint").alias("seq"), F.lit(0).alias("step"),
            F.col("occupancy").cast("int").alias("delta"), F.col("capacity").cast("int").alias("cap"),
        ))
    before = keyed_prefix(
        rows,
        keys=["room"],
        order=[F.col("seq"), F.col("step")],
        span=F.col("seq"),
        aggs=[
            Running("_occ", "sum", F.col("delta")),
            Running("_n", "sum", F.lit(1)),
            Running("_cap", "max", F.when(F.col("cap").isNotNull(), F.struct("seq", "cap"))),
        ],
        chunk_span=chunk_span,
    )
    prev_cap = F.col("_cap.cap")
    occupancy = (F.col("_occ") + F.col("delta")).cast("bigint")
    capacity = F.coalesce(F.col("cap"), prev_cap)
    prev_excess = F.when(F.col("_n") > 0, (F.col("_occ") - prev_cap).cast("bigint"))
    return before.where(F.col("seq") != SEED_SEQ).select(
        "room", "seq", F.col("step").cast("int").alias("step"),
        occupancy.alias("occupancy"), capacity.alias("capacity"),
        prev_excess.alias("prev_excess"), (occupancy - capacity).cast("bigint").alias("excess"),
    )


def capacity_alerts(timeline: DataFrame) -> DataFrame:
    """``(room, seq, step, message)``: the occupancy when a change leaves the room over
    capacity, ``OK`` when it comes back to exactly full from above."""
    over = F.col("excess") > 0
    back = (F.col("excess") == 0) & (F.col("prev_excess") > 0)
    return timeline.where(over | back).select(
        "room", "seq", "step",
        F.when(over, F.col("occupancy").cast("string")).otherwise(F.lit("OK")).alias("message"),
    )


def over_capacity_episodes(timeline: DataFrame, times: DataFrame, chunk_span: int) -> DataFrame:
    """Unbroken runs of changes that leave a room over capacity, with when they began and ended.

    ``(room, from_seq, until_seq, from_time, until_time, peak_excess)``; ``until_seq`` is the room's first change after the
    run, null while it lasts.  ``times`` has the ``event_time`` of each ``seq``.
    """
    over = F.coalesce(F.col("excess") > 0, F.lit(False))
    was_over = F.coalesce(F.col("prev_excess") > 0, F.lit(False))
    numbered = keyed_prefix(
        timeline.where(over | was_over).select(
            "room", "seq", "step", "excess", over.alias("over"), (over & ~was_over).cast("long").alias("starts")
        ),
        keys=["room"],
        order=[F.col("seq"), F.col("step")],
        span=F.col("seq"),
        aggs=[Running("run", "sum", F.col("starts"))],
        chunk_span=chunk_span,
        inclusive=True,
    )
    runs = (
        numbered.groupBy("room", "run")
        .agg(
            F.min(F.when(F.col("over"), F.col("seq"))).alias("from_seq"),
            F.min(F.when(~F.col("over"), F.col("seq"))).alias("until_seq"),
            F.max(F.when(F.col("over"), F.col("excess"))).alias("peak_excess"),
        )
    )
    begun = times.select(F.col("seq").alias("from_seq"), F.col("event_time").alias("from_time"))
    ended = times.select(F.col("seq").alias("until_seq"), F.col("event_time").alias("until_time"))
    return (
        runs.join(begun, "from_seq", "left")
        .join(ended, "until_seq", "left")
        .select("room", "from_seq", "until_seq", "from_time", "until_time", "peak_excess")
    )


def usage_by_hour(moves: DataFrame, capacities: DataFrame, chunk_span: int) -> DataFrame:
    """How each room was used in each whole UTC hour: ``(room, hour, mean_occupancy, peak, over_seconds)``.

    ``moves (seq, student, room, at)`` and ``capacities (seq, room, capacity, at)`` count when they happened, ``at``
    in microseconds, ties by ``seq``; ``chunk_span`` is a width in the same unit.  Every room has a row for every hour from
    the first record to the last.  The mean is weighted by time; a head count that held for no time is no peak.

    Each room also gets a point without a change at every full hour, so the stretch before any point lies in one hour.
    """
    settled = moves.groupBy("student", F.col("at").alias("seq")).agg(F.max_by("room", "seq").alias("room"))
    deltas = occupancy_deltas(current_room(settled, chunk_span)).select("room", F.col("seq").alias("at"), "delta")
    limits = capacities.select("room", "at", F.struct("seq", "capacity").alias("setting"))
    both = moves.select("room", "at").unionByName(capacities.select("room", "at"))
    first, last = both.agg(F.floor(F.min("at") / HOUR), F.floor(F.max("at") / HOUR) + 1).first()
    full_hours = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))
    marks = both.select("room").distinct().select("room", F.explode(full_hours).alias("at")).withColumn("at", F.col("at") * HOUR)
    points = (
        deltas.unionByName(limits, allowMissingColumns=True)
        .unionByName(marks, allowMissingColumns=True)
        .groupBy("room", "at")
        .agg(F.coalesce(F.sum("delta"), F.lit(0)).alias("delta"), F.max("setting").alias("setting"))
    )
    before = keyed_prefix(
        points,
        keys=["room"],
        order=[F.col("at")],
        span=F.col("at"),
        aggs=[
            Running("since", "max", F.col("at")),
            Running("occupancy", "sum", F.col("delta")),
            Running("limit", "max", F.when(F.col("setting").isNotNull(), F.struct("at", "setting.capacity"))),
        ],
        chunk_span=chunk_span,
    )
    held = F.col("at") - F.col("since")
    return (
        before.where(F.col("since").isNotNull())
        .groupBy("room", F.floor(F.col("since") / HOUR).alias("hour"))
        .agg(
            (F.sum(F.col("occupancy") * held) / HOUR).alias("mean_occupancy"),
            F.max("occupancy").cast("bigint").alias("peak"),
            (F.sum(F.when(F.col("occupancy") > F.col("limit.capacity"), held).otherwise(0)) / 1_000_000).alias("over_seconds"),
        )
        .select("room", F.timestamp_micros(F.col("hour") * HOUR).alias("hour"), "mean_occupancy", "peak", "over_seconds")
    )


def moves_with_capacity(moves: DataFrame, capacities: DataFrame, chunk_span: int) -> DataFrame:
    """Stream-table join: each move with its room's latest capacity set before it.
    Moves into rooms without a capacity yet give no row."""
    return stream_table_join(
        moves.select("seq", "student", "room"),
        capacities.select("seq", "room", "capacity"),
        chunk_span,
        key="room",
        columns=("capacity",),
    ).select("seq", "student", "room", "capacity")


def final_status(moves: DataFrame, capacities: DataFrame) -> DataFrame:
    """``(room, occupancy, capacity)`` after both logs: aggregations only, no ordering."""
    where_now = moves.groupBy("student").agg(F.max_by("room", "seq").alias("room"))
    counts = where_now.groupBy("room").agg(F.count("*").alias("occupancy"))
    cap = capacities.groupBy("room").agg(F.max_by("capacity", "seq").alias("capacity"))
    rooms = moves.select("room").unionByName(capacities.select("room")).distinct()
    return (
        rooms.join(counts, "room", "left")
        .join(cap, "room", "left")
        .select("room", F.coalesce("occupancy", F.lit(0)).cast("bigint").alias("occupancy"), "capacity")
    )


def over_capacity(status: DataFrame) -> DataFrame:
    """Rooms ending over capacity: ``(room, occupancy, capacity, excess)``."""
    return status.where(F.col("capacity").isNotNull() & (F.col("occupancy") > F.col("capacity"))).select(
        "room", "occupancy", "capacity", (F.col("occupancy") - F.col("capacity")).cast("bigint").alias("excess")
    )


def alert_counts(alerts: DataFrame) -> DataFrame:
    """``(room, n_over, n_ok)`` over the alerts of each room."""
    return alerts.groupBy("room").agg(
        F.count(F.when(F.col("message") != "OK", 1)).alias("n_over"),
        F.count(F.when(F.col("message") == "OK", 1)).alias("n_ok"),
    )


def peak_occupancy(occupancy: DataFrame) -> DataFrame:
    """``(room, peak, first_seq)``: highest count and the first seq reaching it."""
    best = occupancy.groupBy("room").agg(F.max(F.struct(F.col("occupancy"), (-F.col("seq")).alias("neg"))).alias("b"))
    return best.select("room", F.col("b.occupancy").alias("peak"), (-F.col("b.neg")).alias("first_seq"))

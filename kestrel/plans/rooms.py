"""Room occupancy jobs over the move log ``student_moves`` and the capacity log
``room_capacities``, replayed in increasing ``seq``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import rooms as RM
from kestrel.operators.prefix import chunk_span_for
from kestrel.session import fresh_dir
from kestrel.sources import sinks
from kestrel.sources.tables import read_table


def _moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_moves").select("seq", "student", "room")


def _caps(spark: SparkSession, data_dir: str) -> DataFrame:
    return RM.parse_capacities(read_table(spark, data_dir, "room_capacities").select("seq", "room", "capacity"))


def _span(spark: SparkSession, data_dir: str) -> int:
    return chunk_span_for(read_table(spark, data_dir, "student_moves"), "seq")


def _changes(spark: SparkSession, data_dir: str, span: int) -> DataFrame:
    return RM.current_room(_moves(spark, data_dir), span)


def _timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    span = _span(spark, data_dir)
    return RM.room_timeline(_changes(spark, data_dir, span), _caps(spark, data_dir), span)


def student_current_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of each student's room: ``(seq, student, old_room, room)``."""
    return _changes(spark, data_dir, _span(spark, data_dir))


def room_occupancy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room counts with retractions: a row for the room left and for the room entered."""
    span = _span(spark, data_dir)
    return RM.occupancy_changes(_changes(spark, data_dir, span), span)


def room_capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capacity log parsed into ``(room, seq, capacity)``."""
    return _caps(spark, data_dir)


def room_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's occupancy and capacity after every change on either side."""
    return _timeline(spark, data_dir).select("room", "seq", "step", "occupancy", "capacity")


def excess_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status change, the excess over capacity now and at the previous change."""
    return _timeline(spark, data_dir).select("room", "seq", "step", "prev_excess", "excess")


def moves_with_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move with the capacity its room had at that moment."""
    return RM.moves_with_capacity(_moves(spark, data_dir), _caps(spark, data_dir), _span(spark, data_dir))


def capacity_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Over-capacity and back-to-full alerts from replaying both logs; every alert is also
    written as a keyed record ``room,message``."""
    out = out_dir or fresh_dir(spark, "capacity_alerts")
    alerts = sinks.materialize(RM.capacity_alerts(_timeline(spark, data_dir)), f"{out}/table")
    sinks.sink_delimited(alerts.select(F.col("room").alias("key"), F.col("message").alias("value")), f"{out}/records")
    return alerts


def over_capacity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each room went over capacity, when that ended, and by how many at worst."""
    times = read_table(spark, data_dir, "student_moves").select("seq", "event_time").unionByName(
        read_table(spark, data_dir, "room_capacities").select("seq", "event_time")
    )
    return RM.over_capacity_episodes(_timeline(spark, data_dir), times, _span(spark, data_dir))


def room_usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and highest head count and time over capacity of each room, hour by hour; late records count when they happened."""
    at = F.unix_micros("event_time").alias("at")
    moves = read_table(spark, data_dir, "student_moves").select("seq", "student", "room", at)
    capacities = RM.parse_capacities(read_table(spark, data_dir, "room_capacities").select("seq", "room", "capacity", at), keep=["at"])
    return RM.usage_by_hour(moves, capacities, chunk_span_for(moves, "at"))


def room_final_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy and capacity of every room after both logs."""
    return RM.final_status(_moves(spark, data_dir), _caps(spark, data_dir))


def rooms_over_capacity_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms that end over capacity, and by how much."""
    return RM.over_capacity(RM.final_status(_moves(spark, data_dir), _caps(spark, data_dir)))


def alert_counts_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each room went over capacity and came back to exactly full."""
    return RM.alert_counts(RM.capacity_alerts(_timeline(spark, data_dir)))


def room_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's highest count and the first seq it was reached."""
    span = _span(spark, data_dir)
    return RM.peak_occupancy(RM.occupancy_changes(_changes(spark, data_dir, span), span))


STUDENT_CURRENT_ROOM_SQL = """
SELECT seq, student, lag(room) OVER (PARTITION BY student ORDER BY seq) AS old_room, room FROM student_moves
"""

_DELTAS = f"""
m AS ({STUDENT_CURRENT_ROOM_SQL}),
d AS (SELECT old_room AS room, seq, 0 AS step, -1 AS delta, CAST(NULL AS INTEGER) AS cap FROM m
      WHERE old_room IS NOT NULL
      UNION ALL SELECT room, seq, 1, 1, CAST(NULL AS INTEGER) FROM m)
"""

ROOM_OCCUPANCY_CHANGES_SQL = f"""
WITH {_DELTAS}
SELECT room, seq, CAST(step AS INTEGER) AS step,
       CAST(sum(delta) OVER (PARTITION BY room ORDER BY seq, step ROWS UNBOUNDED PRECEDING) AS BIGINT) AS occupancy
FROM d
"""

ROOM_CAPACITY_CHANGES_SQL = """
SELECT room, seq, CAST(capacity AS INTEGER) AS capacity FROM room_capacities
"""

_TIMELINE = f"""
{_DELTAS},
a AS (SELECT * FROM d UNION ALL SELECT room, seq, 1, 0, CAST(capacity AS INTEGER) FROM room_capacities),
t AS (SELECT room, seq, CAST(step AS INTEGER) AS step,
             CAST(sum(delta) OVER w AS BIGINT) AS occupancy,
             last_value(cap IGNORE NULLS) OVER w AS capacity
      FROM a WINDOW w AS (PARTITION BY room ORDER BY seq, step ROWS UNBOUNDED PRECEDING)),
x AS (SELECT *, occupancy - capacity AS excess,
             lag(occupancy - capacity) OVER (PARTITION BY room ORDER BY seq, step) AS prev_excess
      FROM t)
"""

ROOM_STATUS_CHANGES_SQL = f"WITH {_TIMELINE} SELECT room, seq, step, occupancy, capacity FROM x"

EXCESS_TRANSITIONS_SQL = f"""
WITH {_TIMELINE}
SELECT room, seq, step, CAST(prev_excess AS BIGINT) AS prev_excess, CAST(excess AS BIGINT) AS excess FROM x
"""

CAPACITY_ALERTS_SQL = f"""
WITH {_TIMELINE}
SELECT room, seq, step, CASE WHEN excess > 0 THEN CAST(occupancy AS VARCHAR) ELSE 'OK' END AS message
FROM x WHERE excess > 0 OR (excess = 0 AND prev_excess > 0)
"""

MOVES_WITH_CAPACITY_SQL = """
WITH a AS (SELECT seq, student, room, CAST(NULL AS INTEGER) AS cap, 1 AS is_move FROM student_moves
           UNION ALL SELECT seq, NULL, room, CAST(capacity AS INTEGER), 0 FROM room_capacities),
     b AS (SELECT *, last_value(cap IGNORE NULLS) OVER (PARTITION BY room ORDER BY seq, is_move
                                                       ROWS UNBOUNDED PRECEDING) AS capacity FROM a)
SELECT seq, student, room, capacity FROM b WHERE is_move = 1 AND capacity IS NOT NULL
"""

ROOM_FINAL_STATUS_SQL = """
WITH now AS (SELECT student, arg_max(room, seq) AS room FROM student_moves GROUP BY student),
     occ AS (SELECT room, count(*) AS n FROM now GROUP BY room),
     cap AS (SELECT room, arg_max(CAST(capacity AS INTEGER), seq) AS capacity FROM room_capacities GROUP BY room),
     rooms AS (SELECT room FROM student_moves UNION SELECT room FROM room_capacities)
SELECT rooms.room, CAST(coalesce(occ.n, 0) AS BIGINT) AS occupancy, cap.capacity
FROM rooms LEFT JOIN occ ON occ.room = rooms.room LEFT JOIN cap ON cap.room = rooms.room
"""

ROOMS_OVER_CAPACITY_NOW_SQL = f"""
SELECT room, occupancy, capacity, CAST(occupancy - capacity AS BIGINT) AS excess
FROM ({ROOM_FINAL_STATUS_SQL}) WHERE capacity IS NOT NULL AND occupancy > capacity
"""

ALERT_COUNTS_PER_ROOM_SQL = f"""
SELECT room, CAST(count(*) FILTER (WHERE message <> 'OK') AS BIGINT) AS n_over,
       CAST(count(*) FILTER (WHERE message = 'OK') AS BIGINT) AS n_ok
FROM ({CAPACITY_ALERTS_SQL}) GROUP BY room
"""

LATEST_ALERTS_SQL = f"""
SELECT room, arg_max(message, 2 * seq + step) AS message, CAST(count(*) AS BIGINT) AS n_alerts
FROM ({CAPACITY_ALERTS_SQL}) GROUP BY room
"""

ROOM_PEAK_OCCUPANCY_SQL = f"""
WITH o AS ({ROOM_OCCUPANCY_CHANGES_SQL}), p AS (SELECT room, max(occupancy) AS peak FROM o GROUP BY room)
SELECT p.room, p.peak, min(o.seq) AS first_seq FROM p JOIN o ON o.room = p.room AND o.occupancy = p.peak
GROUP BY p.room, p.peak
"""

STUDENT_LATEST_ROOM_SQL = """
SELECT student, arg_max(room, seq) AS room, max(seq) AS seq FROM student_moves GROUP BY student
"""

ROOM_LATEST_CAPACITY_SQL = """
SELECT room, CAST(arg_max(capacity, seq) AS INTEGER) AS capacity, max(seq) AS seq FROM room_capacities GROUP BY room
"""

ROOM_OCCUPANCY_NOW_SQL = f"""
SELECT room, occupancy FROM ({ROOM_FINAL_STATUS_SQL}) WHERE room IN (SELECT room FROM student_moves)
"""

OVER_CAPACITY_EPISODES_SQL = f"""
WITH changes AS ({ROOM_STATUS_CHANGES_SQL}),
marked AS (
  SELECT *, coalesce(occupancy > capacity, false) AS over,
         lead(seq) OVER w AS next_seq,
         row_number() OVER w - row_number() OVER (PARTITION BY room, coalesce(occupancy > capacity, false) ORDER BY seq, step) AS run
  FROM changes WINDOW w AS (PARTITION BY room ORDER BY seq, step)),
runs AS (
  SELECT room, min(seq) AS from_seq, arg_max(coalesce(next_seq, -1), (seq, step)) AS until_seq,
         max(occupancy - capacity) AS peak_excess
  FROM marked WHERE over GROUP BY room, run),
times AS (SELECT seq, event_time FROM student_moves UNION ALL SELECT seq, event_time FROM room_capacities)
SELECT r.room, r.from_seq, nullif(r.until_seq, -1) AS until_seq, a.event_time AS from_time, b.event_time AS until_time,
       CAST(r.peak_excess AS BIGINT) AS peak_excess
FROM runs r JOIN times a ON a.seq = r.from_seq LEFT JOIN times b ON b.seq = r.until_seq
"""

ROOM_USAGE_BY_HOUR_SQL = """
WITH moves AS (SELECT student, room, epoch_us(event_time) AS t, seq FROM student_moves),
     left_room AS (SELECT *, lag(room) OVER (PARTITION BY student ORDER BY t, seq) AS old_room FROM moves),
     caps AS (SELECT room, epoch_us(event_time) AS t, seq, CAST(capacity AS INTEGER) AS cap FROM room_capacities),
     span AS (SELECT min(t) // 3600000000 AS a, max(t) // 3600000000 AS b
              FROM (SELECT t FROM moves UNION ALL SELECT t FROM caps)),
     hours AS (SELECT unnest(range(a, b + 2)) * 3600000000 AS t FROM span),
     rooms AS (SELECT room FROM moves UNION SELECT room FROM caps),
     changes AS (
       SELECT room, t, seq, 1 AS delta, NULL AS cap FROM left_room
       UNION ALL SELECT old_room, t, seq, -1, NULL FROM left_room WHERE old_room IS NOT NULL
       UNION ALL SELECT room, t, seq, 0, cap FROM caps
       UNION ALL SELECT room, t, -1, 0, NULL FROM rooms, hours),
     states AS (
       SELECT room, t, lead(t) OVER w AS until, sum(delta) OVER w AS n, last_value(cap IGNORE NULLS) OVER w AS cap
       FROM changes WINDOW w AS (PARTITION BY room ORDER BY t, seq, delta ROWS UNBOUNDED PRECEDING))
SELECT room, make_timestamp(t // 3600000000 * 3600000000) AS hour,
       CAST(sum(n * (until - t)) AS DOUBLE) / 3600000000 AS mean_occupancy, CAST(max(n) AS BIGINT) AS peak,
       CAST(sum(CASE WHEN n > cap THEN until - t ELSE 0 END) AS DOUBLE) / 1000000 AS over_seconds
FROM states WHERE until > t GROUP BY room, t // 3600000000
"""

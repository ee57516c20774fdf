"""Room occupancy changelog and alerts: the hand trace and the jobs' SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import rooms as RM
from kestrel.plans import rooms as P
from tests.conftest import folder_path
from tests.oracle import check_against_sql

# (seq, stream, key, value): student records are student,room; capacity records room,capacity.
TRACE = [
    (1, "c", "R1", "2"), (2, "s", "s1", "R1"), (3, "s", "s2", "R1"), (4, "s", "s3", "R1"),
    (5, "s", "s4", "R1"), (6, "s", "s4", "R2"), (7, "s", "s3", "R2"), (8, "c", "R1", "1"),
    (9, "c", "R1", "2"), (10, "c", "R1", "1"), (11, "s", "s1", "R1"), (12, "c", "R1", "5"),
    (13, "c", "R2", "2"),
]
EXPECTED = [
    (4, "R1", "3"), (5, "R1", "4"), (6, "R1", "3"), (7, "R1", "OK"), (8, "R1", "2"),
    (9, "R1", "OK"), (10, "R1", "2"), (11, "R1", "OK"), (11, "R1", "2"),
]


def trace_frames(spark):
    moves = spark.createDataFrame([(s, k, v) for s, t, k, v in TRACE if t == "s"], "seq long, student string, room string")
    caps = spark.createDataFrame([(s, k, v) for s, t, k, v in TRACE if t == "c"], "seq long, room string, capacity string")
    return moves, RM.parse_capacities(caps)


@pytest.mark.parametrize("span", [1, 3, 100])
def test_hand_trace(spark, span):
    moves, caps = trace_frames(spark)
    timeline = RM.room_timeline(RM.current_room(moves, span), caps, span)
    got = sorted((r.seq, r.room, r.message) for r in RM.capacity_alerts(timeline).collect())
    assert got == sorted(EXPECTED)


def test_seeded_batches_equal_one_replay(spark):
    """Replaying the trace in two parts, carrying state, gives the same alerts."""
    moves, caps = trace_frames(spark)
    first_m, second_m = moves.where("seq <= 6"), moves.where("seq > 6")
    first_c, second_c = caps.where("seq <= 6"), caps.where("seq > 6")
    t1 = RM.room_timeline(RM.current_room(first_m, 2), first_c, 2)
    students = first_m.groupBy("student").agg(F.max_by("room", "seq").alias("room"))
    rooms = t1.groupBy("room").agg(
        F.max_by(F.struct("occupancy", "capacity"), F.struct("seq", "step")).alias("s")
    ).select("room", "s.occupancy", "s.capacity")
    t2 = RM.room_timeline(
        RM.current_room(second_m, 2, seed=students.select("student", "room")), second_c, 2,
        seed=rooms.select("room", "occupancy", "capacity"),
    )
    got = sorted((r.seq, r.room, r.message) for r in RM.capacity_alerts(t1).union(RM.capacity_alerts(t2)).collect())
    assert got == sorted(EXPECTED)


def test_bad_capacity_fails(spark):
    for bad in ["1.5", " 3", "-1", "x", ""]:
        caps = spark.createDataFrame([(1, "R", "2"), (2, "R", bad)], "seq long, room string, capacity string")
        with pytest.raises(Exception, match="capacity"):
            RM.parse_capacities(caps).collect()
    caps = spark.createDataFrame([(1, "R", "012")], "seq long, room string, capacity string")
    assert RM.parse_capacities(caps).first().capacity == 12


CASES = [
    (P.student_current_room, P.STUDENT_CURRENT_ROOM_SQL),
    (P.room_occupancy_changes, P.ROOM_OCCUPANCY_CHANGES_SQL),
    (P.room_capacity_changes, P.ROOM_CAPACITY_CHANGES_SQL),
    (P.room_status_changes, P.ROOM_STATUS_CHANGES_SQL),
    (P.excess_transitions, P.EXCESS_TRANSITIONS_SQL),
    (P.moves_with_capacity, P.MOVES_WITH_CAPACITY_SQL),
    (P.capacity_alerts, P.CAPACITY_ALERTS_SQL),
    (P.over_capacity_episodes, P.OVER_CAPACITY_EPISODES_SQL),
    (P.room_usage_by_hour, P.ROOM_USAGE_BY_HOUR_SQL),
    (P.room_final_status, P.ROOM_FINAL_STATUS_SQL),
    (P.rooms_over_capacity_now, P.ROOMS_OVER_CAPACITY_NOW_SQL),
    (P.alert_counts_per_room, P.ALERT_COUNTS_PER_ROOM_SQL),
    (P.room_peak_occupancy, P.ROOM_PEAK_OCCUPANCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    d = folder_path(data_root, folder)
    check_against_sql(job(spark, d), d, sql)


def test_generic_changelog_operators(spark):
    from kestrel.operators.changelog import latest_by_key, stream_table_join

    log = spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("a", "z", 3), ("a", "z", 5)], "key string, value string, seq long")
    got = sorted(tuple(r) for r in latest_by_key(log, chunk_span=2).collect())
    assert got == [("a", 1, None, "x"), ("a", 3, "x", "z"), ("a", 5, "z", "z"), ("b", 2, None, "y")]
    table = spark.createDataFrame([("a", 10, 2), ("a", 20, 4), ("c", 1, 0)], "key string, value int, seq long")
    recs = spark.createDataFrame([("a", 1, "r1"), ("a", 3, "r3"), ("a", 4, "r4"), ("b", 5, "r5")], "key string, seq long, tag string")
    joined = sorted(tuple(r) for r in stream_table_join(recs, table, chunk_span=2).collect())
    assert joined == [("a", 3, "r3", 10), ("a", 4, "r4", 20)]
    outer = sorted(tuple(r) for r in stream_table_join(recs, table, chunk_span=2, inner=False).collect())
    assert outer == [("a", 1, "r1", None), ("a", 3, "r3", 10), ("a", 4, "r4", 20), ("b", 5, "r5", None)]


def test_usage_counts_late_records_when_they_happened(spark):
    """Two students, the second one's first move arriving late; capacity 1 from half past the first hour."""
    minute = 60_000_000
    moves = spark.createDataFrame(
        [(1, "a", "R", 0), (2, "b", "S", 90 * minute), (3, "b", "R", 30 * minute)], "seq long, student string, room string, at long"
    )
    caps = spark.createDataFrame([(4, "R", 1, 45 * minute), (5, "T", 3, 45 * minute)], "seq long, room string, capacity int, at long")
    got = {(r.room, r.hour.hour): tuple(r)[2:] for r in RM.usage_by_hour(moves, caps, 7 * minute).collect()}
    assert got == {
        ("R", 0): (1.5, 2, 900.0), ("R", 1): (1.5, 2, 1800.0),
        ("S", 0): (0.0, 0, 0.0), ("S", 1): (0.5, 1, 0.0),
        ("T", 0): (0.0, 0, 0.0), ("T", 1): (0.0, 0, 0.0),
    }
    assert RM.usage_by_hour(moves.limit(0), caps.limit(0), 1).count() == 0

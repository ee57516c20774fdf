"""The occupancy alert job on live streams, and a streaming room-count table.

Both keyed streams (student to room, room to capacity) are read as ``key, value`` strings
with their ``seq``.  A micro-batch is replayed in ``(seq, step)`` order by the same operators
as the batch job, seeded with the durable state left by earlier batches: each student's room
and each room's occupancy and capacity.  Alerts of the batch are appended to the sink as
``key = room, value = message`` records; an alert that a later record of the same batch
cancels is still emitted, exactly as a record-at-a-time processor would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import rooms as RM
from kestrel.operators.prefix import chunk_span_for
from kestrel.operators.rooms import SEED_SEQ
from kestrel.plans.rooms import capacity_alerts
from kestrel.session import fresh_dir
from kestrel.sources.keyed_stream import stream_source_keyed
from kestrel.streaming.tables import BatchLog, ChangeLog, VersionedTable, path_exists, run_to_end, run_updates, table_stream

STUDENTS = T.StructType([
    T.StructField("student", T.StringType()), T.StructField("room", T.StringType()), T.StructField("seq", T.LongType()),
])
ROOMS = T.StructType([
    T.StructField("room", T.StringType()), T.StructField("occupancy", T.LongType()),
    T.StructField("capacity", T.IntegerType()),
])
ALERTS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("step", T.IntegerType()),
])
RECORDS = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("seq", T.LongType()),
])
REACHED = T.StructType([T.StructField("kind", T.StringType()), T.StructField("seq", T.LongType())])
COUNTS = T.StructType([T.StructField("room", T.StringType()), T.StructField("occupancy", T.LongType())])
LATEST = T.StructType([
    T.StructField("room", T.StringType()), T.StructField("message", T.StringType()), T.StructField("n_alerts", T.LongType()),
])


def keyed_records(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both tables as one stream of ``(kind, key, value, seq)`` string records."""
    moves = table_stream(spark, data_dir, "student_moves", max_files_per_trigger).select(
        F.lit("move").alias("kind"), F.col("student").alias("key"), F.col("room").alias("value"), "seq"
    )
    caps = table_stream(spark, data_dir, "room_capacities", max_files_per_trigger).select(
        F.lit("capacity").alias("kind"), F.col("room").alias("key"), F.col("capacity").alias("value"), "seq"
    )
    return moves.unionByName(caps)


def _latest_rooms(moves: DataFrame) -> DataFrame:
    return moves.groupBy("student").agg(F.max_by("room", "seq").alias("room"), F.max("seq").alias("seq"))


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("room").agg(F.sum("occupancy").alias("occupancy"))


def _latest_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("room").agg(F.max_by("message", "n_alerts").alias("message"), F.max("n_alerts").alias("n_alerts"))


def capacity_alerts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The alert job on live streams, whose records may be split into micro-batches unevenly.

    Records count in order of ``seq`` over both streams.  What both streams have reached is
    settled: it is replayed on the carried state, and its alerts are appended to the sink.
    Newer records of the stream that is ahead are held; their alerts, as far as known, are in a
    table that each micro-batch replaces.  Returns both as ``(room, seq, step, message)``; a
    later call with the same ``work_dir`` resumes after the last committed micro-batch.
    """
    work = work_dir or fresh_dir(spark, "capacity_alerts_stream")
    students = ChangeLog(spark, f"{work}/students", STUDENTS, _latest_rooms)
    rooms = VersionedTable(spark, f"{work}/rooms", ROOMS)
    held = VersionedTable(spark, f"{work}/held", RECORDS)
    reached = VersionedTable(spark, f"{work}/reached", REACHED)
    expected = VersionedTable(spark, f"{work}/expected", ALERTS)
    sink = BatchLog(spark, f"{work}/alerts", ALERTS)

    def replay(records: DataFrame, at: DataFrame, status: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The moves of ``records`` and every room's states after them, from the state given."""
        moves = records.where(F.col("kind") == "move").select(
            "seq", F.col("key").alias("student"), F.col("value").alias("room")
        )
        caps = RM.parse_capacities(
            records.where(F.col("kind") == "capacity").select("seq", F.col("key").alias("room"), F.col("value").alias("capacity"))
        )
        span = chunk_span_for(records, "seq")
        changes = RM.current_room(moves, span, seed=at.select("student", "room"))
        return moves, RM.room_timeline(changes, caps, span, seed=status)

    def published(timeline: DataFrame) -> DataFrame:
        return RM.capacity_alerts(timeline).select(F.col("room").alias("key"), F.col("message").alias("value"), "seq", "step")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = held.read(before=batch_id).unionByName(batch).persist()
        reached.write(
            reached.read(before=batch_id).unionByName(batch.select("kind", "seq")).groupBy("kind").agg(F.max("seq").alias("seq")),
            batch_id,
        )
        tops = {r["kind"]: r["seq"] for r in reached.read(before=batch_id + 1).collect()}
        bound = min(tops.get(kind, SEED_SEQ) for kind in ("move", "capacity"))
        prev_students, prev_rooms = students.read(before=batch_id), rooms.read(before=batch_id)
        moves, timeline = replay(records.where(F.col("seq") <= bound), prev_students, prev_rooms)
        timeline = timeline.persist()
        sink.write(published(timeline), batch_id)
        last = timeline.groupBy("room").agg(
            F.max_by(F.struct("occupancy", "capacity"), F.struct("seq", "step")).alias("s")
        ).select("room", F.col("s.occupancy").alias("occupancy"), F.col("s.capacity").alias("capacity"))
        rooms.write(prev_rooms.join(last.select("room"), "room", "left_anti").unionByName(last), batch_id)
        students.write(_latest_rooms(moves), batch_id)
        waiting = records.where(F.col("seq") > bound)
        held.write(waiting, batch_id)
        after = batch_id + 1
        expected.write(published(replay(waiting, students.read(before=after), rooms.read(before=after))[1]), batch_id)
        timeline.unpersist()
        records.unpersist()
        for table in (rooms, held, reached, expected):
            table.forget(before=batch_id - 1)

    run_to_end(keyed_records(spark, data_dir, max_files_per_trigger), handle, f"{work}/checkpoint", "capacity_alerts")
    return sink.read().unionByName(expected.read()).select(F.col("key").alias("room"), "seq", "step", F.col("value").alias("message"))


def follow_alerts(spark: SparkSession, published: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every room's latest alert and how many it has had, from the keyed records in folder
    ``published``: ``(room, message, n_alerts)``.

    A streaming aggregation keeps both per room; a later call with the same ``work_dir`` reads
    only new records.  A room's count grows with each of its records, so the row with the
    highest count is the latest.
    """
    log = ChangeLog(spark, f"{work_dir}/changes", LATEST, _latest_alerts)
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    records = stream_source_keyed(spark, "parquet", options, path=published)
    latest = records.groupBy(F.col("key").alias("room")).agg(
        F.max_by("value", "seq").alias("message"), F.count("*").alias("n_alerts")
    )
    run_updates(spark, latest, log, f"{work_dir}/checkpoint")
    return log.read()


def latest_alerts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The alerts of both logs published as keyed records, and a table of each room's latest
    kept by a second job that reads only those: ``(room, message, n_alerts)``."""
    work = work_dir or fresh_dir(spark, "latest_alerts_stream")
    published = f"{work}/published"
    if not path_exists(spark, f"{published}/_SUCCESS"):
        # A change has steps 0 and 1, so this number orders the records like (seq, step).
        order = (F.col("seq") * 2 + F.col("step")).alias("seq")
        alerts = capacity_alerts(spark, data_dir).select(F.col("room").alias("key"), F.col("message").alias("value"), order)
        alerts.repartitionByRange("seq").sortWithinPartitions("seq").write.mode("overwrite").parquet(published)
    return follow_alerts(spark, published, f"{work}/latest", max_files_per_trigger)


def room_occupancy_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The current student count of every room, kept from the move stream: ``(room, occupancy)``.

    A micro-batch moves each of its students from their latest room so far to their latest room
    now, by ``seq``, so moves may arrive in any order.
    """
    work = work_dir or fresh_dir(spark, "room_occupancy_stream")
    students = ChangeLog(spark, f"{work}/students", STUDENTS, _latest_rooms)
    counts = ChangeLog(spark, f"{work}/changes", COUNTS, _added_up)
    stream = table_stream(spark, data_dir, "student_moves", max_files_per_trigger).select("seq", "student", "room")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = students.read(before=batch_id)
        students.write(_latest_rooms(batch), batch_id)
        now = students.read(before=batch_id + 1).join(batch.select("student").distinct(), "student", "left_semi")
        left = before.select("student", F.col("room").alias("old"))
        deltas = F.array(
            F.struct(F.col("old").alias("room"), F.lit(-1).cast("long").alias("occupancy")),
            F.struct(F.col("room").alias("room"), F.lit(1).cast("long").alias("occupancy")),
        )
        moved = now.join(left, "student", "left").select(F.inline(deltas)).where(F.col("room").isNotNull())
        named = batch.select("room", F.lit(0).cast("long").alias("occupancy"))
        counts.write(_added_up(moved.unionByName(named)), batch_id)
        batch.unpersist()

    run_to_end(stream, handle, f"{work}/checkpoint", "room_occupancy")
    return counts.read()

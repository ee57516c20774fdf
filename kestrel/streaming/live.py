"""Room jobs that answer record by record, with their state held by Spark for each key.

Moves and capacities are two streams whose records share one order, ``seq``, and each stream brings its own
records in that order.  One of them may run far ahead.  ``seq`` therefore serves as event time: Spark's watermark
over both streams is the ``seq`` up to which both have been read, and what lies under it can no longer change.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ListState

from kestrel.operators.prefix import Running, chunk_span_for, keyed_prefix
from kestrel.operators.rooms import parse_capacities
from kestrel.session import fresh_dir, ship_package
from kestrel.sources.keyed_stream import stream_sink_keyed, stream_source_keyed
from kestrel.streaming.tables import ChangeLog, run_stateful, run_updates, table_stream


def in_time(rows: DataFrame) -> DataFrame:
    """``rows`` with the event time ``at``, ``seq`` + 1 in milliseconds; Spark drops what comes at time 0."""
    return rows.withColumn("at", F.timestamp_millis(F.col("seq") + 1)).withWatermark("at", "0 seconds")


#: Rows that a state takes in one call.
ROWS_AT_ONCE = 10_000


def append(state: ListState, rows: Iterable[tuple]) -> None:
    """Add ``rows`` to ``state``, few at a time, as each call holds its rows in memory several times."""
    rows = iter(rows)
    while some := list(islice(rows, ROWS_AT_ONCE)):
        state.appendList(some)


def replace(state: ListState, rows: Iterable[tuple]) -> None:
    """Make ``rows``, which may not come from ``state`` itself, the whole of ``state``."""
    state.clear()
    append(state, rows)


#: Stands for the ``seq`` of no change.
UNKNOWN = -(1 << 63)


class JoinLatest(StatefulProcessor):
    """For one key, each record with the table's value at its ``seq``.

    A record is answered when it comes, and again if an older change of the table comes after it, until both streams
    have passed it.  State: the changes that a record may still need, and the records that may still change.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.values = handle.getListState("values", "seq long, value int")
        self.open = handle.getListState("open", "seq long, record string, value_seq long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs() - 1
        changes = [tuple(v) for v in self.values.get()]
        # A busy key has many records, so they are held in columns.
        at, records, known = array("q"), [], array("q")
        for seq, record, value_seq in self.open.get():
            at.append(seq)
            records.append(record)
            known.append(UNKNOWN if value_seq is None else value_seq)
        for r in rows:
            if r.value is not None:
                changes.append((r.seq, r.value))
                continue
            at.append(r.seq)
            records.append(r.record)
            known.append(UNKNOWN)
        changes.sort()
        times = [seq for seq, _ in changes]
        for i, seq in enumerate(at):
            latest = bisect_right(times, seq) - 1
            if latest >= 0 and times[latest] != known[i]:
                known[i] = times[latest]
                yield Row(key=key[0], seq=seq, record=records[i], value=changes[latest][1], value_seq=times[latest])
        still_open = (i for i, seq in enumerate(at) if seq > passed)
        replace(self.open, ((at[i], records[i], None if known[i] == UNKNOWN else known[i]) for i in still_open))
        replace(self.values, changes[max(0, bisect_right(times, passed) - 1) :])

    def close(self) -> None:
        pass


JOINED = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("record", T.StringType()),
    T.StructField("value", T.IntegerType()), T.StructField("value_seq", T.LongType()),
])


def _latest_answers(answers: DataFrame) -> DataFrame:
    """One row per record: a later answer rests on a later change of the table."""
    best = F.max_by(F.struct("key", "record", "value"), "value_seq")
    return answers.groupBy("seq").agg(best.alias("b"), F.max("value_seq").alias("value_seq")).select("b.key", "seq", "b.record", "b.value", "value_seq")


def join_live(spark: SparkSession, records: DataFrame, table: DataFrame, work_dir: str) -> DataFrame:
    """The stream ``records (key, seq, record)`` joined to the latest ``value`` of ``table (key, seq, value)`` at each ``seq``.

    Returns ``(key, seq, record, value, value_seq)`` once all input at hand is read; a later call with the same
    ``work_dir`` goes on from there.  Records whose key has no value yet give no row.
    """
    ship_package(spark)
    left = in_time(records.select("key", "seq", "record", F.lit(None).cast("int").alias("value")))
    right = in_time(table.select("key", "seq", F.lit(None).cast("string").alias("record"), "value"))
    answers = left.unionByName(right).groupBy("key").transformWithState(JoinLatest(), JOINED, "Update", "EventTime")
    log = ChangeLog(spark, f"{work_dir}/answers", JOINED, _latest_answers)
    run_updates(spark, answers, log, f"{work_dir}/checkpoint")
    return log.read()


def moves_with_capacity_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Live moves with the capacity their room has at that moment: ``(seq, student, room, capacity)``."""
    moves = table_stream(spark, data_dir, "student_moves", max_files_per_trigger)
    capacities = parse_capacities(table_stream(spark, data_dir, "room_capacities", max_files_per_trigger).select("seq", "room", "capacity"))
    joined = join_live(
        spark,
        moves.select(F.col("room").alias("key"), "seq", F.col("student").alias("record")),
        capacities.select(F.col("room").alias("key"), "seq", F.col("capacity").alias("value")),
        work_dir or fresh_dir(spark, "moves_with_capacity_stream"),
    )
    return joined.select("seq", F.col("record").alias("student"), F.col("key").alias("room"), F.col("value").alias("capacity"))


CHANGES = "room string, seq long, step int, delta int, capacity int, at timestamp"

#: Groups that students, and rooms, are dealt to: an access to the state costs far more than a record does, so it serves a
#: whole group.  A checkpoint holds state by group, so the number must stay.
GROUPS = 1024


def grouped(rows: DataFrame, name: str) -> GroupedData:
    return rows.withColumn("group", F.pmod(F.xxhash64(name), F.lit(GROUPS))).groupBy("group")


class FollowStudents(StatefulProcessor):
    """For a group of students, what each move changes: one fewer in the room left (step 0), one more in the room entered (step 1).

    State: a JSON object of each student's room.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rooms = handle.getValueState("rooms", "rooms string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.rooms.get()
        rooms = json.loads(known[0]) if known else {}
        moves = pd.concat(list(rows)).sort_values("seq", kind="stable", ignore_index=True)
        left = []
        for student, room in zip(moves["key"], moves["value"]):
            left.append(rooms.get(student))
            rooms[student] = room
        changed = [pd.Series(left, dtype=object).dropna(), moves["value"].astype(object).dropna()]
        room, step = pd.concat(changed), np.repeat([0, 1], [len(c) for c in changed])
        seq = moves["seq"].to_numpy()[room.index]
        at = pd.to_datetime(seq + 1, unit="ms", utc=True)
        yield pd.DataFrame({"room": room.to_numpy(), "seq": seq, "step": step, "delta": 2 * step - 1, "capacity": None, "at": at})
        self.rooms.update((json.dumps(rooms, ensure_ascii=False),))

    def close(self) -> None:
        pass


#: A change as the state holds it: the room's place in its group, twice ``seq`` plus ``step``, and a ``delta`` of 0 where a capacity is set.
CHANGE = np.dtype([("room", "<i4"), ("order", "<i8"), ("delta", "i1"), ("capacity", "<i4")])
#: Changes in one value of the state, and changes replayed together.
CHANGES_AT_ONCE = 1 << 20
#: Stands for the capacity of a room that has none yet.
NO_CAPACITY = -1


def replay(changes: np.ndarray, occupancy: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The changes that leave their room over capacity, or exactly full after that, and the head count after each.

    ``changes`` is in order of room and ``order``.  ``occupancy`` and ``capacity`` hold every room's state, and are moved on.
    """
    room, places = changes["room"], np.arange(len(changes))
    first = np.concatenate([[True], room[1:] != room[:-1]])
    start = np.maximum.accumulate(np.where(first, places, 0))
    added = np.cumsum(changes["delta"], dtype=np.int64)
    heads = occupancy[room] + added - (added - changes["delta"])[start]
    last_set = np.maximum.accumulate(np.where(changes["delta"] == 0, places, -1))
    limit = np.where(last_set >= start, changes["capacity"][last_set], capacity[room])
    over = (limit != NO_CAPACITY) & (heads > limit)
    over_at_first = (capacity[room] != NO_CAPACITY) & (occupancy[room] > capacity[room])
    was_over = np.where(first, over_at_first, np.roll(over, 1))
    last = np.roll(first, -1)
    occupancy[room[last]], capacity[room[last]] = heads[last], limit[last]
    alert = over | (was_over & (heads == limit))
    return changes[alert], np.where(over, heads, 0)[alert]


class WatchRooms(StatefulProcessor):
    """For a group of rooms, an alert after each change that leaves one over capacity, and ``OK`` when it is exactly full again.

    Changes wait, packed, until both streams have passed them, and then count in the order of ``(seq, step)``.  The other
    state is a JSON object of each room's occupancy and capacity, whose order gives the rooms their places.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.status = handle.getValueState("status", "rooms string")
        self.waiting = handle.getListState("waiting", "changes binary")

    def rooms(self) -> dict[str, list[int]]:
        known = self.status.get()
        return json.loads(known[0]) if known else {}

    def wait(self, changes: np.ndarray) -> None:
        for start in range(0, len(changes), CHANGES_AT_ONCE):
            self.waiting.appendValue((changes[start : start + CHANGES_AT_ONCE].tobytes(),))
        if len(changes):
            self.handle.registerTimer(int(changes["order"].min() >> 1) + 1)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        status = self.rooms()
        known = len(status)
        places = {room: i for i, room in enumerate(status)}
        new = [np.empty(0, CHANGE)]
        for part in rows:
            packed = np.empty(len(part), CHANGE)
            packed["room"] = [places.setdefault(room, len(places)) for room in part["room"]]
            packed["order"] = 2 * part["seq"] + part["step"]
            packed["delta"] = part["delta"]
            packed["capacity"] = part["capacity"].fillna(0)
            new.append(packed)
        if len(places) > known:
            self.status.update((json.dumps({room: status.get(room, [0, NO_CAPACITY]) for room in places}, ensure_ascii=False),))
        self.wait(np.concatenate(new))
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() - 1
        waiting = np.concatenate([np.empty(0, CHANGE), *(np.frombuffer(w[0], CHANGE) for w in self.waiting.get())])
        is_settled = waiting["order"] <= 2 * passed + 1
        settled = waiting[is_settled]
        if not len(settled):
            return
        self.waiting.clear()
        self.wait(waiting[~is_settled])
        settled = settled[np.lexsort((settled["order"], settled["room"]))]
        status = self.rooms()
        names = np.array(list(status), dtype=object)
        occupancy, capacity = np.array(list(status.values()), dtype=np.int64).T.copy()
        for start in range(0, len(settled), CHANGES_AT_ONCE):
            alerts, heads = replay(settled[start : start + CHANGES_AT_ONCE], occupancy, capacity)
            messages = np.array([str(n) if n else "OK" for n in heads.tolist()], dtype=object)
            yield pd.DataFrame({"key": pd.Series(names[alerts["room"]], dtype=object), "value": pd.Series(messages, dtype=object), "seq": alerts["order"]})
        now = dict(zip(names, zip(occupancy.tolist(), capacity.tolist())))
        self.status.update((json.dumps(now, ensure_ascii=False),))

    def close(self) -> None:
        pass


def _with_key() -> Column:
    """Not a heartbeat.  Naming the event time keeps Spark from filtering before it has seen the heartbeats' time."""
    return F.col("key").isNotNull() | F.col("at").isNull()


def publish_alerts(spark: SparkSession, moves: DataFrame, capacities: DataFrame, topic: str, checkpoint: str) -> None:
    """Read two streams of text records ``(key, value, seq)`` and append every alert to ``topic``, a folder of such records.

    ``moves`` holds students and their rooms, ``capacities`` rooms and their capacity.  A record without a key is a
    heartbeat: it says that its stream has been read up to its ``seq``, so that alerts need not wait for the next
    record.  Alerts are final when published; their ``seq`` orders them like the changes they come from.  A later
    call with the same ``checkpoint`` goes on without losing or repeating one.
    """
    ship_package(spark)
    moved = grouped(in_time(moves).where(_with_key()), "key").transformWithStateInPandas(
        FollowStudents(), CHANGES, "Append", "EventTime", eventTimeColumnName="at"
    )
    # A heartbeat's value is checked like others, as the check may come first.
    valued = capacities.withColumn("value", F.when(F.col("key").isNull(), "0").otherwise(F.col("value")))
    timed = in_time(valued).where(_with_key())
    parsed = parse_capacities(timed.select("seq", F.col("key").alias("room"), F.col("value").alias("capacity"), "at"), keep=("at",))
    set_up = parsed.select("room", "seq", F.lit(1).alias("step"), F.lit(0).alias("delta"), "capacity", "at")
    alerts = grouped(moved.unionByName(set_up), "room").transformWithStateInPandas(
        WatchRooms(), "key string, value string, seq long", "Append", "EventTime"
    )
    run_stateful(spark, lambda: stream_sink_keyed(alerts, "parquet", {}, checkpoint, topic, until_read=True, keep_seq=True))


def alerts_between_topics(
    spark: SparkSession, moves: str, capacities: str, alerts: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Follow the topics in folders ``moves`` and ``capacities``, publish to the folder ``alerts``, and return what it holds:
    ``(room, nth, message)``, ``nth`` being the record's place among those of its room."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    publish_alerts(
        spark,
        stream_source_keyed(spark, "parquet", options, moves),
        stream_source_keyed(spark, "parquet", options, capacities),
        alerts,
        f"{work_dir}/checkpoint",
    )
    records = stream_records(spark, alerts)
    numbered = keyed_prefix(
        records, ["key"], [F.col("seq")], F.col("seq"), [Running("nth", "sum", F.lit(1))], chunk_span_for(records, "seq"), inclusive=True
    )
    return numbered.select(F.col("key").alias("room"), F.col("nth").cast("long").alias("nth"), F.col("value").alias("message"))


def stream_records(spark: SparkSession, topic: str) -> DataFrame:
    """The records that a keyed stream has committed to the folder ``topic``."""
    return spark.read.schema("key string, value string, seq long").parquet(topic)

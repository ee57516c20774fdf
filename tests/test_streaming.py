"""Streams equal their batch jobs for any micro-batch split and across restarts."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kestrel.plans import graph, rooms
from kestrel.streaming import live
from kestrel.streaming import rooms as SR
from kestrel.streaming import tables
from tests.oracle import check_against_sql


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    """Change logs are merged after two micro-batches, as the tests have few."""
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)


def test_change_log_is_merged_and_replayed(spark, tmp_dir):
    """A small change to a large table writes few rows; old changes go, and a replay changes nothing."""
    schema = spark.range(0).selectExpr("id", "id AS n").schema
    log = tables.ChangeLog(spark, f"{tmp_dir}/t", schema, lambda rows: rows.groupBy("id").agg(F.max("n").alias("n")))
    log.write(spark.range(10_000).selectExpr("id", "0L AS n"), 0)
    for batch in range(1, 9):
        for _ in range(2):
            log.write(spark.range(3).selectExpr("id", f"{batch}L AS n"), batch)
            assert log.changes.read(first=batch).count() == 3
        assert log.read().where(f"n = {batch}").count() == 3 and log.read().count() == 10_000
        assert log.read(before=batch).where(f"n = {batch}").count() == 0
    assert len(os.listdir(f"{tmp_dir}/t")) <= 4 and len(os.listdir(f"{tmp_dir}/t_merged")) <= 3


def split_table(data_dir, name, out_dir, order_col, bounds):
    """Write table ``name`` as part files cut at ``bounds`` of ``order_col``, oldest first."""
    table = pq.read_table(f"{data_dir}/{name}.parquet").sort_by(order_col)
    col = table.column(order_col).to_pylist()
    folder = f"{out_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    edges = [float("-inf"), *bounds, float("inf")]
    files = []
    for i in range(len(edges) - 1):
        idx = [j for j, v in enumerate(col) if edges[i] < v <= edges[i + 1]]
        part = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(table.take(idx), part)
        os.utime(part, (1_000_000 + i, 1_000_000 + i))
        files.append(part)
    return files


def staged(tmp_dir, data_dir, tables, order, bounds):
    """Part files of each table, moved into the source folder in two stages."""
    stage_dir, src = f"{tmp_dir}/stage", f"{tmp_dir}/src"
    parts = {t: split_table(data_dir, t, stage_dir, order[t], bounds) for t in tables}
    for t in tables:
        os.makedirs(f"{src}/{t}.parquet", exist_ok=True)

    def release(lo, hi):
        for t in tables:
            for i in range(lo, hi):
                target = f"{src}/{t}.parquet/{os.path.basename(parts[t][i])}"
                os.link(parts[t][i], target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))

    return src, release, len(bounds) + 1


def run_in_two_stages(spark, tmp_dir, data_dir, job, tables, order, bounds, per_trigger):
    src, release, n = staged(tmp_dir, data_dir, tables, order, bounds)
    work = f"{tmp_dir}/work"
    release(0, n // 2)
    job(spark, src, work_dir=work, max_files_per_trigger=per_trigger)
    release(n // 2, n)
    return job(spark, src, work_dir=work, max_files_per_trigger=per_trigger)


def seq_bounds(spark, data_dir, table, col, n):
    vals = sorted(r[0] for r in spark.read.parquet(f"{data_dir}/{table}.parquet").select(col).collect())
    return [vals[len(vals) * (i + 1) // n] for i in range(n - 1)]


@pytest.mark.parametrize("job", [SR.capacity_alerts_stream])
def test_stream_on_table_file(spark, sf_small, tmp_dir, job):
    """Over the table file itself: one micro-batch, same answer as the batch job."""
    check_against_sql(job(spark, sf_small, work_dir=f"{tmp_dir}/w"), sf_small, rooms.CAPACITY_ALERTS_SQL)


def test_replayed_batch_is_idempotent(spark, data_root, tmp_dir):
    """A second run over the same input with the same work folder adds nothing."""
    d = f"{data_root}/sf0.001"
    for job in (SR.capacity_alerts_stream, SR.room_occupancy_stream):
        work = f"{tmp_dir}/{job.__name__}"
        first = sorted(job(spark, d, work_dir=work).collect())
        second = sorted(job(spark, d, work_dir=work).collect())
        assert first == second


def test_kafka_record_mapping(spark):
    from kestrel.sources.keyed_stream import kafka_records

    rows = [(b"s1", b"R1", 0, 0, "moves"), (b"s2", None, 1, 0, "moves")]
    df = spark.createDataFrame(rows, "key binary, value binary, offset long, partition int, topic string")
    assert [tuple(r) for r in kafka_records(df).collect()] == [("s1", "R1", 0), ("s2", None, 1)]


def test_keyed_file_source_and_sink(spark, tmp_dir):
    from kestrel.sources.keyed_stream import stream_sink_keyed, stream_source_keyed

    src = f"{tmp_dir}/in"
    spark.createDataFrame([("s1", "R1", 1), ("s2", "R2", 2)], "key string, value string, seq long").write.parquet(src)
    stream = stream_source_keyed(spark, "parquet", {}, path=src)
    query = stream_sink_keyed(stream, "parquet", {}, f"{tmp_dir}/ck", path=f"{tmp_dir}/out")
    query.processAllAvailable()
    query.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/out").collect())
    assert got == [("s1", "R1"), ("s2", "R2")]


def split_evenly(source, target, parts, descending=False):
    """The table in ``parts`` files that a stream reads one by one, in order of ``seq``."""
    os.makedirs(target)
    table = pq.read_table(source).sort_by([("seq", "descending" if descending else "ascending")])
    step = table.num_rows // parts + 1
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), part := f"{target}/part-{i:05d}.parquet")
        os.utime(part, (1_000_000 + i, 1_000_000 + i))


def test_alerts_with_unevenly_split_streams(spark, sf_small, tmp_dir):
    """Moves come in five files and capacities in one, so the second stream is ahead."""
    for table, parts in (("student_moves", 5), ("room_capacities", 1)):
        split_evenly(f"{sf_small}/{table}.parquet", f"{tmp_dir}/src/{table}.parquet", parts)
    got = SR.capacity_alerts_stream(spark, f"{tmp_dir}/src", work_dir=f"{tmp_dir}/w", max_files_per_trigger=1)
    check_against_sql(got, sf_small, rooms.CAPACITY_ALERTS_SQL)


def test_occupancy_with_latest_moves_first(spark, sf_small, tmp_dir):
    split_evenly(f"{sf_small}/student_moves.parquet", f"{tmp_dir}/src/student_moves.parquet", 3, descending=True)
    got = SR.room_occupancy_stream(spark, f"{tmp_dir}/src", work_dir=f"{tmp_dir}/w", max_files_per_trigger=1)
    check_against_sql(got, sf_small, rooms.ROOM_OCCUPANCY_NOW_SQL)
    assert len(os.listdir(f"{tmp_dir}/w/students")) <= 3


def test_latest_alerts_over_batches_and_restarts(spark, sf_small, tmp_dir):
    check_against_sql(SR.latest_alerts_stream(spark, sf_small, work_dir=f"{tmp_dir}/whole"), sf_small, rooms.LATEST_ALERTS_SQL)
    records = pq.read_table(f"{tmp_dir}/whole/published").sort_by("seq")
    step = records.num_rows // 5 + 1
    os.makedirs(f"{tmp_dir}/parts")
    for i in range(5):
        pq.write_table(records.slice(i * step, step), part := f"{tmp_dir}/parts/part-{i}.parquet")
        os.utime(part, (1_000_000 + i, 1_000_000 + i))
        if i in (2, 4):
            got = SR.follow_alerts(spark, f"{tmp_dir}/parts", f"{tmp_dir}/w", max_files_per_trigger=1)
    check_against_sql(got, sf_small, rooms.LATEST_ALERTS_SQL)


def uneven(spark, tmp_dir, data_dir, as_topics):
    """Both room logs as folders that first get nearly all capacities but half of the moves, then the rest; ``add(stage)`` releases a stage."""
    ends = {"student_moves": ("student", "room"), "room_capacities": ("room", "capacity")}
    last = max(spark.read.parquet(f"{data_dir}/{t}.parquet").agg(F.max("seq")).first()[0] for t in ends)

    def add(stage: int) -> None:
        for name, (key, value) in ends.items():
            table = pq.read_table(f"{data_dir}/{name}.parquet").sort_by("seq")
            cut = len(table) // 2 if name == "student_moves" else len(table) - 3
            part = table.slice(0, cut) if stage == 0 else table.slice(cut)
            if as_topics:
                records = [{"key": r[key], "value": r[value], "seq": r["seq"]} for r in part.to_pylist()]
                records += [{"key": None, "value": None, "seq": last}] if stage else []
                part = pa.Table.from_pylist(records, pa.schema([("key", pa.string()), ("value", pa.string()), ("seq", pa.int64())]))
            folder = f"{tmp_dir}/{name}.parquet"
            os.makedirs(folder, exist_ok=True)
            for k, at in enumerate(range(0, len(part), len(part) // 2 + 1)):
                path = f"{folder}/part-{stage}-{k}.parquet"
                pq.write_table(part.slice(at, len(part) // 2 + 1), path)
                os.utime(path, (1_000_000 + 10 * stage + k,) * 2)

    return add


def test_live_join_of_uneven_streams(spark, sf_small, tmp_dir):
    """One stream is far ahead of the other when the job stops and starts again."""
    add = uneven(spark, tmp_dir, sf_small, as_topics=False)
    for stage in range(2):
        add(stage)
        result = live.moves_with_capacity_stream(spark, tmp_dir, f"{tmp_dir}/work", max_files_per_trigger=1)
    check_against_sql(result, sf_small, rooms.MOVES_WITH_CAPACITY_SQL)


def test_alerts_between_topics(spark, sf_small, tmp_dir):
    """Alerts reach the topic once and in order, over uneven topics, several micro-batches and a restart."""
    add = uneven(spark, tmp_dir, sf_small, as_topics=True)
    counts = []
    for stage in range(2):
        add(stage)
        result = live.alerts_between_topics(
            spark, f"{tmp_dir}/student_moves.parquet", f"{tmp_dir}/room_capacities.parquet", f"{tmp_dir}/alerts", f"{tmp_dir}/work", 1
        )
        counts.append(result.count())
    assert 0 < counts[0] < counts[1]
    sql = f"SELECT room, row_number() OVER (PARTITION BY room ORDER BY seq, step) AS nth, message FROM ({rooms.CAPACITY_ALERTS_SQL})"
    check_against_sql(result, sf_small, sql)


class HeldList:
    """A list state that notes how many rows it takes at once."""

    def __init__(self):
        self.rows, self.most = [], 0

    def get(self):
        return iter(self.rows)

    def clear(self):
        self.rows = []

    def appendList(self, rows):
        self.most = max(self.most, len(rows))
        self.rows = self.rows + rows

    put = appendList


def test_busy_key_takes_little_memory():
    """What a busy room's moves take beside the state itself does not include the rows as they came."""
    n = 60_000

    class Time:
        @staticmethod
        def getCurrentWatermarkInMs():
            return 0

    def rows():
        yield Row(key="r", seq=0, record=None, value=7, at=None)
        for i in range(n):
            yield Row(key="r", seq=i + 1, record="s", value=None, at=None)

    join = live.JoinLatest()
    join.values, join.open = HeldList(), HeldList()
    answers = join.handleInputRows(("r",), rows(), Time)
    tracemalloc.start()
    assert next(answers).value == 7
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < 100 * n
    assert sum(1 for _ in answers) == n - 1
    assert len(join.open.rows) == n and join.open.most <= live.ROWS_AT_ONCE


def test_component_table_contracts_large_batches(spark, tmp_dir, monkeypatch):
    """Micro-batches with more edges than one task may link, the second joining what the first left apart."""
    from kestrel.operators import graph
    from kestrel.streaming.graph import ComponentTable

    monkeypatch.setattr(graph, "EDGES_AT_ONCE", 30)
    table = ComponentTable(spark, tmp_dir)
    for batch, edges in enumerate([[(2 * k, 2 * k + 1) for k in range(100)], [(2 * k + 1, 2 * k + 2) for k in range(99)]]):
        table.add(spark.createDataFrame(edges, "src long, dst long"), batch)
    assert {tuple(r) for r in table.labels().collect()} == {(v, 0) for v in range(200)}


class HeldValue:
    """A value state that counts how often it is used."""

    def __init__(self):
        self.value, self.used = None, 0

    def get(self):
        self.used += 1
        return self.value

    def update(self, value):
        self.used += 1
        self.value = value


def test_many_students_share_an_access_to_the_state():
    """Two micro-batches of made-up moves; the second one starts in the rooms that the first one ended in."""
    follow = live.FollowStudents()
    follow.rooms = HeldValue()
    for batch in range(2):
        moves = pd.DataFrame({"key": [f"s{i}" for i in range(500)], "value": f"r{batch}", "seq": range(500 * batch, 500 * batch + 500)})
        changes = pd.concat(follow.handleInputRows((0,), iter([moves[250:], moves[:250]]), None))
    assert follow.rooms.used == 4
    assert changes.groupby("room")["delta"].sum().to_dict() == {"r0": -500, "r1": 500}


def test_replay_equals_one_change_at_a_time():
    rng = np.random.default_rng(5)
    changes = np.zeros(600, live.CHANGE)
    changes["room"], changes["order"] = np.sort(rng.integers(0, 4, 600)), np.arange(600)
    changes["delta"] = rng.choice([-1, 0, 1, 1], 600)
    changes["capacity"] = np.where(changes["delta"] == 0, rng.integers(0, 40, 600), 0)
    expected, state = [], {room: (0, None) for room in range(4)}
    for room, order, delta, capacity in changes.tolist():
        heads, limit = state[room]
        was_over = limit is not None and heads > limit
        heads, limit = heads + delta, limit if delta else capacity
        state[room] = heads, limit
        if limit is not None and (heads > limit or (was_over and heads == limit)):
            expected.append((order, heads if heads > limit else 0))
    occupancy, capacity = np.zeros(4, np.int64), np.full(4, live.NO_CAPACITY, np.int64)
    got = []
    for start in range(0, 600, 70):
        alerts, heads = live.replay(changes[start : start + 70], occupancy, capacity)
        got += zip(alerts["order"].tolist(), heads.tolist())
    assert got == expected and len(got) > 50
    assert state == {i: (h, None if c == live.NO_CAPACITY else c) for i, (h, c) in enumerate(zip(occupancy.tolist(), capacity.tolist()))}

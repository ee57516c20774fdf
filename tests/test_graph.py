"""Edge parsing, connected components against union-find, and labeling comparison."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.plans import graph as P
from kestrel.sources.text import parse_edge_lines
from kestrel.streaming.graph import ComponentTable
from tests.conftest import folder_path
from tests.oracle import check_against_sql


def union_find_labels(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def components(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r.vertex: r.component for r in G.connected_components(df).collect()}


def test_worked_example(spark):
    assert components(spark, [(1, 2), (1, 3), (4, 5), (2, 5)]) == {v: 1 for v in range(1, 6)}


def test_loops_repeats_and_minus_one(spark):
    got = components(spark, [(7, 7), (8, 9), (9, 8), (-1, 3)])
    assert got == {7: 7, 8: 8, 9: 8, -1: -1, 3: -1}


def test_long_path_converges(spark):
    order = list(range(10_000))
    random.Random(1).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(len(order) - 1)]
    got = components(spark, edges)
    assert len(got) == 10_000 and set(got.values()) == {0}


def test_contraction_matches_union_find(spark):
    """A hub, a long path, random edges, self-loops and repeats, when a task may hold few edges."""
    rng = random.Random(5)
    edges = [(-1, k) for k in range(60)] + [(1000 + k, 1001 + k) for k in range(400)] + [(5, 5), (9999, 9999), (3, -1)]
    edges += [(rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(250)]
    table = spark.createDataFrame(edges, "src long, dst long").repartition(5)
    got = G.connected_components(table, edges_at_once=40)
    assert got.count() == got.select("vertex").distinct().count()
    assert {r.vertex: r.component for r in got.collect()} == union_find_labels(edges)


def test_contraction_shrinks_a_path(spark):
    """Each round leaves fewer vertices, so the work of all rounds is in proportion to the edges."""
    path = spark.range(4000).selectExpr("id AS src", "id + 1 AS dst")
    assert G._hosts(path, 0).select("host").distinct().count() < 3000


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-6, 30), st.integers(-6, 30)), min_size=1, max_size=40))
def test_matches_union_find(spark, edges):
    assert components(spark, edges) == union_find_labels(edges)


def test_parse_separators_and_failure(spark):
    lines = spark.createDataFrame(
        [(0, "1 2"), (1, " 3\t4 "), (2, "-5  6"), (3, "7 \t8")], "line_id long, line string"
    )
    assert [(r.src, r.dst) for r in parse_edge_lines(lines).orderBy("line_id").collect()] == [
        (1, 2), (3, 4), (-5, 6), (7, 8)
    ]
    for bad in ["1", "1 2 3", "a b", "1 99999999999999999999", ""]:
        df = spark.createDataFrame([(0, "1 2"), (9, bad)], "line_id long, line string")
        with pytest.raises(Exception, match="line_id 9"):
            parse_edge_lines(df).select("line_id").collect()


def test_compare_labelings_moves(spark):
    a = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (4, 20)], "vertex long, label long")
    b = spark.createDataFrame([(1, 5), (2, 5), (3, 6), (4, 6)], "vertex long, label long")
    got = {r.vertex: (r.component_a, r.component_b) for r in G.compare_labelings(a, b).collect()}
    assert got == {3: (1, 3), 4: (4, 3)}
    same = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 8)], "vertex long, label long")
    assert G.compare_labelings(a, same).count() == 0


CASES = [
    (P.parse_edge_lines, P.PARSE_EDGE_LINES_SQL),
    (P.distinct_edges, P.DISTINCT_EDGES_SQL),
    (P.connected_components_report, P.CONNECTED_COMPONENTS_SQL),
    (P.component_sizes, P.COMPONENT_SIZES_SQL),
    (P.canonical_labels, P.CANONICAL_LABELS_SQL),
    (P.compare_labelings, P.COMPARE_LABELINGS_SQL),
    (P.labeling_row_diff, P.LABELING_ROW_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    d = folder_path(data_root, folder)
    check_against_sql(job(spark, d), d, sql)


def test_components_match_union_find_on_table(spark, data_root):
    d = f"{data_root}/sf0.01"
    edges = [(r.src, r.dst) for r in P.parse_edge_lines(spark, d).collect()]
    got = {r.vertex: r.component for r in P.connected_components_report(spark, d).collect()}
    assert got == union_find_labels(edges)


def test_local_links_keep_components(spark, monkeypatch):
    """A hub, a long path and self-loops, in tasks that link a few edges at a time."""
    monkeypatch.setattr(G, "EDGES_AT_ONCE", 500)
    edges = [(-1, k) for k in range(3000)] + [(10_000 + k, 10_001 + k) for k in range(2000)] + [(7, 7), (99_999, 99_999)]
    table = spark.createDataFrame(edges, "src long, dst long").repartition(4)
    links = G.linked_locally(table).cache()
    assert links.groupBy("src").count().agg({"count": "max"}).first()[0] <= 12, "one edge per vertex and group of 500 edges"
    assert {r.vertex: r.component for r in G.connected_components(links).collect()} == union_find_labels(edges)


def test_joining_large_components_changes_few_rows(spark, tmp_dir):
    both = [(0, k) for k in range(1, 5000)] + [(10_000, 10_000 + k) for k in range(1, 5000)]
    table = ComponentTable(spark, tmp_dir)
    for batch, edges in enumerate([both, [(17, 12_345)], [(-5, 42)]]):
        table.add(spark.createDataFrame(edges, "src long, dst long"), batch)
    written = [log.changes.read(first=1).count() for log in (table.vertices, table.pointers)]
    assert written[0] == 1 and written[1] <= 4
    assert {r.component for r in table.labels().collect()} == {-5} and table.labels().count() == 10_001


def forest_in_order(edges):
    """Plain union-find over ``(line_id, src, dst)`` in order of ``line_id``."""
    parent, taken = {}, []

    def root(v):
        while parent.setdefault(v, v) != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for line_id, src, dst in sorted(edges):
        a, b = root(src), root(dst)
        if a != b:
            parent[a] = b
            taken.append((line_id, src, dst))
    return taken


@pytest.mark.parametrize("at_once", [50, 1 << 20])
def test_spanning_forest_matches_union_find(spark, at_once):
    """A hub, a long path listed in order, random edges, self-loops and repeats, stored in any order."""
    rng = random.Random(3)
    pairs = [(-1, k) for k in range(60)] + [(1000 + k, 1001 + k) for k in range(300)] + [(5, 5), (9999, 9999), (3, -1)]
    pairs += [(rng.randrange(200), rng.randrange(200)) for _ in range(400)]
    edges = [(10 * i, a, b) for i, (a, b) in enumerate(pairs)]
    table = spark.createDataFrame(rng.sample(edges, len(edges)), "line_id long, src long, dst long").repartition(5)
    got = sorted(tuple(r) for r in G.spanning_forest(table, at_once).collect())
    assert got == forest_in_order(edges)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_spanning_forest_of_table(spark, data_root, folder):
    d = folder_path(data_root, folder)
    edges = [(r.line_id, r.src, r.dst) for r in P.parse_edge_lines(spark, d).collect()]
    assert sorted(tuple(r) for r in P.spanning_forest(spark, d).collect()) == forest_in_order(edges)


def test_spanning_forest_without_edges(spark):
    assert G.spanning_forest(spark.createDataFrame([(1, 4, 4)], "line_id long, src long, dst long")).count() == 0


def test_known_vertices_are_read_without_a_shuffle(spark, tmp_dir):
    table = ComponentTable(spark, tmp_dir)
    batch = spark.createDataFrame([(1, 2), (5, 4)], "src long, dst long")
    first = batch.join(table.labels(0), batch.src == F.col("vertex"), "left")
    assert "Join" not in first._jdf.queryExecution().optimizedPlan().toString()
    table.add(batch, 0)
    table.add(spark.createDataFrame([(2, 3), (3, 4)], "src long, dst long"), 1)
    assert "Aggregate" not in table.vertices.read()._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in table.labels().collect()) == [(v, 1) for v in range(1, 6)]

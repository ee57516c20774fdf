"""Graph operators: distinct edges, connected components and clustering comparison.

Components are found by contraction (Bögeholz, Brand and Todor, ICDE 2020): every vertex moves to the one that comes first
among itself and its neighbours in a random order, and the edges move along.  At least a quarter of the vertices is expected
to be gone after each round, so all rounds together cost a few times the first one, however long the paths are.  Each
round is written to the session's shared work folder.  Labels are the smallest vertex of each component, in signed order.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import fresh_dir, remove_path, ship_package
from kestrel.sources.sinks import materialize

#: Edges that a task links at once.
EDGES_AT_ONCE = 1 << 20


def distinct_edges(edges: DataFrame) -> DataFrame:
    """``(lo, hi, n_lines)``: undirected edges once each, with how often they were listed."""
    return edges.groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).agg(
        F.count("*").alias("n_lines")
    )


def link_roots(src: np.ndarray, dst: np.ndarray, n: int) -> np.ndarray:
    """The smallest vertex linked to each of the vertices 0 to ``n - 1`` by the edges given, by union-find: roots joined by an edge
    are hung under the smaller one, all at once, and every vertex is then moved up to its root."""
    parent = np.arange(n)
    while len(src):
        a, b = parent[src], parent[dst]
        open_edges = a != b
        src, dst, a, b = src[open_edges], dst[open_edges], a[open_edges], b[open_edges]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, above := parent[parent]):
            parent = above
    return parent


def linked_locally(edges: DataFrame) -> DataFrame:
    """``edges (src, dst)`` reduced, within each task and before any shuffle, to one edge per vertex: to the smallest vertex that
    the task's edges link it to.  Vertices and components stay the same, while a hub's many edges and long paths are gone
    for the most part; a vertex linked to no other gets a self-loop."""
    ship_package(edges.sparkSession)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch.to_numpy())
                rows += len(batch)
            if held and (batch is None or rows >= EDGES_AT_ONCE):
                names, places = np.unique(np.concatenate(held), return_inverse=True)
                places = places.reshape(-1, 2)
                roots = link_roots(places[:, 0], places[:, 1], len(names))
                needed = (roots != np.arange(len(names))) | (np.bincount(roots, minlength=len(names)) == 1)
                yield pd.DataFrame({"src": names[needed], "dst": names[roots[needed]]})
                held, rows = [], 0

    return edges.select("src", "dst").mapInPandas(link, "src long, dst long")


def first_links(src: np.ndarray, dst: np.ndarray, n: int) -> np.ndarray:
    """Which of the edges given, between the vertices 0 to ``n - 1``, join separate components when added in order.

    Every component takes its first edge to another one, all at once, until no edge leaves a component."""
    component, taken = np.arange(n), np.zeros(len(src), dtype=bool)
    place = np.arange(len(src))
    while True:
        a, b = component[src[place]], component[dst[place]]
        leaving = a != b
        place, a, b = place[leaving], a[leaving], b[leaving]
        if not len(place):
            return taken
        first = np.full(n, len(src))
        np.minimum.at(first, a, place)
        np.minimum.at(first, b, place)
        picked = np.unique(first[first < len(src)])
        taken[picked] = True
        component = link_roots(component[src[picked]], component[dst[picked]], n)[component]


def _without_closing_edges(links: DataFrame, edges_at_once: int) -> DataFrame:
    """``links (line_id, a, b)`` without those that close a cycle of earlier ones between the components ``a`` and ``b``,
    as far as a task can see from ``edges_at_once`` of its rows."""

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                rows += len(batch)
            if held and (batch is None or rows >= edges_at_once):
                chunk = pd.concat(held).sort_values("line_id", ignore_index=True)
                names, places = np.unique(chunk[["a", "b"]].to_numpy(), return_inverse=True)
                places = places.reshape(-1, 2)
                yield chunk[first_links(places[:, 0], places[:, 1], len(names))]
                held, rows = [], 0

    return links.mapInPandas(thin, links.schema)


def spanning_forest(edges: DataFrame, edges_at_once: int = EDGES_AT_ONCE) -> DataFrame:
    """The rows of ``edges (line_id, src, dst)`` whose ends were not yet connected when the edges are added by ``line_id``.

    Tasks first drop edges that close a cycle among their own.  While more than ``edges_at_once`` are left, each
    component takes its first edge to another one, and the edges move on to the joined components, which at least halves
    their number; the rest fits into one task.  ``line_id`` must be unique.
    """
    spark = edges.sparkSession
    ship_package(spark)
    scratch = fresh_dir(spark, "spanning_forest")
    links = edges.where(F.col("src") != F.col("dst")).select("line_id", F.col("src").alias("a"), F.col("dst").alias("b"))
    taken = []
    for i in itertools.count():
        links = materialize(_without_closing_edges(links, edges_at_once), f"{scratch}/links={i}")
        if links.count() <= edges_at_once:
            taken.append(_without_closing_edges(links.coalesce(1), edges_at_once + 1).select("line_id"))
            return edges.join(reduce(DataFrame.unionByName, taken), "line_id", "left_semi").select("line_id", "src", "dst")
        ends = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
        first = links.select("line_id", F.inline(ends)).groupBy("src").agg(F.min_by("dst", "line_id").alias("dst"), F.min("line_id").alias("line_id"))
        first = materialize(first, f"{scratch}/first={i}")
        taken.append(first.select("line_id"))
        joined = materialize(connected_components(first.select("src", "dst"), edges_at_once), f"{scratch}/joined={i}")
        for end in ("a", "b"):
            links = links.join(joined.withColumnRenamed("vertex", end), end).drop(end).withColumnRenamed("component", end)
        links = links.where(F.col("a") != F.col("b")).select("line_id", "a", "b")


def _link_all(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for ``edges (src, dst)`` that one task can hold."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch.to_numpy() for batch in batches]
        if held:
            names, places = np.unique(np.concatenate(held), return_inverse=True)
            places = places.reshape(-1, 2)
            yield pd.DataFrame({"vertex": names, "component": names[link_roots(places[:, 0], places[:, 1], len(names))]})

    return edges.select("src", "dst").coalesce(1).mapInPandas(link, "vertex long, component long")


def _hosts(edges: DataFrame, turn: int) -> DataFrame:
    """``(vertex, host)``: of each vertex and its neighbours, the one that comes first in an order drawn for this ``turn``."""
    ends = F.array(F.struct(F.col("src").alias("vertex"), F.col("dst").alias("host")), F.struct(F.col("dst").alias("vertex"), F.col("src").alias("host")))

    def place(vertex: str) -> Column:
        return F.xxhash64(F.lit(turn), vertex)

    first = edges.select(F.inline(ends)).groupBy("vertex").agg(F.min_by("host", place("host")).alias("host"))
    return first.select("vertex", F.when(place("vertex") < place("host"), F.col("vertex")).otherwise(F.col("host")).alias("host"))


def connected_components(edges: DataFrame, edges_at_once: int | None = None) -> DataFrame:
    """``(vertex, component)`` for every vertex named by ``edges (src, dst)``.

    ``component`` is the smallest vertex id of the vertex's connected component.  Self-loops
    and repeated or reversed edges change nothing; a vertex seen only in a self-loop is its
    own component.  Once at most ``edges_at_once`` edges are left (``EDGES_AT_ONCE`` if not given), one task links them.
    """
    spark = edges.sparkSession
    ship_package(spark)
    scratch = fresh_dir(spark, "connected_components")
    edges_at_once = edges_at_once or EDGES_AT_ONCE
    left = materialize(edges.select("src", "dst"), f"{scratch}/edges=0")
    moves = []
    while left.count() > edges_at_once:
        i = len(moves)
        hosts = materialize(_hosts(left, i), f"{scratch}/hosts={i}")
        moves.append(hosts)
        moved = left
        for end in ("src", "dst"):
            moved = moved.join(hosts.withColumnRenamed("vertex", end), end).drop(end).withColumnRenamed("host", end)
        between = moved.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        left = materialize(between.distinct(), f"{scratch}/edges={i + 1}")
        remove_path(spark, f"{scratch}/edges={i}")
    labels = _link_all(left)
    if not moves:
        return labels
    for i in reversed(range(len(moves))):
        # A host without edges to others has gathered its whole component.
        above = materialize(labels, f"{scratch}/labels={i}").select(F.col("vertex").alias("host"), "component")
        labels = moves[i].join(above, "host", "left").select("vertex", F.coalesce("component", "host").alias("component"))
    labels = materialize(labels, f"{scratch}/labels")
    smallest = labels.groupBy("component").agg(F.min("vertex").alias("smallest"))
    return labels.join(smallest, "component").select("vertex", F.col("smallest").alias("component"))


def component_sizes(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``(component, n_vertices, n_edges)``; edges count once per undirected pair."""
    n_vertices = labels.groupBy("component").agg(F.count("*").alias("n_vertices"))
    undirected = edges.select(F.least("src", "dst").alias("vertex"), F.greatest("src", "dst").alias("hi")).distinct()
    n_edges = undirected.join(labels, "vertex").groupBy("component").agg(F.count("*").alias("n_edges"))
    return n_vertices.join(n_edges, "component", "left").select(
        "component", "n_vertices", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges")
    )


def canonical_labels(labels: DataFrame, group_cols: tuple[str, ...] = ("run",)) -> DataFrame:
    """Rename each cluster (equal ``label`` within ``group_cols``) to its smallest vertex.

    An aggregation per cluster joined back, rather than a window, so a giant cluster is
    aggregated map-side and never gathered into one task.
    """
    keys = [*group_cols, "label"]
    smallest = labels.groupBy(*keys).agg(F.min("vertex").alias("component"))
    return labels.join(smallest, keys).select(*group_cols, "vertex", "component")


def compare_labelings(a: DataFrame, b: DataFrame) -> DataFrame:
    """Vertices whose canonical labels differ between ``a`` and ``b`` (``vertex, label``).

    A vertex missing from one side differs from any label.  No rows: the same clustering.
    """
    ca = canonical_labels(a.withColumn("_g", F.lit(0)), ("_g",)).select("vertex", F.col("component").alias("component_a"))
    cb = canonical_labels(b.withColumn("_g", F.lit(0)), ("_g",)).select("vertex", F.col("component").alias("component_b"))
    return ca.join(cb, "vertex", "full").where(~F.col("component_a").eqNullSafe(F.col("component_b")))

"""Graph and labeling jobs over ``edge_lines`` and ``vertex_labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators.compare import diff_tables
from kestrel.session import fresh_dir
from kestrel.sources import sinks
from kestrel.sources.tables import read_table
from kestrel.sources.text import parse_edge_lines as parse_lines


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "edge_lines").select("line_id", "line"))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vertex_labels").select("run", "vertex", "label")


def parse_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge line as ``(line_id, src, dst)``; a malformed line fails the job."""
    return _edges(spark, data_dir)


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct undirected edges ``(lo, hi, n_lines)``."""
    return G.distinct_edges(_edges(spark, data_dir))


def _components(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    edges = _edges(spark, data_dir).select("src", "dst")
    return sinks.materialize(G.connected_components(G.linked_locally(edges)), f"{out}/table")


def connected_components_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Component label of every vertex, written as ``vertex component`` text lines."""
    out = out_dir or fresh_dir(spark, "connected_components_report")
    labels = _components(spark, data_dir, out)
    sinks.sink_delimited(labels, f"{out}/text", sep=" ")
    return labels


def spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge lines that joined separate components when read in order: ``(line_id, src, dst)``."""
    return G.spanning_forest(_edges(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and distinct edges per component."""
    out = fresh_dir(spark, "component_sizes")
    labels = _components(spark, data_dir, out)
    return G.component_sizes(labels, _edges(spark, data_dir).select("src", "dst"))


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's clusters renamed to their smallest member: ``(run, vertex, component)``."""
    return G.canonical_labels(_labels(spark, data_dir), ("run",))


def compare_labelings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices where runs ``a`` and ``b`` disagree up to renaming."""
    labels = _labels(spark, data_dir)
    a = labels.where(F.col("run") == "a").select("vertex", "label")
    b = labels.where(F.col("run") == "b").select("vertex", "label")
    return G.compare_labelings(a, b)


def labeling_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ``(vertex, label)`` rows of run ``a`` not matched in ``b`` and the other way."""
    labels = _labels(spark, data_dir)
    a = labels.where(F.col("run") == "a").select("vertex", "label")
    b = labels.where(F.col("run") == "b").select("vertex", "label")
    return diff_tables(a, b)


PARSE_EDGE_LINES_SQL = """
WITH s AS (SELECT line_id, regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13) || chr(10)),
                                                   '[ \\t\\r\\n]+') AS p
           FROM edge_lines)
SELECT line_id, CAST(p[1] AS BIGINT) AS src, CAST(p[2] AS BIGINT) AS dst FROM s
"""

DISTINCT_EDGES_SQL = f"""
SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, CAST(count(*) AS BIGINT) AS n_lines
FROM ({PARSE_EDGE_LINES_SQL}) GROUP BY 1, 2
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE p AS ({PARSE_EDGE_LINES_SQL}),
e AS (SELECT src, dst FROM p UNION SELECT dst, src FROM p),
cc(v, c) USING KEY (v) AS (
  SELECT DISTINCT src, src FROM e
  UNION
  SELECT e.dst, min(w.c)
  FROM cc w JOIN e ON e.src = w.v JOIN recurring.cc r ON r.v = e.dst
  GROUP BY e.dst, r.c HAVING min(w.c) < r.c
)
SELECT v AS vertex, c AS component FROM cc
"""

COMPONENT_SIZES_SQL = f"""
WITH RECURSIVE p AS ({PARSE_EDGE_LINES_SQL}),
e AS (SELECT src, dst FROM p UNION SELECT dst, src FROM p),
cc(v, c) USING KEY (v) AS (
  SELECT DISTINCT src, src FROM e
  UNION
  SELECT e.dst, min(w.c)
  FROM cc w JOIN e ON e.src = w.v JOIN recurring.cc r ON r.v = e.dst
  GROUP BY e.dst, r.c HAVING min(w.c) < r.c
),
u AS (SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM p),
nv AS (SELECT c, count(*) AS n FROM cc GROUP BY c),
ne AS (SELECT cc.c, count(*) AS n FROM u JOIN cc ON cc.v = u.lo GROUP BY cc.c)
SELECT nv.c AS component, CAST(nv.n AS BIGINT) AS n_vertices, CAST(coalesce(ne.n, 0) AS BIGINT) AS n_edges
FROM nv LEFT JOIN ne ON ne.c = nv.c
"""

CANONICAL_LABELS_SQL = """
SELECT run, vertex, min(vertex) OVER (PARTITION BY run, label) AS component FROM vertex_labels
"""

COMPARE_LABELINGS_SQL = """
WITH c AS (SELECT run, vertex, min(vertex) OVER (PARTITION BY run, label) AS component FROM vertex_labels),
     a AS (SELECT vertex, component FROM c WHERE run = 'a'),
     b AS (SELECT vertex, component FROM c WHERE run = 'b')
SELECT coalesce(a.vertex, b.vertex) AS vertex, a.component AS component_a, b.component AS component_b
FROM a FULL OUTER JOIN b ON a.vertex = b.vertex
WHERE a.component IS DISTINCT FROM b.component
"""

LABELING_ROW_DIFF_SQL = """
SELECT 'a_only' AS side, vertex, label FROM (
  SELECT vertex, label FROM vertex_labels WHERE run = 'a'
  EXCEPT ALL SELECT vertex, label FROM vertex_labels WHERE run = 'b')
UNION ALL
SELECT 'b_only' AS side, vertex, label FROM (
  SELECT vertex, label FROM vertex_labels WHERE run = 'b'
  EXCEPT ALL SELECT vertex, label FROM vertex_labels WHERE run = 'a')
"""

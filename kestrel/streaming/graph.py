"""Connected components kept current while edge lines arrive as a stream.

State is a disjoint-set forest in two tables: the root that each vertex had when it was first seen, and a pointer
from each root that has lost its place to the one that took it.  A micro-batch links its own edges, looks up the
roots of the vertices it knows, and joins those roots.  Two components that meet, however large, cost a pointer for
each root ever merged into the one that gives way; their vertices are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.graph import connected_components, linked_locally
from kestrel.session import fresh_dir
from kestrel.sources.text import parse_edge_lines
from kestrel.streaming.tables import ChangeLog, run_to_end, table_stream

VERTICES = T.StructType([T.StructField("vertex", T.LongType()), T.StructField("root", T.LongType())])
POINTERS = T.StructType([T.StructField("root", T.LongType()), T.StructField("component", T.LongType())])


def _as_written(vertices: DataFrame) -> DataFrame:
    """A vertex is written once, by the micro-batch that first sees it, so there is nothing to merge."""
    return vertices


def _lowest(pointers: DataFrame) -> DataFrame:
    """A root only ever gives way to a smaller one."""
    return pointers.groupBy("root").agg(F.min("component").alias("component"))


class ComponentTable:
    """The labeling in folder ``path``, changed by numbered micro-batches that may be replayed."""

    def __init__(self, spark: SparkSession, path: str):
        self.vertices = ChangeLog(spark, f"{path}/vertices", VERTICES, _as_written)
        self.pointers = ChangeLog(spark, f"{path}/pointers", POINTERS, _lowest)

    def labels(self, before: int | None = None) -> DataFrame:
        """``(vertex, component)`` after all micro-batches below ``before``."""
        moved = self.vertices.read(before).join(self.pointers.read(before), "root", "left")
        return moved.select("vertex", F.coalesce("component", "root").alias("component"))

    def add(self, edges: DataFrame, batch_id: int) -> None:
        """Link ``edges (src, dst)``."""
        linked = connected_components(linked_locally(edges)).withColumnRenamed("component", "joined").persist()
        found = linked.join(self.labels(batch_id), "vertex", "left").persist()
        known = found.where(F.col("component").isNotNull()).select(F.col("joined").alias("src"), F.col("component").alias("dst"))
        roots = connected_components(linked_locally(known)).withColumnRenamed("component", "lowest").persist()
        new = found.where(F.col("component").isNull()).join(roots.withColumnRenamed("vertex", "joined"), "joined", "left")
        replaced = roots.where("vertex != lowest").withColumnRenamed("vertex", "component")
        earlier = self.pointers.read(batch_id).join(replaced, "component").select("root", F.col("lowest").alias("component"))
        own = known.select(F.col("dst").alias("component")).distinct().join(replaced, "component")
        changed = own.select(F.col("component").alias("root"), F.col("lowest").alias("component")).unionByName(earlier)
        self.pointers.write(changed, batch_id)
        self.vertices.write(new.select("vertex", F.coalesce("lowest", "joined").alias("root")), batch_id)
        for table in (linked, found, roots):
            table.unpersist()


def connected_components_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The labeling maintained from the streamed ``edge_lines``: ``(vertex, component)``."""
    work = work_dir or fresh_dir(spark, "connected_components_stream")
    table = ComponentTable(spark, f"{work}/components")
    stream = table_stream(spark, data_dir, "edge_lines", max_files_per_trigger).select("line_id", "line")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.add(parse_edge_lines(batch).select("src", "dst"), batch_id)

    run_to_end(stream, handle, f"{work}/checkpoint", "connected_components")
    return table.labels()

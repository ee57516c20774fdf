"""Approximate nearest neighbours by stable projections and a kd-tree.

Gaussian projections to a few dimensions keep distances in a known way: the squared projected
distance over the squared true one follows a chi-square distribution.  A kd-tree over the
projections yields candidates roughly by projected distance, and each is verified with the original
vectors.  The search of a query ends once a vector closer than its current k-th best would have
turned up already with probability ``CONFIDENCE``.

Large tables are divided by the upper part of that tree, learned from a sample.  A query first searches the cell it lies in; its
k-th best there then tells which other cells can still hold a closer vector, and only those are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.common import stored, unit_hash
from kestrel.session import ship_package
from kestrel.sources.tables import read_table

PROJECTIONS = 8
CONFIDENCE = 0.98
LEAF = 128
VECTORS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 20_000
SPARE = 8
#: The table is divided into at most so many cells, by a tree over a sample of about so many vectors for each.
CELLS, SAMPLED_PER_CELL = 4_096, 50

#: A cell, or the axis and value at which a part is divided, and the parts on either side.
Tree = int | tuple[int, float, "Tree", "Tree"]


def chi_square(x: np.ndarray, degrees: int = PROJECTIONS) -> np.ndarray:
    """The chi-square distribution function for an even number of degrees of freedom."""
    half = np.minimum(x / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))


def kd_leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """The rows of each leaf of a kd-tree that halves its points along their widest axis."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        own = points[rows]
        axis = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        order = np.argpartition(own[:, axis], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def directions(dims: int) -> np.ndarray:
    """The random directions onto which vectors of length ``dims`` are projected."""
    return np.random.default_rng(7).standard_normal((dims, PROJECTIONS))


def reach(squared_distance: np.ndarray) -> np.ndarray:
    """The squared projected distance within which a vector at ``squared_distance`` lies with probability ``CONFIDENCE``."""
    steps = np.linspace(0, 100, 10_001)
    return steps[np.searchsorted(chi_square(steps), CONFIDENCE)] * squared_distance


def divide(points: np.ndarray, cells: int) -> Tree:
    """A tree that divides ``points`` into about ``cells`` equal parts, each time along the widest axis."""
    found = 0

    def part(own: np.ndarray, cells: int) -> Tree:
        nonlocal found
        if cells > 1 and len(own) > 1:
            axis = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
            cut = float(np.quantile(own[:, axis], cells // 2 / cells))
            below = own[:, axis] <= cut
            if 0 < below.sum() < len(own):
                return axis, cut, part(own[below], cells // 2), part(own[~below], cells - cells // 2)
        found += 1
        return found - 1

    return part(points, cells)


def cells_near(tree: Tree, points: np.ndarray, within: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Cells of ``tree``, each with the rows of the ``points`` that lie in it, or no further from it than the squared distance
    ``within`` of their row."""
    todo = [(tree, np.arange(len(points)), np.zeros_like(points))]
    while todo:
        node, rows, gaps = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        axis, cut, below, above = node
        over = points[rows, axis] - cut
        for child, outside, inside in ((below, over, over <= 0), (above, -over, over > 0)):
            moved = gaps.copy()
            moved[:, axis] = np.maximum(moved[:, axis], outside)
            near = inside if within is None else (moved**2).sum(axis=1) <= within[rows]
            todo.append((child, rows[near], moved[near]))


def search(vectors: np.ndarray, queries: np.ndarray, k: int, own: np.ndarray, kth: np.ndarray) -> np.ndarray:
    """For each query the rows of its ``k`` nearest ``vectors`` by cosine, -1 where there are fewer.

    ``own`` is the row that a query may not find, or -1.  ``kth`` is the squared distance of the k-th best vector that a
    query has found elsewhere, or infinite; vectors further away may be left out.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    onto = directions(vectors.shape[1])
    low_unit, low_asked = unit @ onto, asked @ onto
    leaves = kd_leaves(low_unit)
    lows = np.array([low_unit[r].min(axis=0) for r in leaves])
    highs = np.array([low_unit[r].max(axis=0) for r in leaves])
    bounds = np.stack([(np.maximum(np.maximum(lo - low_asked, low_asked - hi), 0) ** 2).sum(axis=1) for lo, hi in zip(lows, highs, strict=True)], axis=1)
    order = np.argsort(bounds, axis=1)
    best = np.full((len(asked), k), -np.inf)
    rows = np.full((len(asked), k), -1)
    active = np.arange(len(asked))
    for step in range(len(leaves)):
        leaf = order[active, step]
        limit = np.minimum(np.maximum(2 - 2 * best[active].min(axis=1), 1e-12), kth[active])
        going = ~(chi_square(bounds[active, leaf] / limit) >= CONFIDENCE)
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for number in np.unique(leaf):
            who, members = active[leaf == number], leaves[number]
            scores = asked[who] @ unit[members].T
            scores[members[None, :] == own[who][:, None]] = -np.inf
            all_scores = np.hstack([best[who], scores])
            all_rows = np.hstack([rows[who], np.broadcast_to(members, scores.shape)])
            top = np.argpartition(-all_scores, k - 1, axis=1)[:, :k]
            best[who] = np.take_along_axis(all_scores, top, axis=1)
            rows[who] = np.take_along_axis(all_rows, top, axis=1)
    rows[np.isneginf(best)] = -1
    return rows


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding, dims)`` of vectors with a direction: not null, not zero, every component
    finite.  Rows without an id are left out, as nothing could name them."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (
        vectors.select("vec_id", embedding.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(finite & F.exists("embedding", lambda x: x != 0))
        .withColumn("dims", F.size("embedding"))
    )


def projections(batch: pd.DataFrame) -> np.ndarray:
    """The projected directions of the rows of ``batch (embedding, dims)``."""
    low = np.zeros((len(batch), PROJECTIONS))
    for dims, rows in batch.groupby("dims").indices.items():
        vectors = np.stack(batch["embedding"].iloc[rows])
        low[rows] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ directions(dims)
    return low


def learn_cells(points: DataFrame, cells: int) -> Tree:
    """A tree with about ``cells`` cells, from a sample of the projections of ``points``."""
    if cells < 2:
        return 0

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"low": list(projections(batch))})

    wanted = cells * SAMPLED_PER_CELL
    sample = points.where(unit_hash("vec_id") < wanted / points.count()).select("embedding", "dims")
    rows = sample.mapInPandas(project, "low array<double>").collect()
    return divide(np.array([r["low"] for r in rows]).reshape(-1, PROJECTIONS), cells)


def in_cells(rows: DataFrame, tree: Tree, others: bool = False) -> DataFrame:
    """``rows`` with the ``cell`` they lie in.  With ``others`` they come once for every other cell that may hold a vector
    closer than ``kth``, the squared distance of the k-th best one found so far."""
    if isinstance(tree, int):
        return rows.withColumn("cell", F.lit(0))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low = projections(batch)
            home = np.full(len(batch), -1)
            for cell, inside in cells_near(tree, low):
                home[inside] = cell
            if not others:
                yield batch.assign(cell=home)
                continue
            for cell, close in cells_near(tree, low, reach(batch["kth"].to_numpy())):
                yield batch.iloc[close[home[close] != cell]].assign(cell=cell)

    return rows.mapInPandas(place, T.StructType([*rows.schema, T.StructField("cell", T.IntegerType())]))


def search_cells(points: DataFrame, asked: DataFrame, k: int, block_rows: int) -> DataFrame:
    """``(query_id, vec_id, score)``: the best ``points`` for each of ``asked`` in its cell; both as :func:`in_cells` gives them.

    Cells with many vectors or queries are dealt into blocks, so a task holds one block of each.
    """
    sizes = points.groupBy("dims", "cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    visits = asked.groupBy("dims", "cell").agg(F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("parts"))
    cells = stored(sizes.join(visits, ["dims", "cell"]), "cells")

    def one(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))

    left = points.join(cells, ["dims", "cell"]).withColumn("block", one("blocks")).withColumn("part", every("parts")).drop("blocks", "parts")
    right = asked.join(cells.toDF(*cells.columns), ["dims", "cell"]).withColumn("part", one("parts")).withColumn("block", every("blocks")).drop("blocks", "parts")

    def meet(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if not len(block) or not len(part):
            return empty
        x, q = np.stack(block["embedding"]), np.stack(part["embedding"])
        ids, asking = block["vec_id"].to_numpy(), part["vec_id"].to_numpy()
        row_of = pd.Series(np.arange(len(ids)), index=ids)
        row_of = row_of[~row_of.index.duplicated()]
        rows = search(x, q, min(k + SPARE, len(x)), row_of.reindex(asking, fill_value=-1).to_numpy(), part["kth"].to_numpy())
        who, column = np.nonzero(rows >= 0)
        found = rows[who, column]
        dots = (q[who] * x[found]).sum(axis=1)
        lengths = np.sqrt((q**2).sum(axis=1))[who] * np.sqrt((x**2).sum(axis=1))[found]
        return pd.DataFrame({"query_id": asking[who], "vec_id": ids[found], "score": dots / lengths})

    key = ["dims", "cell", "block", "part"]
    met = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(meet, "query_id long, vec_id long, score double")
    return met.where("query_id != vec_id")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = VECTORS_PER_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest ``vectors`` of each of ``queries``.

    Both have ``vec_id`` and ``embedding``; a query does not find its own id.  Only vectors of the query's length are compared.
    Of equal vectors the ``k + 1`` with the smallest ids are kept, as no others can be
    among the ``k`` nearest.  A cell holds about ``block_rows`` vectors.
    """
    ship_package(vectors.sparkSession)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = stored(usable(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"), "points")
    asked = stored(usable(queries).dropDuplicates(["vec_id"]).withColumn("kth", F.lit(float("inf"))), "queries")
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    tree = learn_cells(points, min(CELLS, -(-points.count() // block_rows)))
    placed, at_home = in_cells(points, tree), in_cells(asked, tree)
    if isinstance(tree, int):
        found = search_cells(placed, at_home, k, block_rows)
    else:
        placed = stored(placed, "points_in_cells")
        found = stored(search_cells(placed, stored(at_home, "queries_in_cells"), k, block_rows), "found_at_home")
        kth = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == k)
        bounds = kth.select(F.col("query_id").alias("vec_id"), F.greatest(2 - 2 * F.col("score"), F.lit(1e-12)).alias("kth"))
        open_queries = asked.drop("kth").join(bounds, "vec_id", "left").fillna(float("inf"), ["kth"])
        elsewhere = stored(in_cells(open_queries, tree, others=True), "visits")
        found = found.unionByName(search_cells(placed, elsewhere, k, block_rows))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth row of ``embeddings`` among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))

"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints within ``distance`` bits of each other link their documents, and documents joined by
links, however long the chain, form one component.

Two fingerprints that differ in at most ``distance`` bits agree in one of ``distance + 1`` blocks
of bits.  So the index holds each distinct fingerprint once per block, rotated so that this block
comes first; those with an equal block are candidates.  A group of candidates too large for one
task is divided in the same way by its other bits, again and again: near-identical fingerprints
are few once most of their bits are fixed.  Inside a task the candidates are sorted by Gray rank, so that neighbours
share long bit patterns; nodes over runs of them keep what all members share, and whole pairs of
nodes are dropped as soon as their shared bits differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import free_name, stored
from kestrel.operators.graph import connected_components
from kestrel.session import ship_package
from kestrel.sources.tables import read_table

SHINGLE_WORDS = 3
DISTANCE = 3
BITS = 64
#: Candidates that one task compares with each other; larger groups are divided.
GROUP_LIMIT = 200_000
FANOUT = 8
#: Node pairs that are compared at once.
PAIRS_AT_ONCE = 1 << 20

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of ``text`` as an unsigned number.

    A-Z are lower-cased and words split at ASCII white space.  A bit is set if it is set in over half of the hashes of
    all runs of ``shingle`` words, repeats included; a shorter text is one run, and one without
    words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return _hash(b" ".join(words))
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    hashes = np.fromiter(map(_hash, runs), np.uint64, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` as a column of signed longs."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of_batch(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The root of each node, with the paths shortened on the way."""
    while True:
        up = parent[nodes]
        top = parent[up]
        if np.array_equal(up, top):
            return up
        parent[nodes] = top
        nodes = top


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the clusters of each pair; the smallest index stays the root."""
    a, b = _roots(parent, a), _roots(parent, b)
    while (differ := a != b).any():
        low, high = np.minimum(a, b)[differ], np.maximum(a, b)[differ]
        parent[high] = low
        a, b = _roots(parent, low), _roots(parent, high)


def link_close(codes: np.ndarray, groups: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For each code, the index of one member of its cluster, the same for all of the cluster.

    Clusters are the components of codes of one group within ``distance`` bits.  Both arrays must
    be sorted by group, then Gray rank.
    """
    parent = np.arange(len(codes))
    if not len(codes):
        return parent
    # A node holds the bits all members have, the bits any has, and its range of groups.
    levels = [(codes, codes, groups, groups)]
    while len(levels[-1][0]) > 1:
        every, some, first, last = levels[-1]
        starts = np.arange(0, len(every), FANOUT)
        ends = np.minimum(starts + FANOUT, len(every)) - 1
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), first[starts], last[ends]))
    everyone = np.arange(len(codes))
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE // (FANOUT**2 if level else 1):
            half = len(a) // 2
            todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        every, some, first, last = levels[level]
        apart = (every[a] & ~some[b]) | (every[b] & ~some[a])
        near = (np.bitwise_count(apart) <= distance) & (first[b] <= last[a])
        a, b = a[near], b[near]
        if level == 0:
            _unite(parent, a, b)
            continue
        # Nodes that are all in one cluster already have no links left to find.
        roots, starts = _roots(parent, everyone), np.arange(0, len(codes), FANOUT**level)
        lowest, highest = np.minimum.reduceat(roots, starts), np.maximum.reduceat(roots, starts)
        open_still = np.minimum(lowest[a], lowest[b]) != np.maximum(highest[a], highest[b])
        a, b = a[open_still], b[open_still]
        step = np.arange(FANOUT)
        left = np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
        right = np.tile(b[:, None] * FANOUT + step, (1, FANOUT)).ravel()
        inside = (left <= right) & (right < len(levels[level - 1][0]))
        todo.append((level - 1, left[inside], right[inside]))
    return _roots(parent, everyone)


def candidates(codes: DataFrame, distance: int = DISTANCE, group_limit: int = GROUP_LIMIT) -> list[DataFrame]:
    """Tables ``(node, code, turned, place)`` in which any two close codes share a ``place``.

    ``turned`` is ``code`` with the bits all of a place share in front.  ``codes`` has ``node`` and
    ``code``, no code twice.
    """
    def divided(rows: DataFrame, fixed: int) -> tuple[DataFrame, int]:
        """``rows``, whose first ``fixed`` bits are shared, once for each block of the other bits."""
        free = BITS - fixed
        width = free // (distance + 1)
        rest = f"(turned & {(1 << free) - 1 if free < 64 else -1}L)"
        turn = f"(shiftleft({rest}, block * {width}) | shiftrightunsigned({rest}, {free} - block * {width}))"
        if free < 64:
            turn = f"((turned & ~{(1 << free) - 1}L) | ({turn} & {(1 << free) - 1}L))"
        turned = F.expr(f"if(block = 0, turned, {turn})")
        return (
            rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(distance))))
            .withColumn("turned", turned)
            .withColumn("place", F.xxhash64("place", "block", F.shiftrightunsigned("turned", free - width)))
            .drop("block"),
            fixed + width,
        )

    start = codes.select("node", "code", F.col("code").alias("turned"), F.lit(0).cast("long").alias("place"))
    rows, fixed = divided(start, 0)
    done = []
    while True:
        full = stored(rows.groupBy("place").count().where(F.col("count") > group_limit).select("place"), "full_places")
        if full.isEmpty() or BITS - fixed <= distance:
            return [*done, rows]
        done.append(rows.join(full, "place", "left_anti"))
        rows, fixed = divided(rows.join(full, "place", "left_semi"), fixed)


def close_links(codes: DataFrame, distance: int = DISTANCE, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``(src, dst)`` node pairs that join all codes within ``distance`` bits into components:
    at most one pair per code and place, never all pairs."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["place"].to_numpy(), b["turned"].to_numpy().view(np.uint64), b["node"].to_numpy()) for b in batches]
        if not parts:
            return
        places, turned, nodes = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((gray_rank(turned), places))
        places, turned, nodes = places[order], turned[order], nodes[order]
        roots = link_close(turned, places, distance)
        linked = roots != np.arange(len(roots))
        yield pd.DataFrame({"src": nodes[linked], "dst": nodes[roots[linked]]})

    links = None
    for rows in candidates(codes, distance, group_limit):
        dealt = rows.select("place", "turned", "node").repartition("place")
        found = dealt.mapInPandas(link, "src long, dst long")
        links = found if links is None else links.unionByName(found)
    return links


def components(rows: DataFrame, distance: int = DISTANCE, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable over links, to ``rows (doc_id, code)``.

    Rows of one code are linked like any others.  A null id names no component; if a component
    has no other, its id is null.
    """
    ship_package(rows.sparkSession)
    codes = stored(
        rows.groupBy("code").agg(F.min("doc_id").alias("smallest")).withColumn("node", F.monotonically_increasing_id()), "codes"
    )
    links = stored(close_links(codes, distance, group_limit), "links")
    if links.isEmpty():
        named = codes.select("code", F.col("smallest").alias("component_id"))
    else:
        labels = connected_components(links).withColumnRenamed("vertex", "node")
        grouped = codes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
        named = grouped.join(smallest, "component").select("code", "component_id")
    return rows.join(named, "code")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents (doc_id, text)``."""
    ship_package(documents.sparkSession)
    rows = stored(documents.select("doc_id", fingerprints("text").alias("code")), "fingerprints")
    return components(rows).select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each component: that with the smallest ``doc_id``."""
    ship_package(documents.sparkSession)
    code = free_name(documents, "code")
    row = free_name(documents, "row")
    marked = stored(documents.withColumns({code: fingerprints("text"), row: F.monotonically_increasing_id()}), "marked")
    grouped = components(marked.select("doc_id", F.col(code).alias("code"), F.col(row).alias("row")))
    # A component without any id has the null id; its code tells such components apart.
    lone = F.when(F.col("component_id").isNull(), F.col("code"))
    kept = grouped.groupBy("component_id", lone.alias("lone")).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias(row)
    )
    return marked.join(kept.select(row), row, "left_semi").drop(code, row)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and components of all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

"""A Merkle manifest: one digest vouches for a whole dataset, and short proofs for its single records.

Records are the leaves of one tree per language; the trees' roots are the leaves of a last tree.  Every
node is stored under its digest with the digests of its children, as in a content-addressed store.  To
prove records, requests go down from the root: at each node the next digit of a record's rank picks the
child to follow, and the children beside it join the proof.  Requests travel together as long as their
digits agree, so each node is looked up once however many records lie below it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import ranked, source_key, stored

#: Children of a node.
FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SEGMENTS = "array<struct<left:string,right:string>>"


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of ``fields``, each written as its length in bytes, a colon and its value, or as ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@dataclass(frozen=True)
class Forest:
    """Hash trees over ranked leaves.

    ``leaves`` has ``tree``, ``position`` and ``digest``, and other columns of the rows it was made of.
    ``nodes[k]`` holds the nodes of height ``k + 1`` with their ``children``; ``roots`` the ``digest`` and
    ``height`` of each tree.
    """

    leaves: DataFrame
    nodes: list[DataFrame]
    roots: DataFrame


def build(leaves: DataFrame, order: Sequence[str], name: str) -> Forest:
    """One tree for each value of ``tree`` over the ``digest`` of its ``leaves``, in the order of the columns ``order``.

    Every ``FANOUT`` neighbours get a parent, the last ones of a row of nodes also if they are fewer, until one node
    is left; a lone leaf is its own root.  Rows that are equal in ``order`` are told apart by their digest.
    """
    rows = ranked(leaves, ["tree"], [*order, "digest"], name)
    level = rows.select("tree", "position", "digest", F.col("group_rows").alias("width"))
    widest = level.agg(F.max("width")).first()[0] or 0
    roots, nodes = level.where("width = 1").select("tree", "digest", F.lit(0).alias("height")), []
    while widest > 1:
        children = F.transform(F.sort_array(F.collect_list(F.struct("position", "digest"))), lambda x: x["digest"])
        parents = (
            level.where("width > 1")
            .groupBy("tree", F.expr(f"position div {FANOUT}").alias("position"))
            .agg(children.alias("children"), F.expr(f"(max(width) + {FANOUT - 1}) div {FANOUT}").alias("width"))
        )
        level = stored(parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), f"{name}_nodes")
        nodes.append(level)
        roots = roots.unionByName(level.where("width = 1").select("tree", "digest", F.lit(len(nodes)).alias("height")))
        widest = -(-widest // FANOUT)
    return Forest(rows.drop("group_rows"), nodes, stored(roots, f"{name}_roots"))


def descend(forest: Forest, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests (tree, position, ...)`` with the ``leaf`` found there and the ``segments`` of the way down, the topmost first.

    ``starts`` has the root of each tree and the ``segments`` that lead there.  A segment holds the digests to the
    left and to the right of the child that was followed, each joined to one text.  Both columns are null where a
    tree has no such leaf.
    """
    digit = F.expr(f"int(position % {FANOUT})")
    parent = F.expr(f"position div {FANOUT}")
    wanted = [requests]
    for _ in forest.nodes[1:]:
        above = wanted[-1].select("tree", parent.alias("position")).distinct()
        wanted.append(stored(above, "requested_nodes"))

    def beginning(height: int) -> DataFrame:
        return starts.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("position"), "digest", "segments")

    def opened(reached: DataFrame, height: int) -> DataFrame:
        """The children of the nodes ``reached``, looked up by digest."""
        records = forest.nodes[height - 1].select("digest", "children").dropDuplicates(["digest"])
        return reached.join(records, "digest").select("tree", F.col("position").alias("_node"), "children", "segments")

    left, right = F.slice("children", F.lit(1), digit), F.slice("children", digit + 2, F.lit(FANOUT))
    step = F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))
    reached = beginning(len(forest.nodes))
    for height in range(len(forest.nodes), 1, -1):
        ways = wanted[height - 1].withColumn("_node", parent).join(opened(reached, height), ["tree", "_node"])
        followed = ways.select("tree", "position", F.get("children", digit).alias("digest"), F.concat("segments", step).alias("segments"))
        # Each level is written, so that no plan grows with the height of the trees.
        reached = stored(followed, "followed_nodes").unionByName(beginning(height - 1))
    lone = beginning(0).select("tree", F.col("position").alias("_node"), F.array("digest").alias("children"), "segments", F.lit(True).alias("_lone"))
    last = opened(reached, 1).withColumn("_lone", F.lit(False)).unionByName(lone) if forest.nodes else lone
    found = requests.withColumn("_node", parent).join(last, ["tree", "_node"], "left")
    leaf = F.get("children", digit)
    way = F.when(F.col("_lone"), F.col("segments")).otherwise(F.concat("segments", step))
    return found.select(*requests.columns, leaf.alias("leaf"), F.when(leaf.isNotNull(), way).alias("segments"))


def proof(segments: Column) -> Column:
    """The digests of a proof from the leaf up to the root, joined to one text."""
    return F.array_join(F.transform(F.reverse(segments), lambda s: F.concat(s["left"], s["right"])), "")


def folded(digest: Column, segments: Column) -> Column:
    """The root that ``digest`` leads to with the proof ``segments``."""
    return F.aggregate(F.reverse(segments), digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


@dataclass(frozen=True)
class Manifest:
    """The trees of all languages, the tree over their roots, and the digest of the whole dataset."""

    by_lang: Forest
    over_langs: Forest
    root: str | None


def digests(documents: DataFrame) -> DataFrame:
    """``(doc_id, tree, digest)`` of each of ``documents``."""
    return documents.select("doc_id", source_key(F.col("lang")).alias("tree"), record_digest([F.col(c) for c in FIELDS]).alias("digest"))


def make_manifest(documents: DataFrame) -> Manifest:
    """The manifest of ``documents``, whose rows have ``FIELDS``.

    A null language is a language of its own and comes first; texts of any length, null fields and repeated rows are
    leaves like any other; an empty table has no root.  Other columns don't count.
    """
    by_lang = build(digests(documents), ["doc_id"], "manifest")
    subroots = by_lang.roots.select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest")
    over_langs = build(subroots, ["lang"], "manifest_root")
    top = over_langs.roots.first()
    return Manifest(by_lang, over_langs, top and top["digest"])


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests (tree, position, ...)`` with ``leaf``, ``subroot`` and the proof ``segments`` of each."""
    first = manifest.over_langs.roots.withColumn("segments", F.array().cast(SEGMENTS))
    ways = descend(manifest.over_langs, first, manifest.over_langs.leaves.drop("digest"))
    starts = manifest.by_lang.roots.join(ways.select(F.col("lang").alias("tree"), "segments"), "tree")
    subroots = manifest.by_lang.roots.select("tree", F.col("digest").alias("subroot"))
    return descend(manifest.by_lang, stored(starts, "manifest_starts"), requests).join(subroots, "tree", "left")


def audit(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Whether each of ``documents`` is as it was when ``manifest`` was made.

    ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``: ``leaf`` to ``proof_sha256`` come from the
    manifest, ``folded_root`` is where the document as it is now leads with its proof.  A document is found by its
    rank in its language, so one that was added or lost makes those after it fail, too.
    """
    ranks = ranked(digests(documents), ["tree"], ["doc_id", "digest"], "audited").drop("group_rows")
    root, segments = F.lit(manifest.root).cast("string"), F.col("segments")
    return prove(manifest, ranks).select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        F.sha2(proof(segments), 256).alias("proof_sha256"),
        folded(F.col("digest"), segments).alias("folded_root"),
        F.coalesce(folded(F.col("digest"), segments) == root, F.lit(False)).alias("verified"),
    )

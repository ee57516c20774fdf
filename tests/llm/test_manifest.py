"""The Merkle manifest against a plain recursive version, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, position int, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return sha("".join(values))


def plain_tree(level: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over ``level`` and each leaf's siblings, from the leaf up."""
    at, ways = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for leaf, k in enumerate(at):
            first = k // 8 * 8
            ways[leaf].append((level[first:k], level[k + 1 : first + 8]))
        level = [sha("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        at = [k // 8 for k in at]
    return level[0], ways


def plain_audit(rows: list[tuple], now: dict[int, str]) -> dict[int, tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0]))
        trees[lang] = own, *plain_tree([plain_leaf(r) for r in own])
    root, tops = plain_tree([trees[x][1] for x in langs])
    out = {}
    for lang, top in zip(langs, tops, strict=True):
        own, subroot, ways = trees[lang]
        for row, way in zip(own, ways, strict=True):
            steps = way + top
            folded = now[row[0]]
            for left, right in steps:
                folded = sha("".join([*left, folded, *right]))
            siblings = sha("".join("".join(left + right) for left, right in steps))
            out[row[0]] = (plain_leaf(row), subroot, root, siblings, folded, folded == root)
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 150, "de": 64, None: 1, "": 8, "é": 65, "fr": 2}])
def test_audit_finds_changed_documents(spark, sizes):
    pick = random.Random(3)
    ids = iter(pick.sample(range(-500, 5000), sum(sizes.values())))
    rows = [
        (next(ids), pick.choice(["a", None, "é"]), lang, pick.choice([None, 5]), pick.choice([None, "", "Some Text", "ß" * 2000]), k, "x")
        for lang, n in sizes.items()
        for k in range(n)
    ]
    changed = [(*r[:4], r[4] and r[4].lower() if r[0] % 3 == 0 else r[4], *r[5:]) for r in rows]
    made = manifest.make_manifest(spark.createDataFrame(rows, DOCS))
    found = manifest.audit(made, spark.createDataFrame(changed, DOCS)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r[1:]) for r in found} == plain_audit(rows, {r[0]: plain_leaf(r) for r in changed})


def test_repeated_and_missing_rows(spark):
    rows = [(7, "s", "en", 1, "same", 0, "")] * 100 + [(None, None, None, None, None, None, None)] * 3
    table = spark.createDataFrame(rows, DOCS)
    made = manifest.make_manifest(table)
    assert manifest.audit(made, table).where("verified").count() == 103
    more = table.union(table.limit(1).withColumn("doc_id", F.lit(9).cast("long")))
    assert [r.doc_id for r in manifest.audit(made, more).where("not verified").collect()] == [9]
    empty = manifest.make_manifest(table.limit(0))
    assert empty.root is None and manifest.audit(empty, table.limit(0)).count() == 0


def test_proofs_for_some_leaves(spark):
    table = spark.range(1000).selectExpr("id as doc_id", "'s' as source", "'en' as lang", "id as n_chars", "cast(id as string) as text")
    made = manifest.make_manifest(table)
    found = manifest.prove(made, made.by_lang.leaves.where("doc_id in (3, 999)")).collect()
    assert sorted(r.doc_id for r in found) == [3, 999] and all(len(r.segments) == 4 and r.leaf == r.digest for r in found)

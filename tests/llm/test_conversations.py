"""Conversation repair against a search through all repairs, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from kestrel.llm import conversations
from kestrel.llm.conversations import BEGUN, DUPLICATE, edits, lightest

TURNS = "conv_id long, turn long, role string, text string, part int, cost int"
SOUND = re.compile(r"(s?(ua)+)?\Z")


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    found = []
    for k, (role, text) in enumerate(turns):
        end = text.rstrip(" \t\n\x0b\f\r")
        found.append("b" if not end else DUPLICATE if (role, text) in turns[:k] else "f" if end[-1] in ".!?" else "t")
    return found


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The best of all ways to edit ``turns``, with at most two insertions in a row."""
    faults, best = faults_of(turns), None

    def options(turn, fault):
        yield 2, "D", []
        if fault in "ft":
            extra = 5 * (fault == "t")
            yield extra, "K", [turn]
            yield from ((1 + extra, "R", [(role, turn[1])]) for role in ("user", "assistant"))

    blank = [(5 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    choices = [blank]
    for turn, fault in zip(turns, faults, strict=True):
        choices += [list(options(turn, fault)), blank]
    partial = [(0, "", [])]
    for choice in choices:
        grown = [(c + d, a + b, t + u) for c, a, t in partial for d, b, u in choice]
        keep = {}
        for c, a, t in sorted(grown, key=lambda x: (x[0], x[1])):
            shape = "".join(r[:1] or "-" for r, _ in t)
            if re.match(r"s?(ua)*u?\Z", shape):
                keep.setdefault(shape, (c, a, t))
        partial = list(keep.values())
    best = min((c, a, t) for c, a, t in partial if SOUND.match("".join(r[:1] for r, _ in t)))
    return best[0], best[1], hashlib.sha256("\n".join(f"{r}:{x}" for r, x in best[2]).encode()).hexdigest()


def made_up(pick: random.Random, n: int) -> list[tuple[str, str]]:
    roles = ("user", "assistant", "system", "user", "assistant", "tool")
    return [(roles[k % 2] if pick.random() < 0.7 else pick.choice(roles), pick.choice(["Yes.", f"So {k}!", f"and {k}", " \n", f"Well {k}. "])) for k in range(n)]


@pytest.mark.parametrize("stretch", [conversations.STRETCH, 2])
def test_cheapest_repairs(spark, monkeypatch, stretch):
    """With stretches of two turns, most conversations are put together from several."""
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    monkeypatch.setattr(conversations, "JOINED", 2 if stretch == 2 else 64)
    pick = random.Random(11)
    told = {k: made_up(pick, pick.randint(1, 7)) for k in range(80)}
    rows = [(k, 3 * i, *turn, 0, 0) for k, turns in told.items() for i, turn in enumerate(turns)]
    pick.shuffle(rows)
    found = {r.conv_id: r for r in conversations.repair(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(found) == len(told)
    for k, turns in told.items():
        row, faults = found[k], faults_of(turns)
        assert (row.cost, row.audit, row.repaired_sha256) == plain_repair(turns), turns
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in "bdt"]
        assert row.gaps == 2 * (len(turns) - 1)
        assert row.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))


def test_odd_conversations(spark):
    rows = [(1, None, None, None, 0, 0), (2, 5, "user", "Hi.", 0, 0), (2, 5, "user", "Hi.", 0, 0), (None, 1, "user", "Hi.", 0, 0), (None, 2, "assistant", "é" * 100_000 + ".", 0, 0)]
    rows += [(3, i, "au"[i % 2] + "x", f"{i}.", 0, 0) for i in range(3001)]
    table = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in conversations.repair(table, spark.createDataFrame([(9,), (1,)], "conv_id long")).collect()}
    assert set(found) == {None, 1, 2, 3, 9}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert tuple(found[1])[1:] == (0, 1, 0, 0, 0, 2, "D", empty)
    assert (found[2].duplicate, found[2].gaps, found[2].audit) == (1, 0, "DD")
    assert (found[None].audit, found[None].cost) == ("KK", 0)
    assert (found[3].audit, found[3].cost, found[3].illegal) == ("D" + "K" * 3000, 2, 0)
    assert conversations.repair(table.limit(0)).count() == 0


def test_the_goal_ends_the_search():
    parts = [edits(c) for c in ("uf", "af")]
    assert lightest(parts, BEGUN, True) == [(BEGUN, 0, 0, "KK")]

"""Repairs the turns of conversations at the least cost.

A sound conversation is a system turn, if any, and then user and assistant in turns, as in ``(s?(ua)+)?``; it
may also be empty.  What a repair may do to a turn is a deduction: from "the turns so far leave the grammar
here, at this cost" follows the same for one turn more.  Knuth's algorithm works through these deductions from
an agenda that always yields the lightest open item, so an item is final when it comes up, and the repair is
found once the goal comes up.  Weights are pairs of cost and edit letters; both only grow along a deduction.

A conversation is cut into stretches of bounded length.  A long one has the lightest ways through each stretch
worked out first, from every place in the grammar to every other, and these are joined by the same agenda.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import ranked, source_key, stored
from kestrel.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn adds that is cut off and stays.
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
#: Places in the grammar: nothing yet, after a system turn, after a user's, after an assistant's.
BEGUN, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {(BEGUN, "s"): SYSTEM, (BEGUN, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
SOUND_ENDS = (BEGUN, ASSISTANT)
FOLLOWS = ("su", "ua", "au")
BLANKS = " \t\n\x0b\f\r"
#: A turn's code is the initial of its role followed by its fault.
FINE, BLANK, DUPLICATE, TRUNCATED = "fbdt"
#: Turns in a stretch, and stretches that are joined at once.
STRETCH, JOINED = 256, 64

WAYS = "array<struct<begin:int,end:int,cost:long,audit:string>>"
Way = tuple[int, int, int, str]


def edits(code: str) -> list[Way]:
    """What can be done to a turn with ``code``: where it leads from each place in the grammar, and its weight."""
    initial, fault = code
    ways = [(p, p, COSTS[DELETE], DELETE) for p in range(4)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for (place, symbol), after in MOVES.items():
            if symbol == initial:
                ways.append((place, after, COSTS[KEEP] + extra, KEEP))
            elif symbol in ROLES:
                ways.append((place, after, COSTS[REROLE] + extra, REROLE))
    return ways


INSERTIONS = [(place, after, COSTS[INSERT], INSERT) for (place, symbol), after in MOVES.items() if symbol in ROLES]


def lightest(parts: list[Iterable[Way]], begin: int, to_goal: bool, insertions: Iterable[Way] = ()) -> list[Way]:
    """The lightest ways from ``begin`` through ``parts`` to each place in the grammar; with ``to_goal`` only the
    lightest of those that end soundly.

    An item ``(number of parts used, place)`` is deduced from an earlier item and a way through the next part, or
    from an insertion that uses none.
    """
    goal = (len(parts) + 1, 0)
    agenda = [(0, "", 0, begin)]
    final: dict[tuple[int, int], tuple[int, str]] = {}
    while agenda:
        cost, audit, used, place = heappop(agenda)
        if (used, place) in final:
            continue
        final[used, place] = cost, audit
        if (used, place) == goal:
            return [(begin, 0, cost, audit)]
        steps = [(used, way) for way in insertions]
        if used < len(parts):
            steps += [(used + 1, way) for way in parts[used]]
        elif used == len(parts) and to_goal and place in SOUND_ENDS:
            heappush(agenda, (cost, audit, *goal))
        for after, (from_place, to_place, more, letters) in steps:
            if from_place == place and (after, to_place) not in final:
                heappush(agenda, (cost + more, audit + letters, after, to_place))
    return [(begin, place, *final[len(parts), place]) for place in range(4) if (len(parts), place) in final]


@lru_cache(maxsize=50_000)
def through(codes: str, to_goal: bool) -> list[Way]:
    """The lightest ways through a stretch of turns, given their codes one after the other."""
    parts = [edits(codes[i : i + 2]) for i in range(0, len(codes), 2)]
    return [way for begin in ([BEGUN] if to_goal else range(4)) for way in lightest(parts, begin, to_goal, INSERTIONS)]


def repair_of_turns(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([through(c, True)[0][2:] for c in codes], columns=["cost", "audit"])


def ways_through_turns(codes: pd.Series) -> pd.Series:
    return codes.map(lambda c: as_rows(through(c, False)))


def ways_through_stretches(stretches: pd.Series) -> pd.Series:
    """The ways through neighbouring stretches, whose own ways come in one array with the number of each stretch."""

    def joined(rows: Iterable[dict]) -> list[dict]:
        parts: dict[int, list[Way]] = {}
        for r in rows:
            parts.setdefault(r["part"], []).append((r["begin"], r["end"], r["cost"], r["audit"]))
        in_order = [parts[k] for k in sorted(parts)]
        return as_rows([w for begin in range(4) for w in lightest(in_order, begin, False)])

    return stretches.map(joined)


def as_rows(ways: list[Way]) -> list[dict]:
    return [dict(zip(("begin", "end", "cost", "audit"), way, strict=True)) for way in ways]


def coded(turns: DataFrame) -> DataFrame:
    """``(conv, at, turn, role, mark, code)`` of each turn; ``at`` and ``mark`` order a conversation.

    The first fault counts: no character but white space, then role and text of an earlier turn, then a last
    character that ends no sentence.
    """
    order = ["at", "id"]
    light = stored(turns.select("conv", "at", "turn", "role", "mark", F.rtrim("text", F.lit(BLANKS)).alias("end")).select(
        "conv", "at", "turn", "role", "mark",
        F.when(F.col("end") == "", BLANK).when(~F.substring("end", -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(FINE).alias("fault"),
        F.monotonically_increasing_id().alias("id"),
    ), "turns")
    repeated = light.groupBy("conv", "mark").agg(F.min(F.struct(*order)).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = F.coalesce(F.struct(*order) > F.col("first"), F.lit(False))
    fault = F.when((F.col("fault") != BLANK) & later, DUPLICATE).otherwise(F.col("fault"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    return light.join(repeated, ["conv", "mark"], "left").select("conv", "at", "turn", "role", "mark", F.concat(initial, fault).alias("code"))


def cheapest_repairs(codes: DataFrame) -> DataFrame:
    """``(conv, illegal, cost, audit)`` from the turns' ``code`` by ``conv`` and ``position``; each task holds a bounded stretch."""
    in_order = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "code"))), lambda x: x["code"]), "")
    stretches = stored(
        codes.groupBy("conv", F.expr(f"position div {STRETCH}").alias("part"))
        .agg(in_order.alias("codes"), F.expr(f"(max(group_rows) + {STRETCH - 1}) div {STRETCH}").alias("parts")),
        "stretches",
    )
    initials = F.regexp_replace("codes", "(.).", "$1")
    before = F.lag(F.right(initials, F.lit(1)), 1, "").over(Window.partitionBy("conv").orderBy("part"))
    pairs = F.expr(f"if(length(initials) < 2, 0, size(filter(sequence(1, length(initials) - 1), i -> substring(initials, i, 2) not in {FOLLOWS})))")
    illegal = stretches.select("conv", F.concat(before, initials).alias("initials")).groupBy("conv").agg(F.sum(pairs).alias("illegal"))
    short = stretches.where("parts = 1").select("conv", F.pandas_udf(repair_of_turns, "cost long, audit string")("codes").alias("found"))
    ways = stretches.where("parts > 1").select("conv", "part", F.pandas_udf(ways_through_turns, WAYS)("codes").alias("ways"))
    most = stretches.agg(F.max("parts")).first()[0] or 1
    while most > 1:
        numbered = F.transform("ways", lambda w: F.struct("part", *(w[c].alias(c) for c in ("begin", "end", "cost", "audit"))))
        together = F.flatten(F.collect_list(numbered)).alias("stretches")
        joined = ways.groupBy("conv", F.expr(f"part div {JOINED}").alias("next_part")).agg(together)
        ways = stored(joined.select("conv", F.col("next_part").alias("part"), F.pandas_udf(ways_through_stretches, WAYS)("stretches").alias("ways")), "joined_stretches")
        most = -(-most // JOINED)
    sound = F.filter("ways", lambda w: (w["begin"] == BEGUN) & w["end"].isin(*SOUND_ENDS))
    best = F.array_min(F.transform(sound, lambda w: F.struct(w["cost"].alias("cost"), w["audit"].alias("audit"))))
    return short.unionByName(ways.select("conv", best.alias("found"))).join(illegal, "conv").select("conv", "illegal", "found.cost", "found.audit")


def repaired(turn: tuple[str, str] | None, letter: str, after_user: bool) -> str | None:
    """The line that an edit leaves of a turn ``(role, text)``, or none."""
    if letter == DELETE:
        return None
    role, text = turn or ("", "")
    return f"{role if letter == KEEP else ROLES['a' if after_user else 'u']}:{text}"


def repaired_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's repaired lines.  Its edits come first and then its turns, in order; only the edits
    are held, and the lines go straight into the digest."""
    conv, digest, audit, at, after_user, lines = None, None, "", 0, False, 0

    def apply(turn: tuple[str, str] | None) -> None:
        """Use the next edit on ``turn``."""
        nonlocal at, after_user, lines
        line = repaired(turn, audit[at], after_user)
        at += 1
        if line is not None:
            digest.update(("\n" * (lines > 0) + line).encode("utf-8", "surrogatepass"))
            after_user = line[0] == "u"
            lines += 1

    def inserted() -> None:
        while at < len(audit) and audit[at] == INSERT:
            apply(None)

    for batch in batches:
        done = []
        for key, role, text in zip(batch["conv"], batch["role"], batch["text"], strict=True):
            if role is None:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest, audit, at, after_user, lines = key, hashlib.sha256(), text, 0, False, 0
            else:
                apply((role, text))
            inserted()
        yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv", "repaired_sha256"])


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns (conv_id, turn, role, text)`` with its faults and its cheapest repair.

    ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``: ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles may not follow each other.  ``audit`` holds the edits in order: K keeps a turn, R gives it another
    role, D deletes it, I inserts one without text; of equally cheap repairs the first in ASCII order is taken.  The digest is that of the repaired ``role:text`` lines.

    Turns go by their number, nulls first; those with equal numbers by role, then by a hash of the text.  Null roles
    and texts count as one space.  Conversations that only ``conversations (conv_id)`` names have no turns: all counts are 0 and
    ``audit`` is empty.  A null ``conv_id`` is a conversation of its own.  One task reads a conversation's texts, as SHA-256 needs them in order;
    it holds a batch of them at a time.
    """
    ship_package(turns.sparkSession)
    key = source_key(F.col("conv_id")).alias("conv")
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(
        key,
        F.coalesce("turn", F.lit(-(1 << 63))).alias("at"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.struct(F.xxhash64(role, text), F.xxhash64(F.lit(1), text, role)).alias("mark"),
    )
    codes = ranked(coded(rows), ["conv"], ["at", "role", "mark"], "coded_turns")
    fault = F.substring("code", 2, 1)
    counts = codes.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count(F.when(fault == f, 1)).alias(n) for f, n in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))),
    )
    repairs = stored(cheapest_repairs(codes), "repairs")
    heads = repairs.select("conv", F.col("audit").alias("text"))
    lines = rows.drop("turn").unionByName(heads, allowMissingColumns=True).repartition("conv").sortWithinPartitions("conv", "at", "role", "mark")
    digests = lines.select("conv", "role", "text").mapInPandas(repaired_digests, "conv string, repaired_sha256 string")
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    found = counts.join(repairs, "conv").join(digests, "conv")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (
        named.distinct()
        .withColumn("conv", key)
        .join(found, "conv", "left")
        .select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    )

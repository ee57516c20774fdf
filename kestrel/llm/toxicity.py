"""Toxicity scores from a learned lexicon, with misspellings and quotations told apart.

The lexicon holds word beginnings that labelled toxic documents have and others lack.  A trie of
them is intersected with the Levenshtein automaton of each entry, so one pass over a word's
characters tells whether it begins with an entry, allowing one edit in entries of five letters or
more.  Ordinary words that resemble an entry are learned from the other documents.  The words around a hit decide what it counts: more hits nearby make abuse, while quotation
marks around it or words of reporting make a quotation.  Logistic regression over the counts of a
document gives its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import free_name, stored
from kestrel.session import ship_package
from kestrel.sources.tables import read_table

#: The model learns from at most this many labelled documents of each label.
LABELLED_DOCUMENTS = 4_000
THRESHOLD = 0.7
STEM_LETTERS = range(4, 11)
#: Marks the end of a word, and an entry that is only the beginning of words.
END, OPEN = ".", "-"
#: An entry must begin a word in this many different toxic texts, and in this share of them.
MIN_DOCUMENTS = 4
MIN_SHARE = 0.015
MIN_LOG_ODDS = 3.0
LEXICON_LIMIT = 2_000
#: A longer beginning is the same term when it has this share of the toxic texts.
SAME_TERM = 0.9
#: More entries than this with the same four first letters are a root with its endings.
MAX_RELATED = 3
EDIT_FROM_LETTERS = 5
#: Entries from this length on are found with an edit at the beginning of longer words, too.
LONG_ENTRY = 6
WINDOW = 8
#: A word that resembles an entry is ordinary when this many clean texts have it, at least.
ORDINARY_TEXTS = 3
FEATURES = 3
#: What misspelled abuse counts near other hits, and alone, where it is likelier another word.
EDITED_COUNTS, LONE_EDITED_COUNTS = 0.8, 0.4
#: Words by which a text reports what others say, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says called calls wrote quoted word term slur sagte nannte schrieb zitiert dit écrit appelé dijo llamó escribió".split()
)
QUOTES = frozenset("\"'“”„‘’«»‹›")
#: Words, with the digits and signs that stand for letters in them, and quotation marks.
_PIECE = re.compile(r"[\d@$]?[^\W\d_]+(?:[\d@$*!#_]{1,2}[^\W\d_]+)*|[\"“”„«»‹›]")


class Lexicon:
    """Finds words that begin with an entry, give or take one edit in entries of five letters or more.

    Entries that end in ``OPEN`` are beginnings that many words share; they allow no edit, as an
    edited one mostly begins some other word.

    An edit is a letter put in, left out or replaced, or two neighbours swapped.  Short entries are
    close to many ordinary words: their edited forms must be whole words, up to a plural s, with
    the first and last letters in place.

    A state is the set of (trie node, edits, letter due) that the letters so far can reach: the
    automaton of all entries at once.  A letter is due after the first of two swapped ones.
    Transitions are worked out when a text first needs them.
    """

    def __init__(self, entries: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.entry_ends: list[bool] = [False]
        self.depth_of_entry: list[int] = [0]
        self.longest: list[int] = [0]
        for entry in entries:
            node, edited_length = 0, 0 if entry.endswith(OPEN) else len(entry)
            self.longest[0] = max(self.longest[0], edited_length)
            for letter in entry.removesuffix(OPEN):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.entry_ends.append(False)
                    self.depth_of_entry.append(0)
                    self.longest.append(0)
                node = self.children[node][letter]
                self.longest[node] = max(self.longest[node], edited_length)
            self.entry_ends[node] = True
            self.depth_of_entry[node] = edited_length
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.verdicts: list[int] = []
        self.whole_words: list[bool] = []
        self.start = self._state({(0, 0, "")})

    def _state(self, reached: set[tuple[int, int, str]]) -> int:
        """The number of a state."""
        key = frozenset(x for x in reached if x[1] == 0 or (x[0], 0, "") not in reached)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            exact = any(self.entry_ends[node] for node, edits, _ in key if not edits)
            edited = [self.depth_of_entry[node] for node, edits, due in key if edits and not due]
            edited += [self.depth_of_entry[k] for node, edits, _ in key if not edits for k in self.children[node].values() if self.depth_of_entry[k] >= LONG_ENTRY]
            self.verdicts.append(2 if exact else int(max(edited, default=0) >= LONG_ENTRY))
            self.whole_words.append(max(edited, default=0) >= EDIT_FROM_LETTERS)
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits, due in self.members[state]:
            if due:
                if letter == due:
                    reached.add((node, 1, ""))
                continue
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits, ""))
            if edits or self.longest[node] < EDIT_FROM_LETTERS:
                continue
            inside = node or not letter.isalpha()  # no other letter stands for the first: it keeps words apart
            if inside:
                reached.add((node, 1, ""))
            for skipped, child in self.children[node].items():
                if self.longest[child] < EDIT_FROM_LETTERS:
                    continue
                if inside and (self.longest[child] >= LONG_ENTRY or self.children[child]):
                    reached.add((child, 1, ""))
                if letter in self.children[child]:
                    after = self.children[child][letter]
                    reached.add((after, 1, skipped))
                    if node or self.longest[after] >= LONG_ENTRY:
                        reached.add((after, 1, ""))
        self.moves[state][letter] = found = self._state(reached) if reached else -1
        return found

    def match(self, word: str) -> int:
        """2 if ``word`` begins with an entry, 1 if it does after one edit, else 0."""
        state, best = self.start, 0
        last = len(word) - 1
        for i, letter in enumerate(word):
            state = self.moves[state].get(letter, None) if letter in self.moves[state] else self._move(state, letter)
            if state < 0:
                break
            best = max(best, self.verdicts[state])
            if best == 2:
                break
            if self.whole_words[state] and (i == last or (i == last - 1 and word[last] == "s")):
                best = 1
        return best


class _Hits(dict):
    """``match`` of each word seen, forgotten when there are too many; ``ordinary`` words are no hits."""

    def __init__(self, lexicon: Lexicon, ordinary: list[str]) -> None:
        super().__init__()
        self.lexicon = lexicon
        self.ordinary = QUOTES.union(ordinary)

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = found = 0 if word in self.ordinary else self.lexicon.match(word)
        return found


def count_hits(text: str | None, hits: _Hits) -> np.ndarray:
    """``(abuse, quoted, share)`` of one text, each growing slowly with counts.

    Misspelled abuse counts as abuse, a little less as it may be another word.  It has no weight of
    its own, as labelled texts may lack the misspellings that others have.
    """
    pieces = _PIECE.findall((text or "").lower())
    found = [(i, h) for i, h in enumerate(map(hits.__getitem__, pieces)) if h]
    abuse = quoted = 0.0
    for k, (i, kind) in enumerate(found):
        around = pieces[max(0, i - WINDOW) : i + WINDOW + 1]
        at = min(i, WINDOW)
        marked = not QUOTES.isdisjoint(around[:at]) and not QUOTES.isdisjoint(around[at + 1 :])
        near = sum(0 < abs(j - i) <= WINDOW for j, _ in found[max(0, k - WINDOW) : k + WINDOW + 1])
        if near == 0 and (marked or not REPORTING.isdisjoint(around)):
            quoted += 1
        else:
            abuse += (1 if kind == 2 else EDITED_COUNTS if near else LONE_EDITED_COUNTS) * (1 + near / WINDOW)
    return np.array([math.log1p(abuse), math.log1p(quoted), math.sqrt(abuse / max(len(pieces), 1))])


def whole_terms(beginnings: dict[str, int]) -> list[str]:
    """The entries among ``beginnings`` of words, ``END`` included, given the number of toxic texts with each.

    A beginning gives way to a longer one that nearly as many texts have, so a term is kept whole
    and ordinary words that merely begin like it are left alone.  A short one also gives way to
    several longer ones that make up its texts between them.  What begins with an entry is left out.
    Entries that are no whole words, or endings of one root, are marked ``OPEN``.
    """
    longer: dict[str, list[int]] = {}
    for stem, texts in beginnings.items():
        longer.setdefault(stem[:-1], []).append(texts)
    chosen: set[str] = set()
    for stem in sorted(beginnings, key=lambda s: (len(s), s)):
        texts = longer.get(stem, [0])
        if (max(texts) if len(stem) >= LONG_ENTRY else sum(texts)) < SAME_TERM * beginnings[stem]:
            if not any(stem[:k] in chosen for k in range(1, len(stem))):
                chosen.add(stem)
    whole = {s for s in chosen if s.endswith(END) or len(s) >= max(STEM_LETTERS)}
    related = Counter(s[: min(STEM_LETTERS)] for s in chosen)
    return sorted({s.removesuffix(END) + ("" if s in whole and related[s[: min(STEM_LETTERS)]] <= MAX_RELATED else OPEN) for s in chosen})


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Word beginnings typical of toxic texts, from ``labelled (text, toxic)``; at most ``LEXICON_LIMIT``.

    They are as long as :func:`whole_terms` makes them.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})"), F.lit(1)))
    cuts = [F.transform(words, lambda w, k=k: F.substring(w, 1, k)) for k in STEM_LETTERS]
    stems = F.explode(F.array_distinct(F.flatten(F.array(*cuts, F.transform(words, lambda w: F.concat(F.substring(w, 1, max(STEM_LETTERS)), F.lit(END)))))))
    totals = labelled.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    if not totals["t"] or not totals["c"]:
        return []
    counts = labelled.select("toxic", stems.alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    odds = F.log((F.col("toxic") + 0.5) / (totals["t"] + 1)) - F.log((F.col("clean") + 0.5) / (totals["c"] + 1))
    best = (
        counts.where(F.col("toxic") >= max(MIN_DOCUMENTS, MIN_SHARE * totals["t"]))
        .withColumn("odds", odds)
        .where(F.col("odds") >= MIN_LOG_ODDS)
        .orderBy(F.col("toxic").desc(), F.length("stem"), "stem")
        .limit(LEXICON_LIMIT)
        .collect()
    )
    return whole_terms({r["stem"]: r["toxic"] for r in best})


def ordinary_words(labelled: DataFrame, entries: list[str]) -> list[str]:
    """Words that resemble ``entries`` but are more usual in the clean texts of ``labelled`` than in the toxic ones."""

    def resembling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = _Hits(Lexicon(entries), [])
        for batch in batches:
            found = [(w, k) for t, k in zip(batch["text"], batch["toxic"], strict=True) for w in set(_PIECE.findall(t.lower())) if hits[w]]
            yield pd.DataFrame(found, columns=["word", "toxic"])

    totals = labelled.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    words = labelled.select("text", "toxic").mapInPandas(resembling, "word string, toxic long").groupBy("word")
    counts = words.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    return [r["word"] for r in counts.where((F.col("clean") >= ORDINARY_TEXTS) & (F.col("clean") * totals["t"] > F.col("toxic") * totals["c"])).collect()]


def fit_weights(features: np.ndarray, toxic: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic-regression weights, the intercept last, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.diag([penalty] * features.shape[1] + [1e-6])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def learn(documents: DataFrame, labels: DataFrame) -> tuple[list[str], list[str], np.ndarray]:
    """A lexicon, ordinary words that resemble it, and weights from ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``, toxic 1 or 0.

    At most ``LABELLED_DOCUMENTS`` of each label are used, chosen by a hash of ``doc_id``; one text
    counts once, and rows that :func:`held_out` names are left alone.  Without both labels the
    lexicon is empty and every score is 0.
    """
    ship_package(documents.sparkSession)
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("long"))
    marks = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS) for k in (0, 1)]
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    chosen = texts.join(F.broadcast(marks[0].unionByName(marks[1])), "doc_id")
    sample = stored(chosen.select("text", "toxic").dropDuplicates(["text"]), "toxic_sample").repartition(16)
    entries = learn_lexicon(sample)
    if not entries:
        return [], [], np.array([0.0] * FEATURES + [-30.0])
    ordinary = ordinary_words(sample, entries)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = _Hits(Lexicon(entries), ordinary)
        for batch in batches:
            rows = np.array([count_hits(t, hits) for t in batch["text"]]).reshape(-1, FEATURES)
            yield pd.DataFrame({"toxic": batch["toxic"], "features": list(rows)})

    rows = sample.mapInPandas(features, "toxic long, features array<double>").collect()
    return entries, ordinary, fit_weights(np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows], float))


def toxicity(text: Column | str, model: tuple[list[str], list[str], np.ndarray]) -> Column:
    """The score of ``text``, 0 to 1; null and empty texts get that of a text without hits."""
    entries, ordinary, weights = model

    @F.pandas_udf("double")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hits = _Hits(Lexicon(entries), ordinary)
        for texts in batches:
            rows = np.array([count_hits(t, hits) for t in texts]).reshape(-1, FEATURES)
            yield pd.Series(1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30))))

    return of_batches(text)


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` that score under ``threshold``, by a model learned from their ``labels``."""
    score = free_name(documents, "score")
    return documents.withColumn(score, toxicity("text", learn(documents, labels))).where(F.col(score) < threshold).drop(score)


def held_out() -> Column:
    """Whether a document is kept from training, decided by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every row of ``documents``, learned from ``labels``."""
    documents = read_table(spark, data_dir, "documents")
    model = learn(documents, read_table(spark, data_dir, "labels"))
    return documents.select("doc_id", held_out().alias("held_out"), toxicity("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )

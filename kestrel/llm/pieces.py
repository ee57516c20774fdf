"""Subword encoding and decoding with a SentencePiece vocabulary.

Each text is cut into the vocabulary's pieces such that their log scores add up to the most: a
Viterbi search over a double-array trie.  Characters that no piece covers become byte pieces, so
decoding always gives the text back.  Spaces are written as the marker U+2581, with one in front
of each text.

A piece holds the marker only at its beginning, so words are cut one by one.  Cuts are kept by
word, and a batch's new words are searched together in numpy.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import ship_package
from kestrel.sources.tables import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: How far below the worst piece an uncovered character scores.
UNKNOWN_PENALTY = 10.0
WORDS_KEPT = 150_000
#: Characters of text whose new words are searched together.
CHARACTERS_AT_ONCE = 1 << 19
#: Rows that are handed back to Spark at once.
ROWS_AT_ONCE = 1_000


@dataclass
class Vocabulary:
    """Pieces, their log scores, and the double-array trie of those that texts can match."""

    pieces: list[bytes]
    scores: np.ndarray
    bytes_ids: np.ndarray
    unknown: int
    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray
    split: str


def double_array(keys: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(base, check, value)`` of a trie: the child of node ``s`` by byte ``b`` is
    ``t = base[s] + b + 1`` if ``check[t] == s``, and ``value[t]`` is the key's number or -1.
    Node 0 is the root."""
    keys = sorted(keys)
    size = 512 + 8 * sum(len(k) for k, _ in keys)
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    lowest = 1
    todo = [(0, 0, 0, len(keys))]
    while todo:
        node, depth, low, high = todo.pop()
        if low < high and len(keys[low][0]) == depth:
            value[node] = keys[low][1]
            low += 1
        starts: dict[int, int] = {}
        for i in range(low, high):
            starts.setdefault(keys[i][0][depth], i)
        if not starts:
            continue
        codes = list(starts)
        lowest = slot = used.find(0, lowest)
        while slot <= codes[0] or any(used[slot - codes[0] + c] for c in codes):
            slot = used.find(0, slot + 1)
        base[node] = offset = slot - codes[0] - 1
        ends = [*list(starts.values())[1:], high]
        for code, end in zip(codes, ends, strict=True):
            child = offset + code + 1
            used[child] = 1
            check[child] = node
            todo.append((child, depth + 1, starts[code], end))
    top = int(np.flatnonzero(check >= 0).max(initial=0)) + 258
    return base[:top], check[:top], value[:top]


def load_vocabulary(path: str, file_scores: bool = False) -> Vocabulary:
    """The vocabulary in the model file ``path``.

    A model trained by merging pairs stores ranks instead of log probabilities.  Its scores follow from
    Zipf's law, ``-log(1 + rank)``, unless ``file_scores`` asks for the stored numbers.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    texts = [model.id_to_piece(i) for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    if not file_scores and (scores == np.round(scores)).all():
        scores = -np.log1p(np.arange(len(scores)))
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    byte_ids = np.full(256, model.unk_id(), np.int32)
    pieces = [t.replace(MARKER, " ").encode() for t in texts]
    for i in ids:
        if model.is_byte(i):
            byte_ids[int(texts[i][1:-1], 16)] = i
            pieces[i] = bytes([int(texts[i][1:-1], 16)])
        elif model.is_control(i):
            pieces[i] = b""
    apart = all(" " not in texts[i].replace(MARKER, " ").lstrip(" ") and "\n" not in texts[i] for i in plain)
    split = r" *[^ \n]+| +|\n" if apart else r"(?s).+"
    base, check, piece_at = double_array([(pieces[i], i) for i in plain if pieces[i]])
    low = scores[plain].min() if plain else 0.0
    return Vocabulary(pieces, np.append(scores, low - UNKNOWN_PENALTY), byte_ids, len(scores), base, check, piece_at, split)


def cut(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The best pieces of each word, as 32-bit ids.  Of equal cuts the one with the longer last piece wins."""
    v = vocabulary
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    ends = np.cumsum(lengths)
    begins = ends - lengths
    end_of = np.repeat(ends, lengths)
    starts = np.flatnonzero((text & 0xC0) != 0x80)
    next_start = np.append(starts[1:], len(text))
    # All pieces that start at a character, one more byte at a time.
    found, at, node, depth = [], starts, np.zeros(len(starts), np.int64), 0
    while len(at):
        inside = at + depth < end_of[at]
        at, node = at[inside], node[inside]
        child = v.base[node] + text[at + depth] + 1
        fits = v.check[child] == node
        at, node, depth = at[fits], child[fits], depth + 1
        piece = v.piece_at[node]
        full = piece >= 0
        found.append((at[full], at[full] + depth, piece[full]))
    froms, tos, ids = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (starts, starts, starts)
    covered = np.zeros(len(text) + 1, bool)
    char_end = np.zeros(len(text) + 1, np.int64)
    char_end[starts] = next_start
    covered[froms[char_end[froms] == tos]] = True
    bare = ~covered[starts]
    froms = np.concatenate([froms, starts[bare]])
    tos = np.concatenate([tos, next_start[bare]])
    ids = np.concatenate([ids, np.full(bare.sum(), v.unknown)])
    # Best score of each place, for all words at once, in order of the place in its word.
    place = tos - begins[np.searchsorted(ends, tos)]
    order = np.lexsort((froms, tos, place))
    froms, tos, ids, place = froms[order], tos[order], ids[order], place[order]
    gain = v.scores[ids]
    best, back = np.zeros(len(text) + 1), np.zeros(len(text) + 1, np.int64)
    first = np.append(True, tos[1:] != tos[:-1])
    word_start = np.isin(froms, begins)
    steps = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    for low, high in zip(steps, [*steps[1:], len(tos)], strict=True):
        totals = np.where(word_start[low:high], 0.0, best[froms[low:high]]) + gain[low:high]
        groups = np.flatnonzero(first[low:high])
        most = np.maximum.reduceat(totals, groups)
        winners = np.flatnonzero(totals == np.repeat(most, np.diff(np.append(groups, high - low))))[::-1]
        best[tos[low + groups]] = most
        back[tos[low + winners]] = low + winners
    # Back from the ends; used edges in order of place are the pieces of all words in a row.
    used, here, stop = [], ends[lengths > 0], begins[lengths > 0]
    while len(here):
        edge = back[here]
        used.append(edge)
        here = froms[edge]
        more = here > stop
        here, stop = here[more], stop[more]
    if not used:
        return [b""] * len(words)
    chosen = np.concatenate(used)
    chosen = chosen[np.argsort(froms[chosen])]
    unknown = ids[chosen] == v.unknown
    repeats = np.where(unknown, tos[chosen] - froms[chosen], 1)
    result = np.repeat(ids[chosen], repeats).astype(np.int32)
    source = np.repeat(froms[chosen], repeats)
    nth = np.arange(len(result)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    fallback = np.repeat(unknown, repeats)
    result[fallback] = v.bytes_ids[text[(source + nth)[fallback]]]
    cuts = 4 * np.searchsorted(source, np.append(0, ends))
    data = result.tobytes()
    return [data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


class Encoder:
    """Encodes batches of texts and keeps the pieces of words seen lately."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The piece ids of each text; null stays null, and an empty text has none."""
        found: list[np.ndarray | None] = []
        waiting, held = [], 0
        for text in texts:
            waiting.append(re.findall(self.vocabulary.split, " " + text) if text else text)
            held += len(text or "")
            if held >= CHARACTERS_AT_ONCE:
                found += self._join(waiting)
                waiting, held = [], 0
        return found + self._join(waiting)

    def _join(self, texts: list[list[str] | str | None]) -> list[np.ndarray | None]:
        """The ids of texts given as words, after a search for the words not yet known."""
        words = set().union(*(t for t in texts if t))
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        fresh = list(words.difference(self.known))
        if fresh:
            self.known.update(zip(fresh, cut([w.encode() for w in fresh], self.vocabulary), strict=True))
        return [None if t is None else np.frombuffer(b"".join(map(self.known.__getitem__, t)), np.int32) for t in texts]


def decode(ids: np.ndarray | None, vocabulary: Vocabulary) -> str | None:
    """The text of piece ``ids``, without the space that encoding put in front."""
    if ids is None:
        return None
    data = b"".join(map(vocabulary.pieces.__getitem__, ids.tolist()))
    return data.decode("utf-8", "replace").removeprefix(" ")


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, pieces, n_pieces, n_bytes, same)`` for every row of ``documents (doc_id, text)``.

    ``n_bytes`` counts byte pieces; ``same`` tells whether decoding gives the text back.  All but the
    id are null for a null text.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(load_vocabulary(model_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value
        encoder = Encoder(vocabulary)
        is_byte = np.zeros(len(vocabulary.pieces), bool)
        is_byte[vocabulary.bytes_ids] = True
        for batch in (b.iloc[i : i + ROWS_AT_ONCE].reset_index(drop=True) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            texts = [t if isinstance(t, str) else None for t in batch["text"]]
            ids = encoder.encode(texts)
            counts = pd.DataFrame(
                {
                    "n_pieces": pd.array([None if i is None else len(i) for i in ids], "Int64"),
                    "n_bytes": pd.array([None if i is None else int(is_byte[i].sum()) for i in ids], "Int64"),
                    "same": pd.array([None if i is None else decode(i, vocabulary) == t for i, t in zip(ids, texts, strict=True)], "boolean"),
                }
            )
            yield pd.concat([batch[["row"]], pd.DataFrame({"pieces": ids}), counts], axis=1)

    rows = documents.select(F.struct("doc_id").alias("row"), "text")
    kind = f"row struct<doc_id:{dict(documents.dtypes)['doc_id']}>, pieces array<int>, n_pieces long, n_bytes long, same boolean"
    return rows.mapInPandas(encode, kind).select("row.doc_id", "pieces", "n_pieces", "n_bytes", "same")


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every text of ``documents``."""
    return encode_documents(read_table(spark, data_dir, "documents"), default_model())

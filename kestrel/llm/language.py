"""Language identification by naive Bayes over hashed character n-grams.

Counts of n-grams per language are gathered from labelled texts; their logarithms form a matrix of
``BUCKETS`` rows and one column per language, small enough to broadcast.  Whole batches of texts
are scored at once by adding up the rows of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import free_name
from kestrel.session import ship_package
from kestrel.sources.tables import read_table

UNKNOWN = "und"
GRAMS = (1, 2, 3)
BUCKETS = 1 << 15
#: The model learns from at most this many documents of each language.
LABELLED_DOCUMENTS = 5_000
MAX_LANGUAGES = 500
#: Characters that are scored at once.
CHARACTERS_AT_ONCE = 1 << 20
MIN_SCORE = 0.3
LETTER = r"\p{L}"


def gram_buckets(text: str) -> list[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram that starts at each character."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found, mixed = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        if len(codes) < n:
            break
        mixed = (mixed[: len(codes) - n + 1] ^ codes[n - 1 :]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if n in GRAMS:
            found.append(mixed & np.uint32(BUCKETS - 1))
    return found


def pieces(text: str) -> Iterator[str]:
    """``text`` in parts of bounded length, each starting with the last n-gram's other characters."""
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        yield text[max(0, start - max(GRAMS) + 1) : start + CHARACTERS_AT_ONCE]


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix from ``labelled (doc_id, text, lang)``.

    Null languages and texts teach nothing.  At most ``LABELLED_DOCUMENTS`` documents of a language
    count, chosen by a hash of ``doc_id``.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    per_lang = {r["lang"]: r["count"] for r in known.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(per_lang) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not per_lang:
        return [], np.zeros((BUCKETS, 0), np.float32)
    languages = sorted(per_lang)
    share = F.element_at(
        F.create_map(*(x for k in languages for x in (F.lit(k), F.lit(LABELLED_DOCUMENTS / per_lang[k])))), F.col("lang")
    )
    chosen = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0**-53) < share

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                row = counts[languages.index(lang)]
                for part in pieces(text):
                    for found in gram_buckets(part):
                        row += np.bincount(found, minlength=BUCKETS)
        yield pd.DataFrame({"lang": range(len(languages)), "counts": list(counts)})

    partial = known.where(chosen).select("text", "lang").mapInPandas(count, "lang int, counts array<long>")
    sums = partial.select("lang", F.posexplode("counts").alias("bucket", "n")).where("n > 0").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((BUCKETS, len(languages)))
    counts[sums["bucket"], sums["lang"]] = sums["n"]
    return languages, np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)).astype(np.float32)


def predictions(text: Column | str, model: tuple[list[str], np.ndarray]) -> Column:
    """``(lang, score)`` of ``text``: the likeliest language and its probability.

    Null texts and texts without a letter are ``und`` with score 0.  Each n-gram's evidence is
    weighed down by the square root of their number, as neighbours are not independent.
    """
    languages, logs = model
    shared = SparkSession.active().sparkContext.broadcast(logs)

    @F.pandas_udf("lang string, score double")
    def of_batch(texts: pd.Series, lettered: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for text, has_letter in zip(texts, lettered, strict=True):
            if not has_letter or not languages:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            total, n = np.zeros(len(languages)), 0
            for part in pieces(text):
                for found in gram_buckets(part):
                    total += np.bincount(found, minlength=BUCKETS) @ shared.value if len(found) > BUCKETS else shared.value[found].sum(axis=0, dtype=np.float64)
                    n += len(found)
            odds = np.exp((total - total.max()) / np.sqrt(n))
            langs.append(languages[int(total.argmax())])
            scores.append(float(1 / odds.sum()))
        return pd.DataFrame({"lang": langs, "score": scores})

    text = F.col(text) if isinstance(text, str) else text
    return of_batch(text, F.coalesce(text.rlike(LETTER), F.lit(False)))


def held_out() -> Column:
    """Whether a document is kept from training, decided by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_from(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """A model from ``documents`` outside the held-out fifth."""
    return learn(documents.where(~held_out()).select("doc_id", "text", "lang"))


def in_known_language(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``documents`` whose language can be told: texts with letters that fit some language.

    If no labelled text teaches a language, all texts with letters stay.
    """
    model = learn_from(documents)
    if not model[0]:
        return documents.where(F.col("text").rlike(LETTER))
    found = free_name(documents, "found")
    judged = documents.withColumn(found, predictions("text", model))
    return judged.where((F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= min_score)).drop(found)


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select(
        "doc_id", held_out().alias("held_out"), predictions("text", learn_from(documents)).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))

"""Quality rules: per-document repetition counts and lines shared by many documents of a host.

A line that many different texts of one host carry is boilerplate: menus, notices, templates.
Such lines count as removed, and a document is rejected when too little of it remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import source_key, stored
from kestrel.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
#: A line is boilerplate when more than this many different texts of its host have it, and more than this share of them.
MAX_TEXTS = 20
MAX_SHARE = 0.005
#: A document is depleted when less than this share of its words is left.
MIN_LEFT = 0.3


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def with_repeated_words(rows: DataFrame, window: int = 3) -> DataFrame:
    """Add ``n_repeat_words`` to ``rows``, which have an array ``words``: how many words lie in a run of ``window``
    words that the document has twice or more.

    A number per run holds its hash and, in the low bits, the run's place; once sorted, equal
    runs are neighbours.  At least 40 bits of hash are left for documents of up to 16 million
    words.
    """
    run = ", ".join(f"words[i + {k}]" for k in range(window))
    placed = rows.withColumn("_low", F.expr("shiftleft(1L, length(bin(size(words)))) - 1")).withColumn(
        "_runs",
        F.expr(
            f"""if(size(words) <= {window}, array(0L), sort_array(transform(sequence(0, size(words) - {window}),
                i -> (shiftrightunsigned(xxhash64({run}), 1) | _low) ^ _low | i)))"""
        ),
    )
    again = F.expr("filter(sequence(0, size(_runs) - 2), i -> (_runs[i] ^ _runs[i + 1]) <= _low)")
    again = F.when(F.size("_runs") > 1, again).otherwise(F.array().cast("array<int>"))
    repeated = F.expr(
        """sort_array(array_distinct(concat(
            transform(_again, i -> _runs[i] & _low), transform(_again, i -> _runs[i + 1] & _low))))"""
    )
    covered = F.expr(
        f"""aggregate(_repeated, named_struct('n', 0L, 'next', 0L), (s, p) -> named_struct(
            'n', s.n + p + {window} - greatest(p, s.next), 'next', p + {window}), s -> s.n)"""
    )
    return (
        placed.withColumn("_again", again)
        .withColumn("_repeated", repeated)
        .withColumn("n_repeat_words", covered)
        .drop("_low", "_runs", "_again", "_repeated")
    )


def line_hashes(text: Column) -> Column:
    """``(line, line_words)`` of each normalised line with a letter, repeats included: its hash and length.
    Letters are lower-cased; anything else between them counts as one space."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\n]+", " ")
    lines = F.filter(F.split(plain, "\n"), lambda x: F.length(F.trim(x)) > 0)
    return F.transform(
        lines,
        lambda x: F.struct(F.xxhash64(F.trim(x)).alias("line"), F.size(F.split(F.trim(x), " ")).alias("line_words")),
    )


def judge(documents: DataFrame, max_texts: int = MAX_TEXTS, max_share: float = MAX_SHARE, min_left: float = MIN_LEFT) -> DataFrame:
    """One row per row of ``documents (doc_id, host, text)`` with its counts and ``kept``.

    Copies of one text count once for a line's frequency, so copies alone reject nothing.  Null
    and empty texts have no words and fail; a null host is a host of its own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", source_key(F.col("host")).alias("host"), text.alias("text")
    )
    worded = rows.select(
        "*", words_of(F.col("text")).alias("words"), F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines")
    )
    counted = stored(
        with_repeated_words(worded).select(
            "row",
            "doc_id",
            "host",
            F.xxhash64("text").alias("text_hash"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            line_hashes(F.col("text")).alias("shared"),
        ),
        "quality_counts",
    )
    lines = counted.select("row", "host", "text_hash", F.inline("shared"))
    of_host = counted.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("host_texts"))
    frequent = (
        lines.groupBy("host", "line", "text_hash")
        .agg(F.lit(1).alias("one"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("texts"))
        .where(F.col("texts") > max_texts)
        .join(of_host, "host")
        .where(F.col("texts") > max_share * F.col("host_texts"))
        .select("host", "line")
    )
    removed = (
        lines.join(frequent, ["host", "line"]).groupBy("row").agg(F.sum("line_words").alias("removed_words"))
    )
    all_words = F.aggregate("shared", F.lit(0), lambda n, x: n + x["line_words"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.coalesce("removed_words", F.lit(0)) <= (1 - min_left) * F.col("line_words")
    return (
        counted.withColumn("line_words", all_words)
        .drop("shared")
        .join(removed, "row", "left")
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & left).alias("kept"),
            F.coalesce("removed_words", F.lit(0)).cast("long").alias("removed_words"),
        )
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to all ``documents``; a document's source is its host."""
    documents = read_table(spark, data_dir, "documents")
    return judge(documents.select("doc_id", F.col("source").alias("host"), "text"))

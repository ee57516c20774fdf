"""Shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and get their fractional rank there,
``(position + 1/2) / rows of the source``.  Sorted by it, the sources interleave in proportion,
and equal cuts of that order are shards whose mixture matches the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import positions, source_key, stored, unit_hash
from kestrel.sources.tables import read_table

ROWS_PER_RANGE = 50_000


def interleave(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``, which have ``doc_id`` and ``source`` among them.

    Shards differ by one row at most; slots count from 0 in each.  A null source is a source of
    its own, repeated rows are all kept, and an empty table gives an empty table.  With fewer
    rows than shards some shards stay empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    names = rows.columns
    total = rows.count()
    ranges = -(-total // ROWS_PER_RANGE) or 1
    keyed = rows.withColumn("_source", source_key(F.col("source"))).withColumn("_u", unit_hash("doc_id", seed=seed))
    ranked = positions(keyed, ["_source"], "_u", ["doc_id"], ranges)
    mixed = stored(
        ranked.select(*names, "_source", ((F.col("position") + 0.5) / F.col("group_rows")).alias("_fraction")),
        "interleave",
    )
    place = F.col("position")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return (
        positions(mixed, [], "_fraction", ["_source", "doc_id"], ranges)
        .withColumn("_shard", shard)
        .select(*names, F.col("_shard").cast("int").alias("shard"), (place - first).alias("slot"))
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Deal all ``documents`` into ``shards`` shards of one mixture, row counts at most one apart.

    ``size`` is the text's UTF-8 bytes plus 16 for its header; a null text has no bytes and no
    checksum.
    """
    documents = read_table(spark, data_dir, "documents")
    light = documents.select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return interleave(light, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )

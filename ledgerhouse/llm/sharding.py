"""Reproducible shuffle of a corpus into equal shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.ordering import number_rows, permuted
from ledgerhouse.llm.tables import read_corpus


def shard_rows(docs: DataFrame, shards: int = 8, key: str = "shuffle", order: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (int, 0 to ``shards`` - 1) and ``slot`` (long, gapless in its shard).

    Rows are numbered in the order of ``order`` and the numbers permuted with a
    keyed Feistel network. The permuted number alone gives shard and slot, so
    any row's place can be computed without reading the others, shard sizes
    differ by one row at most, and the same rows and key give the same shuffle.

    Repeated rows get places of their own; a NULL ``order`` value sorts first;
    an empty table stays empty. Columns already called shard or slot are replaced.
    """
    numbered = number_rows(docs.drop("shard", "slot"), [order], "_row")
    place = permuted(F.col("_row"), max(1, numbered.count()), key)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_row", "_place")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in eight shards, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.ordering import number_rows
from ledgerhouse.llm.tables import read_corpus, saved

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Words each source should give to the mix: adds ``target`` to (source, source_size).

    Sources, by code point and NULL last, take ``weights`` in turn and share
    ``budget`` times all words. No source gives more than ``most`` times its own
    size; what it can't give is shared out again by weight. With sources sorted
    by the level at which they fill up, the final level is the highest one met.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    total = F.sum("source_size").over(everyone) * budget
    left = total - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_full", full)
        .withColumn("_level", left / F.sum("_weight").over(onward))
        .withColumn("target", F.least("_full", F.col("_weight") * F.max("_level").over(everyone)))
        .drop("_weight", "_full", "_level")
    )


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_size``, the number of words of ``text`` (0 for NULL)."""
    return docs.withColumn("_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def with_copies(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    most: float = 2,
    seed: int = 17,
) -> DataFrame:
    """Rows with ``_size`` get ``_source_size``, ``_target`` and ``_copies``, the times to take each.

    Every document of a source expects the same number of copies, the source's
    target over its size. Their running sum in order of size, moved by one offset
    per source, decides: a document is taken once per whole number its own
    share crosses. Long and short documents are thus taken evenly, and no
    document is taken more than ``most`` times, rounded up.

    Needs doc_id and source beside ``_size``. NULL sources form one source; a
    source without words has target 0 and gives nothing.
    """
    order = [F.col("source").asc_nulls_last(), F.col("_size"), F.col("doc_id")]
    numbered = number_rows(docs, order, "_row")
    sources = numbered.groupBy("source").agg(F.sum("_size").alias("source_size"), F.min("_row").alias("_first"))
    targets = source_targets(sources, weights, budget, most).select(
        F.col("source").alias("_source"),
        F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"),
        "_first",
    )
    rank = F.col("_row") - F.col("_first")
    # A multiple of 2^-16, so that whole expectations add up without rounding.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 16)) / F.lit(float(1 << 16))
    share = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)
    copies = F.floor((rank + 1) * share + offset) - F.floor(rank * share + offset)
    return (
        numbered.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies.cast("int"))
        .drop("_row", "_first", "_source")
    )


def mixed(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`with_copies` takes it.

    Every task gives long and short texts in turn. In order of size, Parquet would plan its pages
    by the short ones and keep pages of tens of megabytes in memory, in writing and in reading.
    """
    taken = with_copies(counted(docs), **options).where("_copies > 0")
    copies = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return copies.sortWithinPartitions(F.xxhash64("doc_id", "_copy")).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document, beside its source's size and target."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "source")
    # Stored without the texts: sorting reads its input twice, to sample and to sort.
    sizes = saved(counted(docs).drop("text"), "document_sizes")
    return with_copies(sizes).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_copies") * F.col("_size")).alias("taken"),
    )

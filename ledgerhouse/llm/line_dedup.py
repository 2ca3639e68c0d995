"""Removal of passages that repeat across documents, by windows of three lines and by long lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.screening import partly_joined
from ledgerhouse.llm.spans import bound
from ledgerhouse.llm.tables import read_corpus, saved

WINDOW = 3  # lines
LONG = r"^\s*+(?:\S++\s++){50}\S"  # over 50 words: so much text counts as a passage on one or two lines, too


def _windows(text: Column) -> Column:
    """Passages to look for: position ``at``, number of lines ``n`` and a 128-bit key ``a``, ``b``.

    These are all runs of three consecutive lines, and single lines and pairs of over 50 words.
    """

    def passages(lines: Column, n: int) -> Column:
        def passage(start: Column) -> Column:
            run = [F.element_at(lines, start + i) for i in range(n)]
            key = F.struct((start - 1).alias("at"), F.lit(n).alias("n"), F.xxhash64(*run).alias("a"), F.xxhash64(F.lit(n), *run).alias("b"))
            return key if n == WINDOW else F.when(F.concat_ws("\n", *run).rlike(LONG), key)

        starts = F.sequence(F.lit(1), F.size(lines) - (n - 1))
        found = F.when(F.size(lines) >= n, F.transform(starts, passage))
        return F.coalesce(F.filter(found, lambda p: p.isNotNull()), F.array())

    return bound(F.split(text, "\n"), lambda lines: F.concat(*[passages(lines, n) for n in range(1, WINDOW + 1)]))


def _without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines at the positions ``gone``."""

    def kept(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(positions, lambda at: F.get(lines, at)), "\n")

    return bound(F.split(text, "\n"), kept)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and ``lines`` (sorted positions from 0) that repeat an earlier passage.

    Earlier means in a document of smaller doc_id, or further up in the same
    one. A passage that overlaps its own first occurrence loses only the lines
    beyond it. Each listed line also stands further up or in an earlier document,
    so the first copy of every line stays.
    """
    windows = saved(docs.select("doc_id", F.inline(_windows(F.col("text")))), "line_windows")
    first = (
        windows.groupBy("a", "b")
        .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("times"))
        .where("times > 1")
        .select("a", "b", "first")
    )
    # Stored, so that the join below deals out both sides itself and can split frequent passages.
    found = windows.join(saved(first, "repeated_windows"), ["a", "b"])
    same = F.col("first.doc_id") == F.col("doc_id")
    start = F.when(same, F.greatest("at", F.col("first.at") + F.col("n"))).otherwise(F.col("at"))
    end = F.col("at") + F.col("n")
    later = found.withColumn("start", start).where(F.col("start") < end)
    later = later.select("doc_id", F.explode(F.sequence("start", end - 1)).alias("line")).distinct()
    return later.groupBy("doc_id").agg(F.array_sort(F.collect_list("line")).alias("lines"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; adds ``removed_lines`` (positions from 0).

    A passage is three or more consecutive lines, or one or two of together over
    50 words, compared by 128-bit hashes. A NULL or empty text and a row without
    doc_id stay whole. Rows that repeat a doc_id and text are one document and
    don't count as repeats of each other. A column called removed_lines is
    replaced.
    """
    removed = repeated_lines(docs.select("doc_id", "text").where("doc_id is not null")).toDF("_id", "_lines")
    joined = partly_joined(docs.drop("removed_lines"), "doc_id", saved(removed, "removed_lines"))
    gone = F.coalesce("_lines", F.array().cast("array<int>"))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(_without_lines(F.col("text"), F.col("_lines")))
    return joined.withColumn("text", text).withColumn("removed_lines", gone).drop("_lines")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return without_repeats(read_corpus(spark, folder, "documents")).select("doc_id", "text", "removed_lines")

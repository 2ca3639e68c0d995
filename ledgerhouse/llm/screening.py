"""Joins of a large table with few partners, without shuffling the rest of it.

Documents are long, and most steps change or drop few of them. A bit set of
fixed size, broadcast, tells which rows may have a partner; only those move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24  # the set has 2^24 bits, in at most 2^18 rows; fuller sets let more rows through, never fewer


def bit_set(hashes: DataFrame, bits: int = BITS) -> DataFrame:
    """(at, word): the bits of the column ``hash`` (bigint) of ``hashes``, 64 to a row, at most 2^(``bits`` - 6) rows."""
    slot = F.shiftrightunsigned("hash", 64 - bits)
    one = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int))")
    return hashes.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(one).alias("word"))


def split_rows(rows: DataFrame, key: str, few: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` is surely not among those of ``few``, and the others.

    NULL keys are never among them.
    """
    words = bit_set(few.select(F.xxhash64(few.columns[0]).alias("hash"))).select(F.col("at").alias("_at"), "word")
    slot = F.shiftrightunsigned(F.xxhash64(key), 64 - BITS)
    at = F.shiftright(slot, 6)
    hit = F.expr("shiftright(word, cast(_slot & 63 as int)) & 1") == 1
    marked = (
        rows.withColumn("_slot", slot)
        .join(F.broadcast(words), F.col("_at") == at, "left")
        .withColumn("_may", F.coalesce(hit & F.col(key).isNotNull(), F.lit(False)))
        .drop("_slot", "_at", "word")
    )
    return marked.where("not _may").drop("_may"), marked.where("_may").drop("_may")


def without(rows: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in ``gone`` (one column)."""
    apart, others = split_rows(rows, key, gone)
    keys = gone.select(F.col(gone.columns[0]).alias("_gone"))
    return apart.unionAll(others.join(keys, F.col(key) == F.col("_gone"), "left_anti"))


def partly_joined(rows: DataFrame, key: str, few: DataFrame) -> DataFrame:
    """Left join of ``rows`` with ``few``, whose first column holds the ``key`` and is left out."""
    first = few.columns[0]
    apart, others = split_rows(rows, key, few)
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in few.dtypes if name != first]
    found = others.join(few, F.col(key) == F.col(first), "left").drop(first)
    return apart.select("*", *empty).unionAll(found)

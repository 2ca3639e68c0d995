"""Global row numbers and keyed permutations, the base of sharding and sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.tables import saved

_BLOCK_BITS = 33  # monotonically_increasing_id: partition number above, row in partition below


def number_rows(rows: DataFrame, order: list[str | Column], name: str = "row_number") -> DataFrame:
    """``rows`` with a gapless ``name`` (long, from 0) in the total order ``order``.

    Rows are range-partitioned and sorted, so no key, however frequent, has to
    fit one task as long as ``order`` ends in a distinguishing column. Rows that
    tie in all of ``order`` are numbered in any sequence. NULLs sort first
    unless ``order`` says otherwise. A column already called ``name`` is replaced.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.drop(name).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # Written once: range bounds are sampled anew by every execution of the plan.
    placed = saved(ranged.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    block = F.shiftright("_place", _BLOCK_BITS)
    sizes = placed.groupBy(block.alias("_block")).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    # One row per partition: small enough to broadcast whatever the data size.
    return (
        placed.join(F.broadcast(starts), block == F.col("_block"))
        .withColumn(name, F.col("_start") + F.col("_place").bitwiseAND((1 << _BLOCK_BITS) - 1))
        .drop("_place", "_block", "_start")
    )


def _halves(size: int) -> tuple[int, int]:
    """Radixes a, b with a * b >= size and as little excess as a short search finds."""
    root = math.isqrt(max(size - 1, 0)) + 1
    left = min(range(root, root + 1000), key=lambda a: (-size % a, a))
    return left, -(-size // left)


def permuted(value: Column, size: int, key: str, rounds: int = 6) -> Column:
    """A keyed permutation of 0..``size`` - 1, applied to ``value`` (long, below 2^52).

    A Feistel network over two digits of mixed radix permutes a domain slightly
    larger than ``size``; results beyond ``size`` walk their cycle until they
    are back inside. A walk can only pass through the excess, which bounds it.
    """
    left, right = _halves(size)
    excess = left * right - size

    def step(x: Column) -> Column:
        def mix(state: Column, i: Column) -> Column:
            a, b = state["a"], state["b"]
            return F.when(
                i % 2 == 0,
                F.struct(((a + F.pmod(F.xxhash64(F.lit(key), i, b), F.lit(left))) % left).alias("a"), b.alias("b")),
            ).otherwise(
                F.struct(a.alias("a"), ((b + F.pmod(F.xxhash64(F.lit(key), i, a), F.lit(right))) % right).alias("b"))
            )

        start = F.struct(F.floor(x / right).cast("long").alias("a"), (x % right).cast("long").alias("b"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), start, mix, lambda s: s["a"] * right + s["b"])

    once = step(value.cast("long"))
    if not excess:
        return once
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(excess)), once, lambda x, _: F.when(x < size, x).otherwise(step(x))
    )
    return F.when(once < size, once).otherwise(walk)

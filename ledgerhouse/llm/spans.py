"""Pattern matches in whole texts with their positions, by built-in functions only.

Spark returns matches without positions. The pieces between matches (``split``)
and the matches themselves add up to the text, so running sums of their lengths
give each match's start and end in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,kind:int,end:int>"
BLOCK = 100  # items that are put together at a time


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def running(
    items: Column, kind: str, start: Column, step: Callable[[Column, Column], Column], output: Callable[[Column, Column], Column]
) -> Column:
    """``output(state, item)`` of type ``kind`` for each of ``items``, with the state that ``step`` left before it.

    Appending to an array copies it. So results are gathered in blocks and the
    blocks joined at the end, which keeps long texts with very many items fast.
    """

    def one(so_far: Column, item: Column) -> Column:
        done = F.concat(so_far["done"], F.array(output(so_far["state"], item)))
        return F.struct(step(so_far["state"], item).alias("state"), done.alias("done"))

    def block(so_far: Column, part: Column) -> Column:
        begin = F.struct(so_far["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("done"))
        joined = lambda new: F.struct(new["state"].alias("state"), F.concat(so_far["blocks"], F.array(new["done"])).alias("blocks"))
        return F.aggregate(part, begin, one, joined)

    def all_blocks(items: Column) -> Column:
        cuts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("blocks"))
        return F.aggregate(F.transform(cuts, lambda at: F.slice(items, at, BLOCK)), begin, block, lambda end: F.flatten(end["blocks"]))

    return bound(items, all_blocks)


def found(text: Column, pattern: str, kind: int, group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches as an array of spans (start, ``kind``, end), end exclusive.

    A match counts only if its ``group`` has ``least`` characters or more. NULL
    text has none.
    """
    parts = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        parts.alias("part"),
    )

    size = lambda step: F.coalesce(step["size"], F.lit(0))

    def span(at: Column, step: Column) -> Column:
        begin = at + step["gap"]
        long_enough = F.coalesce(step["part"] >= least, F.lit(False))
        return F.when(long_enough, F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + size(step)).alias("end")))

    spans = running(steps, SPAN, F.lit(0), lambda at, step: at + step["gap"] + size(step), span)
    spans = F.filter(spans, lambda s: s.isNotNull())
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def replaced(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """``text`` with ``change`` applied to each match of ``pattern``; the rest stays as it is."""
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), change).alias("new"),
    )
    pieces = F.transform(pairs, lambda p: F.concat(p["gap"], F.coalesce(p["new"], F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, ordered by start.

    In order of start, a span is overlapped from before if one of the others
    reaches beyond its start; in the opposite order, from behind if one begins before its end.
    """
    item = f"struct<start:int,end:int,other:boolean,span:{SPAN}>"
    marked = lambda side, other: F.transform(
        side, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(other).alias("other"), s.alias("span"))
    )

    def free(items: Column, state: Column, step: Callable[[Column, Column], Column], clear: Callable[[Column, Column], Column]) -> Column:
        kept = running(items, item, state, step, lambda at, i: F.when(i["other"] | clear(at, i), i))
        return F.filter(kept, lambda i: i.isNotNull())

    reach = lambda at, i: F.when(i["other"], F.greatest(at, i["end"])).otherwise(at)
    begin = lambda at, i: F.when(i["other"], F.least(at, i["start"])).otherwise(at)
    ordered = F.array_sort(F.concat(marked(spans, False), marked(others, True)))
    ahead = free(ordered, F.lit(0), reach, lambda at, i: at <= i["start"])
    behind = free(F.reverse(ahead), F.lit(2**31 - 1), begin, lambda at, i: at >= i["end"])
    left = F.reverse(F.transform(F.filter(behind, lambda i: ~i["other"]), lambda i: i["span"]))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), left).otherwise(spans)

"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.tables import saved


def _to_least(edges: DataFrame, seen: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``m``, the smallest neighbour of u in ``seen``, u itself included."""
    # Stored, so that the join deals out both sides itself and can split nodes with many edges.
    least = saved(seen.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "least_neighbours")
    return edges.join(least, "u")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` has one smaller neighbour, or larger ones only."""
    ends = edges.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select("v", F.lit(0), F.lit(1)).distinct()
    )
    nodes = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.where("up + down > 1").head(1)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (a, b).

    Every node in turn hands its larger neighbours, then its smaller ones, to
    the smallest of them, until all edges lead to the smallest node of their
    component. Edges are stored after each turn and never gathered in one place.
    Repeated edges and loops do no harm; edges with a NULL end are ignored.
    """
    kept = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a <> b").distinct()
    stars = saved(kept, "links")
    while not _all_stars(stars):
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_least(both, both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = saved(larger, "links")
        ends = F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))
        stars = saved(_to_least(larger, larger).select(F.inline(ends)).where("u <> v").distinct(), "links")
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionAll(stars.select("v", "v").distinct())

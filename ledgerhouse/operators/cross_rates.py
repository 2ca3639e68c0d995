"""Rates between currencies that are not quoted against each other, through others that are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.session import stored


def direct_rates(currencies: DataFrame) -> DataFrame:
    """What one unit of each currency is worth in another on each day, by a quote of the pair in either direction.

    Of several quotes the smallest counts; a quote the other way round only where there is none.
    """
    usable = currencies.where("date_update is not null and currency_with_div > 0 and currency_code <> currency_code_with")
    rate = F.col("currency_with_div").cast("double")
    quotes = usable.select("date_update", F.col("currency_code").alias("source"), F.col("currency_code_with").alias("target"), rate.alias("quote"))
    both = quotes.withColumn("back", F.lit(None).cast("double")).unionByName(
        quotes.select("date_update", F.col("target").alias("source"), F.col("source").alias("target"), F.lit(None).cast("double").alias("quote"), F.col("quote").alias("back"))
    )
    return both.groupBy("date_update", "source", "target").agg(F.coalesce(F.min("quote"), 1 / F.min("back")).alias("step"))


def cross_rates(currencies: DataFrame) -> DataFrame:
    """A rate for every ordered pair of currencies that quotes of one day connect.

    ``codes`` is the chain of currencies that leads from one to the other in the fewest steps; of
    several such chains the first in text order. ``rate`` is the product of its steps.
    Every turn lengthens the chains found last by one step and keeps those that reach a new
    pair, so there are as many turns as the longest chain has steps, and cycles end.
    """
    steps = stored(direct_rates(currencies), "rate_steps")
    found = newest = stored(
        steps.select("date_update", "source", "target", F.array("source", "target").alias("codes"), F.col("step").alias("rate")),
        "rate_chains",
    )
    while newest.head(1):
        onward = steps.select("date_update", F.col("source").alias("target"), F.col("target").alias("end"), "step")
        longer = (
            newest.join(onward, ["date_update", "target"])
            .where("source <> end")
            .groupBy("date_update", "source", F.col("end").alias("target"))
            .agg(F.min(F.struct(F.concat("codes", F.array("end")).alias("codes"), (F.col("rate") * F.col("step")).alias("rate"))).alias("best"))
            .select("date_update", "source", "target", "best.*")
        )
        newest = stored(longer.join(found, ["date_update", "source", "target"], "left_anti"), "rate_chains")
        found = found.unionByName(newest)
    return found.select(
        "date_update", F.col("source").alias("currency_code"), F.col("target").alias("currency_code_with"), "codes", "rate"
    )

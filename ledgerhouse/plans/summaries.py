"""Mergeable summaries of each day's payments, from which any longer period is answered.

Distinct senders and quantiles of a week can't be computed from those of its days.
So each day and currency keeps a sketch of its senders and one of its amounts;
sketches merge into that of a longer period without another look at the payments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.mart import counted_payments
from ledgerhouse.plans.warehouse import Warehouse, among

SUMMARIES = "daily_summaries"
SENDER_BITS = 16  # 2^16 registers: distinct counts are off by less than 0.5 % as a rule, and take 32 KB at most
AMOUNT_SIZE = 2000  # ranks of quantiles are off by less than 0.2 % as a rule
PERIODS = ("week", "month")  # a week begins on Monday


class DailySummaries:
    """One summary per day and currency of a warehouse's staged payments."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.vault_table(SUMMARIES)
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (currency_code STRING, row_count BIGINT, amount_count BIGINT, "
            "senders BINARY, amounts BINARY, date_update DATE) USING parquet PARTITIONED BY (date_update)"
        )

    def refresh(self, days: Iterable[dt.date] | None = None) -> None:
        """Summarise the staged payments of ``days``, by default of all, in place of what is stored of these days."""
        day = F.col("transaction_date")
        payments = self.warehouse.transactions().where(day.isNotNull() if days is None else among("transaction_date", days))
        summaries = (
            counted_payments(payments)
            .groupBy("currency_code", day.alias("date_update"))
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count("amount").alias("amount_count"),
                F.hll_sketch_agg("account_number_from", SENDER_BITS).alias("senders"),
                F.kll_sketch_agg_bigint("amount", AMOUNT_SIZE).alias("amounts"),
            )
            .select("currency_code", "row_count", "amount_count", "senders", "amounts", "date_update")
        )
        self.warehouse.write_table(summaries.repartition("date_update"), self.table, overwrite=True)

    def _by_period(self, *merged: Column) -> DataFrame:
        starts = [F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "date_update")).alias("period_start")) for p in PERIODS]
        days = self.warehouse.spark.table(self.table)
        return days.select("*", F.inline(F.array(*starts))).groupBy("period", "period_start", "currency_code").agg(*merged)

    def senders(self) -> DataFrame:
        """Rows and distinct senders of each week and month per currency; an account counts once however often it sends."""
        estimate = F.hll_sketch_estimate(F.hll_union_agg("senders"))
        return self._by_period(F.sum("row_count").alias("staged_rows"), estimate.alias("senders_estimate"))

    def amounts(self) -> DataFrame:
        """Median and 99th percentile of the amounts of each week and month per currency, each an amount that occurs."""
        merged = self._by_period(F.sum("amount_count").alias("amount_count"), F.kll_merge_agg_bigint("amounts").alias("amounts"))
        quantile = lambda rank: F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank))
        return merged.where("amount_count > 0").select(
            "period", "period_start", "currency_code", "amount_count",
            quantile(0.5).alias("amount_p50"), quantile(0.99).alias("amount_p99"),
        )

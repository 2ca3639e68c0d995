"""Unconverted daily totals per currency, maintained from a stream of payments.

Counted payment rows are aggregated per day and currency in the stream's state
store without a watermark: a row counts toward its own day however late it
arrives. The number of groups is days x currencies, so the state and the
result table stay small whatever the data volume. Each micro-batch replaces
the rows of the warehouse's ``daily_currency_totals`` table with the complete
aggregate, which makes a retried batch harmless; the checkpoint makes
restarts resume without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.operators.mart import counted_payments
from ledgerhouse.plans.warehouse import DAILY_TOTALS, Warehouse
from ledgerhouse.schemas import DAILY_TOTALS_COLUMNS, PAYMENT_SCHEMA


def daily_totals(payments: DataFrame) -> DataFrame:
    """Per (day, currency): exact amount sum, row count and operation id count."""
    return (
        counted_payments(payments)
        .groupBy(F.to_date("transaction_dt").alias("date_update"), "currency_code")
        .agg(
            F.sum(F.col("amount").cast("decimal(20,0)")).alias("amount_sum"),
            F.count(F.lit(1)).alias("row_count"),
            F.count("operation_id").alias("operation_count"),
        )
    )


def _store(batch: DataFrame, warehouse: Warehouse) -> None:
    rows = batch.withColumn("amount_sum", F.col("amount_sum").cast("decimal(38,0)")).select(*DAILY_TOTALS_COLUMNS)
    rows.write.insertInto(warehouse.vault_table(DAILY_TOTALS), overwrite=True)


def start_daily_totals(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Fold every payment file under ``source`` not processed yet into the totals."""
    reader = spark.readStream.schema(PAYMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = daily_totals(reader.parquet(source))
    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _: _store(batch, warehouse))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

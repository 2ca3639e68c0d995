"""Payments valued at the quote of their own day, with payments and quotes as two streams.

Whichever side comes first waits in the state of the join for the other. The
few pairs of day and currency would leave most of a large cluster idle, and the
busiest pair would hold up the rest. So the payments of a pair are dealt into
shares, and its quotes, which are few, go to every share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.operators.mart import counted_payments
from ledgerhouse.schemas import PAYMENT_SCHEMA, RATE_SCHEMA
from ledgerhouse.session import STATE_ON_DISK, session_conf

SHARES = 32
_PAYMENT = ["src_file", "src_line", "operation_id", "currency_code", "amount", "transaction_dt"]
VALUED_SCHEMA = (
    "src_file string, src_line bigint, operation_id string, currency_code string, amount bigint, "
    "transaction_dt timestamp_ntz, rate decimal(10,6), amount_converted decimal(31,6)"
)


def _valued(payments: DataFrame, rate: Column) -> DataFrame:
    worth = F.col("amount").cast("decimal(20,0)") * rate
    return payments.select(*_PAYMENT, rate.alias("rate"), worth.cast("decimal(31,6)").alias("amount_converted"))


def valued_payments(
    payments: DataFrame, quotes: DataFrame, base: str, delay: str | None = None, shares: int = SHARES
) -> DataFrame:
    """Each counted payment with each quote of its currency in ``base`` on its day; those in ``base`` once, at rate 1.

    Streams may come in any order. Without ``delay`` both wait for each other
    for ever. With one, such as ``7 days``, days that lie further back than this
    behind the newest day of both streams are forgotten, and later rows of them are left out.
    """
    sent = counted_payments(payments).select(*_PAYMENT)
    midnight = lambda column: F.to_date(column).cast("timestamp")
    dated = sent.where((F.col("currency_code") != base) & F.col("transaction_dt").isNotNull()).select(
        "*", midnight("transaction_dt").alias("day"), F.pmod(F.xxhash64("src_file", "src_line"), F.lit(shares)).alias("share")
    )
    usable = (F.col("currency_code_with") == base) & F.col("currency_with_div").isNotNull()
    quoted = quotes.where(usable & F.col("date_update").isNotNull()).select(
        F.col("currency_code").alias("quoted_code"),
        midnight("date_update").alias("quote_day"),
        F.col("currency_with_div").alias("quote"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("quote_share"),
    )
    if delay:
        dated, quoted = dated.withWatermark("day", delay), quoted.withWatermark("quote_day", delay)
    same = (F.col("currency_code") == F.col("quoted_code")) & (F.col("day") == F.col("quote_day"))
    joined = dated.join(quoted, same & (F.col("share") == F.col("quote_share")))
    in_base = sent.where(F.col("currency_code") == base)
    return _valued(joined, F.col("quote")).union(_valued(in_base, F.lit(1).cast("decimal(10,6)")))


def start_live_valuation(
    spark: SparkSession,
    payments: str,
    quotes: str,
    target: str,
    checkpoint: str,
    base: str,
    delay: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write payments to the folder ``target`` as soon as their quote is there, each once also after a restart."""

    def files(schema, path):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    rows = valued_payments(files(PAYMENT_SCHEMA, payments), files(RATE_SCHEMA, quotes), base, delay)
    with session_conf(spark, *STATE_ON_DISK):
        return (
            rows.writeStream.format("parquet")
            .option("path", target)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

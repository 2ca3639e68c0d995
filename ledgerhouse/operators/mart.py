"""The daily multi-currency mart over staged transactions and rates.

Definitions:

* **Counted payments** are staged transaction rows, repeats kept, whose sender
  is known and is not the system account ``-1``. No status, type or sign is
  filtered: every status row of an operation counts.
* The **base currency** is the smallest quoted ``currency_code`` (text order)
  used by some payment whose country is exactly ``'usa'``; any sender counts
  as evidence. With no such code nothing is converted.
* **Latest rates** are the rate rows on the newest quote day of the whole
  rate table (one day for all pairs) priced in the base currency, repeats and
  NULL rates kept. The newest rates convert all history.
* **global_metrics** pairs each counted payment with every latest rate of its
  currency (a payment without one stays once at rate 1; a NULL rate counts as
  1) and reports per day and currency the converted total, the number of
  operation ids, the mean unconverted amount (named
  ``avg_transactions_per_account`` for the dashboard, but a per-row mean) and
  the number of distinct senders.

Pairing with ``k`` rates multiplies a group's rows by ``k`` and its converted
total by the sum of those rates, but leaves the mean and the distinct senders
alone. The mart therefore aggregates payments once per day and currency
(:func:`daily_currency_aggregates`, a single partial-then-final aggregation
with no join over payment rows) and applies the rates to the aggregates
(:func:`apply_rates`), which is exact in decimal arithmetic and lets a stored
daily table be re-converted whenever a new quote day arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.schemas import SYSTEM_ACCOUNT, USA_COUNTRY

METRICS_COLUMNS = [
    "date_update",
    "currency_from",
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
]

# Relative standard error of approximate distinct sender counts; 5% bounds
# hold with a wide margin at this setting.
APPROX_SENDERS_RSD = 0.01


def counted_payments(transactions: DataFrame) -> DataFrame:
    """Payment rows the mart counts: known sender other than the system account."""
    sender = F.col("account_number_from")
    return transactions.where(sender.isNotNull() & (sender != SYSTEM_ACCOUNT))


def usa_payment_currencies(transactions: DataFrame) -> DataFrame:
    """Distinct non-NULL currency codes of payments made in the country 'usa' (any sender)."""
    return (
        transactions.where(F.col("country") == USA_COUNTRY)
        .select("currency_code")
        .where(F.col("currency_code").isNotNull())
        .distinct()
    )


def quoted_among(used: DataFrame, currencies: DataFrame) -> DataFrame:
    """The codes of ``used`` that the rate table quotes as ``currency_code``."""
    quoted = currencies.select("currency_code").distinct()
    return quoted.join(used.select("currency_code"), "currency_code", "left_semi")


def usa_currency_codes(transactions: DataFrame, currencies: DataFrame) -> DataFrame:
    """Quoted currency codes used by payments made in the country 'usa'."""
    return quoted_among(usa_payment_currencies(transactions), currencies)


def base_currency_of(candidates: DataFrame) -> DataFrame:
    """One row: the smallest candidate code, or NULL when there is none."""
    return candidates.agg(F.min("currency_code").alias("base_currency"))


def base_currency(transactions: DataFrame, currencies: DataFrame) -> DataFrame:
    """One row: the smallest candidate base currency, or NULL."""
    return base_currency_of(usa_currency_codes(transactions, currencies))


def _base_value(base: DataFrame | str | None) -> Column:
    if isinstance(base, DataFrame):
        return base.select("base_currency").scalar()
    return F.lit(base).cast("string")


def latest_rates(currencies: DataFrame, base: DataFrame | str | None) -> DataFrame:
    """Rates into ``base`` quoted on the newest day of the whole rate table.

    ``base`` is a one-row DataFrame from :func:`base_currency` or an explicit
    code; both are applied as scalar values, so a day-partitioned rate table
    is pruned to the newest day.
    """
    newest = currencies.select(F.max("date_update")).scalar()
    return currencies.where(
        (F.col("date_update") == newest) & (F.col("currency_code_with") == _base_value(base))
    ).select("currency_code", "currency_code_with", "currency_with_div")


def rate_factors(rates: DataFrame) -> DataFrame:
    """Per currency: number of latest rates and their sum (a NULL rate counts as 1)."""
    return rates.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("rate_rows"),
        F.sum(F.coalesce(F.col("currency_with_div"), F.lit(1).cast("decimal(10,6)"))).alias("rate_total"),
    )


def daily_currency_aggregates(transactions: DataFrame, approximate: bool = False) -> DataFrame:
    """Unconverted figures of counted payments per day and currency.

    Columns: date_update, currency_code, amount_sum (exact, NULL if every
    amount is NULL), row_count, operation_count (non-NULL operation ids),
    amount_count (non-NULL amounts) and sender_count (distinct senders,
    HyperLogLog++ when ``approximate``).
    """
    sender = F.col("account_number_from")
    senders = (
        F.approx_count_distinct(sender, APPROX_SENDERS_RSD) if approximate else F.count_distinct(sender)
    )
    return (
        counted_payments(transactions)
        .groupBy(F.to_date("transaction_dt").alias("date_update"), "currency_code")
        .agg(
            F.sum(F.col("amount").cast("decimal(20,0)")).cast("decimal(38,0)").alias("amount_sum"),
            F.count(F.lit(1)).alias("row_count"),
            F.count("operation_id").alias("operation_count"),
            F.count("amount").alias("amount_count"),
            senders.alias("sender_count"),
        )
    )


def apply_rates(daily: DataFrame, rates: DataFrame) -> DataFrame:
    """global_metrics rows from daily aggregates and latest rates."""
    factors = rate_factors(rates)
    joined = daily.join(factors, "currency_code", "left")
    rate_total = F.coalesce(F.col("rate_total"), F.lit(1).cast("decimal(20,6)"))
    rate_rows = F.coalesce(F.col("rate_rows"), F.lit(1))
    amount_count = F.col("amount_count")
    return joined.select(
        "date_update",
        F.col("currency_code").alias("currency_from"),
        (F.col("amount_sum") * rate_total).cast("decimal(38,6)").alias("amount_total"),
        (F.col("operation_count") * rate_rows).alias("cnt_transactions"),
        F.when(amount_count > 0, F.col("amount_sum").cast("double") / amount_count).alias(
            "avg_transactions_per_account"
        ),
        F.col("sender_count").alias("cnt_accounts_make_transactions"),
    )


def order_metrics(metrics: DataFrame) -> DataFrame:
    """Mart order: day, then currency, NULLs last."""
    return metrics.orderBy(F.col("date_update").asc_nulls_last(), F.col("currency_from").asc_nulls_last())


def global_metrics(
    transactions: DataFrame,
    currencies: DataFrame,
    base: str | None = None,
    approximate: bool = False,
) -> DataFrame:
    """The daily mart, with the base currency inferred unless ``base`` is given."""
    chosen = base if base is not None else base_currency(transactions, currencies)
    rates = latest_rates(currencies, chosen)
    return order_metrics(apply_rates(daily_currency_aggregates(transactions, approximate), rates))


def global_metrics_for_days(
    staged_transactions: DataFrame,
    currencies: DataFrame,
    first_day: str,
    last_day: str,
    day_column: str = "transaction_date",
) -> DataFrame:
    """Mart rows of the days ``first_day`` .. ``last_day`` only.

    ``staged_transactions`` is the day-partitioned staging table; the filter on
    its partition column ``day_column`` reads only the requested days. The base
    currency and the latest rates still come from all of staging.
    """
    day = F.col(day_column)
    week = staged_transactions.where(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    rates = latest_rates(currencies, base_currency(staged_transactions, currencies))
    return order_metrics(apply_rates(daily_currency_aggregates(week), rates))


def transactions_with_rate(transactions: DataFrame, currencies: DataFrame, base: str | None = None) -> DataFrame:
    """Every counted payment paired with each latest rate of its currency.

    A payment without a rate appears once with a NULL rate;
    ``amount_converted`` = amount x rate, a NULL rate counting as 1.
    """
    chosen = base if base is not None else base_currency(transactions, currencies)
    rates = latest_rates(currencies, chosen).select(
        "currency_code", F.col("currency_with_div").alias("rate")
    )
    paired = counted_payments(transactions).join(rates, "currency_code", "left")
    return paired.select(
        "operation_id",
        "account_number_from",
        "currency_code",
        "amount",
        "transaction_dt",
        "rate",
        (F.col("amount").cast("decimal(20,0)") * F.coalesce(F.col("rate"), F.lit(1).cast("decimal(10,6)")))
        .cast("decimal(31,6)")
        .alias("amount_converted"),
    )


def unrated_currencies(transactions: DataFrame, currencies: DataFrame, base: str | None = None) -> DataFrame:
    """Payment currencies with no usable latest rate, converted at 1 by the mart."""
    chosen = base if base is not None else base_currency(transactions, currencies)
    rated = (
        latest_rates(currencies, chosen)
        .where(F.col("currency_with_div").isNotNull())
        .select("currency_code")
        .distinct()
    )
    per_currency = counted_payments(transactions).groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.sum(F.col("amount").cast("decimal(20,0)")).cast("decimal(38,0)").alias("amount_sum"),
    )
    return per_currency.join(rated, "currency_code", "left_anti")


def senders_per_currency(transactions: DataFrame) -> DataFrame:
    """Per currency over all history: exact counted rows, approximate distinct senders."""
    return counted_payments(transactions).groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.approx_count_distinct("account_number_from", APPROX_SENDERS_RSD).alias("senders_estimate"),
    )

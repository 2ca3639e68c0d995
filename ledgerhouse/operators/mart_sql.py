"""Reference SQL (DuckDB dialect) for the mart, over ``payment_txns`` and ``fx_rates``.

These state the mart row by row, the way its definition reads: every counted
payment joined to every latest rate of its currency, then aggregated. Tests
compare them with the aggregate-then-convert Spark implementation.
"""


def _base_cte(transactions: str = "payment_txns", rates: str = "fx_rates") -> str:
    return f"""
base AS (
  SELECT min(q.currency_code) AS code
  FROM (SELECT DISTINCT currency_code FROM {rates}) q
  WHERE q.currency_code IN (SELECT currency_code FROM {transactions} WHERE country = 'usa')
)"""


def _latest_cte(rates: str = "fx_rates", base: str = "(SELECT code FROM base)") -> str:
    return f"""
latest AS (
  SELECT currency_code, currency_code_with, currency_with_div FROM {rates}
  WHERE date_update = (SELECT max(date_update) FROM {rates}) AND currency_code_with = {base}
)"""


def metrics_sql(transactions: str = "payment_txns", rates: str = "fx_rates", base: str | None = None) -> str:
    """The daily mart over the given relations; base inferred unless given."""
    base_value = f"'{base}'" if base is not None else "(SELECT code FROM base)"
    return f"""
WITH {_base_cte(transactions, rates)},
{_latest_cte(rates, base_value)},
counted AS (
  SELECT * FROM {transactions} WHERE account_number_from IS NOT NULL AND account_number_from <> -1
)
SELECT CAST(c.transaction_dt AS DATE) AS date_update,
       c.currency_code AS currency_from,
       CAST(sum(c.amount * coalesce(l.currency_with_div, 1)) AS DECIMAL(38,6)) AS amount_total,
       count(c.operation_id) AS cnt_transactions,
       CAST(sum(c.amount) AS DOUBLE) / count(c.amount) AS avg_transactions_per_account,
       count(DISTINCT c.account_number_from) AS cnt_accounts_make_transactions
FROM counted c LEFT JOIN latest l ON c.currency_code = l.currency_code
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


GLOBAL_METRICS_SQL = metrics_sql()

GLOBAL_METRICS_EXPLICIT_BASE_SQL = metrics_sql(base="978")

GLOBAL_METRICS_FOR_DAYS_SQL = f"""
SELECT * FROM ({GLOBAL_METRICS_SQL})
WHERE date_update BETWEEN DATE '2022-10-10' AND DATE '2022-10-16'
"""

USA_CURRENCY_CODES_SQL = """
SELECT DISTINCT currency_code FROM fx_rates
WHERE currency_code IN (SELECT currency_code FROM payment_txns WHERE country = 'usa')
"""

BASE_CURRENCY_SQL = f"WITH {_base_cte()} SELECT code AS base_currency FROM base"

LATEST_RATES_SQL = f"WITH {_base_cte()}, {_latest_cte()} SELECT * FROM latest"

TRANSACTIONS_WITH_RATE_SQL = f"""
WITH {_base_cte()}, {_latest_cte()}
SELECT t.operation_id, t.account_number_from, t.currency_code, t.amount, t.transaction_dt,
       l.currency_with_div AS rate,
       CAST(t.amount * coalesce(l.currency_with_div, 1) AS DECIMAL(31,6)) AS amount_converted
FROM payment_txns t LEFT JOIN latest l ON t.currency_code = l.currency_code
WHERE t.account_number_from IS NOT NULL AND t.account_number_from <> -1
"""

DAILY_CURRENCY_AGGREGATES_SQL = """
SELECT CAST(transaction_dt AS DATE) AS date_update, currency_code,
       CAST(sum(amount) AS DECIMAL(38,0)) AS amount_sum,
       count(*) AS row_count, count(operation_id) AS operation_count,
       count(amount) AS amount_count, count(DISTINCT account_number_from) AS sender_count
FROM payment_txns
WHERE account_number_from IS NOT NULL AND account_number_from <> -1
GROUP BY 1, 2
"""

STREAMING_DAILY_TOTALS_SQL = """
SELECT CAST(transaction_dt AS DATE) AS date_update, currency_code,
       CAST(sum(amount) AS DECIMAL(38,0)) AS amount_sum,
       count(*) AS row_count, count(operation_id) AS operation_count
FROM payment_txns
WHERE account_number_from IS NOT NULL AND account_number_from <> -1
GROUP BY 1, 2
"""

UNRATED_CURRENCIES_SQL = f"""
WITH {_base_cte()}, {_latest_cte()}
SELECT currency_code, count(*) AS staged_rows, CAST(sum(amount) AS DECIMAL(38,0)) AS amount_sum
FROM payment_txns
WHERE account_number_from IS NOT NULL AND account_number_from <> -1
  AND (currency_code IS NULL OR currency_code NOT IN
       (SELECT currency_code FROM latest WHERE currency_with_div IS NOT NULL AND currency_code IS NOT NULL))
GROUP BY currency_code
"""

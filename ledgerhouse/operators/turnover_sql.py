"""Reference SQL (DuckDB dialect) for operations and turnover, over ``payment_txns`` and ``fx_rates``."""

from ledgerhouse.operators.mart_sql import BASE_CURRENCY_SQL
from ledgerhouse.operators.vault_sql import VAULT

_OPERATIONS = f"""
WITH {VAULT}, parties AS (
  SELECT l.operation_id, f.account_id AS account_id_from, t.account_id AS account_id_to, c.currency_code,
         row_number() OVER (PARTITION BY l.operation_id ORDER BY f.account_id DESC NULLS LAST,
                            t.account_id DESC NULLS LAST, c.currency_code DESC NULLS LAST) AS place
  FROM l_transactions l
  LEFT JOIN h_accounts f ON f.h_account_pk = l.h_account_from_pk
  LEFT JOIN h_accounts t ON t.h_account_pk = l.h_account_to_pk
  LEFT JOIN h_currency c ON c.h_currency_pk = l.h_currency_pk
  WHERE l.operation_id IS NOT NULL
), details AS (
  SELECT *, count(*) OVER (PARTITION BY operation_id) AS detail_rows,
         row_number() OVER (PARTITION BY operation_id ORDER BY transaction_dt DESC NULLS LAST, status DESC NULLS LAST,
                            amount DESC NULLS LAST, transaction_type DESC NULLS LAST, country DESC NULLS LAST) AS place
  FROM s_transaction_details
), operations AS (
  SELECT p.operation_id, p.account_id_from, p.account_id_to, p.currency_code, d.status, d.transaction_type,
         d.amount, d.country, d.transaction_dt, coalesce(d.detail_rows, 0) AS detail_rows
  FROM parties p LEFT JOIN details d ON d.operation_id = p.operation_id AND d.place = 1
  WHERE p.place = 1
), settled AS (
  SELECT *, CAST(transaction_dt AS DATE) AS date_update FROM operations
  WHERE status = 'done' AND currency_code IS NOT NULL AND transaction_dt IS NOT NULL
)"""

OPERATION_CURRENT_STATE_SQL = f"{_OPERATIONS} SELECT * FROM operations"

SETTLED_TURNOVER_SQL = f"""
{_OPERATIONS}, base AS ({BASE_CURRENCY_SQL}), totals AS (
  SELECT date_update, currency_code, count(*) AS operations, CAST(sum(amount) AS DECIMAL(38,0)) AS amount_sum
  FROM settled GROUP BY ALL
), rated AS (
  SELECT t.*, CASE WHEN currency_code = (SELECT base_currency FROM base) THEN 1 ELSE (
    SELECT r.currency_with_div FROM fx_rates r
    WHERE r.currency_code = t.currency_code AND r.currency_code_with = (SELECT base_currency FROM base)
      AND r.currency_with_div IS NOT NULL AND r.date_update <= t.date_update
    ORDER BY r.date_update DESC, r.currency_with_div LIMIT 1) END AS rate
  FROM totals t
)
SELECT date_update, currency_code, operations, amount_sum, CAST(rate AS DECIMAL(10,6)),
       CAST(CAST(amount_sum AS DECIMAL(28,0)) * CAST(rate AS DECIMAL(10,6)) AS DECIMAL(38,6))
FROM rated
"""

ACCOUNT_TURNOVER_SQL = f"""
{_OPERATIONS}, bookings AS (
  SELECT account_id_from AS account_id, currency_code, date_update, 0 AS incoming, amount AS outgoing FROM settled
  UNION ALL SELECT account_id_to, currency_code, date_update, amount, 0 FROM settled
), days AS (
  SELECT account_id, currency_code, date_update, sum(incoming) AS incoming, sum(outgoing) AS outgoing
  FROM bookings WHERE account_id IS NOT NULL AND incoming IS NOT NULL AND outgoing IS NOT NULL GROUP BY ALL
)
SELECT account_id, currency_code, date_update, CAST(incoming AS DECIMAL(38,0)), CAST(outgoing AS DECIMAL(38,0)),
       CAST(sum(incoming - outgoing) OVER (PARTITION BY account_id, currency_code ORDER BY date_update) AS DECIMAL(38,0))
FROM days
"""

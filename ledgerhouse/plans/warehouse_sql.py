"""Reference SQL (DuckDB dialect) for the end-to-end warehouse jobs.

Combined staging is stated as ``payment_txns`` / ``fx_rates`` plus the
delivered lines that staging accepts, so each job's result can be checked
without running the job's storage steps.
"""

from ledgerhouse.operators.mart_sql import metrics_sql
from ledgerhouse.operators.vault_sql import vault_ctes
from ledgerhouse.sources.landing_sql import JUDGED_LINES_CTE

_COMBINED = JUDGED_LINES_CTE + """,
all_txns AS (
  SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
         transaction_type, amount, transaction_dt FROM payment_txns
  UNION ALL
  SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
         transaction_type, amount, transaction_dt FROM accepted_txns
), all_rates AS (
  SELECT date_update, currency_code, currency_code_with, currency_with_div FROM fx_rates
  UNION ALL
  SELECT date_update, currency_code, currency_code_with, currency_with_div FROM accepted_rates
)"""

STAGING_PARTITIONED_WRITE_SQL = """
SELECT CAST(transaction_dt AS DATE) AS date_update, count(*) AS row_count,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM payment_txns GROUP BY 1
"""

# The mart over combined staging; the view and the refreshed store must equal it.
GLOBAL_METRICS_AFTER_DELIVERY_SQL = "WITH" + _COMBINED + """,
metrics AS (""" + metrics_sql("all_txns", "all_rates").replace("WITH ", "WITH ", 1) + ")" + """
SELECT * FROM metrics
"""

WAREHOUSE_LOAD_SQL = "WITH" + _COMBINED + "," + vault_ctes("all_txns", "all_rates") + """
SELECT 'staging_currencies' AS table_name, (SELECT count(*) FROM accepted_rates) AS rows_added
UNION ALL SELECT 'staging_transactions', (SELECT count(*) FROM accepted_txns)
UNION ALL SELECT 'h_currency', count(*) FROM h_currency
UNION ALL SELECT 's_currency_history', (SELECT count(*) FROM s_currency_history)
UNION ALL SELECT 'h_accounts', (SELECT count(*) FROM h_accounts)
UNION ALL SELECT 'l_transactions', (SELECT count(*) FROM l_transactions)
UNION ALL SELECT 's_transaction_details', (SELECT count(*) FROM s_transaction_details)
"""

# A vault loaded from payment_txns and fx_rates (first_*), then loaded again
# over combined staging (all_*): the second load adds only keys the first did
# not store, and every link row without an operation id again.
VAULT_INCREMENTAL_LOAD_SQL = "WITH" + _COMBINED + "," + vault_ctes(prefix="first_") + "," + vault_ctes(
    "all_txns", "all_rates", prefix="all_"
) + """
SELECT 'h_currency' AS table_name, count(*) AS rows_added FROM all_h_currency
WHERE h_currency_pk NOT IN (SELECT h_currency_pk FROM first_h_currency)
UNION ALL SELECT 's_currency_history', count(*) FROM all_s_currency_history
WHERE hk_currency_hashdiff NOT IN (SELECT hk_currency_hashdiff FROM first_s_currency_history)
UNION ALL SELECT 'h_accounts', count(*) FROM all_h_accounts
WHERE h_account_pk NOT IN (SELECT h_account_pk FROM first_h_accounts)
UNION ALL SELECT 'l_transactions', count(*) FROM all_l_transactions
WHERE operation_id IS NULL
   OR operation_id NOT IN (SELECT operation_id FROM first_l_transactions WHERE operation_id IS NOT NULL)
UNION ALL SELECT 's_transaction_details', count(*) FROM all_s_transaction_details
WHERE hk_transaction_hashdiff NOT IN (SELECT hk_transaction_hashdiff FROM first_s_transaction_details)
"""

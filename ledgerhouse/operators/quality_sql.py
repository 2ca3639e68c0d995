"""Reference SQL (DuckDB dialect) for the staging reports and profiles."""

VALIDATE_OPERATION_IDS_SQL = r"""
SELECT operation_id,
       CASE WHEN operation_id IS NULL THEN 'null'
            WHEN regexp_full_match(lower(operation_id), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
              THEN 'upper_case'
            ELSE 'malformed' END AS problem,
       count(*) AS row_count
FROM payment_txns
WHERE operation_id IS NULL
   OR NOT regexp_full_match(operation_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
GROUP BY operation_id
"""

VARCHAR_LENGTH_CHECK_SQL = """
WITH cells AS (
  SELECT 'payment_txns' AS table_name, 'currency_code' AS column_name, currency_code AS value, 3 AS lim FROM payment_txns
  UNION ALL SELECT 'payment_txns', 'country', country, 20 FROM payment_txns
  UNION ALL SELECT 'payment_txns', 'status', status, 20 FROM payment_txns
  UNION ALL SELECT 'payment_txns', 'transaction_type', transaction_type, 30 FROM payment_txns
  UNION ALL SELECT 'fx_rates', 'currency_code', currency_code, 3 FROM fx_rates
  UNION ALL SELECT 'fx_rates', 'currency_code_with', currency_code_with, 3 FROM fx_rates
)
SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length, count(*) AS row_count
FROM cells WHERE length(value) > lim
GROUP BY table_name, column_name, value
"""

DUPLICATE_STAGING_ROWS_SQL = """
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt, count(*) AS copies
FROM payment_txns
GROUP BY ALL
HAVING count(*) > 1
"""

RATE_KEY_CONFLICTS_SQL = """
SELECT date_update, currency_code, currency_code_with, count(*) AS row_count,
       count(DISTINCT currency_with_div) AS distinct_rates
FROM fx_rates GROUP BY ALL HAVING count(*) > 1
"""

RATE_COVERAGE_BY_DAY_SQL = """
SELECT date_update, count(*) AS row_count,
       count(DISTINCT (currency_code, currency_code_with)) FILTER (WHERE currency_with_div IS NOT NULL) AS pairs_quoted,
       count(DISTINCT currency_code) FILTER (WHERE currency_with_div IS NOT NULL) AS codes_quoted
FROM fx_rates GROUP BY date_update
"""

SENTINEL_OPERATIONS_SQL = """
SELECT operation_id,
       coalesce(bool_or(account_number_from = -1), false) AS as_sender,
       coalesce(bool_or(account_number_to = -1), false) AS as_receiver,
       count(*) AS row_count
FROM payment_txns
WHERE account_number_from = -1 OR account_number_to = -1
GROUP BY operation_id
"""

LATE_BATCH_ROWS_SQL = r"""
WITH files AS (
  SELECT *, regexp_extract(src_file, '^(.*)/[^/]*$', 1) AS folder,
         TRY_CAST(regexp_extract(src_file, 'transactions_batch_([0-9]+)\.csv$', 1) AS INTEGER) AS batch
  FROM payment_txns
)
SELECT r.src_file, r.src_line, r.operation_id, r.transaction_dt
FROM files r
WHERE r.transaction_dt < (
  SELECT max(e.transaction_dt) FROM files e WHERE e.folder = r.folder AND e.batch < r.batch
)
"""

UNKNOWN_CURRENCY_OPERATIONS_SQL = """
WITH hub AS (
  SELECT CAST(account_number_from AS VARCHAR) AS account_id FROM payment_txns
  WHERE account_number_from IS NOT NULL AND account_number_from <> -1
  UNION SELECT CAST(account_number_to AS VARCHAR) FROM payment_txns
), codes AS (
  SELECT currency_code AS code FROM fx_rates UNION SELECT currency_code_with FROM fx_rates
)
SELECT currency_code, count(DISTINCT operation_id) AS operations, count(*) AS staged_rows
FROM payment_txns
WHERE CAST(account_number_from AS VARCHAR) IN (SELECT account_id FROM hub WHERE account_id IS NOT NULL)
  AND (currency_code IS NULL OR currency_code NOT IN (SELECT code FROM codes WHERE code IS NOT NULL))
GROUP BY currency_code
"""


STATUS_CORRECTIONS_SQL = """
SELECT operation_id, status,
       count(DISTINCT (transaction_type, amount, country, transaction_dt)) AS payloads,
       count(*) AS staged_rows, min(amount) AS min_amount, max(amount) AS max_amount
FROM payment_txns
WHERE account_number_from IS NOT NULL AND account_number_from <> -1
GROUP BY operation_id, status
HAVING count(DISTINCT (transaction_type, amount, country, transaction_dt)) > 1
"""

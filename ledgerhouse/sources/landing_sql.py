"""Reference SQL (DuckDB dialect) for judging and staging delivered lines.

Each constant states what a staging job returns, directly over a table
``landing_lines`` (and ``payment_txns`` where named); tests run it on DuckDB
and compare with the Spark job.
"""

# Every distinct delivered line with its kind, outcome, first failed rule and
# typed fields. Shared as the first CTEs of the statements below.
JUDGED_LINES_CTE = r"""
lines AS (
  SELECT src_file, line_no, any_value(line) AS line
  FROM landing_lines GROUP BY src_file, line_no
), texts AS (
  SELECT *,
    CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text,
    CASE WHEN regexp_matches(src_file, 'transactions_batch_[0-9]+\.csv$') THEN 'transactions'
         WHEN ends_with(src_file, 'currencies_history.csv') THEN 'currencies'
         ELSE 'other' END AS kind
  FROM lines
), parts AS (
  SELECT *, string_split(text, ',') AS p, len(string_split(text, ',')) AS n FROM texts
), raw AS (
  SELECT *,
    nullif(p[1], '') AS f1, nullif(p[2], '') AS f2, nullif(p[3], '') AS f3,
    nullif(p[4], '') AS f4, nullif(p[5], '') AS f5, nullif(p[6], '') AS f6,
    nullif(p[7], '') AS f7, nullif(p[8], '') AS f8, nullif(p[9], '') AS f9
  FROM parts
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS t_from,
    CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS t_to,
    CASE WHEN regexp_full_match(f8, '[+-]?[0-9]+') THEN TRY_CAST(f8 AS BIGINT) END AS t_amount,
    CASE WHEN regexp_full_match(f9, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN TRY_CAST(replace(f9, 'T', ' ') AS TIMESTAMP) END AS t_dt,
    CASE WHEN regexp_full_match(f3, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f3 AS DATE) END AS r_date,
    CASE WHEN regexp_full_match(f4, '[0-9]{1,4}(\.[0-9]+)?') THEN TRY_CAST(f4 AS DECIMAL(10,6)) END AS r_rate
  FROM raw
), judged AS (
  SELECT src_file, line_no, line, kind,
    CASE
      WHEN text = '' THEN NULL
      WHEN kind = 'transactions' THEN CASE
        WHEN n <> 9 THEN 'field_count'
        WHEN f1 IS NOT NULL AND NOT regexp_full_match(f1, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN 'operation_id'
        WHEN f2 IS NOT NULL AND t_from IS NULL THEN 'account_number_from'
        WHEN f3 IS NOT NULL AND t_to IS NULL THEN 'account_number_to'
        WHEN length(f4) > 3 THEN 'currency_code'
        WHEN length(f5) > 20 THEN 'country'
        WHEN length(f6) > 20 THEN 'status'
        WHEN length(f7) > 30 THEN 'transaction_type'
        WHEN f8 IS NOT NULL AND t_amount IS NULL THEN 'amount'
        WHEN f9 IS NOT NULL AND t_dt IS NULL THEN 'transaction_dt'
      END
      WHEN kind = 'currencies' THEN CASE
        WHEN n <> 4 THEN 'field_count'
        WHEN length(f1) > 3 THEN 'currency_code'
        WHEN length(f2) > 3 THEN 'currency_code_with'
        WHEN f3 IS NOT NULL AND r_date IS NULL THEN 'date_update'
        WHEN f4 IS NOT NULL AND r_rate IS NULL THEN 'currency_with_div'
      END
      ELSE 'unknown_file'
    END AS reason,
    text,
    lower(f1) AS operation_id, t_from AS account_number_from, t_to AS account_number_to,
    f4 AS currency_code, f5 AS country, f6 AS status, f7 AS transaction_type,
    t_amount AS amount, t_dt AS transaction_dt,
    r_date AS rate_date_update, f1 AS rate_currency_code, f2 AS rate_currency_code_with,
    r_rate AS currency_with_div
  FROM typed
), outcomes AS (
  SELECT *, CASE WHEN text = '' THEN 'ignored' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome
  FROM judged
), accepted_txns AS (
  SELECT src_file, line_no, operation_id, account_number_from, account_number_to, currency_code,
         country, status, transaction_type, amount, transaction_dt
  FROM outcomes WHERE kind = 'transactions' AND outcome = 'accepted'
), accepted_rates AS (
  SELECT src_file, line_no, rate_date_update AS date_update, rate_currency_code AS currency_code,
         rate_currency_code_with AS currency_code_with, currency_with_div
  FROM outcomes WHERE kind = 'currencies' AND outcome = 'accepted'
)
"""

STAGE_TRANSACTIONS_SQL = "WITH" + JUDGED_LINES_CTE + "SELECT * FROM accepted_txns"

STAGE_CURRENCIES_SQL = "WITH" + JUDGED_LINES_CTE + "SELECT * FROM accepted_rates"

LOAD_REJECTS_SQL = (
    "WITH" + JUDGED_LINES_CTE + "SELECT src_file, line_no, line, reason FROM outcomes WHERE outcome = 'rejected'"
)

INGEST_FILE_REPORT_SQL = "WITH" + JUDGED_LINES_CTE + """
SELECT src_file,
       count(*) AS total_lines,
       count(*) FILTER (WHERE outcome = 'ignored') AS ignored_lines,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted_lines,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected_lines
FROM outcomes GROUP BY src_file
"""

REFRESH_DAYS_FOR_BATCH_SQL = "WITH" + JUDGED_LINES_CTE + """
SELECT DISTINCT src_file, CAST(transaction_dt AS DATE) AS date_update
FROM accepted_txns WHERE account_number_from IS NOT NULL AND account_number_from <> -1
"""

NEW_LANDING_OPERATIONS_SQL = "WITH" + JUDGED_LINES_CTE + """
SELECT operation_id, count(*) AS line_count, min(transaction_dt) AS first_dt
FROM accepted_txns
WHERE operation_id IS NOT NULL
  AND operation_id NOT IN (SELECT operation_id FROM payment_txns WHERE operation_id IS NOT NULL)
GROUP BY operation_id
"""

CSV_BATCH_SCAN_SQL = r"""
WITH lines AS (
  SELECT src_file, line_no, any_value(line) AS line FROM landing_lines GROUP BY src_file, line_no
), texts AS (
  SELECT src_file, line_no,
    CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM lines
)
SELECT src_file, line_no,
  CAST(CASE WHEN text = '' THEN 0 ELSE len(string_split(text, ',')) END AS INTEGER) AS n_fields,
  nullif(string_split(text, ',')[1], '') AS field_1, nullif(string_split(text, ',')[2], '') AS field_2,
  nullif(string_split(text, ',')[3], '') AS field_3, nullif(string_split(text, ',')[4], '') AS field_4,
  nullif(string_split(text, ',')[5], '') AS field_5, nullif(string_split(text, ',')[6], '') AS field_6,
  nullif(string_split(text, ',')[7], '') AS field_7, nullif(string_split(text, ',')[8], '') AS field_8,
  nullif(string_split(text, ',')[9], '') AS field_9
FROM texts
"""

# Staging after every delivered transaction file was staged (twice) next to
# payment_txns and the files of payment_txns were staged again: rows per file.
RESTAGE_BATCH_FILE_SQL = "WITH" + JUDGED_LINES_CTE + """
SELECT src_file, count(*) AS staged_rows FROM (
  SELECT src_file FROM payment_txns
  UNION ALL
  SELECT src_file FROM accepted_txns
) GROUP BY src_file
"""

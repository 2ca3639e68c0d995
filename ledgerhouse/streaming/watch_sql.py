"""Reference SQL for the streams that watch operations and value payments."""

STUCK_OPERATIONS_SQL = """
SELECT operation_id,
       min(transaction_dt) AS first_dt,
       max(transaction_dt) AS last_dt,
       coalesce(list_sort(list(DISTINCT status) FILTER (status IS NOT NULL)), []) AS statuses
FROM payment_txns
WHERE operation_id IS NOT NULL
GROUP BY operation_id
HAVING count(*) FILTER (status IN ('done', 'blocked', 'reversed')) = 0
   AND min(transaction_dt) <= (SELECT max(transaction_dt) FROM payment_txns) - INTERVAL 24 HOUR
"""

PAYMENTS_WITH_LIVE_RATE_SQL = """
WITH sent AS (
  SELECT src_file, src_line, operation_id, currency_code, amount, transaction_dt
  FROM payment_txns
  WHERE account_number_from <> -1
),
valued AS (
  SELECT s.*, r.currency_with_div AS rate
  FROM sent s JOIN fx_rates r
    ON r.currency_code = s.currency_code AND r.date_update = CAST(s.transaction_dt AS DATE)
  WHERE r.currency_code_with = '840' AND r.currency_with_div IS NOT NULL AND s.currency_code <> '840'
  UNION ALL
  SELECT s.*, CAST(1 AS DECIMAL(10,6)) FROM sent s WHERE s.currency_code = '840'
)
SELECT *, CAST(CAST(amount AS DECIMAL(20,0)) * rate AS DECIMAL(31,6)) AS amount_converted FROM valued
"""

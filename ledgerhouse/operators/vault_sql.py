"""Reference SQL (DuckDB dialect) for the vault loads, over ``payment_txns`` and ``fx_rates``.

The surrogate key is restated in SQL: each part as text, encoded ``N`` for
NULL or ``<length>:<text>``, joined with ``|``, and the first 15 hex digits of
its MD5 read as a BIGINT. Vault tables are written as CTEs for one load into
an empty vault stamped 2022-11-07.
"""

LOAD_DT = "TIMESTAMP '2022-11-07 00:00:00'"


def key_sql(*parts: str) -> str:
    """SQL of the surrogate key of the given text expressions."""
    encoded = " || '|' || ".join(
        f"(CASE WHEN ({p}) IS NULL THEN 'N' ELSE CAST(length({p}) AS VARCHAR) || ':' || ({p}) END)" for p in parts
    )
    return f"CAST('0x' || substr(md5({encoded}), 1, 15) AS BIGINT)"


def vault_ctes(
    transactions: str = "payment_txns", rates: str = "fx_rates", load_dt: str = LOAD_DT, prefix: str = ""
) -> str:
    """CTEs h_currency, s_currency_history, h_accounts, l_transactions and
    s_transaction_details (each name preceded by ``prefix``) for one load of
    the given staging relations into an empty vault."""
    p = prefix
    return f"""
{p}h_currency AS (
  SELECT DISTINCT {key_sql('c')} AS h_currency_pk, c AS currency_code, {load_dt} AS load_dt, 's3' AS load_src
  FROM (SELECT currency_code AS c FROM {rates} UNION ALL SELECT currency_code_with FROM {rates})
), {p}s_currency_history AS (
  SELECT DISTINCT
    {key_sql('r.currency_code', 'r.currency_code_with', "strftime(r.date_update, '%Y-%m-%d')")} AS hk_currency_hashdiff,
    a.h_currency_pk AS h_currency_pk, b.h_currency_pk AS h_currency_with_pk,
    r.currency_with_div AS currency_code_div, r.date_update, {load_dt} AS load_dt, 's3' AS load_src
  FROM {rates} r
  LEFT JOIN {p}h_currency a ON a.currency_code = r.currency_code
  LEFT JOIN {p}h_currency b ON b.currency_code = r.currency_code_with
), {p}h_accounts AS (
  SELECT DISTINCT {key_sql('a')} AS h_account_pk, a AS account_id, {load_dt} AS load_dt, 's3' AS load_src
  FROM (
    SELECT CAST(account_number_from AS VARCHAR) AS a FROM {transactions}
    WHERE account_number_from IS NOT NULL AND account_number_from <> -1
    UNION ALL SELECT CAST(account_number_to AS VARCHAR) FROM {transactions}
  )
), {p}l_transactions AS (
  SELECT DISTINCT t.operation_id, f.h_account_pk AS h_account_from_pk, o.h_account_pk AS h_account_to_pk,
         c.h_currency_pk, {load_dt} AS load_dt, 's3' AS load_src
  FROM {transactions} t
  JOIN {p}h_accounts f ON f.account_id = CAST(t.account_number_from AS VARCHAR)
  LEFT JOIN {p}h_accounts o ON o.account_id = CAST(t.account_number_to AS VARCHAR)
  LEFT JOIN {p}h_currency c ON c.currency_code = t.currency_code
), {p}s_transaction_details AS (
  SELECT DISTINCT {key_sql('operation_id', 'status')} AS hk_transaction_hashdiff, operation_id,
         transaction_type, amount, country, status, transaction_dt, {load_dt} AS load_dt, 's3' AS load_src
  FROM {transactions}
  WHERE account_number_from IS NOT NULL AND account_number_from <> -1
)"""


VAULT = vault_ctes()

HASH_KEYS_SQL = f"""
SELECT DISTINCT a AS account_id, {key_sql('a')} AS h_account_pk
FROM (SELECT CAST(account_number_from AS VARCHAR) AS a FROM payment_txns
      UNION ALL SELECT CAST(account_number_to AS VARCHAR) FROM payment_txns)
"""

HUB_CURRENCY_SQL = f"WITH {VAULT} SELECT * FROM h_currency"
HUB_ACCOUNTS_SQL = f"WITH {VAULT} SELECT * FROM h_accounts"
LINK_TRANSACTIONS_SQL = f"WITH {VAULT} SELECT * FROM l_transactions"
SAT_TRANSACTION_DETAILS_SQL = f"WITH {VAULT} SELECT * FROM s_transaction_details"
SAT_CURRENCY_HISTORY_SQL = f"WITH {VAULT} SELECT * FROM s_currency_history"

VAULT_LOAD_SQL = f"""
WITH {VAULT}
SELECT 'h_currency' AS table_name, count(*) AS rows_added FROM h_currency
UNION ALL SELECT 's_currency_history', count(*) FROM s_currency_history
UNION ALL SELECT 'h_accounts', count(*) FROM h_accounts
UNION ALL SELECT 'l_transactions', count(*) FROM l_transactions
UNION ALL SELECT 's_transaction_details', count(*) FROM s_transaction_details
"""

VAULT_SECOND_LOAD_SQL = f"""
WITH {VAULT}
SELECT 'h_currency' AS table_name, CAST(0 AS BIGINT) AS rows_added
UNION ALL SELECT 's_currency_history', 0
UNION ALL SELECT 'h_accounts', 0
UNION ALL SELECT 'l_transactions', count(*) FROM l_transactions WHERE operation_id IS NULL
UNION ALL SELECT 's_transaction_details', 0
"""

AUDIT_PRIMARY_KEYS_SQL = f"""
WITH {VAULT}
SELECT 'h_accounts' AS table_name, [account_id] AS key_parts, count(*) AS row_count
FROM h_accounts GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'h_currency', [currency_code], count(*) FROM h_currency GROUP BY currency_code HAVING count(*) > 1
UNION ALL
SELECT 'l_transactions', [operation_id], count(*) FROM l_transactions
GROUP BY operation_id HAVING count(*) > 1 OR operation_id IS NULL
UNION ALL
SELECT 's_transaction_details', [operation_id, status], count(*) FROM s_transaction_details
GROUP BY operation_id, status HAVING count(*) > 1
UNION ALL
SELECT 's_currency_history', [a.currency_code, b.currency_code, strftime(s.date_update, '%Y-%m-%d')], count(*)
FROM s_currency_history s
LEFT JOIN h_currency a ON a.h_currency_pk = s.h_currency_pk
LEFT JOIN h_currency b ON b.h_currency_pk = s.h_currency_with_pk
GROUP BY a.currency_code, b.currency_code, strftime(s.date_update, '%Y-%m-%d') HAVING count(*) > 1
"""

AUDIT_FOREIGN_KEYS_SQL = f"""
WITH {VAULT}
SELECT 'l_transactions' AS child_table, 'h_account_from_pk' AS child_column, 'h_accounts' AS parent_table,
       count(*) FILTER (WHERE h_account_from_pk IS NOT NULL
                        AND h_account_from_pk NOT IN (SELECT h_account_pk FROM h_accounts)) AS orphan_rows
FROM l_transactions
UNION ALL SELECT 'l_transactions', 'h_account_to_pk', 'h_accounts',
       count(*) FILTER (WHERE h_account_to_pk IS NOT NULL AND h_account_to_pk NOT IN (SELECT h_account_pk FROM h_accounts))
FROM l_transactions
UNION ALL SELECT 'l_transactions', 'h_currency_pk', 'h_currency',
       count(*) FILTER (WHERE h_currency_pk IS NOT NULL AND h_currency_pk NOT IN (SELECT h_currency_pk FROM h_currency))
FROM l_transactions
UNION ALL SELECT 's_transaction_details', 'operation_id', 'l_transactions',
       count(*) FILTER (WHERE operation_id IS NOT NULL
                        AND operation_id NOT IN (SELECT operation_id FROM l_transactions WHERE operation_id IS NOT NULL))
FROM s_transaction_details
UNION ALL SELECT 's_currency_history', 'h_currency_pk', 'h_currency',
       count(*) FILTER (WHERE h_currency_pk IS NOT NULL AND h_currency_pk NOT IN (SELECT h_currency_pk FROM h_currency))
FROM s_currency_history
UNION ALL SELECT 's_currency_history', 'h_currency_with_pk', 'h_currency',
       count(*) FILTER (WHERE h_currency_with_pk IS NOT NULL
                        AND h_currency_with_pk NOT IN (SELECT h_currency_pk FROM h_currency))
FROM s_currency_history
"""

LINK_WITHOUT_SATELLITE_SQL = f"""
WITH {VAULT}
SELECT l.operation_id, a.account_id AS account_id_from
FROM l_transactions l
LEFT JOIN h_accounts a ON a.h_account_pk = l.h_account_from_pk
WHERE l.operation_id IS NULL
   OR l.operation_id NOT IN (SELECT operation_id FROM s_transaction_details WHERE operation_id IS NOT NULL)
"""

TRANSACTION_DETAIL_VERSIONS_SQL = f"""
WITH details AS (
  SELECT operation_id, status, transaction_type, amount, country, transaction_dt,
         min(CAST(regexp_extract(src_file, 'transactions_batch_([0-9]+)[.]csv$', 1) AS INTEGER)) AS first_batch
  FROM payment_txns WHERE account_number_from IS NOT NULL AND account_number_from <> -1
  GROUP BY ALL
)
SELECT {key_sql('operation_id', 'status', 'transaction_type', 'CAST(amount AS VARCHAR)', 'country',
                'CAST(transaction_dt AS VARCHAR)')} AS hk_transaction_hashdiff,
       *, count(*) OVER (PARTITION BY operation_id, status) AS versions
FROM details
"""

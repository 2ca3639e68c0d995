"""Schemas, declared text lengths and table layouts of the warehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RATE_TYPE = DecimalType(10, 6)

# The nine fields of a transaction batch line, in file and table order.
TRANSACTION_FIELDS: list[tuple[str, object]] = [
    ("operation_id", StringType()),
    ("account_number_from", LongType()),
    ("account_number_to", LongType()),
    ("currency_code", StringType()),
    ("country", StringType()),
    ("status", StringType()),
    ("transaction_type", StringType()),
    ("amount", LongType()),
    ("transaction_dt", TimestampNTZType()),
]
TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]

# Field order of the delivered rate file, which differs from the table order.
CURRENCY_FILE_COLUMNS = ["currency_code", "currency_code_with", "date_update", "currency_with_div"]
CURRENCY_COLUMNS = ["date_update", "currency_code", "currency_code_with", "currency_with_div"]

# Declared VARCHAR lengths of the staging tables, in characters.
VARCHAR_LIMITS: dict[str, dict[str, int]] = {
    "transactions": {"currency_code": 3, "country": 20, "status": 20, "transaction_type": 30},
    "currencies": {"currency_code": 3, "currency_code_with": 3},
}

LANDING_SCHEMA = StructType(
    [
        StructField("src_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

PAYMENT_SCHEMA = StructType(
    [StructField(n, t) for n, t in TRANSACTION_FIELDS]
    + [StructField("src_file", StringType()), StructField("src_line", LongType())]
)

RATE_SCHEMA = StructType(
    [
        StructField("date_update", DateType()),
        StructField("currency_code", StringType()),
        StructField("currency_code_with", StringType()),
        StructField("currency_with_div", RATE_TYPE),
    ]
)

# Column lists of the catalog tables, in storage order (partition columns last).
STAGING_TRANSACTIONS_DDL = """
    operation_id STRING, account_number_from BIGINT, account_number_to BIGINT,
    currency_code STRING, country STRING, status STRING, transaction_type STRING,
    amount BIGINT, transaction_dt TIMESTAMP_NTZ, src_line BIGINT,
    transaction_date DATE, src_file STRING
"""
STAGING_TRANSACTIONS_COLUMNS = TRANSACTION_COLUMNS + ["src_line", "transaction_date", "src_file"]

STAGING_CURRENCIES_DDL = """
    currency_code STRING, currency_code_with STRING, currency_with_div DECIMAL(10,6),
    src_line BIGINT, date_update DATE, src_file STRING
"""
STAGING_CURRENCIES_COLUMNS = [
    "currency_code", "currency_code_with", "currency_with_div", "src_line", "date_update", "src_file",
]

REJECTS_DDL = "line_no BIGINT, line STRING, reason STRING, src_file STRING"
REJECTS_COLUMNS = ["line_no", "line", "reason", "src_file"]

AUDIT_DDL = "load_dt TIMESTAMP_NTZ, load_src STRING"

H_ACCOUNTS_COLUMNS = ["h_account_pk", "account_id", "load_dt", "load_src"]
H_CURRENCY_COLUMNS = ["h_currency_pk", "currency_code", "load_dt", "load_src"]
L_TRANSACTIONS_COLUMNS = [
    "operation_id", "h_account_from_pk", "h_account_to_pk", "h_currency_pk", "load_dt", "load_src",
]
S_TRANSACTION_DETAILS_COLUMNS = [
    "hk_transaction_hashdiff", "operation_id", "transaction_type", "amount", "country", "status",
    "transaction_dt", "load_dt", "load_src",
]
S_CURRENCY_HISTORY_COLUMNS = [
    "hk_currency_hashdiff", "h_currency_pk", "h_currency_with_pk", "currency_code_div", "date_update",
    "load_dt", "load_src",
]

# Vault tables: DDL, storage column order and the column each is bucketed by
# (None for tables that stay small: one row per currency or rate quote).
VAULT_TABLES: dict[str, tuple[str, list[str], str | None]] = {
    "h_currency": (
        "h_currency_pk BIGINT, currency_code STRING, " + AUDIT_DDL,
        H_CURRENCY_COLUMNS,
        None,
    ),
    "s_currency_history": (
        "hk_currency_hashdiff BIGINT, h_currency_pk BIGINT, h_currency_with_pk BIGINT, "
        "currency_code_div DECIMAL(10,6), date_update DATE, " + AUDIT_DDL,
        S_CURRENCY_HISTORY_COLUMNS,
        None,
    ),
    "h_accounts": (
        "h_account_pk BIGINT, account_id STRING, " + AUDIT_DDL,
        H_ACCOUNTS_COLUMNS,
        "h_account_pk",
    ),
    "l_transactions": (
        "operation_id STRING, h_account_from_pk BIGINT, h_account_to_pk BIGINT, "
        "h_currency_pk BIGINT, " + AUDIT_DDL,
        L_TRANSACTIONS_COLUMNS,
        "operation_id",
    ),
    "s_transaction_details": (
        "hk_transaction_hashdiff BIGINT, operation_id STRING, transaction_type STRING, "
        "amount BIGINT, country STRING, status STRING, transaction_dt TIMESTAMP_NTZ, " + AUDIT_DDL,
        S_TRANSACTION_DETAILS_COLUMNS,
        "operation_id",
    ),
}

# Mart tables kept next to the vault: unconverted daily aggregates (refreshed
# by day) and the daily totals a stream maintains.
DAILY_AGGREGATES_DDL = (
    "currency_code STRING, amount_sum DECIMAL(38,0), row_count BIGINT, operation_count BIGINT, "
    "amount_count BIGINT, sender_count BIGINT, date_update DATE"
)
DAILY_AGGREGATES_COLUMNS = [
    "currency_code", "amount_sum", "row_count", "operation_count", "amount_count", "sender_count", "date_update",
]
DAILY_TOTALS_DDL = (
    "date_update DATE, currency_code STRING, amount_sum DECIMAL(38,0), row_count BIGINT, operation_count BIGINT"
)
DAILY_TOTALS_COLUMNS = ["date_update", "currency_code", "amount_sum", "row_count", "operation_count"]

DAILY_USA_CURRENCIES_DDL = "currency_code STRING, date_update DATE"
DAILY_USA_CURRENCIES_COLUMNS = ["currency_code", "date_update"]

# What each loaded file can still add to later loads of the link; one row without accounts marks the file itself.
LOADED_FILES_DDL = (
    "operation_id STRING, account_number_from BIGINT, account_number_to BIGINT, currency_code STRING, src_file STRING"
)
LINK_FIELDS = ["operation_id", "account_number_from", "account_number_to", "currency_code"]

# Load order of the vault: each loader may read the tables loaded before it.
VAULT_LOAD_ORDER = ["h_currency", "s_currency_history", "h_accounts", "l_transactions", "s_transaction_details"]

SYSTEM_ACCOUNT = -1
DEFAULT_LOAD_SRC = "s3"
USA_COUNTRY = "usa"

"""Data-quality reports over staging and the vault.

Staging reports find what the typed tables or the vault would handle badly:
non-canonical operation ids, text longer than its declared column, rows
delivered twice, rate keys quoted twice. Vault audits re-check the declared
primary and foreign keys, which the storage format does not enforce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.vault import dealt_operations
from ledgerhouse.schemas import SYSTEM_ACCOUNT, TRANSACTION_COLUMNS, VARCHAR_LIMITS

CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def validate_operation_ids(transactions: DataFrame) -> DataFrame:
    """Operation ids that are NULL or not canonical lower-case UUID text.

    ``problem`` is 'null', 'upper_case' (canonical once lower-cased) or
    'malformed'; ``row_count`` counts the rows holding the value.
    """
    op = F.col("operation_id")
    suspect = transactions.where(op.isNull() | ~op.rlike(CANONICAL_UUID))
    counted = suspect.groupBy("operation_id").agg(F.count(F.lit(1)).alias("row_count"))
    problem = (
        F.when(op.isNull(), F.lit("null"))
        .when(F.lower(op).rlike(CANONICAL_UUID), F.lit("upper_case"))
        .otherwise(F.lit("malformed"))
    )
    return counted.select("operation_id", problem.alias("problem"), "row_count")


def _over_length(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """Values longer than their column limit, unpivoted in one scan of ``df``."""
    cells = F.array(
        *[
            F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"), F.lit(limit).alias("limit"))
            for column, limit in limits.items()
        ]
    )
    return (
        df.select(F.inline(cells))
        .where(F.length("value") > F.col("limit"))
        .select(F.lit(table).alias("table_name"), "column_name", "value")
    )


def varchar_length_check(transactions: DataFrame, currencies: DataFrame) -> DataFrame:
    """Staged text values longer than their declared VARCHAR length."""
    over = _over_length(transactions, "payment_txns", VARCHAR_LIMITS["transactions"]).unionByName(
        _over_length(currencies, "fx_rates", VARCHAR_LIMITS["currencies"])
    )
    return over.groupBy("table_name", "column_name", "value").agg(
        F.first(F.length("value")).alias("length"), F.count(F.lit(1)).alias("row_count")
    )


def duplicate_staging_rows(transactions: DataFrame) -> DataFrame:
    """Nine-field combinations delivered on more than one row, with ``copies``."""
    return (
        transactions.groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def status_corrections(transactions: DataFrame) -> DataFrame:
    """Operation statuses delivered with more than one payload.

    A correction (same operation and status, another amount, type, country or
    time) is stored under the same satellite key as the original when both
    arrive in one load, ignored when it arrives later, and summed twice by the
    mart. Counted payments only (known sender other than the system account),
    as the satellite keeps them. One row per (operation_id, status):
    ``payloads`` = distinct payloads, ``staged_rows`` = rows, and the smallest
    and largest amount. Every figure is an aggregate, so a huge group (such
    as all rows without an operation id) never has to fit in one task.
    """
    sender = F.col("account_number_from")
    counted = transactions.where(sender.isNotNull() & (sender != -1))
    payload = F.struct("transaction_type", "amount", "country", "transaction_dt")
    grouped = counted.groupBy("operation_id", "status").agg(
        F.count_distinct(payload).alias("payloads"),
        F.count(F.lit(1)).alias("staged_rows"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return grouped.where(F.col("payloads") > 1)


def rate_key_conflicts(currencies: DataFrame) -> DataFrame:
    """(day, code, code_with) keys quoted on more than one rate row."""
    return (
        currencies.groupBy("date_update", "currency_code", "currency_code_with")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("currency_with_div").alias("distinct_rates"),
        )
        .where(F.col("row_count") > 1)
    )


def _duplicate_keys(rows: DataFrame, table: str, parts: list[Column], null_key: Column | None = None) -> DataFrame:
    keyed = rows.select(*[p.cast("string").alias(f"_k{i}") for i, p in enumerate(parts)])
    names = [f"_k{i}" for i in range(len(parts))]
    counted = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("row_count"))
    violation = F.col("row_count") > 1
    if null_key is not None:
        violation = violation | null_key
    return counted.where(violation).select(
        F.lit(table).alias("table_name"), F.array(*names).alias("key_parts"), "row_count"
    )


def audit_primary_keys(
    h_accounts: DataFrame,
    h_currency: DataFrame,
    l_transactions: DataFrame,
    s_transaction_details: DataFrame,
    s_currency_history: DataFrame,
) -> DataFrame:
    """Business keys held by more than one vault row, and NULL surrogate keys.

    Keys are compared by business value; the rate satellite's codes come from
    the hub rows its keys point to.
    """
    codes = h_currency.select("h_currency_pk", "currency_code")
    rates = s_currency_history.join(
        codes.select(F.col("h_currency_pk"), F.col("currency_code").alias("_code")), "h_currency_pk", "left"
    ).join(
        codes.select(F.col("h_currency_pk").alias("h_currency_with_pk"), F.col("currency_code").alias("_with")),
        "h_currency_with_pk",
        "left",
    )
    audits = [
        _duplicate_keys(h_accounts, "h_accounts", [F.col("account_id")]),
        _duplicate_keys(h_currency, "h_currency", [F.col("currency_code")]),
        _duplicate_keys(
            l_transactions, "l_transactions", [F.col("operation_id")], null_key=F.col("_k0").isNull()
        ),
        _duplicate_keys(s_transaction_details, "s_transaction_details", [F.col("operation_id"), F.col("status")]),
        _duplicate_keys(
            rates,
            "s_currency_history",
            [F.col("_code"), F.col("_with"), F.date_format("date_update", "yyyy-MM-dd")],
        ),
    ]
    result = audits[0]
    for audit in audits[1:]:
        result = result.unionByName(audit)
    return result


def _orphans(child: DataFrame, column: str, parent: DataFrame, key: str, names: tuple[str, str, str]) -> DataFrame:
    # Child values are counted per distinct value first, so a value held by
    # many rows (the system account's key, say) is one row in the anti join.
    values = (
        child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").count()
    )
    parents = parent.select(F.col(key).alias("_v"))
    missing = values.join(parents, "_v", "left_anti")
    child_table, child_column, parent_table = names
    return missing.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("orphan_rows")).select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        "orphan_rows",
    )


def audit_foreign_keys(
    h_accounts: DataFrame,
    h_currency: DataFrame,
    l_transactions: DataFrame,
    s_transaction_details: DataFrame,
    s_currency_history: DataFrame,
) -> DataFrame:
    """Per declared reference: non-NULL child values that match no parent key."""
    refs = [
        (l_transactions, "h_account_from_pk", h_accounts, "h_account_pk", ("l_transactions", "h_account_from_pk", "h_accounts")),
        (l_transactions, "h_account_to_pk", h_accounts, "h_account_pk", ("l_transactions", "h_account_to_pk", "h_accounts")),
        (l_transactions, "h_currency_pk", h_currency, "h_currency_pk", ("l_transactions", "h_currency_pk", "h_currency")),
        (s_transaction_details, "operation_id", l_transactions, "operation_id", ("s_transaction_details", "operation_id", "l_transactions")),
        (s_currency_history, "h_currency_pk", h_currency, "h_currency_pk", ("s_currency_history", "h_currency_pk", "h_currency")),
        (s_currency_history, "h_currency_with_pk", h_currency, "h_currency_pk", ("s_currency_history", "h_currency_with_pk", "h_currency")),
    ]
    result = None
    for child, column, parent, key, names in refs:
        audit = _orphans(child, column, parent, key, names)
        result = audit if result is None else result.unionByName(audit)
    return result


def unmatched_details(s_transaction_details: DataFrame, transactions: DataFrame, buckets: int | None = None) -> DataFrame:
    """Transaction details that only the satellite or only staging holds, each once.

    ``found_in`` is 'vault' for details that a later version of their file took
    back, and 'staging' for corrections that the satellite ignored because it
    held their operation and status already. Staged rows of unknown senders and
    of the system account never reach the satellite and are left out.

    With the satellite's number of ``buckets``, staged rows are dealt out like it and meet its
    rows where those are stored. Rows without an operation id are compared apart.
    """
    payload = ["status", "transaction_type", "amount", "country", "transaction_dt"]
    details = ["operation_id", *payload]
    sender = F.col("account_number_from")
    counted = transactions.where(sender.isNotNull() & (sender != SYSTEM_ACCOUNT)).select(*details)
    stored = s_transaction_details.select(*details)

    staged = dealt_operations(counted, buckets).distinct().select(*[F.col(c).alias(f"_{c}") for c in details])
    # One distinct payload of two, NULLs alike; as a plain comparison it would become part of the join key.
    payloads = F.array(F.struct(*payload), F.struct(*[F.col(f"_{c}").alias(c) for c in payload]))
    same = (F.col("operation_id") == F.col("_operation_id")) & (F.size(F.array_distinct(payloads)) == 1)
    in_vault = F.col("operation_id").isNotNull()
    known = (
        stored.where(in_vault)
        .distinct()
        .join(staged, same, "full_outer")
        .where(F.col("operation_id").isNull() | F.col("_operation_id").isNull())
        .select(
            *[F.when(in_vault, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in details],
            F.when(in_vault, "vault").otherwise("staging").alias("found_in"),
        )
    )
    no_id = F.col("operation_id").isNull()
    places = stored.where(no_id).withColumn("found_in", F.lit("vault")).unionByName(
        counted.where(no_id).withColumn("found_in", F.lit("staging"))
    )
    unknown = places.groupBy(*details).agg(F.min("found_in").alias("found_in"), F.max("found_in").alias("_other"))
    return known.unionByName(unknown.where(F.col("found_in") == F.col("_other")).drop("_other"))

"""Insert-only loaders of the Data Vault.

Every loader has the same shape: project the business keys from staging,
compute surrogate keys, remove duplicate rows, keep keys the target does not
hold yet (anti join), stamp ``load_dt`` / ``load_src``. Each returns the rows
to append; :class:`ledgerhouse.plans.warehouse.Warehouse` does the writing.

Semantics kept on purpose:

* Deduplication covers the whole row and the anti join sees only earlier
  loads, so one key with two payloads arriving in the same load is stored
  twice (the key audit reports it), and a later correction of a known key is
  ignored.
* A NULL business value gets the fixed key of NULL in hubs and satellites,
  but lookups use ``=``, so NULL never resolves to a hub row.
* The system account ``-1`` enters the account hub only as a receiver; once
  there, its operations as sender are linked, but never get satellite rows.
* A NULL operation id never equals a stored one, so its link rows are appended
  again by every load.

Scale notes: candidates are deduplicated before any join (map-side partial
aggregation collapses repeats), rows without an operation id are split off at
the scan instead of landing in one hot partition of an anti join, account keys
are computed rather than looked up, and the large targets are bucketed by their
anti-join key so the stored side is read without a shuffle. Links and details are both
bucketed by operation id. Their loaders deal rows out by it once, at the start, or take rows that
were dealt out for both: repeats, stored keys and the write find them where they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.keys import account_text, audit_columns, hash_key
from ledgerhouse.schemas import (
    DEFAULT_LOAD_SRC,
    H_ACCOUNTS_COLUMNS,
    H_CURRENCY_COLUMNS,
    L_TRANSACTIONS_COLUMNS,
    LINK_FIELDS,
    S_CURRENCY_HISTORY_COLUMNS,
    S_TRANSACTION_DETAILS_COLUMNS,
    SYSTEM_ACCOUNT,
)
from ledgerhouse.session import stored as kept

LoadTime = dt.datetime | str | None


def _new_keys(candidates: DataFrame, target: DataFrame, key: str, *values: str) -> DataFrame:
    """Candidates that the target does not hold, by ``key`` and the business ``values`` it was hashed from.

    The key alone decides where rows meet, so a target bucketed by it is not
    shuffled; the values tell apart what happens to share a hash.
    """
    stored = target.where(F.col(key).isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in (key, *values)])
    same = F.col(key) == F.col(f"_{key}")
    for value in values:
        # One distinct value of two, NULLs alike; as a plain comparison it would become part of the join key.
        same &= F.size(F.array_distinct(F.array(value, f"_{value}"))) == 1
    return candidates.join(stored, same, "left_anti")


def dealt_operations(rows: DataFrame, buckets: int | None) -> DataFrame:
    """Rows with an operation id, in one task for each bucket of it, or where they are without ``buckets``.

    An operation's rows are much alike. Side by side they compress to little more than one of
    them, so they are brought together before they are sent.
    """
    known = rows.where("operation_id is not null")
    return known.sortWithinPartitions("operation_id").repartition(buckets, "operation_id") if buckets else known


def _stamp(rows: DataFrame, columns: list[str], load_dt: LoadTime, load_src: str) -> DataFrame:
    return rows.withColumns(audit_columns(load_dt, load_src)).select(*columns)


def hub_currency_rows(
    currencies: DataFrame, hub: DataFrame, load_dt: LoadTime = None, load_src: str = DEFAULT_LOAD_SRC
) -> DataFrame:
    """New currency hub rows: every code quoted on either side of a rate pair."""
    codes = (
        currencies.select(F.explode(F.array("currency_code", "currency_code_with")).alias("currency_code"))
        .distinct()
        .withColumn("h_currency_pk", hash_key("currency_code"))
    )
    return _stamp(_new_keys(codes, hub, "h_currency_pk", "currency_code"), H_CURRENCY_COLUMNS, load_dt, load_src)


def hub_account_rows(
    transactions: DataFrame, hub: DataFrame, load_dt: LoadTime = None, load_src: str = DEFAULT_LOAD_SRC
) -> DataFrame:
    """New account hub rows: senders other than the system account, every receiver.

    Both roles are unpivoted from one scan of staging; a NULL receiver gives
    the hub row with a NULL ``account_id``.
    """
    sender = F.col("account_number_from")
    roles = transactions.select(
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("is_sender"), sender.alias("account")),
                F.struct(F.lit(False).alias("is_sender"), F.col("account_number_to").alias("account")),
            )
        )
    )
    accounts = (
        roles.where(~F.col("is_sender") | (F.col("account").isNotNull() & (F.col("account") != SYSTEM_ACCOUNT)))
        .select(account_text("account").alias("account_id"))
        .distinct()
        .withColumn("h_account_pk", hash_key("account_id"))
    )
    return _stamp(_new_keys(accounts, hub, "h_account_pk", "account_id"), H_ACCOUNTS_COLUMNS, load_dt, load_src)


def _resolve(rows: DataFrame, absent: DataFrame, number: str, out: str) -> DataFrame:
    """Attach the account hub key of ``number``; NULL when it is NULL or among the ``absent`` accounts."""
    known = F.col("_absent").isNull() & F.col(number).isNotNull()
    joined = rows.join(absent.select(F.col("account_id").alias("_absent")), account_text(number) == F.col("_absent"), "left")
    return joined.withColumn(out, F.when(known, hash_key(account_text(number)))).drop("_absent")


def link_transaction_rows(
    transactions: DataFrame,
    hub_accounts: DataFrame,
    hub_currency: DataFrame,
    link: DataFrame,
    load_dt: LoadTime = None,
    load_src: str = DEFAULT_LOAD_SRC,
    buckets: int | None = None,
    dealt: DataFrame | None = None,
) -> DataFrame:
    """New link rows: operation, sender, receiver and currency hub keys.

    Only operations whose sender resolves to an account hub row are linked,
    and only operation ids the link does not hold yet (NULL ids always). With
    ``buckets``, the rows come dealt out as the link stores them; ``dealt`` gives the result
    of :func:`dealt_operations` for ``transactions`` if there is one already.
    """
    candidates = transactions.select(*LINK_FIELDS)
    op = F.col("operation_id")
    known = (dealt.select(*LINK_FIELDS) if dealt is not None else dealt_operations(candidates, buckets)).distinct()
    unseen = _new_keys(known, link, "operation_id")
    # A hub key is the hash of its account, so only accounts that the hub lacks
    # need looking up: few, as the hub is loaded first.
    accounts = transactions.select(
        F.explode(F.array(account_text("account_number_from"), account_text("account_number_to"))).alias("account_id")
    )
    accounts = accounts.where(F.col("account_id").isNotNull()).distinct().withColumn("h_account_pk", hash_key("account_id"))
    # Stored, so that their size is known before the operations would be shuffled to meet them.
    absent = kept(_new_keys(accounts, hub_accounts, "h_account_pk", "account_id").select("account_id"), "absent_accounts")
    currency_keys = hub_currency.where(F.col("currency_code").isNotNull()).select("currency_code", "h_currency_pk")

    def resolved(rows: DataFrame) -> DataFrame:
        with_from = _resolve(rows, absent, "account_number_from", "h_account_from_pk")
        with_from = with_from.where(F.col("h_account_from_pk").isNotNull())
        with_to = _resolve(with_from, absent, "account_number_to", "h_account_to_pk")
        with_currency = with_to.join(currency_keys, "currency_code", "left")
        return with_currency.select("operation_id", "h_account_from_pk", "h_account_to_pk", "h_currency_pk").distinct()

    rows = resolved(unseen).unionByName(resolved(candidates.where(op.isNull()).distinct()))
    return _stamp(rows, L_TRANSACTIONS_COLUMNS, load_dt, load_src)


def sat_transaction_rows(
    transactions: DataFrame,
    sat: DataFrame,
    load_dt: LoadTime = None,
    load_src: str = DEFAULT_LOAD_SRC,
    key_columns: Sequence[str] = ("operation_id", "status"),
    buckets: int | None = None,
    dealt: DataFrame | None = None,
) -> DataFrame:
    """New transaction satellite rows keyed by ``key_columns``.

    Senders must be known and other than the system account; each distinct
    payload of an unseen key is stored. With (operation_id, status) as the key a
    later correction of a stored status is ignored; with all detail columns
    it is stored as a further version. One satellite needs one choice of key. ``buckets``
    and ``dealt`` are those of :func:`link_transaction_rows`.
    """
    sender = F.col("account_number_from")
    op = F.col("operation_id")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.where(sender.isNotNull() & (sender != SYSTEM_ACCOUNT)).select(
            "operation_id", "status", "transaction_type", "amount", "country", "transaction_dt"
        )

    key = hash_key(*key_columns)
    # Rows without an operation id share one key per status, which would make
    # those keys hot in a shuffled anti join. They are split off at the scan
    # and checked against the few stored keys of such rows instead.
    known = counted(dealt) if dealt is not None else dealt_operations(counted(transactions), buckets)
    known = known.distinct().withColumn("hk_transaction_hashdiff", key)
    unknown = counted(transactions).where(op.isNull()).distinct().withColumn("hk_transaction_hashdiff", key)
    stored_unknown = sat.where(op.isNull()).select("hk_transaction_hashdiff").distinct()
    # Stored keys are looked for within their operation, where the satellite keeps them.
    place = "operation_id" if "operation_id" in key_columns else "hk_transaction_hashdiff"
    rows = _new_keys(known, sat, place, *[c for c in key_columns if c != place]).unionByName(
        unknown.join(stored_unknown, "hk_transaction_hashdiff", "left_anti")
    )
    return _stamp(rows, S_TRANSACTION_DETAILS_COLUMNS, load_dt, load_src)


def sat_currency_rows(
    currencies: DataFrame,
    hub_currency: DataFrame,
    sat: DataFrame,
    load_dt: LoadTime = None,
    load_src: str = DEFAULT_LOAD_SRC,
) -> DataFrame:
    """New rate satellite rows keyed by (code, code_with, day).

    Each distinct quote of an unseen key is stored with the hub keys of both
    codes (NULL for a NULL or unknown code); a revised quote of a stored key
    is ignored.
    """
    quotes = (
        currencies.select("currency_code", "currency_code_with", "date_update", "currency_with_div")
        .distinct()
        .withColumn(
            "hk_currency_hashdiff",
            hash_key("currency_code", "currency_code_with", F.date_format("date_update", "yyyy-MM-dd")),
        )
    )
    unseen = _new_keys(quotes, sat, "hk_currency_hashdiff", "date_update")
    hub = hub_currency.where(F.col("currency_code").isNotNull()).select("currency_code", "h_currency_pk")
    with_code = unseen.join(hub, "currency_code", "left")
    with_pair = with_code.join(
        hub.select(
            F.col("currency_code").alias("currency_code_with"), F.col("h_currency_pk").alias("h_currency_with_pk")
        ),
        "currency_code_with",
        "left",
    )
    rows = with_pair.select(
        "hk_currency_hashdiff",
        "h_currency_pk",
        "h_currency_with_pk",
        F.col("currency_with_div").alias("currency_code_div"),
        "date_update",
    )
    return _stamp(rows, S_CURRENCY_HISTORY_COLUMNS, load_dt, load_src)


def detail_versions(sat: DataFrame) -> DataFrame:
    """Stored transaction details with ``versions``, the rows that share their operation id and status.

    Rows without an operation id may be many; they are counted before they meet
    their count, not gathered in one place.
    """
    same = Window.partitionBy("operation_id", "status")
    known = sat.where("operation_id is not null").withColumn("versions", F.count(F.lit(1)).over(same))
    unknown = sat.where("operation_id is null")
    counts = unknown.groupBy(F.col("status").alias("_status")).agg(F.count(F.lit(1)).alias("versions"))
    counted = unknown.join(counts, F.col("status").eqNullSafe(F.col("_status"))).drop("_status")
    return known.unionByName(counted)

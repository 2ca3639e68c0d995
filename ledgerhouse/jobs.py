"""Runnable jobs over a folder of staged tables.

Each job takes a session and the folder holding ``payment_txns``,
``fx_rates`` and ``landing_lines`` (Parquet) and returns its result as a
DataFrame. Jobs that store tables create a fresh warehouse under the session's
shared folder (``spark.checkpoint.dir``, else the warehouse directory) and
return DataFrames that read those tables back.

Imports of the October deliveries are stamped ``IMPORT_LOAD_DT``; the
follow-up import of the newly landed files ``FOLLOW_UP_LOAD_DT``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators import mart, patterns, profiles, quality, turnover, vault
from ledgerhouse.operators.cross_rates import cross_rates
from ledgerhouse.plans.refresh import DailyMartStore
from ledgerhouse.plans.summaries import DailySummaries
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.schemas import TRANSACTION_COLUMNS
from ledgerhouse.session import run_folder
from ledgerhouse.sources import landing as lines
from ledgerhouse.sources import tables
from ledgerhouse.streaming.hubs import start_account_hub
from ledgerhouse.streaming.ingest import start_landing_ingest
from ledgerhouse.streaming.live_rates import VALUED_SCHEMA, start_live_valuation
from ledgerhouse.streaming.stuck import start_stuck_watch
from ledgerhouse.streaming.stuck import stuck_operations as reported_operations
from ledgerhouse.streaming.totals import start_daily_totals

IMPORT_LOAD_DT = "2022-11-07 00:00:00"
FOLLOW_UP_LOAD_DT = "2022-11-08 00:00:00"
EXPLICIT_BASE = "978"
LIVE_BASE = "840"
DASHBOARD_WEEK = ("2022-10-10", "2022-10-16")
REPORT_MONTH = ("2022-10-01", "2022-10-31")
BATCH_FILES = range(1, 11)
# Argument order of the vault audits.
_AUDIT_ORDER = ["h_accounts", "h_currency", "l_transactions", "s_transaction_details", "s_currency_history"]

COUNTS_SCHEMA = "table_name string, rows_added bigint"


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a fresh folder."""
    root, name = run_folder(spark, label)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return Warehouse(spark, root, name=name, buckets=buckets).create()


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def staged_warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """A warehouse whose staging holds payment_txns and fx_rates."""
    wh = new_warehouse(spark, label)
    wh.stage_currencies(tables.rates(spark, data_dir))
    wh.stage_transactions(tables.payments(spark, data_dir))
    return wh


def _staged_lines(staged: DataFrame) -> DataFrame:
    return staged.select("src_file", F.col("src_line").alias("line_no"), *TRANSACTION_COLUMNS)


# --------------------------------------------------------------- delivered lines
def csv_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines split into verbatim fields, before typing."""
    return lines.raw_fields(tables.landing(spark, data_dir))


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: accepted, rejected and ignored line counts."""
    return lines.file_report(lines.judge_lines(tables.landing(spark, data_dir)))


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage delivered transaction lines; returns the staged rows read back."""
    wh = new_warehouse(spark, "stage_transactions")
    wh.stage_landing(tables.landing(spark, data_dir))
    return _staged_lines(wh.transactions())


def stage_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered rate file; returns the staged rows read back."""
    wh = new_warehouse(spark, "stage_currencies")
    wh.stage_landing(tables.landing(spark, data_dir))
    return wh.currencies().select(
        "src_file", F.col("src_line").alias("line_no"), "date_update", "currency_code", "currency_code_with",
        "currency_with_div",
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage delivered lines; returns the quarantine read back."""
    wh = new_warehouse(spark, "load_rejects")
    wh.stage_landing(tables.landing(spark, data_dir))
    return wh.rejects().select("src_file", "line_no", "line", "reason")


def refresh_days_for_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart days each delivered batch file touches."""
    judged = lines.judge_lines(tables.landing(spark, data_dir))
    return profiles.refresh_days(lines.accepted_transactions(judged))


def new_landing_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered operations that staging has never seen."""
    judged = lines.judge_lines(tables.landing(spark, data_dir))
    return profiles.new_landing_operations(lines.accepted_transactions(judged), tables.payments(spark, data_dir))


def restage_batch_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage delivered files twice and staged files again: no file counts twice."""
    wh = new_warehouse(spark, "restage_batch_file")
    payments = tables.payments(spark, data_dir)
    wh.stage_transactions(payments)
    delivered = tables.landing(spark, data_dir)
    wh.stage_landing(delivered)
    wh.stage_landing(delivered)
    wh.stage_transactions(payments)
    return wh.transactions().groupBy("src_file").agg(F.count(F.lit(1)).alias("staged_rows"))


def staging_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage payment rows by day; report each day partition read back."""
    wh = new_warehouse(spark, "staging_partitioned_write")
    wh.stage_transactions(tables.payments(spark, data_dir))
    return wh.transactions().groupBy(F.col("transaction_date").alias("date_update")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage delivered lines as a checkpointed stream, run twice (restart)."""
    wh = new_warehouse(spark, "incremental_ingest")
    checkpoint = f"{wh.root}/checkpoints/landing"
    for _ in range(2):
        query = start_landing_ingest(spark, tables.stream_path(data_dir, tables.LANDING), wh, checkpoint)
        query.awaitTermination()
    wh.refresh()
    return _staged_lines(wh.transactions())


# ----------------------------------------------------------------------- staging
def validate_operation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation ids that are NULL or not canonical lower-case UUIDs, which split or lose operations in the vault."""
    return quality.validate_operation_ids(tables.payments(spark, data_dir))


def varchar_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged text longer than its declared column, which typed staging cannot hold."""
    return quality.varchar_length_check(tables.payments(spark, data_dir), tables.rates(spark, data_dir))


def duplicate_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, which the mart counts every time and the vault keeps once."""
    return quality.duplicate_staging_rows(tables.payments(spark, data_dir))


def status_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation statuses delivered with more than one payload."""
    return quality.status_corrections(tables.payments(spark, data_dir))


def rate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs quoted twice on one day, which multiply mart totals and are stored once in the vault."""
    return quality.rate_key_conflicts(tables.rates(spark, data_dir))


def sentinel_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations involving the system account, which the vault and the mart treat differently."""
    return profiles.sentinel_operations(tables.payments(spark, data_dir))


def late_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived after newer rows, whose days need a refresh."""
    return profiles.late_batch_rows(tables.payments(spark, data_dir))


def rate_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote day, how many pairs and codes have a usable rate."""
    return profiles.rate_coverage_by_day(tables.rates(spark, data_dir))


def hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surrogate key of every account number, as hubs and links use it."""
    return profiles.account_keys(tables.payments(spark, data_dir))


def unknown_currency_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked payments whose currency no load can resolve to a hub key."""
    return profiles.unknown_currency_operations(tables.payments(spark, data_dir), tables.rates(spark, data_dir))


# -------------------------------------------------------------------------- mart
def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily multi-currency mart (flagship)."""
    return mart.global_metrics(tables.payments(spark, data_dir), tables.rates(spark, data_dir))


def global_metrics_explicit_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart converted into a given base currency."""
    return mart.global_metrics(tables.payments(spark, data_dir), tables.rates(spark, data_dir), base=EXPLICIT_BASE)


def approx_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart with approximate distinct sender counts."""
    return mart.global_metrics(tables.payments(spark, data_dir), tables.rates(spark, data_dir), approximate=True)


def approx_senders_per_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct senders per currency over all history."""
    return mart.senders_per_currency(tables.payments(spark, data_dir))


def base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base currency the mart converts into."""
    return mart.base_currency(tables.payments(spark, data_dir), tables.rates(spark, data_dir))


def usa_currency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for the base currency."""
    return mart.usa_currency_codes(tables.payments(spark, data_dir), tables.rates(spark, data_dir))


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates into the base currency on the newest quote day."""
    payments, rates = tables.payments(spark, data_dir), tables.rates(spark, data_dir)
    return mart.latest_rates(rates, mart.base_currency(payments, rates))


def transactions_with_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted payment with its latest rate and exact converted amount."""
    return mart.transactions_with_rate(tables.payments(spark, data_dir), tables.rates(spark, data_dir))


def daily_currency_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unconverted daily figures per currency, as the stored mart keeps them."""
    return mart.daily_currency_aggregates(tables.payments(spark, data_dir))


def unrated_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment currencies the mart cannot convert, counted unconverted."""
    return mart.unrated_currencies(tables.payments(spark, data_dir), tables.rates(spark, data_dir))


def global_metrics_for_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart for one dashboard week, reading only that week's staged days."""
    wh = staged_warehouse(spark, data_dir, "global_metrics_for_days")
    first, last = DASHBOARD_WEEK
    return mart.global_metrics_for_days(wh.transactions(), wh.currencies(), first, last)


def global_metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart view, stage the delivered files, read the view."""
    wh = staged_warehouse(spark, data_dir, "global_metrics_view")
    view = wh.publish_metrics_view()
    wh.stage_landing(tables.landing(spark, data_dir))
    return spark.table(view)


def mart_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored mart, stage delivered files, refresh the touched days."""
    wh = staged_warehouse(spark, data_dir, "mart_daily_refresh")
    store = DailyMartStore(wh)
    store.build(wh.transactions())
    delivered = tables.landing(spark, data_dir)
    files = [row.src_file for row in delivered.select("src_file").distinct().collect()]
    before = wh.staged_days(files)
    wh.stage_landing(delivered)
    store.refresh(wh.transactions(), before | wh.staged_days(files))
    return store.read(wh.currencies())


def streaming_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals maintained from a stream of payment rows, run twice (restart)."""
    wh = new_warehouse(spark, "streaming_daily_totals")
    for _ in range(2):
        start_daily_totals(
            spark, tables.stream_path(data_dir, tables.PAYMENTS), wh, f"{wh.root}/checkpoints/totals"
        ).awaitTermination()
    wh.refresh()
    return wh.vault("daily_currency_totals")


# ------------------------------------------------------------------------- vault
def hub_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the currency hub from the rate pairs into an empty vault."""
    wh = new_warehouse(spark, "hub_currency")
    wh.append_vault(
        "h_currency", vault.hub_currency_rows(tables.rates(spark, data_dir), wh.vault("h_currency"), IMPORT_LOAD_DT)
    )
    return wh.vault("h_currency")


def hub_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account hub from the payments into an empty vault."""
    wh = new_warehouse(spark, "hub_accounts")
    wh.append_vault(
        "h_accounts",
        vault.hub_account_rows(tables.payments(spark, data_dir), wh.vault("h_accounts"), IMPORT_LOAD_DT),
    )
    return wh.vault("h_accounts")


def sat_currency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the currency hub, then the rate satellite, into an empty vault."""
    wh = new_warehouse(spark, "sat_currency_history")
    rates = tables.rates(spark, data_dir)
    wh.append_vault("h_currency", vault.hub_currency_rows(rates, wh.vault("h_currency"), IMPORT_LOAD_DT))
    wh.append_vault(
        "s_currency_history",
        vault.sat_currency_rows(rates, wh.vault("h_currency"), wh.vault("s_currency_history"), IMPORT_LOAD_DT),
    )
    return wh.vault("s_currency_history")


def link_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both hubs, then the transaction link, into an empty vault."""
    wh = new_warehouse(spark, "link_transactions")
    payments, rates = tables.payments(spark, data_dir), tables.rates(spark, data_dir)
    wh.append_vault("h_currency", vault.hub_currency_rows(rates, wh.vault("h_currency"), IMPORT_LOAD_DT))
    wh.append_vault("h_accounts", vault.hub_account_rows(payments, wh.vault("h_accounts"), IMPORT_LOAD_DT))
    wh.append_vault(
        "l_transactions",
        vault.link_transaction_rows(
            payments, wh.vault("h_accounts"), wh.vault("h_currency"), wh.vault("l_transactions"), IMPORT_LOAD_DT, buckets=wh.buckets
        ),
        dealt=True,
    )
    return wh.vault("l_transactions")


def sat_transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction satellite into an empty vault."""
    wh = new_warehouse(spark, "sat_transaction_details")
    wh.append_vault(
        "s_transaction_details",
        vault.sat_transaction_rows(
            tables.payments(spark, data_dir), wh.vault("s_transaction_details"), IMPORT_LOAD_DT, buckets=wh.buckets
        ),
        dealt=True,
    )
    return wh.vault("s_transaction_details")


def _loaded_vault(spark: SparkSession, data_dir: str, label: str) -> tuple[Warehouse, list[tuple[str, int]]]:
    wh = new_warehouse(spark, label)
    counts = wh.load_vault(
        IMPORT_LOAD_DT, transactions=tables.payments(spark, data_dir), currencies=tables.rates(spark, data_dir)
    )
    return wh, counts


def vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five vault tables from staging; rows added per table."""
    _, counts = _loaded_vault(spark, data_dir, "vault_load")
    return _counts(spark, counts)


def vault_second_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault twice over unchanged staging; rows the second load adds."""
    wh, _ = _loaded_vault(spark, data_dir, "vault_second_load")
    counts = wh.load_vault(
        IMPORT_LOAD_DT, transactions=tables.payments(spark, data_dir), currencies=tables.rates(spark, data_dir)
    )
    return _counts(spark, counts)


def vault_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault, stage the delivered files, load again; rows added again."""
    wh = staged_warehouse(spark, data_dir, "vault_incremental_load")
    wh.load_vault(IMPORT_LOAD_DT)
    wh.stage_landing(tables.landing(spark, data_dir))
    return _counts(spark, wh.load_vault(FOLLOW_UP_LOAD_DT))


def vault_load_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rates, then stage and load the vault batch file by batch file."""
    wh = new_warehouse(spark, "vault_load_by_batch")
    wh.stage_currencies(tables.rates(spark, data_dir))
    payments = tables.payments(spark, data_dir)
    batch = F.regexp_extract("src_file", profiles.BATCH_NUMBER, 1)
    rows = []
    for step in BATCH_FILES:
        wh.stage_transactions(payments.where(batch == str(step)))
        rows += [(step, table, added) for table, added in wh.load_vault(IMPORT_LOAD_DT)]
    return spark.createDataFrame(rows, "step int, table_name string, rows_added bigint")


def transaction_detail_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction satellite batch by batch, keyed by all details, so that corrections are kept.

    Each row tells the first batch that brought it and how many versions its
    operation and status have.
    """
    wh = new_warehouse(spark, "transaction_detail_versions")
    table = "s_transaction_details"
    details = ["operation_id", "status", "transaction_type", "amount", "country", "transaction_dt"]
    payments = tables.payments(spark, data_dir)
    batch = F.regexp_extract("src_file", profiles.BATCH_NUMBER, 1)
    for step in BATCH_FILES:
        delivered = payments.where(batch == str(step))
        rows = vault.sat_transaction_rows(delivered, wh.vault(table), IMPORT_LOAD_DT, f"batch {step}", details, wh.buckets)
        wh.append_vault(table, rows, dealt=True)
    return vault.detail_versions(wh.vault(table)).select(
        "hk_transaction_hashdiff",
        *details,
        F.substring_index("load_src", " ", -1).cast("int").alias("first_batch"),
        "versions",
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole import: stage delivered files next to staging, then load the vault."""
    wh = staged_warehouse(spark, data_dir, "warehouse_load")
    staged = wh.stage_landing(tables.landing(spark, data_dir))
    counts = [
        ("staging_currencies", staged["staging_currencies"]),
        ("staging_transactions", staged["staging_transactions"]),
    ]
    return _counts(spark, counts + wh.load_vault(IMPORT_LOAD_DT))


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault, then report repeated business keys and NULL surrogate keys."""
    wh, _ = _loaded_vault(spark, data_dir, "audit_primary_keys")
    return quality.audit_primary_keys(*[wh.vault(t) for t in _AUDIT_ORDER])


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault, then count child keys that point at no parent row."""
    wh, _ = _loaded_vault(spark, data_dir, "audit_foreign_keys")
    return quality.audit_foreign_keys(*[wh.vault(t) for t in _AUDIT_ORDER])


def link_without_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault, then list linked operations that carry no details."""
    wh, _ = _loaded_vault(spark, data_dir, "link_without_satellite")
    return profiles.link_without_satellite(
        wh.vault("l_transactions"), wh.vault("s_transaction_details"), wh.vault("h_accounts")
    )


_OPERATION_TABLES = ("l_transactions", "s_transaction_details", "h_accounts", "h_currency")


def _operations(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    wh, _ = _loaded_vault(spark, data_dir, label)
    return turnover.current_operations(*[wh.vault(name) for name in _OPERATION_TABLES])


def _keyed_operations(spark: SparkSession, data_dir: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Operations with hub keys for accounts, and the hub that tells their ids."""
    wh, _ = _loaded_vault(spark, data_dir, label)
    return turnover.keyed_operations(*[wh.vault(name) for name in _OPERATION_TABLES]), wh.vault("h_accounts")


def operation_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault; every operation with its accounts, currency and latest status."""
    return _operations(spark, data_dir, "operation_current_state")


def settled_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault; completed operations per day and currency at that day's rate."""
    rates = tables.rates(spark, data_dir)
    base = mart.base_currency(tables.payments(spark, data_dir), rates)
    operations, _ = _keyed_operations(spark, data_dir, "settled_turnover")
    return turnover.settled_turnover(operations, rates, base)


def account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault; daily statement of every account per currency."""
    operations, accounts = _keyed_operations(spark, data_dir, "account_turnover")
    return turnover.with_account_ids(turnover.account_turnover(operations), accounts, "account_id")


def operation_status_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction satellite; operations in each status at the end of every day of the month."""
    return turnover.status_counts(sat_transaction_details(spark, data_dir), *REPORT_MONTH)


def likely_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault; completed payments that were probably made twice."""
    operations, accounts = _keyed_operations(spark, data_dir, "likely_double_payments")
    return turnover.with_account_ids(patterns.double_payments(operations), accounts, "account_id_from", "account_id_to")


def money_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault; money that returns to its sender within a day through up to three other accounts."""
    return patterns.returning_money(_operations(spark, data_dir, "money_returning"))


def _summaries(spark: SparkSession, data_dir: str, label: str) -> DailySummaries:
    wh = new_warehouse(spark, label)
    wh.stage_transactions(tables.payments(spark, data_dir))
    summaries = DailySummaries(wh)
    summaries.refresh()
    return summaries


def senders_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders of each week and month per currency, from stored daily summaries."""
    return _summaries(spark, data_dir, "senders_over_period").senders()


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile of amounts of each week and month per currency, from stored daily summaries."""
    return _summaries(spark, data_dir, "amount_quantiles").amounts()


def rates_through_third_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rate for every pair of currencies that quotes of the day connect."""
    return cross_rates(tables.rates(spark, data_dir))


def streaming_hub_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account hub kept from a stream of payment rows, run twice (restart)."""
    wh = new_warehouse(spark, "streaming_hub_accounts")
    for _ in range(2):
        start_account_hub(
            spark, tables.stream_path(data_dir, tables.PAYMENTS), wh, f"{wh.root}/checkpoints/hub", IMPORT_LOAD_DT
        ).awaitTermination()
    wh.refresh()
    return wh.vault("h_accounts")


def stuck_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations without a final status a day after their first row, watched from a stream, run twice (restart)."""
    wh = new_warehouse(spark, "stuck_operations")
    for _ in range(2):
        start_stuck_watch(
            spark, tables.stream_path(data_dir, tables.PAYMENTS), wh, f"{wh.root}/checkpoints/stuck"
        ).awaitTermination()
    return reported_operations(wh)


def payments_with_live_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments at the quote of their own day, from streams of payments and of quotes, run twice (restart)."""
    root, _ = run_folder(spark, "payments_with_live_rate")
    payments, quotes = (tables.stream_path(data_dir, name) for name in (tables.PAYMENTS, tables.RATES))
    for _ in range(2):
        start_live_valuation(spark, payments, quotes, f"{root}/valued", f"{root}/checkpoint", LIVE_BASE).awaitTermination()
    return spark.read.schema(VALUED_SCHEMA).parquet(f"{root}/valued")

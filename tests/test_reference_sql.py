"""Each job against reference SQL on DuckDB over the same tables."""

import os

import pytest

from ledgerhouse import jobs
from ledgerhouse.operators import mart_sql, quality_sql, turnover_sql, vault_sql
from ledgerhouse.plans import warehouse_sql
from ledgerhouse.sources import landing_sql
from ledgerhouse.streaming import watch_sql
from tests.compare import diff, duck_connection
from tests.conftest import data_root

CASES = {
    "csv_batch_scan": (jobs.csv_batch_scan, landing_sql.CSV_BATCH_SCAN_SQL),
    "ingest_file_report": (jobs.ingest_file_report, landing_sql.INGEST_FILE_REPORT_SQL),
    "stage_transactions": (jobs.stage_transactions, landing_sql.STAGE_TRANSACTIONS_SQL),
    "stage_currencies": (jobs.stage_currencies, landing_sql.STAGE_CURRENCIES_SQL),
    "load_rejects": (jobs.load_rejects, landing_sql.LOAD_REJECTS_SQL),
    "incremental_ingest": (jobs.incremental_ingest, landing_sql.STAGE_TRANSACTIONS_SQL),
    "refresh_days_for_batch": (jobs.refresh_days_for_batch, landing_sql.REFRESH_DAYS_FOR_BATCH_SQL),
    "new_landing_operations": (jobs.new_landing_operations, landing_sql.NEW_LANDING_OPERATIONS_SQL),
    "restage_batch_file": (jobs.restage_batch_file, landing_sql.RESTAGE_BATCH_FILE_SQL),
    "validate_operation_ids": (jobs.validate_operation_ids, quality_sql.VALIDATE_OPERATION_IDS_SQL),
    "varchar_length_check": (jobs.varchar_length_check, quality_sql.VARCHAR_LENGTH_CHECK_SQL),
    "duplicate_staging_rows": (jobs.duplicate_staging_rows, quality_sql.DUPLICATE_STAGING_ROWS_SQL),
    "rate_key_conflicts": (jobs.rate_key_conflicts, quality_sql.RATE_KEY_CONFLICTS_SQL),
    "status_corrections": (jobs.status_corrections, quality_sql.STATUS_CORRECTIONS_SQL),
    "rate_coverage_by_day": (jobs.rate_coverage_by_day, quality_sql.RATE_COVERAGE_BY_DAY_SQL),
    "sentinel_operations": (jobs.sentinel_operations, quality_sql.SENTINEL_OPERATIONS_SQL),
    "late_batch_rows": (jobs.late_batch_rows, quality_sql.LATE_BATCH_ROWS_SQL),
    "unknown_currency_operations": (jobs.unknown_currency_operations, quality_sql.UNKNOWN_CURRENCY_OPERATIONS_SQL),
    "global_metrics": (jobs.global_metrics, mart_sql.GLOBAL_METRICS_SQL),
    "global_metrics_explicit_base": (jobs.global_metrics_explicit_base, mart_sql.GLOBAL_METRICS_EXPLICIT_BASE_SQL),
    "global_metrics_for_days": (jobs.global_metrics_for_days, mart_sql.GLOBAL_METRICS_FOR_DAYS_SQL),
    "base_currency": (jobs.base_currency, mart_sql.BASE_CURRENCY_SQL),
    "usa_currency_codes": (jobs.usa_currency_codes, mart_sql.USA_CURRENCY_CODES_SQL),
    "latest_rates": (jobs.latest_rates, mart_sql.LATEST_RATES_SQL),
    "transactions_with_rate": (jobs.transactions_with_rate, mart_sql.TRANSACTIONS_WITH_RATE_SQL),
    "daily_currency_aggregates": (jobs.daily_currency_aggregates, mart_sql.DAILY_CURRENCY_AGGREGATES_SQL),
    "unrated_currencies": (jobs.unrated_currencies, mart_sql.UNRATED_CURRENCIES_SQL),
    "streaming_daily_totals": (jobs.streaming_daily_totals, mart_sql.STREAMING_DAILY_TOTALS_SQL),
    "stuck_operations": (jobs.stuck_operations, watch_sql.STUCK_OPERATIONS_SQL),
    "payments_with_live_rate": (jobs.payments_with_live_rate, watch_sql.PAYMENTS_WITH_LIVE_RATE_SQL),
    "hash_keys": (jobs.hash_keys, vault_sql.HASH_KEYS_SQL),
    "hub_currency": (jobs.hub_currency, vault_sql.HUB_CURRENCY_SQL),
    "hub_accounts": (jobs.hub_accounts, vault_sql.HUB_ACCOUNTS_SQL),
    "streaming_hub_accounts": (jobs.streaming_hub_accounts, vault_sql.HUB_ACCOUNTS_SQL),
    "link_transactions": (jobs.link_transactions, vault_sql.LINK_TRANSACTIONS_SQL),
    "sat_transaction_details": (jobs.sat_transaction_details, vault_sql.SAT_TRANSACTION_DETAILS_SQL),
    "sat_currency_history": (jobs.sat_currency_history, vault_sql.SAT_CURRENCY_HISTORY_SQL),
    "vault_load": (jobs.vault_load, vault_sql.VAULT_LOAD_SQL),
    "vault_second_load": (jobs.vault_second_load, vault_sql.VAULT_SECOND_LOAD_SQL),
    "audit_primary_keys": (jobs.audit_primary_keys, vault_sql.AUDIT_PRIMARY_KEYS_SQL),
    "audit_foreign_keys": (jobs.audit_foreign_keys, vault_sql.AUDIT_FOREIGN_KEYS_SQL),
    "link_without_satellite": (jobs.link_without_satellite, vault_sql.LINK_WITHOUT_SATELLITE_SQL),
    "operation_current_state": (jobs.operation_current_state, turnover_sql.OPERATION_CURRENT_STATE_SQL),
    "settled_turnover": (jobs.settled_turnover, turnover_sql.SETTLED_TURNOVER_SQL),
    "account_turnover": (jobs.account_turnover, turnover_sql.ACCOUNT_TURNOVER_SQL),
    "transaction_detail_versions": (jobs.transaction_detail_versions, vault_sql.TRANSACTION_DETAIL_VERSIONS_SQL),
    "staging_partitioned_write": (jobs.staging_partitioned_write, warehouse_sql.STAGING_PARTITIONED_WRITE_SQL),
    "global_metrics_view": (jobs.global_metrics_view, warehouse_sql.GLOBAL_METRICS_AFTER_DELIVERY_SQL),
    "mart_daily_refresh": (jobs.mart_daily_refresh, warehouse_sql.GLOBAL_METRICS_AFTER_DELIVERY_SQL),
    "warehouse_load": (jobs.warehouse_load, warehouse_sql.WAREHOUSE_LOAD_SQL),
    "vault_incremental_load": (jobs.vault_incremental_load, warehouse_sql.VAULT_INCREMENTAL_LOAD_SQL),
}

# The smallest scale, and the copy with NULLs, repeated rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    found = {}
    for folder in FOLDERS:
        path = os.path.join(data_root(), folder)
        if os.path.isdir(path):
            found[folder] = (path, duck_connection(path))
    return found


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, connections, name, folder):
    if folder not in connections:
        pytest.skip(f"{folder} is not present")
    path, con = connections[folder]
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, path).collect()]
    message = diff(got, con.sql(sql).fetchall())
    assert not message, message


def test_global_metrics_order(spark, small_dir):
    rows = jobs.global_metrics(spark, small_dir).collect()
    keys = [(r.date_update is None, r.date_update, r.currency_from is None, r.currency_from) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2], k[3] or ""))

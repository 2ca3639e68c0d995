"""Physical plans: no Python in the hot path, small sides broadcast, pruning."""

import io
import re
from contextlib import redirect_stdout

import pytest

from ledgerhouse import jobs
from ledgerhouse.operators import mart, vault
from ledgerhouse.operators.quality import unmatched_details
from ledgerhouse.plans import warehouse
from ledgerhouse.plans.history import DetailHistory
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.session import session_conf
from ledgerhouse.sources import tables


def _plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_mart_plan_is_jvm_only_with_broadcast_rates(spark, small_dir):
    plan = _plan(jobs.global_metrics(spark, small_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<operation_id:string,account_number_from:bigint,currency_code:string,amount:bigint,transaction_dt:timestamp_ntz>" in plan


def test_per_row_conversion_broadcasts_rates(spark, small_dir):
    plan = _plan(jobs.transactions_with_rate(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_week_reads_only_its_days(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir, name="plan_week", buckets=4).create()
    wh.stage_currencies(tables.rates(spark, small_dir))
    wh.stage_transactions(tables.payments(spark, small_dir))
    plan = _plan(mart.global_metrics_for_days(wh.transactions(), wh.currencies(), "2022-10-10", "2022-10-16"))
    assert re.search(r"PartitionFilters: \[isnotnull\(transaction_date#\d+\), \(transaction_date#\d+ >= 2022-10-10\)", plan)
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,usa)" in plan


def test_newest_rates_prune_rate_days(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir, name="plan_rates", buckets=4).create()
    wh.stage_currencies(tables.rates(spark, small_dir))
    plan = _plan(mart.latest_rates(wh.currencies(), "840"))
    assert re.search(r"PartitionFilters: \[isnotnull\(date_update#\d+\), \(date_update#\d+ = Subquery", plan)


def test_links_and_details_are_shuffled_once_by_bucket(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir, name="plan_vault", buckets=4).create()
    payments = tables.payments(spark, small_dir)
    link = vault.link_transaction_rows(
        payments, wh.vault("h_accounts"), wh.vault("h_currency"), wh.vault("l_transactions"), buckets=4
    )
    details = vault.sat_transaction_rows(payments, wh.vault("s_transaction_details"), buckets=4)
    for rows, key in ((link, "operation_id"), (details, "operation_id")):
        plan = _plan(rows)
        assert len(re.findall(rf"Arguments: hashpartitioning\({key}#\d+L?, 4\)", plan)) == 1
        # The others are those of rows without an operation id.
        assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) <= 3


def test_vault_files_hold_one_bucket_each(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir, name="bucket_files", buckets=4).create()
    wh.load_vault(transactions=tables.payments(spark, small_dir), currencies=tables.rates(spark, small_dir))
    for table in ("l_transactions", "s_transaction_details"):
        known = wh.vault(table).where("operation_id is not null")
        assert known.selectExpr("_metadata.file_name").distinct().count() <= 4


def test_staged_details_go_to_the_stored_ones(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir, name="plan_unmatched", buckets=4).create()
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = _plan(unmatched_details(wh.vault("s_transaction_details"), tables.payments(spark, small_dir), 4))
    # One shuffle of staged rows; the other is that of rows without an operation id, on both sides.
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 2


def test_files_stored_together_are_staged_without_a_shuffle(spark, small_dir, scratch_dir, monkeypatch):
    payments = tables.payments(spark, small_dir).coalesce(1)
    scattered = payments.repartition(8, "operation_id")
    monkeypatch.setattr(warehouse, "ROWS_WORTH_A_FILE", 20)
    assert warehouse.lie_together(payments, "src_file") and not warehouse.lie_together(scattered, "src_file", "transaction_dt")
    plans = []
    wh = Warehouse(spark, scratch_dir, name="plan_staging", buckets=4).create()
    monkeypatch.setattr(wh, "_stage", lambda rows, table, files: plans.append(_plan(rows)))
    wh.stage_transactions(payments)
    monkeypatch.setattr(warehouse, "ROWS_WORTH_A_FILE", 20_000)
    wh.stage_transactions(payments)
    assert ["REBALANCE" in plan for plan in plans] == [False, True]


@pytest.mark.parametrize("job", [jobs.likely_double_payments, jobs.account_turnover, jobs.settled_turnover])
def test_accounts_are_looked_up_for_results_only(spark, small_dir, job):
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = _plan(job(spark, small_dir))
    # Sender and receiver of the few operations with several link rows; all others go by their hub keys.
    assert len(re.findall(r"Arguments: hashpartitioning\(cast\(\w+#\d+L? as string\)", plan)) == 2


def test_details_of_one_day_are_noted_by_several_tasks(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir, name="plan_history", buckets=4).create()
    wh.stage_transactions(tables.payments(spark, small_dir).where("to_date(transaction_dt) = '2022-10-05'"))
    history = DetailHistory(wh)
    with session_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        history.start(0)
    events = spark.table(history.table)
    assert len(events.inputFiles()) > 1
    assert events.count() == history.periods().count() > 0

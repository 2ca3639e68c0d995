"""A complete import of small hand-written deliveries, checked against values
derived by hand. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerhouse.operators import mart, quality
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.sources.files import scan_delivered_files

RATES = """currency_code,currency_code_with,date_update,currency_with_div
978,840,2022-10-01,1.100000
036,840,2022-10-01,0.650000
978,840,2022-10-02,1.200000
840,978,2022-10-02,0.830000
978,826,2022-10-02,0.900000
"""

BATCH_1 = """operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt
00000000-0000-0000-0000-000000000001,1,2,840,usa,queued,transfer,1000,2022-10-01 09:00:00
00000000-0000-0000-0000-000000000001,1,2,840,usa,done,transfer,1000,2022-10-01 09:05:00
00000000-0000-0000-0000-000000000002,2,3,978,germany,done,transfer,500,2022-10-01 10:00:00
00000000-0000-0000-0000-000000000002,2,3,978,germany,done,transfer,500,2022-10-01 10:00:00
00000000-0000-0000-0000-000000000003,-1,4,978,germany,done,transfer,9999,2022-10-01 11:00:00
00000000-0000-0000-0000-000000000004,3,-1,978,germany,blocked,transfer,200,2022-10-01 23:59:59
"""

BATCH_2 = """operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt
00000000-0000-0000-0000-000000000002,2,3,978,germany,done,transfer,700,2022-10-02 00:00:00
00000000-0000-0000-0000-000000000005,1,3,036,australia,done,transfer,300,2022-10-02 08:00:00
00000000-0000-0000-0000-000000000006,5,1,999,nowhere,done,transfer,-50,2022-10-02 09:00:00
00000000-0000-0000-0000-000000000007,,6,840,usa,done,transfer,400,2022-10-02 10:00:00
00000000-0000-0000-0000-000000000008,6,,840,usa,done,transfer,,2022-10-02 11:00:00
not-a-uuid,1,2,840,usa,done,transfer,1,2022-10-02 12:00:00
00000000-0000-0000-0000-000000000009,1,2,840,usa,done,transfer,abc,2022-10-02 13:00:00
"""

LOAD_DT = "2024-02-01 00:00:00"

EXPECTED_METRICS = [
    (dt.date(2022, 10, 1), "840", Decimal("2000"), 2, 1000.0, 1),
    (dt.date(2022, 10, 1), "978", Decimal("1440"), 3, 400.0, 2),
    (dt.date(2022, 10, 2), "036", Decimal("300"), 1, 300.0, 1),
    (dt.date(2022, 10, 2), "840", None, 1, None, 1),
    (dt.date(2022, 10, 2), "978", Decimal("840"), 1, 700.0, 1),
    (dt.date(2022, 10, 2), "999", Decimal("-50"), 1, -50.0, 1),
]


def _deliver(folder):
    files = {"currencies_history.csv": RATES, "transactions_batch_1.csv": BATCH_1, "transactions_batch_2.csv": BATCH_2}
    paths = {}
    (folder / "drop_000").mkdir(parents=True)
    for name, text in files.items():
        path = folder / "drop_000" / name
        path.write_text(text)
        paths[name] = str(path)
    return paths


def _warehouse(spark, tmp_path, name):
    return Warehouse(spark, str(tmp_path / "warehouse"), name=name, buckets=4).create()


def _normalise(rows):
    return [
        (r[0], r[1], None if r[2] is None else r[2].normalize(), r[3], r[4], r[5]) for r in rows
    ]


def test_full_import(spark, tmp_path):
    paths = _deliver(tmp_path / "landing")
    wh = _warehouse(spark, tmp_path, "golden_full")
    staged = wh.stage_landing(scan_delivered_files(spark, list(paths.values())))
    assert staged == {"staging_currencies": 5, "staging_transactions": 11, "rejects": 5}
    reasons = sorted(r.reason for r in wh.rejects().collect())
    assert reasons == ["amount", "currency_code", "operation_id", "operation_id", "operation_id"]
    counts = dict(wh.load_vault(LOAD_DT))
    assert counts == {
        "h_currency": 4,
        "s_currency_history": 5,
        "h_accounts": 8,
        "l_transactions": 7,
        "s_transaction_details": 8,
    }
    links = {r.operation_id: r for r in wh.vault("l_transactions").collect()}
    assert "00000000-0000-0000-0000-000000000007" not in links
    assert links["00000000-0000-0000-0000-000000000006"].h_currency_pk is None
    assert links["00000000-0000-0000-0000-000000000008"].h_account_to_pk is None
    assert "00000000-0000-0000-0000-000000000003" in links
    audit = quality.audit_primary_keys(*[wh.vault(t) for t in
                                         ["h_accounts", "h_currency", "l_transactions", "s_transaction_details", "s_currency_history"]])
    assert [(r.table_name, r.key_parts, r.row_count) for r in audit.collect()] == [
        ("s_transaction_details", ["00000000-0000-0000-0000-000000000002", "done"], 2)
    ]
    fks = quality.audit_foreign_keys(*[wh.vault(t) for t in
                                       ["h_accounts", "h_currency", "l_transactions", "s_transaction_details", "s_currency_history"]])
    assert sorted(r.orphan_rows for r in fks.collect()) == [0] * 6
    stamps = wh.vault("h_accounts").select("load_dt", "load_src").distinct().collect()
    assert [(r.load_dt, r.load_src) for r in stamps] == [(dt.datetime(2024, 2, 1), "s3")]

    metrics = mart.global_metrics(wh.transactions(), wh.currencies()).collect()
    assert _normalise(metrics) == EXPECTED_METRICS
    view = spark.table(wh.publish_metrics_view()).collect()
    assert _normalise(view) == EXPECTED_METRICS

    second = dict(wh.load_vault(LOAD_DT))
    assert set(second.values()) == {0}


def test_vault_after_each_batch_ignores_late_correction(spark, tmp_path):
    paths = _deliver(tmp_path / "landing")
    wh = _warehouse(spark, tmp_path, "golden_batches")
    wh.stage_landing(scan_delivered_files(spark, [paths["currencies_history.csv"], paths["transactions_batch_1.csv"]]))
    wh.load_vault(LOAD_DT)
    wh.stage_landing(scan_delivered_files(spark, [paths["transactions_batch_2.csv"]]))
    wh.load_vault(LOAD_DT)
    details = wh.vault("s_transaction_details")
    assert details.count() == 7
    assert details.where(F.col("amount") == 700).count() == 0


def test_plain_append_twice_multiplies_totals(spark, tmp_path):
    paths = _deliver(tmp_path / "landing")
    wh = _warehouse(spark, tmp_path, "golden_twice")
    lines = scan_delivered_files(spark, list(paths.values()))
    wh.stage_landing(lines, replace_files=False)
    wh.stage_landing(lines, replace_files=False)
    rows = {(r.date_update, r.currency_from): r for r in mart.global_metrics(wh.transactions(), wh.currencies()).collect()}
    assert rows[(dt.date(2022, 10, 1), "978")].amount_total == Decimal("5760")
    assert rows[(dt.date(2022, 10, 1), "978")].cnt_transactions == 12
    assert rows[(dt.date(2022, 10, 1), "840")].amount_total == Decimal("4000")
    assert rows[(dt.date(2022, 10, 1), "840")].cnt_transactions == 4
    counts = dict(wh.load_vault(LOAD_DT))
    assert counts["s_transaction_details"] == 8 and counts["l_transactions"] == 7


def test_restaging_replaces_a_file(spark, tmp_path):
    paths = _deliver(tmp_path / "landing")
    wh = _warehouse(spark, tmp_path, "golden_restage")
    lines = scan_delivered_files(spark, list(paths.values()))
    wh.stage_landing(lines)
    wh.stage_landing(lines)
    assert wh.transactions().count() == 11
    assert wh.currencies().count() == 5
    assert wh.rejects().count() == 5


def test_without_usa_payments_nothing_is_converted(spark, tmp_path):
    paths = _deliver(tmp_path / "landing")
    wh = _warehouse(spark, tmp_path, "golden_no_usa")
    wh.stage_landing(scan_delivered_files(spark, list(paths.values())))
    no_usa = wh.transactions().where(F.col("country") != "usa")
    base = mart.base_currency(no_usa, wh.currencies()).first().base_currency
    assert base is None
    rows = {(r.date_update, r.currency_from): r for r in mart.global_metrics(no_usa, wh.currencies()).collect()}
    assert rows[(dt.date(2022, 10, 1), "978")].amount_total == Decimal("1200")


def test_view_reflects_later_staging(spark, tmp_path):
    paths = _deliver(tmp_path / "landing")
    wh = _warehouse(spark, tmp_path, "golden_view")
    wh.stage_landing(scan_delivered_files(spark, [paths["currencies_history.csv"], paths["transactions_batch_1.csv"]]))
    view = wh.publish_metrics_view()
    before = spark.table(view).collect()
    assert {r.date_update for r in before} == {dt.date(2022, 10, 1)}
    wh.stage_landing(scan_delivered_files(spark, [paths["transactions_batch_2.csv"]]))
    after = spark.table(view).collect()
    assert _normalise(after) == EXPECTED_METRICS
    wh.publish_metrics_view()
    assert _normalise(spark.table(view).collect()) == EXPECTED_METRICS


def test_base_currency_is_smallest_match_and_null_ids_relink(spark, tmp_path):
    paths = _deliver(tmp_path / "landing")
    extra = tmp_path / "landing" / "drop_000" / "transactions_batch_3.csv"
    extra.write_text(
        BATCH_1.splitlines()[0]
        + "\n00000000-0000-0000-0000-00000000000a,2,1,978,usa,done,transfer,10,2022-10-02 14:00:00"
        + "\n,1,2,840,usa,done,transfer,20,2022-10-02 15:00:00\n"
    )
    wh = _warehouse(spark, tmp_path, "golden_base")
    wh.stage_landing(scan_delivered_files(spark, [*paths.values(), str(extra)]))
    assert mart.base_currency(wh.transactions(), wh.currencies()).first().base_currency == "840"
    first = dict(wh.load_vault(LOAD_DT))
    second = dict(wh.load_vault(LOAD_DT))
    assert first["l_transactions"] == 9
    assert second == {
        "h_currency": 0,
        "s_currency_history": 0,
        "h_accounts": 0,
        "l_transactions": 1,
        "s_transaction_details": 0,
    }
    assert wh.vault("l_transactions").where("operation_id IS NULL").count() == 2

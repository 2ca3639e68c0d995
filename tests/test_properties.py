"""Properties over generated payments; every row here is made up for the test."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerhouse.operators import mart, quality
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.schemas import PAYMENT_SCHEMA, RATE_SCHEMA

ACCOUNTS = st.sampled_from([None, -1, 1, 2, 3, 4081799999999991])
CODES = st.sampled_from([None, "840", "978", "036", "999"])
OPS = st.sampled_from([None, "00000000-0000-0000-0000-00000000000a", "00000000-0000-0000-0000-00000000000b",
                       "00000000-0000-0000-0000-00000000000C", "bad"])
PAYMENT = st.tuples(
    OPS,
    ACCOUNTS,
    ACCOUNTS,
    CODES,
    st.sampled_from([None, "usa", "USA", "germany"]),
    st.sampled_from(["queued", "done", None]),
    st.sampled_from(["transfer", "fee"]),
    st.one_of(st.none(), st.integers(-10**6, 10**6)),
    st.one_of(st.none(), st.integers(0, 3).map(lambda d: dt.datetime(2022, 10, 1 + d, 12))),
)
RATE = st.tuples(
    st.sampled_from([dt.date(2022, 10, 1), dt.date(2022, 10, 2)]),
    CODES,
    CODES,
    st.one_of(st.none(), st.integers(1, 10**6).map(lambda v: Decimal(v).scaleb(-6))),
)

SLOW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, payments, rates):
    rows = [p + ("drop_000/transactions_batch_1.csv", i + 2) for i, p in enumerate(payments)]
    # Repeat some rows, as repeated deliveries do.
    rows += rows[: len(rows) // 3]
    return spark.createDataFrame(rows, PAYMENT_SCHEMA), spark.createDataFrame(rates, RATE_SCHEMA)


@SLOW
@given(st.lists(PAYMENT, min_size=1, max_size=25), st.lists(RATE, min_size=1, max_size=12))
def test_mart_ignores_partitioning(spark, payments, rates):
    txns, fx = _frames(spark, payments, rates)
    one = sorted(map(tuple, mart.global_metrics(txns.repartition(1), fx.repartition(1)).collect()), key=str)
    many = sorted(map(tuple, mart.global_metrics(txns.repartition(7), fx.repartition(5)).collect()), key=str)
    assert one == many


@SLOW
@given(st.lists(PAYMENT, min_size=1, max_size=25), st.lists(RATE, min_size=1, max_size=12))
def test_second_load_adds_only_links_without_operation_id(spark, tmp_path_factory, payments, rates):
    txns, fx = _frames(spark, payments, rates)
    root = tmp_path_factory.mktemp("vault")
    wh = Warehouse(spark, str(root), name=f"prop_{root.name.replace('-', '_')}", buckets=4).create()
    wh.load_vault("2022-11-07 00:00:00", transactions=txns, currencies=fx)
    tables = [wh.vault(t) for t in ["h_accounts", "h_currency", "l_transactions", "s_transaction_details", "s_currency_history"]]
    assert [r.orphan_rows for r in quality.audit_foreign_keys(*tables).collect()] == [0] * 6
    null_links = wh.vault("l_transactions").where("operation_id IS NULL").count()
    again = dict(wh.load_vault("2022-11-07 00:00:00", transactions=txns, currencies=fx))
    assert again == {
        "h_currency": 0,
        "s_currency_history": 0,
        "h_accounts": 0,
        "l_transactions": null_links,
        "s_transaction_details": 0,
    }

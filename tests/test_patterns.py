"""Patterns among operations, statuses over time, period summaries and cross rates, against plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import pairwise, permutations

import pytest

from ledgerhouse import jobs
from ledgerhouse.operators.cross_rates import cross_rates
from ledgerhouse.sources import tables

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def operations(spark):
    """Made-up transfers among few accounts, with one that takes part in most."""
    rows = []
    for i in range(260):
        sender, receiver = (i * 7 + i // 9) % 6, (i * 5 + i // 4) % 6
        time = dt.datetime(2022, 10, 1) + dt.timedelta(minutes=i * 97 % 7200)
        amount = None if i % 41 == 0 else i % 3 * 10
        rows.append((f"op{i:03}", str(sender), str(receiver), "840", "done" if i % 17 else "queued", amount, time))
    exact = dt.datetime(2022, 11, 1)
    rows += [("x1", "8", "9", "840", "done", 5, exact), ("x2", "9", "8", "840", "done", 5, exact + DAY), ("x3", "8", "9", "840", "done", 5, exact + dt.timedelta(minutes=10))]
    rows += [("x4", None, "9", None, "done", 5, None), ("x0", "8", "9", "840", "done", 5, exact)]
    schema = "operation_id string, account_id_from string, account_id_to string, currency_code string, status string, amount bigint, transaction_dt timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def _periods(rows):
    for row in rows:
        day = row.transaction_dt.date()
        yield ("week", day - dt.timedelta(days=day.weekday()), row.currency_code), row
        yield ("month", day.replace(day=1), row.currency_code), row


def test_summaries_of_weeks_and_months(spark, small_dir):
    payments = tables.payments(spark, small_dir).where("account_number_from <> -1 and transaction_dt is not null")
    groups = defaultdict(list)
    for key, row in _periods(payments.collect()):
        groups[key].append(row)
    senders = {tuple(r[:3]): r for r in jobs.senders_over_period(spark, small_dir).collect()}
    assert senders.keys() == groups.keys()
    for key, rows in groups.items():
        exact = len({r.account_number_from for r in rows})
        assert senders[key].staged_rows == len(rows)
        assert abs(senders[key].senders_estimate - exact) <= (2 if exact < 40 else exact * 0.05)
    amounts = {tuple(r[:3]): r for r in jobs.amount_quantiles(spark, small_dir).collect()}
    for key, rows in groups.items():
        values = [r.amount for r in rows if r.amount is not None]
        assert (key in amounts) == bool(values)
        if values:
            assert amounts[key].amount_count == len(values)
            for rank, value in ((0.5, amounts[key].amount_p50), (0.99, amounts[key].amount_p99)):
                assert value in values
                assert sum(v < value for v in values) <= (rank + 0.005) * len(values)
                assert sum(v <= value for v in values) >= (rank - 0.005) * len(values)


def test_rates_through_other_currencies(spark):
    day, other = dt.date(2022, 10, 1), dt.date(2022, 10, 2)
    quotes = [
        (day, "a", "b", "2"), (day, "a", "b", "3"), (day, "b", "a", "9"), (day, "b", "c", "4"), (day, "c", "d", "5"),
        (day, "d", "a", "0.5"), (day, "x", "y", "8"), (day, "z", "z", "1"), (day, "z", "a", "0"), (day, None, "a", "1"),
        (day, "q", "a", None), (other, "a", "c", "7"), (None, "a", "q", "1"),
    ]
    rows = [(d, a, b, None if r is None else Decimal(r)) for d, a, b, r in quotes]
    table = spark.createDataFrame(rows * 2, "date_update date, currency_code string, currency_code_with string, currency_with_div decimal(10,6)")
    step = {("a", "b"): 2, ("b", "a"): 9, ("b", "c"): 4, ("c", "b"): 1 / 4, ("c", "d"): 5, ("d", "c"): 1 / 5, ("d", "a"): 0.5, ("a", "d"): 2, ("x", "y"): 8, ("y", "x"): 1 / 8}
    want = {}
    for n in (2, 3, 4):
        for codes in sorted(permutations("abcdxy", n)):
            if all(pair in step for pair in pairwise(codes)) and (codes[0], codes[-1]) not in {k for k, c in want.items() if len(c[0]) < n or c[0] < codes}:
                rate = 1.0
                for pair in pairwise(codes):
                    rate *= step[pair]
                want[codes[0], codes[-1]] = (codes, rate)
    got = cross_rates(table).collect()
    first = {(r.currency_code, r.currency_code_with): (tuple(r.codes), r.rate) for r in got if r.date_update == day}
    assert first.keys() == want.keys() and len(got) == len(want) + 2
    for pair, (codes, rate) in want.items():
        assert first[pair][0] == codes and first[pair][1] == pytest.approx(rate)


def _operations(spark, rows):
    """Completed operations made up for the test: id, sender, receiver, time."""
    rows = [(i, a, b, "840", "done", 5, dt.datetime.fromisoformat(t)) for i, a, b, t in rows]
    kinds = "operation_id string, account_id_from string, account_id_to string, currency_code string, status string, amount long, transaction_dt timestamp_ntz"
    return spark.createDataFrame(rows, kinds)

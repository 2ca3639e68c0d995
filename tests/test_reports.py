"""Reports over a handful of payments and rates, made up for the test, with results written out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerhouse.operators import mart, quality
from ledgerhouse.schemas import PAYMENT_SCHEMA, RATE_SCHEMA

# operation, sender, receiver, currency, country, status, amount, day in October, batch file, line
PAYMENTS = [
    ("a", 1, 2, "840", "usa", "queued", 10, 1, 1, 2),
    ("a", 1, 2, "840", "usa", "done", 10, 4, 1, 3),
    ("a", 1, 2, "840", "usa", "done", 11, 4, 2, 2),  # corrects the line before
    ("b", -1, 1, "344", "chile", "done", 5, 3, 2, 3),  # late: batch 1 reached day 4
    ("b", -1, 1, "344", "chile", "done", 5, 3, 2, 3),  # the same line again
    ("c", 3, -1, "344", None, "done", None, 5, 10, 2),
    (None, 3, 1, None, "usa", "done", 7, 5, 10, 3),
    (None, None, -1, "978", "usa", "done", 8, None, 10, 4),
]
RATES = [
    (1, "840", "840", "1"),
    (1, "840", "840", "2"),
    (1, None, "840", "3"),
    (1, None, "840", "3"),
    (2, "978", "840", None),
    (2, "840", "840", "1"),
]


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        (op, sender, receiver, code, country, status, "fee", amount, day and dt.datetime(2022, 10, day),
         f"drop_000/transactions_batch_{batch}.csv", line)
        for op, sender, receiver, code, country, status, amount, day, batch, line in PAYMENTS
    ]
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)


@pytest.fixture(scope="module")
def rates(spark):
    rows = [(dt.date(2022, 10, day), code, other, rate and Decimal(rate)) for day, code, other, rate in RATES]
    return spark.createDataFrame(rows, RATE_SCHEMA)


def _rows(result):
    return sorted(map(tuple, result.collect()), key=str)


def test_corrections(payments):
    assert _rows(quality.status_corrections(payments)) == [("a", "done", 2, 2, 10, 11)]


def test_currencies_without_rate(payments, rates):
    assert _rows(mart.unrated_currencies(payments, rates, base="840")) == [("344", 1, None), (None, 1, Decimal(7))]

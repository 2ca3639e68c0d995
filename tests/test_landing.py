"""Judging of delivered lines, one rule at a time.

All lines below are made up for the test.
"""

import datetime as dt
import decimal

import duckdb
import pandas as pd

from ledgerhouse.schemas import LANDING_SCHEMA
from ledgerhouse.sources import landing
from ledgerhouse.sources.landing_sql import LOAD_REJECTS_SQL, STAGE_CURRENCIES_SQL, STAGE_TRANSACTIONS_SQL

TX = "drop_001/transactions_batch_3.csv"
RATES = "drop_001/currencies_history.csv"
GOOD = "0a1b2c3d-0000-4000-8000-00000000abcd,11,22,840,usa,done,card_payment,100,2022-10-31 02:07:34"

# (file, line_no, line, expected reason; None = accepted, "" = ignored)
CASES = [
    (TX, 1, "operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt", "operation_id"),
    (TX, 2, "﻿" + GOOD, "operation_id"),
    (TX, 3, GOOD, None),
    (TX, 4, GOOD + "\r", None),
    (TX, 5, GOOD + "\r\r", "transaction_dt"),
    (TX, 6, "", ""),
    (TX, 7, "\r", ""),
    (TX, 8, GOOD.replace("0a1b2c3d", "0A1B2C3D"), None),
    (TX, 9, GOOD.replace("0a1b2c3d-", "0a1b2c3-"), "operation_id"),
    (TX, 10, GOOD.replace(",11,", ",+11,"), None),
    (TX, 11, GOOD.replace(",11,", ", 11,"), "account_number_from"),
    (TX, 12, GOOD.replace(",22,", ",9223372036854775808,"), "account_number_to"),
    (TX, 13, GOOD.replace(",22,", ",-9223372036854775808,"), None),
    (TX, 14, GOOD.replace(",100,", ",12.50,"), "amount"),
    (TX, 15, GOOD.replace(",100,", ",1 000,"), "amount"),
    (TX, 16, GOOD.replace(",100,", ",-,"), "amount"),
    (TX, 17, GOOD.replace(",100,", ",,"), None),
    (TX, 18, GOOD.replace("2022-10-31 02:07:34", "2022-10-31T02:07:34"), None),
    (TX, 19, GOOD.replace("2022-10-31 02:07:34", "2022-13-01 00:00:00"), "transaction_dt"),
    (TX, 20, GOOD.replace("2022-10-31 02:07:34", "31.10.2022 02:07"), "transaction_dt"),
    (TX, 21, GOOD.replace("2022-10-31 02:07:34", "2022-10-31 02:07:34.25"), None),
    (TX, 22, GOOD.replace("2022-10-31 02:07:34", "2022-02-30 00:00:00"), "transaction_dt"),
    (TX, 23, GOOD.replace(",usa,", ',"usa",'), None),
    (TX, 24, GOOD.replace(",usa,", ",united states of america,"), "country"),
    (TX, 25, GOOD.replace(",840,", ",0840,"), "currency_code"),
    (TX, 26, GOOD.replace(",840,", ", 840,"), "currency_code"),
    (TX, 27, GOOD + ",extra", "field_count"),
    (TX, 28, GOOD[:50], "field_count"),
    (TX, 29, ",,,,,,,,", None),
    (TX, 30, GOOD.replace(",card_payment,", ",a_transaction_type_longer_than_30,"), "transaction_type"),
    (RATES, 1, "currency_code,currency_code_with,date_update,currency_with_div", "currency_code"),
    (RATES, 2, "978,840,2022-11-03,1.070000", None),
    (RATES, 3, "978,840,2022-11-03,1,07", "field_count"),
    (RATES, 4, "978;840;2022-11-03;1.07", "field_count"),
    (RATES, 5, "826,840,03/11/2022,1.240000", "date_update"),
    (RATES, 6, "356,840,2022-11-04,", None),
    (RATES, 7, "124,840,2022-11-04,12345.1234567", "currency_with_div"),
    (RATES, 8, "124,840,2022-11-04,1234.0000005", None),
    (RATES, 9, "1240,840,2022-11-04,1.5", "currency_code"),
    (RATES, 10, "124,840,2022-11-04,1.5\r", None),
    (RATES, 11, "124,840,,1.5", None),
    (RATES, 12, ",,,", None),
    ("drop_001/notes.txt", 1, "hello", "unknown_file"),
    ("drop_001/notes.txt", 2, "", ""),
]


def _lines(spark):
    rows = [(f, n, line) for f, n, line, _ in CASES]
    # A repeated delivery of a line is one line.
    rows.append(CASES[2][:3])
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_outcomes_and_reasons(spark):
    judged = {(r.src_file, r.line_no): r for r in landing.judge_lines(_lines(spark)).collect()}
    assert len(judged) == len(CASES)
    for f, n, _, reason in CASES:
        row = judged[(f, n)]
        if reason == "":
            assert row.outcome == "ignored", (f, n)
        elif reason is None:
            assert row.outcome == "accepted" and row.reason is None, (f, n, row.reason)
        else:
            assert row.outcome == "rejected" and row.reason == reason, (f, n, row.reason)


def test_typed_values(spark):
    judged = landing.judge_lines(_lines(spark))
    tx = {r.line_no: r for r in landing.accepted_transactions(judged).collect()}
    assert tx[8].operation_id == "0a1b2c3d-0000-4000-8000-00000000abcd"
    assert tx[10].account_number_from == 11
    assert tx[13].account_number_to == -9223372036854775808
    assert tx[17].amount is None
    assert tx[18].transaction_dt == dt.datetime(2022, 10, 31, 2, 7, 34)
    assert tx[21].transaction_dt == dt.datetime(2022, 10, 31, 2, 7, 34, 250000)
    assert tx[23].country == '"usa"'
    assert tx[29].operation_id is None and tx[29].transaction_dt is None
    rates = {r.line_no: r for r in landing.accepted_currencies(judged).collect()}
    assert rates[2].date_update == dt.date(2022, 11, 3)
    assert rates[8].currency_with_div == decimal.Decimal("1234.000001")
    assert rates[10].currency_with_div == decimal.Decimal("1.5")
    assert rates[6].currency_with_div is None and rates[11].date_update is None and rates[12][2:] == (None,) * 4


def test_report_law(spark):
    judged = landing.judge_lines(_lines(spark))
    for row in landing.file_report(judged).collect():
        assert row.total_lines == row.ignored_lines + row.accepted_lines + row.rejected_lines


def test_agrees_with_reference_sql(spark):
    rows = [(f, n, line) for f, n, line, _ in CASES]
    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=["src_file", "line_no", "line"])
    con.register("landing_lines", frame)
    judged = landing.judge_lines(_lines(spark))
    got = sorted(tuple(r) for r in landing.accepted_transactions(judged).collect())
    assert got == sorted(con.sql(STAGE_TRANSACTIONS_SQL).fetchall())
    got = sorted(tuple(r) for r in landing.accepted_currencies(judged).collect())
    assert got == sorted(con.sql(STAGE_CURRENCIES_SQL).fetchall())
    got = sorted(tuple(r) for r in landing.rejected_lines(judged).collect())
    assert got == sorted(con.sql(LOAD_REJECTS_SQL).fetchall())


def test_raw_fields(spark):
    fields = {(r.src_file, r.line_no): r for r in landing.raw_fields(_lines(spark)).collect()}
    empty = fields[(TX, 6)]
    assert empty.n_fields == 0 and empty.field_1 is None
    extra = fields[(TX, 27)]
    assert extra.n_fields == 10 and extra.field_9 == "2022-10-31 02:07:34"
    assert fields[(TX, 23)].field_5 == '"usa"'
    assert fields[(TX, 29)].n_fields == 9 and fields[(TX, 29)].field_1 is None

"""Deliveries imported one after another into one warehouse; all files are made up for the test."""

import os

from ledgerhouse.__main__ import parser, run
from ledgerhouse.operators.quality import unmatched_details
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.sources.files import DeliveredFile
from ledgerhouse.sources.landing import mark_known


def _line(number, amount, day=1, delimiter=","):
    fields = [f"0a1b2c3d-0000-4000-8000-00000000000{number}", 1, 2, 978, "usa", "done", "fee", amount]
    return delimiter.join(map(str, [*fields, f"2022-10-0{day} 10:00:00"]))


def _put(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines))
    return path


def _mart(spark):
    return {(r.date_update.day, int(r.amount_total)) for r in spark.table("standing_dwh.global_metrics").collect()}


def test_two_deliveries_into_one_warehouse(spark, scratch_dir, capsys):
    rates = _put(f"{scratch_dir}/1/drop_000/currencies_history.csv", "header", "978,978,2022-10-01,1", "bad")
    batch = _put(f"{scratch_dir}/1/drop_000/transactions_batch_1.csv", "header", _line(1, 5), _line(2, 7, day=2), "")
    command = ["import", f"{scratch_dir}/warehouse", "--name", "standing", "--buckets", "2"]
    run(spark, parser().parse_args([*command, rates, batch]))
    assert "s_transaction_details|2" in capsys.readouterr().out.replace(" ", "")
    assert _mart(spark) == {(1, 5), (2, 7)}

    # The corrected file has another delimiter, no header, and nothing on the second day.
    corrected = _put(f"{scratch_dir}/2/drop_000/transactions_batch_1.csv", _line(1, 6, delimiter=";"))
    command += ["--delimiter", ";", "--no-header"]
    for _ in range(2):
        run(spark, parser().parse_args([*command, corrected]))
        assert _mart(spark) == {(1, 6)}
    wh = Warehouse(spark, f"{scratch_dir}/warehouse", "standing", 2)
    assert [r.line for r in wh.rejects().collect()] == ["bad"]
    apart = unmatched_details(wh.vault("s_transaction_details"), wh.transactions()).collect()
    assert {(r.amount, r.found_in) for r in apart} == {(5, "vault"), (7, "vault"), (6, "staging")}

    # An empty file withdraws what it brought before.
    wh.import_files([DeliveredFile(_put(f"{scratch_dir}/3/drop_000/transactions_batch_1.csv"))])
    assert _mart(spark) == set()
    assert wh.vault("s_transaction_details").count() == 2


def test_known_lines(spark):
    schema = "src_file string, line_no long, line string"
    lines = spark.createDataFrame([("a", 1, "x"), ("a", 2, ""), ("b", 1, "x")], schema)
    earlier = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), ("b", 2, "x")], schema)
    assert {(r.src_file, r.line_no, r.known) for r in mark_known(lines, earlier).collect()} == {
        ("a", 1, True),
        ("a", 2, False),
        ("b", 1, False),
    }
    assert mark_known(lines, earlier).count() == 3

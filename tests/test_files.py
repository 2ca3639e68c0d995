"""Numbered scans of delivered files; the file contents are made up for the test."""

import os

import pytest

from ledgerhouse.session import session_conf
from ledgerhouse.sources.files import scan_delivered_files


def _write(path: str, lines: list[str], newline_at_end: bool = True) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines) + ("\n" if newline_at_end else ""))


def test_round_trip_over_many_splits(spark, scratch_dir):
    first = [f"line {i}," + "x" * (i % 7) for i in range(1, 400)]
    first[10] = ""
    first[20] = "with carriage return\r"
    first[0] = "﻿header,with,bom"
    second = [f"other {i}" for i in range(1, 120)]
    _write(f"{scratch_dir}/drop_000/a.csv", first)
    _write(f"{scratch_dir}/drop_001/b.csv", second, newline_at_end=False)
    with session_conf(spark, "spark.sql.files.maxPartitionBytes", "512"), session_conf(
        spark, "spark.sql.files.openCostInBytes", "0"
    ):
        paths = [f"{scratch_dir}/drop_000/a.csv", f"{scratch_dir}/drop_001/b.csv"]
        raw = spark.read.text(paths)
        assert raw.rdd.getNumPartitions() > 4
        got = sorted(tuple(r) for r in scan_delivered_files(spark, paths).collect())
    expected = sorted(
        [("drop_000/a.csv", i + 1, line) for i, line in enumerate(first)]
        + [("drop_001/b.csv", i + 1, line) for i, line in enumerate(second)]
    )
    assert got == expected


def test_missing_file_raises(spark, scratch_dir):
    with pytest.raises(Exception):
        scan_delivered_files(spark, [f"{scratch_dir}/nowhere/transactions_batch_1.csv"]).collect()

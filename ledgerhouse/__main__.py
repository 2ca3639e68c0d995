"""Run one job over staged tables, or import delivered files into a standing warehouse.

    python -m ledgerhouse global_metrics /data/staged
    python -m ledgerhouse warehouse_load /data/staged --master local[8] --rows 50
    python -m ledgerhouse import s3a://bank/warehouse drop_001/transactions_batch_1.csv --delimiter ";"

A standing warehouse needs a session whose catalog outlasts the run, such as a
Hive metastore set in spark-defaults.conf.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerhouse import jobs
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.session import build_session
from ledgerhouse.sources.files import DeliveredFile

IMPORT = "import"


def available_jobs() -> dict:
    """Functions of the jobs module that take a session and a folder."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--master", default="local[*]")
    session.add_argument("--shuffle-partitions", type=int, default=8)
    session.add_argument("--rows", type=int, default=20, help="rows to print")
    top = argparse.ArgumentParser(prog="python -m ledgerhouse", description=__doc__.splitlines()[0])
    commands = top.add_subparsers(dest="job", required=True)
    for name, job in sorted(available_jobs().items()):
        command = commands.add_parser(name, parents=[session], help=inspect.getdoc(job).splitlines()[0])
        command.add_argument("data_dir", help="folder holding payment_txns, fx_rates and landing_lines (Parquet)")
    command = commands.add_parser(IMPORT, parents=[session], help="Import delivered files into a standing warehouse.")
    command.add_argument("warehouse", help="where the warehouse's tables are stored")
    command.add_argument("files", nargs="+", help="paths of one delivery, the later version of a file last")
    command.add_argument("--name", default="ledger", help="prefix of the warehouse's databases")
    command.add_argument("--buckets", type=int, default=64, help="buckets of the large vault tables when created")
    command.add_argument("--delimiter", default=",")
    command.add_argument("--no-header", action="store_true", help="the first line holds data")
    return top


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == IMPORT:
        wh = Warehouse(spark, args.warehouse, args.name, args.buckets).create()
        added = wh.import_files([DeliveredFile(path, args.delimiter, not args.no_header) for path in args.files])
        result = spark.createDataFrame(added, jobs.COUNTS_SCHEMA)
    else:
        result = available_jobs()[args.job](spark, args.data_dir)
    result.show(args.rows, truncate=False)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(args.master, args.shuffle_partitions)
    try:
        run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

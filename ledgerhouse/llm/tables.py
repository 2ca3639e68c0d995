"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.session import run_folder

_written: ContextVar[list[str] | None] = ContextVar("_written", default=None)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` (Parquet, one file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(rows: DataFrame, label: str, at_once: int | None = None) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    This cuts the lineage: what follows is computed from files every executor
    can read, so a lost executor costs its running tasks only. Tasks write and read thousands
    of rows at once; for rows of megabytes, ``at_once`` tells how many fit in memory. Pages are
    measured as they fill, not estimated from earlier rows: after short texts come long ones.
    """
    path, _ = run_folder(rows.sparkSession, label)
    limits = {"parquet.block.row.count.limit": at_once} if at_once else {}
    rows.write.options(**limits, **{"parquet.page.size.check.estimate": "false"}).parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def saved_folders() -> Iterator[list[str]]:
    """Lists the folders that :func:`saved` writes within the block, in order."""
    written: list[str] = []
    token = _written.set(written)
    try:
        yield written
    finally:
        _written.reset(token)


def drop_saved(spark: SparkSession, folders: list[str]) -> None:
    """Delete ``folders`` listed by :func:`saved_folders`; nothing may read them afterwards."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)

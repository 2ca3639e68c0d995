"""Readers of the staged input tables kept as Parquet under one folder.

``payment_txns`` holds staged transaction batch rows (nine typed fields plus
``src_file`` and ``src_line``), ``fx_rates`` the staged rate history and
``landing_lines`` raw lines of delivered files not staged yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.schemas import LANDING_SCHEMA, PAYMENT_SCHEMA, RATE_SCHEMA

PAYMENTS = "payment_txns"
RATES = "fx_rates"
LANDING = "landing_lines"

_SCHEMAS = {PAYMENTS: PAYMENT_SCHEMA, RATES: RATE_SCHEMA, LANDING: LANDING_SCHEMA}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table's path as a file stream takes it, be it one file or a folder of part files.

    Streams refuse the plain path of a single file but accept a pattern, which
    here matches the table alone.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One staged table, read with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(folder, name))


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYMENTS)


def rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATES)


def landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING)

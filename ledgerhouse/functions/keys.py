"""Surrogate keys and audit columns of the Data Vault.

A surrogate key is a deterministic 64-bit integer computed from one or more
business values, so that the same value gets the same key in every table, run
and machine without a lookup. Each part is cast to text and encoded as
``N`` for NULL or ``<length>:<text>`` otherwise; the parts are joined with
``|`` and the first 15 hex digits (60 bits) of the MD5 digest are read as a
BIGINT. The length prefix keeps ``(NULL, 'a')``, ``('a', NULL)`` and values
containing ``|`` apart; with 60 bits the expected number of collisions stays
below one up to about 10^9 distinct keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encoded_part(value: Column) -> Column:
    text = value.cast("string")
    return F.when(text.isNull(), F.lit("N")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text)
    )


def hash_key(*parts: Column | str) -> Column:
    """Deterministic 60-bit surrogate key of one or more business values."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    encoded = F.concat_ws("|", *[_encoded_part(c) for c in cols])
    return F.conv(F.substring(F.md5(encoded), 1, 15), 16, 10).cast("bigint")


def account_text(number: Column | str) -> Column:
    """An account number as the decimal text the account hub stores."""
    col = F.col(number) if isinstance(number, str) else number
    return col.cast("string")


def load_timestamp(load_dt: dt.datetime | str | None = None) -> Column:
    """Load time as TIMESTAMP_NTZ: the given wall-clock time, or the current one."""
    if load_dt is None:
        return F.localtimestamp()
    if isinstance(load_dt, dt.datetime):
        load_dt = load_dt.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(load_dt)).cast("timestamp_ntz")


def audit_columns(load_dt: dt.datetime | str | None, load_src: str) -> dict[str, Column]:
    """The ``load_dt`` and ``load_src`` columns every vault row carries."""
    return {"load_dt": load_timestamp(load_dt), "load_src": F.lit(load_src)}

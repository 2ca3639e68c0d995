"""Payments Data Vault warehouse and daily multi-currency mart on Apache Spark.

The library stages delivered transaction and exchange-rate lines into typed,
day-partitioned tables, loads a Data Vault (hubs, a link and satellites) from
staging with repeatable insert-only loads, audits the vault's keys, and
publishes per-day, per-currency metrics converted into a base currency.

Every transformation is a DataFrame-to-DataFrame function; storage lives in
:mod:`ledgerhouse.plans.warehouse` and streaming jobs in
:mod:`ledgerhouse.streaming`.
"""

__version__ = "0.1.0"

"""Catalog tables of one warehouse and the jobs that write them.

Layout (names are prefixed by the warehouse ``name``):

* ``<name>_staging.transactions``: typed transaction rows with ``src_file``
  and ``src_line``, partitioned by ``transaction_date`` and ``src_file``,
  time-ordered inside each partition.
* ``<name>_staging.currencies``: typed rate rows, partitioned by
  ``date_update`` and ``src_file``.
* ``<name>_staging.rejects``: refused delivered lines with their reason,
  partitioned by ``src_file`` (the quarantine).
* ``<name>_dwh``: the five vault tables. The large ones are bucketed by the
  key their loader anti-joins on; the view ``global_metrics`` reads staging.
* ``<name>_dwh.loaded_files``: the staged files that the vault has seen, one
  partition each. Staging a file again removes it from there.

Staging a file replaces that file's earlier rows (dynamic partition overwrite
of its day partitions), so re-delivering a file is idempotent; vault loads are
insert-only and skip stored keys, so a repeated load adds nothing new.
"""

from __future__ import annotations

import datetime as dt
import functools
import urllib.parse
from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators import vault
from ledgerhouse.schemas import (
    DAILY_AGGREGATES_DDL,
    DAILY_TOTALS_DDL,
    DAILY_USA_CURRENCIES_DDL,
    DEFAULT_LOAD_SRC,
    LINK_FIELDS,
    LOADED_FILES_DDL,
    REJECTS_COLUMNS,
    REJECTS_DDL,
    STAGING_CURRENCIES_COLUMNS,
    STAGING_CURRENCIES_DDL,
    STAGING_TRANSACTIONS_COLUMNS,
    STAGING_TRANSACTIONS_DDL,
    SYSTEM_ACCOUNT,
    TRANSACTION_COLUMNS,
    VAULT_LOAD_ORDER,
    VAULT_TABLES,
)
from ledgerhouse.session import session_conf
from ledgerhouse.sources import landing as landing_lines
from ledgerhouse.sources.files import DeliveredFile, scan_delivered_files

GLOBAL_METRICS_VIEW = "global_metrics"
DAILY_AGGREGATES = "daily_currency_aggregates"
DAILY_TOTALS = "daily_currency_totals"
DAILY_USA_CURRENCIES = "daily_usa_currencies"
LOADED_FILES = "loaded_files"
# Operation ids are random text, which takes about a third less space this way.
STORAGE = "USING parquet OPTIONS (compression 'zstd')"
# Staged rows are written where they are read if that gives files of this many rows on average.
ROWS_WORTH_A_FILE = 20_000

# Definition of the published mart view over the staging tables. It computes
# what ledgerhouse.operators.mart.global_metrics computes: payments are
# aggregated per day and currency once, then multiplied by the number and the
# sum of the latest rates of their currency.
GLOBAL_METRICS_VIEW_SQL = """
CREATE OR REPLACE VIEW {vault}.{view} AS
WITH base AS (
  SELECT min(q.currency_code) AS code
  FROM (SELECT DISTINCT currency_code FROM {staging}.currencies) q
  LEFT SEMI JOIN (SELECT DISTINCT currency_code FROM {staging}.transactions
                  WHERE country = 'usa' AND currency_code IS NOT NULL) u
    ON q.currency_code = u.currency_code
),
factors AS (
  SELECT currency_code,
         count(1) AS rate_rows,
         sum(coalesce(currency_with_div, CAST(1 AS DECIMAL(10,6)))) AS rate_total
  FROM {staging}.currencies
  WHERE date_update = (SELECT max(date_update) FROM {staging}.currencies)
    AND currency_code_with = {base_expr}
  GROUP BY currency_code
),
daily AS (
  SELECT transaction_date AS date_update,
         currency_code,
         CAST(sum(CAST(amount AS DECIMAL(20,0))) AS DECIMAL(38,0)) AS amount_sum,
         count(operation_id) AS operation_count,
         count(amount) AS amount_count,
         count(DISTINCT account_number_from) AS sender_count
  FROM {staging}.transactions
  WHERE account_number_from IS NOT NULL AND account_number_from <> -1
  GROUP BY transaction_date, currency_code
)
SELECT d.date_update,
       d.currency_code AS currency_from,
       CAST(d.amount_sum * coalesce(f.rate_total, CAST(1 AS DECIMAL(20,6))) AS DECIMAL(38,6)) AS amount_total,
       d.operation_count * coalesce(f.rate_rows, 1) AS cnt_transactions,
       CASE WHEN d.amount_count > 0 THEN CAST(d.amount_sum AS DOUBLE) / d.amount_count END
         AS avg_transactions_per_account,
       d.sender_count AS cnt_accounts_make_transactions
FROM daily d LEFT JOIN factors f ON d.currency_code = f.currency_code
ORDER BY d.date_update ASC NULLS LAST, d.currency_code ASC NULLS LAST
"""


def _sql_value(value: object) -> str:
    return "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition(path: str) -> dict[str, str | None]:
    """Column values of a partition as SHOW PARTITIONS names it."""
    pairs = (part.partition("=") for part in path.split("/"))
    return {k: None if v == "__HIVE_DEFAULT_PARTITION__" else urllib.parse.unquote(v) for k, _, v in pairs}


def among(column: str, values: Iterable[object]) -> Column:
    """Whether the column has one of ``values``, NULL being one if it is listed."""
    wanted = set(values)
    found = F.col(column).isin([v for v in wanted if v is not None])
    return found | F.col(column).isNull() if None in wanted else found


def _files(rows: DataFrame, files: Iterable[str | None] | None) -> list[str | None]:
    """``files``, or those that ``rows`` come from: one name per delivered file."""
    return list(files) if files is not None else [r.src_file for r in rows.select("src_file").distinct().collect()]


def lie_together(rows: DataFrame, *columns: str) -> bool:
    """Whether rows with equal ``columns`` are in so few tasks that each may write its own files of them."""
    pieces = rows.groupBy(*columns, F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
    return (pieces.agg(F.avg("n")).first()[0] or 0) >= ROWS_WORTH_A_FILE


class Warehouse:
    """Staging and vault tables of one warehouse, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "ledger", buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging_db = f"{name}_staging"
        self.vault_db = f"{name}_dwh"
        self.buckets = buckets

    # ----------------------------------------------------------------- tables
    def create(self) -> Warehouse:
        """Create the databases and tables if they do not exist."""
        sql = self.spark.sql
        sql(f"CREATE DATABASE IF NOT EXISTS {self.staging_db} LOCATION '{self.root}/staging'")
        sql(f"CREATE DATABASE IF NOT EXISTS {self.vault_db} LOCATION '{self.root}/dwh'")
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.staging_db}.transactions ({STAGING_TRANSACTIONS_DDL}) "
            f"{STORAGE} PARTITIONED BY (transaction_date, src_file)"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.staging_db}.currencies ({STAGING_CURRENCIES_DDL}) "
            f"{STORAGE} PARTITIONED BY (date_update, src_file)"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.staging_db}.rejects ({REJECTS_DDL}) "
            f"{STORAGE} PARTITIONED BY (src_file)"
        )
        for table, (ddl, _, bucket_key) in VAULT_TABLES.items():
            layout = f" CLUSTERED BY ({bucket_key}) INTO {self.buckets} BUCKETS" if bucket_key else ""
            sql(f"CREATE TABLE IF NOT EXISTS {self.vault_db}.{table} ({ddl}) {STORAGE}{layout}")
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.vault_db}.{DAILY_AGGREGATES} ({DAILY_AGGREGATES_DDL}) "
            f"{STORAGE} PARTITIONED BY (date_update)"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.vault_db}.{DAILY_USA_CURRENCIES} ({DAILY_USA_CURRENCIES_DDL}) "
            f"{STORAGE} PARTITIONED BY (date_update)"
        )
        sql(f"CREATE TABLE IF NOT EXISTS {self.vault_db}.{DAILY_TOTALS} ({DAILY_TOTALS_DDL}) {STORAGE}")
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.vault_db}.{LOADED_FILES} ({LOADED_FILES_DDL}) "
            f"{STORAGE} PARTITIONED BY (src_file)"
        )
        return self

    def staging_table(self, table: str) -> str:
        return f"{self.staging_db}.{table}"

    def vault_table(self, table: str) -> str:
        return f"{self.vault_db}.{table}"

    def _read(self, name: str) -> DataFrame:
        return self.spark.table(name)

    def refresh(self) -> None:
        """Drop this session's cached file listings of every warehouse table.

        Needed after another session wrote to the tables, as streaming
        micro-batches do through their query's own session.
        """
        for table in ("transactions", "currencies", "rejects"):
            self.spark.catalog.refreshTable(self.staging_table(table))
        for table in [*VAULT_TABLES, DAILY_AGGREGATES, DAILY_USA_CURRENCIES, DAILY_TOTALS, LOADED_FILES]:
            self.spark.catalog.refreshTable(self.vault_table(table))

    def transactions(self) -> DataFrame:
        """Staged transactions (nine fields, src_line, transaction_date, src_file)."""
        return self._read(self.staging_table("transactions"))

    def currencies(self) -> DataFrame:
        """Staged rates in table order: date_update, codes, rate (plus file and line)."""
        return self._read(self.staging_table("currencies"))

    def rejects(self) -> DataFrame:
        return self._read(self.staging_table("rejects"))

    def vault(self, table: str) -> DataFrame:
        return self._read(self.vault_table(table))

    # ----------------------------------------------------------------- writes
    def write_table(self, rows: DataFrame, table: str, overwrite: bool) -> int:
        """Insert ``rows`` (in table column order); returns the rows written.

        With ``overwrite``, only the partitions the rows fall into are replaced.
        The count is observed during the write itself, because the same
        DataFrame re-evaluated afterwards would see its own output.
        """
        observation = Observation(f"write_{table.replace('.', '_')}")
        counted = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            counted.write.insertInto(table, overwrite=overwrite)
        return int(observation.get["rows"])

    def partitions_of(self, table: str, **wanted: Iterable[object]) -> list[dict[str, str | None]]:
        """Partitions of ``table`` with one of the ``wanted`` values of a column, from metadata only."""
        found = []
        for column, values in wanted.items():
            for value in set(values):
                spec = f"{column} = {_sql_value(value)}"
                found += [_partition(row[0]) for row in self.spark.sql(f"SHOW PARTITIONS {table} PARTITION ({spec})").collect()]
        return found

    def files_in(self, table: str) -> set[str | None]:
        """Delivered files that have a partition in ``table``, from metadata only."""
        return {_partition(row[0])["src_file"] for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}

    def _drop_partitions(self, table: str, partitions: Iterable[dict[str, str | None]]) -> None:
        specs = [", ".join(f"{column} = {_sql_value(value)}" for column, value in part.items()) for part in partitions]
        if specs:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({spec})" for spec in specs))

    def replace_partitions(self, rows: DataFrame, table: str, earlier: list[dict[str, str | None]]) -> int:
        """Write ``rows`` in place of the ``earlier`` partitions, also those that they no longer fill."""
        if not earlier:
            return self.write_table(rows, table, overwrite=False)
        written = self.write_table(rows, table, overwrite=True)
        columns = list(earlier[0])
        filled = {tuple(r) for r in rows.select(*[F.col(c).cast("string") for c in columns]).distinct().collect()}
        self._drop_partitions(table, [part for part in earlier if tuple(part.values()) not in filled])
        return written

    def staged_days(self, files: Iterable[str | None]) -> set[dt.date | None]:
        """Days on which staging holds transactions of ``files``."""
        days = [p["transaction_date"] for p in self.partitions_of(self.staging_table("transactions"), src_file=files)]
        return {dt.date.fromisoformat(day) if day else None for day in days}

    def _stage(self, rows: DataFrame, table: str, files: Iterable[str | None]) -> int:
        """Write staging rows in place of all that ``files`` have in the table.

        Partitions of these files are looked up by name. Replacing renames every
        written partition folder, so files new to staging are appended.
        """
        self.forget_loaded(files)
        name = self.staging_table(table)
        return self.replace_partitions(rows, name, self.partitions_of(name, src_file=files))

    def stage_transactions(self, rows: DataFrame, replace_files: bool = True, files: Iterable | None = None) -> int:
        """Stage typed transaction rows carrying ``src_file`` and ``src_line``.

        Rows are rebalanced by day and file (adaptive execution splits a large
        partition over several tasks and merges small ones, without a sampling
        pass) and sorted by time inside each task, so each day partition gets
        few, time-ordered files. Large tables that already hold each day of a file
        together, as files are delivered, are not shuffled for it. With ``replace_files``, a file staged again
        replaces its earlier rows; ``files`` names the delivered files where some
        may have no row left.
        """
        files = _files(rows, files) if replace_files else []
        place = ("transaction_date", "src_file")
        rows = rows.withColumn("transaction_date", F.to_date("transaction_dt"))
        if not lie_together(rows, *place):
            rows = rows.hint("rebalance", *place)
        staged = rows.sortWithinPartitions(*place, "transaction_dt").select(*STAGING_TRANSACTIONS_COLUMNS)
        return self._stage(staged, "transactions", files)

    def stage_currencies(self, rows: DataFrame, replace_files: bool = True, files: Iterable | None = None) -> int:
        """Stage typed rate rows; ``src_file`` / ``src_line`` may be absent."""
        for column, kind in (("src_file", "string"), ("src_line", "bigint")):
            if column not in rows.columns:
                rows = rows.withColumn(column, F.lit(None).cast(kind))
        files = _files(rows, files) if replace_files else []
        staged = (
            rows.hint("rebalance", "date_update", "src_file")
            .sortWithinPartitions("date_update", "src_file", "currency_code", "currency_code_with")
            .select(*STAGING_CURRENCIES_COLUMNS)
        )
        return self._stage(staged, "currencies", files)

    def quarantine(self, rejects: DataFrame, replace_files: bool = True, files: Iterable | None = None) -> int:
        """Store refused lines next to staging."""
        return self._stage(rejects.select(*REJECTS_COLUMNS), "rejects", _files(rejects, files) if replace_files else [])

    def stage_landing(self, lines: DataFrame, replace_files: bool = True) -> dict[str, int]:
        """Judge delivered lines and stage them; returns the rows written per table."""
        return self._stage_judged(landing_lines.judge_lines(lines), replace_files)

    def stage_files(self, files: Sequence[DeliveredFile]) -> dict[str, int]:
        """Scan delivered files where they lie and stage their lines; returns the rows written per table.

        Of several files with one name the last counts. A file without lines
        still replaces what staging holds of it.
        """
        latest = {file.name: file for file in files}
        formats: dict[tuple[str, bool], list[str]] = {}
        for file in latest.values():
            formats.setdefault((file.delimiter, file.header), []).append(file.path)
        judged = []
        for (delimiter, header), paths in formats.items():
            lines = scan_delivered_files(self.spark, paths)
            if header:
                lines = lines.where(F.col("line_no") > 1)
            judged.append(landing_lines.judge_distinct_lines(lines, delimiter))
        return self._stage_judged(functools.reduce(DataFrame.unionByName, judged), files=latest) if judged else {}

    def _stage_judged(
        self, judged: DataFrame, replace_files: bool = True, files: Iterable[str | None] | None = None
    ) -> dict[str, int]:
        """Stage judged lines: rates first, then transactions; refused lines go to the quarantine.

        With ``replace_files``, nothing stays of what earlier versions of the same
        files left in the three tables. The judged lines are persisted for
        the three writes (recomputed from the input if an executor is lost).
        """
        judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rates = landing_lines.accepted_currencies(judged).withColumnRenamed("line_no", "src_line")
            txns = landing_lines.accepted_transactions(judged).withColumnRenamed("line_no", "src_line")
            files = _files(judged, files)
            return {
                "staging_currencies": self.stage_currencies(rates, replace_files, files),
                "staging_transactions": self.stage_transactions(txns, replace_files, files),
                "rejects": self.quarantine(landing_lines.rejected_lines(judged), replace_files, files),
            }
        finally:
            judged.unpersist()

    # ------------------------------------------------------------------ vault
    def append_vault(self, table: str, rows: DataFrame, dealt: bool = False) -> int:
        """Append new rows to a vault table, one file per bucket per load.

        Rows without an operation id share few keys and may be many: they are
        dealt out over all tasks instead. Rows that their loader has ``dealt`` out
        by bucket are written where they are.
        """
        _, columns, bucket_key = VAULT_TABLES[table]
        if bucket_key and not dealt:
            bucket = F.pmod(F.hash(bucket_key), F.lit(self.buckets))
            if "operation_id" in columns:
                spread = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "load_dt"]), F.lit(self.buckets))
                bucket = F.when(F.col("operation_id").isNull(), spread.cast("int")).otherwise(bucket)
            rows = rows.repartitionById(self.buckets, bucket)
        return self.write_table(rows.select(*columns), self.vault_table(table), overwrite=False)

    def load_vault(
        self,
        load_dt: dt.datetime | str | None = None,
        load_src: str = DEFAULT_LOAD_SRC,
        transactions: DataFrame | None = None,
        currencies: DataFrame | None = None,
        earlier_links: DataFrame | None = None,
    ) -> list[tuple[str, int]]:
        """Run the five loaders over staging, in order; rows added per table.

        Staging defaults to this warehouse's staging tables; other staged
        DataFrames (nine transaction fields, four rate fields) may be given, and
        for the link alone ``earlier_links``, rows of its four fields besides them.
        Each loader reads its targets as the previous loaders left them. Any
        failure propagates and stops the load.

        Links and details are stored by operation id, so transactions are dealt out by it
        once for both. They are kept on disk meanwhile, which leaves the memory to sorts.
        """
        txns = (transactions if transactions is not None else self.transactions()).select(*TRANSACTION_COLUMNS)
        rates = (currencies if currencies is not None else self.currencies()).select(
            "date_update", "currency_code", "currency_code_with", "currency_with_div"
        )
        linked, known = txns.select(*LINK_FIELDS), txns.withColumn("detailed", F.lit(True))
        if earlier_links is not None:
            linked = linked.unionByName(earlier_links)
            known = known.unionByName(earlier_links.withColumn("detailed", F.lit(False)), allowMissingColumns=True)
        dealt = vault.dealt_operations(known, self.buckets).persist(StorageLevel.DISK_ONLY)
        builders = {
            "h_currency": lambda: vault.hub_currency_rows(rates, self.vault("h_currency"), load_dt, load_src),
            "s_currency_history": lambda: vault.sat_currency_rows(
                rates, self.vault("h_currency"), self.vault("s_currency_history"), load_dt, load_src
            ),
            "h_accounts": lambda: vault.hub_account_rows(txns, self.vault("h_accounts"), load_dt, load_src),
            "l_transactions": lambda: vault.link_transaction_rows(
                linked,
                self.vault("h_accounts"),
                self.vault("h_currency"),
                self.vault("l_transactions"),
                load_dt,
                load_src,
                dealt=dealt,
            ),
            "s_transaction_details": lambda: vault.sat_transaction_rows(
                txns, self.vault("s_transaction_details"), load_dt, load_src, dealt=dealt.where("detailed")
            ),
        }
        in_place = ("l_transactions", "s_transaction_details")
        try:
            return [(table, self.append_vault(table, builders[table](), table in in_place)) for table in VAULT_LOAD_ORDER]
        finally:
            dealt.unpersist()

    def forget_loaded(self, files: Iterable[str | None]) -> None:
        """Note that staging is about to hold other rows of ``files`` than those loaded into the vault."""
        table = self.vault_table(LOADED_FILES)
        again = set(files)
        if again:
            self._drop_partitions(table, [{"src_file": file} for file in self.files_in(table) & again])

    def load_changes(
        self, load_dt: dt.datetime | str | None = None, load_src: str = DEFAULT_LOAD_SRC
    ) -> list[tuple[str, int]]:
        """Bring the vault up to date from the files staged since it was last loaded; rows added per table.

        The vault ends up as if :meth:`load_vault` had run over all staging. Keys
        of files already loaded are stored, so their rows can't add anything, but for two
        kinds that are kept in ``loaded_files``: rows without an operation id, which every
        load links again, and operations of the system account until the account
        is known. A load that fails leaves its files to the next one.
        """
        record = self.vault_table(LOADED_FILES)
        loaded = self.files_in(record)
        rate_files = self.files_in(self.staging_table("currencies")) - loaded
        new_files = self.files_in(self.staging_table("transactions")) - loaded
        txns = self.transactions().where(among("src_file", new_files))
        rates = self.currencies().where(among("src_file", rate_files))
        system = F.col("account_number_from") == SYSTEM_ACCOUNT
        no_id = F.col("operation_id").isNull() & F.col("account_number_from").isNotNull()
        waiting = self._read(record).where(no_id | system)
        if self.vault("h_accounts").where(F.col("account_id") == str(SYSTEM_ACCOUNT)).head(1):
            waiting = waiting.where(no_id)
        added = self.load_vault(load_dt, load_src, txns, rates, waiting.select(*LINK_FIELDS))
        marks = self.spark.createDataFrame([(f,) for f in new_files | rate_files], "src_file string")
        marks = marks.select(*[F.lit(None).cast(kind).alias(c) for c, kind in txns.select(*LINK_FIELDS).dtypes], "src_file")
        rows = txns.where(no_id | system).select(*LINK_FIELDS, "src_file").distinct()
        self.write_table(rows.unionByName(marks).repartition("src_file"), record, overwrite=False)
        return added

    # ----------------------------------------------------------------- import
    def import_files(
        self,
        files: Sequence[DeliveredFile],
        load_dt: dt.datetime | str | None = None,
        load_src: str = DEFAULT_LOAD_SRC,
    ) -> list[tuple[str, int]]:
        """Import one delivery: stage its files, load what changed into the vault, publish the mart view.

        Returns the rows added per table. Any failure propagates and stops the
        import; importing the same delivery again completes it.
        """
        staged = self.stage_files(files)
        loaded = self.load_changes(load_dt, load_src)
        self.publish_metrics_view()
        return [*staged.items(), *loaded]

    # ------------------------------------------------------------------- view
    def publish_metrics_view(self, base_currency: str | None = None) -> str:
        """Create or replace the ``global_metrics`` view over staging."""
        if base_currency is None:
            base_expr = "(SELECT code FROM base)"
        else:
            base_expr = "'" + base_currency.replace("'", "''") + "'"
        self.spark.sql(
            GLOBAL_METRICS_VIEW_SQL.format(
                vault=self.vault_db, view=GLOBAL_METRICS_VIEW, staging=self.staging_db, base_expr=base_expr
            )
        )
        return f"{self.vault_db}.{GLOBAL_METRICS_VIEW}"

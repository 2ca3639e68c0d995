"""Periods in which staging held each transaction detail, kept as deliveries come and go.

The vault keeps what it once stored; staging follows corrected and withdrawn
files. The table ``detail_events`` notes when staging began to hold a detail and when the last
copy of it was gone, so reports can be repeated as of any delivery. It is only
ever appended to; :meth:`DetailHistory.periods` reads it as validity intervals.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.plans.warehouse import Warehouse, among
from ledgerhouse.schemas import SYSTEM_ACCOUNT
from ledgerhouse.session import stored

EVENTS = "detail_events"
DETAILS = ["operation_id", "status", "transaction_type", "amount", "country", "transaction_dt"]


class DetailHistory:
    """History of the transaction details staged in one warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.vault_table(EVENTS)
        kinds = dict(warehouse.transactions().dtypes)
        columns = ", ".join(f"{name} {kinds[name]}" for name in DETAILS)
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}, moment BIGINT, held BOOLEAN, transaction_date DATE) "
            "USING parquet PARTITIONED BY (transaction_date)"
        )

    def staged(self, where: Column) -> DataFrame:
        """Distinct details that staging holds now, with their day; senders must be known and not the system account."""
        sender = F.col("account_number_from")
        rows = self.warehouse.transactions().where(where & sender.isNotNull() & (sender != SYSTEM_ACCOUNT))
        return rows.select(*DETAILS, "transaction_date").distinct()

    def of_files(self, files: Iterable[str]) -> DataFrame:
        """Details that staging now holds of ``files``, stored so that they outlast a new version of the files."""
        return stored(self.staged(among("src_file", files)), "details_of_files")

    def _note(self, rows: DataFrame, moment: int, held: bool) -> None:
        """Append an event for each of ``rows`` from the tasks that hold them: a day may be too large for one task."""
        events = rows.select(*DETAILS, F.lit(moment).alias("moment"), F.lit(held).alias("held"), "transaction_date")
        self.warehouse.write_table(events, self.table, overwrite=False)

    def start(self, moment: int) -> None:
        """Note everything that staging holds."""
        self._note(self.staged(F.lit(True)), moment, True)

    def update(self, moment: int, before: DataFrame, files: Iterable[str]) -> None:
        """Note what new versions of ``files`` changed; ``before`` is :meth:`of_files` from before they were staged.

        Only these files and the days of details that came or went are read.
        """
        after = self.of_files(files)
        gone, new = (stored(a.subtract(b), "details") for a, b in ((before, after), (after, before)))
        days = lambda rows: among("transaction_date", [r[0] for r in rows.select("transaction_date").distinct().collect()])
        # A detail stays as long as another file has it, and is no news if one had it before.
        closed = stored(gone.subtract(self.staged(days(gone))), "details")
        opened = stored(new.subtract(self.held(days(new))), "details")
        self._note(closed, moment, False)
        self._note(opened, moment, True)

    def held(self, where: Column) -> DataFrame:
        """Details whose last event says that staging holds them."""
        events = self.warehouse.spark.table(self.table).where(where)
        last = events.groupBy(*DETAILS, "transaction_date").agg(F.max_by("held", "moment").alias("held"))
        return last.where("held").drop("held")

    def periods(self) -> DataFrame:
        """Every detail and unbroken period: from the moment ``valid_from`` to before ``valid_to``, NULL if it lasts."""
        in_turn = Window.partitionBy(*DETAILS).orderBy("moment")
        events = self.warehouse.spark.table(self.table).withColumn("valid_to", F.lead("moment").over(in_turn))
        return events.where("held").select(*DETAILS, F.col("moment").alias("valid_from"), "valid_to")

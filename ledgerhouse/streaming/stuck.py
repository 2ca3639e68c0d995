"""Operations without a final status, reported once they have waited too long.

The stream folds all rows of an operation into one, whatever order they come
in. Its state remembers finished operations too, as their older rows may still
be on the way; it therefore lies on disk (RocksDB), not in memory.

Each micro-batch takes the list of unfinished operations that the one before
left, puts in what has changed, and stores it as the next list. Time is that of
the newest row seen, so an operation falls due even if no further row of it
arrives. Two tables hold the lists in turn: a repeated micro-batch finds its
predecessor's list unchanged. What a micro-batch newly reports or withdraws is
noted in ``stuck_notices``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.schemas import PAYMENT_SCHEMA
from ledgerhouse.session import STATE_ON_DISK, session_conf

FINAL_STATUSES = ("done", "blocked", "reversed")
PATIENCE = "INTERVAL '24' HOUR"
UNFINISHED = ("unfinished_operations_even", "unfinished_operations_odd")
NOTICES = "stuck_notices"
_OPERATION = ["operation_id", "first_dt", "last_dt", "statuses"]
_DDL = "operation_id STRING, first_dt TIMESTAMP_NTZ, last_dt TIMESTAMP_NTZ, statuses ARRAY<STRING>"


def operations_so_far(payments: DataFrame) -> DataFrame:
    """Times and statuses of each operation, and whether one of them is final; rows without an id form one group."""
    return payments.groupBy("operation_id").agg(
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.coalesce(F.max(F.col("status").isin(*FINAL_STATUSES)), F.lit(False)).alias("final"),
    )


def _create_tables(warehouse: Warehouse) -> None:
    for name in UNFINISHED:
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse.vault_table(name)} "
            f"({_DDL}, stuck BOOLEAN, final BOOLEAN, news BOOLEAN, batch BIGINT) USING parquet"
        )
    warehouse.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {warehouse.vault_table(NOTICES)} ({_DDL}, stuck BOOLEAN, batch BIGINT) "
        "USING parquet PARTITIONED BY (batch)"
    )


def update_list(changed: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Store the list of unfinished operations after micro-batch ``number``, and what is new in it.

    The list's row without an operation id holds the time of the newest row.
    """
    session = changed.sparkSession
    old, new = (warehouse.vault_table(UNFINISHED[n % 2]) for n in (number - 1, number))
    session.catalog.refreshTable(old)
    before = session.table(old).where("NOT final")
    changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        newest = before.select("last_dt").union(changed.select("last_dt")).agg(F.max("last_dt")).first()[0]
        now = F.lit(None if newest is None else str(newest)).cast("timestamp_ntz")
        known = before.where("operation_id IS NOT NULL").select("operation_id", F.struct(*_OPERATION, "stuck").alias("old"))
        came = changed.where("operation_id IS NOT NULL").select("operation_id", F.struct(*_OPERATION, "final").alias("new"))
        is_new = F.col("new").isNotNull()
        latest = [F.when(is_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in _OPERATION]
        was_stuck = F.coalesce("old.stuck", F.lit(False)).alias("was_stuck")
        operations = (
            known.join(came, "operation_id", "full")
            .select(*latest, F.coalesce("new.final", F.lit(False)).alias("final"), was_stuck)
            .withColumn("stuck", ~F.col("final") & (F.col("first_dt") <= now - F.expr(PATIENCE)))
            .where("first_dt IS NOT NULL AND (NOT final OR was_stuck)")
            .select(*_OPERATION, "stuck", "final", (F.col("stuck") != F.col("was_stuck")).alias("news"))
        )
        no, nothing = F.lit(False), F.lit(None)
        clock = session.range(1).select(
            nothing.cast("string"), nothing.cast("timestamp_ntz"), now, nothing.cast("array<string>"), no, no, no
        )
        rows = operations.union(clock).withColumn("batch", F.lit(number).cast("long"))
        rows.write.insertInto(new, overwrite=True)
    finally:
        changed.unpersist()
    session.catalog.refreshTable(new)
    session.sql(
        f"INSERT OVERWRITE TABLE {warehouse.vault_table(NOTICES)} PARTITION (batch = {int(number)}) "
        f"SELECT {', '.join(_OPERATION)}, stuck FROM {new} WHERE news"
    )


def start_stuck_watch(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Bring the list of unfinished operations up to date with every payment file under ``source`` not read yet.

    A warehouse has one such list, so it goes with one checkpoint.
    """
    _create_tables(warehouse)
    reader = spark.readStream.schema(PAYMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    with session_conf(spark, *STATE_ON_DISK):
        return (
            operations_so_far(reader.parquet(source))
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch, number: update_list(batch, number, warehouse))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def stuck_operations(warehouse: Warehouse) -> DataFrame:
    """Operations that stand reported: no final status within a day of their first row."""
    names = [warehouse.vault_table(name) for name in UNFINISHED]
    for name in names:
        warehouse.spark.catalog.refreshTable(name)
    even, odd = (warehouse.spark.table(name) for name in names)
    both = even.union(odd)
    newest = both.agg(F.max("batch")).scalar()
    return both.where((F.col("batch") == newest) & F.col("stuck")).select(*_OPERATION)


def stuck_notices(warehouse: Warehouse) -> DataFrame:
    """Every report (``stuck``) and withdrawal (not ``stuck``) with the micro-batch that made it."""
    name = warehouse.vault_table(NOTICES)
    warehouse.spark.catalog.refreshTable(name)
    return warehouse.spark.table(name)

"""Incremental staging of delivered lines as a checkpointed file stream.

Delivered line files are read as a stream; each micro-batch is judged exactly
like a batch load and written to the transaction staging table, the rate
staging table and the quarantine. A line is identified by (src_file, line_no):
each write keeps only lines its table does not hold yet (looked up within the
batch's files only), so a retried micro-batch, a restart after a stop, or a
line delivered again in a later batch never stages a line twice. No streaming
state is kept; progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.schemas import LANDING_SCHEMA
from ledgerhouse.sources import landing


def _unseen(rows: DataFrame, stored: DataFrame, line_column: str, files: list[str]) -> DataFrame:
    """Rows whose (src_file, line_no) the stored table does not hold.

    The stored side is read only for the increment's files: ``src_file`` is a
    partition column, so the list prunes the scan to those partitions.
    """
    keys = stored.where(F.col("src_file").isin(files)).select("src_file", F.col(line_column).alias("line_no"))
    return rows.join(keys, ["src_file", "line_no"], "left_anti")


def stage_increment(warehouse: Warehouse, lines: DataFrame) -> dict[str, int]:
    """Stage the lines of one increment that staging does not hold yet."""
    warehouse.refresh()
    judged = landing.judge_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The files of one increment: a short list, one name per delivered file.
        files = [row.src_file for row in judged.select("src_file").distinct().collect()]
        rates = _unseen(landing.accepted_currencies(judged), warehouse.currencies(), "src_line", files)
        txns = _unseen(landing.accepted_transactions(judged), warehouse.transactions(), "src_line", files)
        warehouse.forget_loaded(files)
        rejects = _unseen(landing.rejected_lines(judged), warehouse.rejects(), "line_no", files)
        return {
            "staging_currencies": warehouse.stage_currencies(
                rates.withColumnRenamed("line_no", "src_line"), replace_files=False
            ),
            "staging_transactions": warehouse.stage_transactions(
                txns.withColumnRenamed("line_no", "src_line"), replace_files=False
            ),
            "rejects": warehouse.quarantine(rejects, replace_files=False),
        }
    finally:
        judged.unpersist()


def start_landing_ingest(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stage every line file under ``source`` not processed yet, then stop.

    Runs with an available-now trigger: call again (with the same checkpoint)
    whenever new files have arrived.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    return (
        stream.writeStream.foreachBatch(lambda batch, _: stage_increment(warehouse, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

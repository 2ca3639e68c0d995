"""The account hub kept current from a stream of staged payments.

Each micro-batch goes through the same loader as a batch load: accounts of the
batch that the stored hub does not hold are appended. The anti join against
the stored hub makes a retried batch or a restart add nothing twice, and no
streaming state is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.operators.vault import hub_account_rows
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.schemas import DEFAULT_LOAD_SRC, PAYMENT_SCHEMA


def start_account_hub(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    checkpoint: str,
    load_dt: dt.datetime | str | None = None,
    load_src: str = DEFAULT_LOAD_SRC,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add the accounts of every payment file under ``source`` not processed yet."""
    reader = spark.readStream.schema(PAYMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def load(batch, _batch_id):
        warehouse.refresh()
        rows = hub_account_rows(batch, warehouse.vault("h_accounts"), load_dt, load_src)
        warehouse.append_vault("h_accounts", rows)

    return (
        reader.parquet(source)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

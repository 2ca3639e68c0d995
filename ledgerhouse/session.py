"""Session settings and shared folders used by the warehouse jobs."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings a warehouse session benefits from; applied by :func:`build_session`.
RECOMMENDED_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Partitioned staging tables have one folder per (day, file). Up to this
    # many folders are listed by the driver itself; a distributed listing job
    # only pays off for far larger tables on object storage.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Setting for streams whose state grows with the data: each executor keeps its part on disk.
STATE_ON_DISK = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)

# Starting points for a large cluster (tens of TB of staging). Adaptive
# execution coalesces the many initial shuffle partitions down to the advisory
# size and splits skewed ones; scans read splits of the same size.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "32",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings (for command-line runs and tests)."""
    builder = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables: ``spark.checkpoint.dir``.

    A local session without that setting uses its warehouse directory. On a
    cluster this could be a folder that other machines don't see, so there the
    setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh folder and catalog name prefix for one job run."""
    token = uuid.uuid4().hex[:12]
    return f"{shared_folder(spark)}/ledgerhouse/{label}-{token}", f"lh_{label}_{token}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as they are now, kept in the shared folder and read back.

    What follows doesn't compute them again, whatever happens to executors or to the tables behind them.
    """
    path, _ = run_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a session setting, restoring the previous value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)

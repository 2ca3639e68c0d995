"""Scan of delivered text files into numbered raw lines.

Files are read where they are (any Hadoop-compatible URI: object storage, HDFS
or local paths) as text, split across tasks like any large file. Line numbers
are restored without funnelling a file through one task: every input split
reports how many lines it holds, a window over that small per-split table gives
the number of lines before each split, and each line's number is its position
inside its split plus that offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.session import run_folder

BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class DeliveredFile:
    """A delivered file: where it lies and how its lines are to be read."""

    path: str
    delimiter: str = ","
    header: bool = True

    @property
    def name(self) -> str:
        """Delivery folder and file name, by which staging knows the file."""
        return "/".join(self.path.split("/")[-2:])


def scan_delivered_files(spark: SparkSession, paths: Sequence[str], name_parts: int = 2) -> DataFrame:
    """Numbered lines of the given files: ``src_file``, ``line_no``, ``line``.

    ``src_file`` keeps the last ``name_parts`` components of each file path
    (by default the delivery folder and the file name). A line ends at ``\\n``
    only, and every other character stays part of it: carriage returns as well as
    a UTF-8 byte-order mark (which is lost in compressed files and in a file that
    holds nothing else). A missing path raises instead of being skipped.

    The lines are stored in the session's shared folder first. How files are
    divided among tasks depends on the cores at hand, so counting and numbering
    must see the lines of one and the same reading.
    """
    stored, _ = run_folder(spark, "file_scan")
    spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    ).write.parquet(stored)
    raw = spark.read.parquet(stored)
    splits = raw.groupBy("file_path", "file_size", "block_start").agg(
        F.min("row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("split_lines"),
        F.sum(F.octet_length("line") + 1).alias("split_bytes"),
    )
    whole = Window.partitionBy("file_path")
    earlier = whole.orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    # The reader drops a byte-order mark: three bytes are missing then. The last line feed may be absent.
    unread = F.col("file_size") - F.sum("split_bytes").over(whole)
    splits = splits.select(
        "file_path",
        "block_start",
        "first_row_id",
        F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)).alias("lines_before"),
        unread.isin(2, 3).alias("marked"),
    )
    line_no = F.col("row_id") - F.col("first_row_id") + F.col("lines_before") + 1
    first_marked = F.col("marked") & (F.col("line_no") == 1)
    tail = F.concat_ws("/", F.slice(F.split("file_path", "/"), -name_parts, name_parts))
    return (
        raw.drop("file_size")
        .join(splits, ["file_path", "block_start"])
        .withColumn("line_no", line_no)
        .select(
            tail.alias("src_file"),
            "line_no",
            F.when(first_marked, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line")).alias("line"),
        )
    )

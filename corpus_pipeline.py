"""From raw documents to training shards: the corpus pipeline and its stages.

Each stage takes (spark, docs, folder) and returns the documents it passes on.
The stages run one after the other, each on the stored result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.llm.decontaminate import without_contaminated
from ledgerhouse.llm.mixing import mixed
from ledgerhouse.llm.near_dedup import without_near_copies
from ledgerhouse.llm.quality import good_documents
from ledgerhouse.llm.sharding import shard_rows
from ledgerhouse.llm.tables import drop_saved, read_corpus, saved, saved_folders


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, which share 80 % of their shingles or more."""
    return without_near_copies(docs, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    return without_contaminated(docs, read_corpus(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their place in the shuffled shards."""
    return shard_rows(docs)


STAGES = [
    ("quality", keep_good),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``.

    Once a stage's result is stored, its input and its own intermediate tables
    are deleted. What the last stage reads stays, as its result is still to be computed.
    """
    docs, before = read_corpus(spark, folder, "documents"), []
    for name, stage in STAGES[:-1]:
        with saved_folders() as written:
            docs = saved(stage(spark, docs, folder), f"after_{name}")
        *own, result = written
        drop_saved(spark, before + own)
        before = [result]
    return STAGES[-1][1](spark, docs, folder)

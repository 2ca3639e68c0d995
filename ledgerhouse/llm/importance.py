"""Resampling of documents towards a target text distribution, by hashed n-grams.

A document weighs more, the more typical its runs of one to three words are of
the target texts compared with the documents at large. Noise that depends on
the doc_id alone turns the highest scores into a random draw by weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.batches import bounded, sums
from ledgerhouse.llm.ordering import number_rows
from ledgerhouse.llm.tables import read_corpus, saved

BUCKETS = 10_000  # features are counted by hash
RUN = 3  # words in the longest feature
PERCENT, LEAST_WORDS, SEED = 5, 20, 42
SLICE = 4_000_000  # bytes of text looked at together
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after A-Z are lower-cased


def features(text: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words in each text, and for runs of 1, 2 and 3 words the bucket of each run and the row it is in.

    Words become numbers of a dictionary. A run is the pair of the run before it
    and its last word, so each distinct pair is hashed once, going on from the
    hash of the shorter run.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(text), BETWEEN_WORDS)
    words, rows = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    rows = rows.filter(filled).to_numpy().astype(np.int64)
    codes = coded.indices.to_numpy().astype(np.int64)
    names = [word.encode() for word in coded.dictionary.to_pylist()]
    later = np.array([b" " + name for name in names], object)
    hashes = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    runs, found = codes, [(hashes[codes] % BUCKETS, rows)]
    for length in range(2, RUN + 1):
        inside = rows[length - 1 :] == rows[: len(rows) - length + 1]
        # A run that leaves its text is coded too; it is only left out of the result.
        pairs = pa.array(runs[: len(codes) - length + 1] * max(len(names), 1) + codes[length - 1 :]).dictionary_encode()
        runs, distinct = pairs.indices.to_numpy().astype(np.int64), pairs.dictionary.to_numpy()
        before, last = np.divmod(distinct, max(len(names), 1))
        hashes = np.fromiter(map(zlib.crc32, later[last], hashes[before].tolist()), np.int64, len(distinct))
        found.append(((hashes[runs] % BUCKETS)[inside], rows[length - 1 :][inside]))
    return np.bincount(rows, minlength=len(text)), found


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for piece in bounded(batches, SLICE):
            for buckets, _ in features(piece["text"])[1]:
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int64()), pa.array(total)], ["bucket", "n"])

    counts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(BUCKETS, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature in each bucket adds to a weight: thousandths of its log likelihood ratio, rounded down."""
    s_all, t_all = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    ratios = [(t + 1.0) * s_all / ((s + 1.0) * t_all) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weighted(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_words, n_features and ``weight`` of each row of ``docs``: how far it resembles ``target``.

    Words are runs of digits, letters and characters beyond ASCII, A-Z
    lower-cased; features are all runs of one to three consecutive words, repeats
    counted. NULL and empty texts have none and weigh 0, as does everything
    if both tables are empty.
    """
    gain = gains(feature_counts(docs), feature_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in bounded(batches, SLICE):
            words, found = features(piece["text"])
            n_features, weight = np.zeros((2, piece.num_rows), np.int64)
            for buckets, rows in found:
                lengths = np.bincount(rows, minlength=piece.num_rows)
                n_features += lengths
                weight += sums(gain[buckets], lengths)
            columns = [piece["doc_id"], *map(pa.array, (words, n_features, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """The columns of :func:`weighted` with ``score`` and ``rank``: 1, 2, 3 ... for the documents drawn.

    Of the documents with ``least_words`` words or more, ``percent`` % are drawn
    (rounded down), those of the highest scores, ties to the smaller doc_id. All
    others have a NULL rank. The same ``seed`` draws the same documents. Rows
    that share a doc_id share their noise; without doc_id it is that of an empty one.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = saved(weighted(docs, target).withColumn("score", F.col("weight") + noise), "document_weights")
    long_enough = F.col("n_words") >= least_words
    ranked = number_rows(scored.where(long_enough), [F.desc("score"), F.asc("doc_id")], "rank")
    drawn = scored.where(long_enough).count() * percent // 100
    rank = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    return ranked.withColumn("rank", rank).unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def document_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document, drawn to resemble the benchmark texts."""
    found = resampled(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")

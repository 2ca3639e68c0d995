"""Exact deduplication against immutable snapshots, screened by binary fuse filters.

A snapshot keeps one row per distinct text: its digest, the document that
stays and the number of copies. Beside the rows it keeps one static filter per
bucket of digests, about nine bits a text. Incoming documents are first grouped
among themselves; then only digests that pass the filter of their bucket meet
the snapshot's rows, and the texts behind equal digests are compared whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.screening import split_rows
from ledgerhouse.llm.tables import ascii_lower, read_corpus, saved

BUCKET_TEXTS = 200_000  # distinct texts behind one filter, on average
_MIX = np.uint64(0x9E3779B97F4A7C15)


# ------------------------------------------------------------ binary fuse filter
def _positions(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in neighbouring segments (3 x n), and an 8-bit fingerprint, of each 64-bit key."""
    h = (keys ^ np.uint64(seed)) * _MIX
    h ^= h >> np.uint64(32)
    h *= _MIX
    h ^= h >> np.uint64(29)
    first = ((h >> np.uint64(40)) * np.uint64(segments) >> np.uint64(24)).astype(np.int64)
    mask = np.uint64(segment - 1)
    low = h * _MIX
    slots = [(first + i) * segment + ((low >> np.uint64(20 * i + 3)) & mask).astype(np.int64) for i in range(3)]
    return np.stack(slots), ((h ^ (h >> np.uint64(17))) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    """A static filter of distinct 64-bit ``keys``: seed, segment length, segments, fingerprints.

    Keys alone in a slot are peeled off in layers until none is left; going
    back through the layers, each key sets the slot that it had to itself. With
    the rare seed that leaves a rest, the next one is tried.
    """
    n = max(len(keys), 2)
    segment = min(1 << int(np.log(n) / np.log(3.33) + 2.25), 1 << 18)
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    segments = max(1, int(np.ceil(room / segment)) - 2)
    for seed in range(1, 1000):
        slots, prints = _positions(keys, seed, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(slots.ravel(), minlength=size)
        # The exclusive-or of the key numbers in a slot names the key that is alone there.
        owner = np.zeros(size, np.int64)
        for row in slots:
            np.bitwise_xor.at(owner, row, np.arange(len(keys)))
        layers, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            peeled, at = np.unique(owner[alone], return_index=True)
            layers.append((peeled, alone[at]))
            touched = slots[:, peeled]
            for row in touched:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(owner, row, peeled)
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if sum(len(peeled) for peeled, _ in layers) == len(keys):
            table = np.zeros(size, np.uint8)
            for peeled, own in reversed(layers):
                a, b, c = slots[:, peeled]
                table[own] = prints[peeled] ^ table[a] ^ table[b] ^ table[c] ^ table[own]
            return seed, segment, segments, table
        segments += 1 + segments // 50
    raise ValueError("keys are not distinct")


def passes(keys: np.ndarray, seed: int, segment: int, segments: int, table: np.ndarray) -> np.ndarray:
    """Which ``keys`` the filter lets through: all it was built from, and about one in 256 others."""
    (a, b, c), prints = _positions(keys, seed, segment, segments)
    return (table[a] ^ table[b] ^ table[c]) == prints


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[8:16] for d in digests), dtype=np.uint64)


# ------------------------------------------------------------ snapshots and batches
@dataclass(frozen=True)
class Snapshot:
    """Distinct texts seen so far (digest, keep_id, copies, bucket) and their filters (one row a bucket)."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 ``digest`` of each text, letters A-Z lower-cased, NULL as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)).alias("digest"))


def _distinct(digested: DataFrame) -> DataFrame:
    return digested.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def freeze(digested: DataFrame) -> Snapshot:
    """An immutable snapshot of documents, given as :func:`digests`."""
    texts = saved(_distinct(digested), "distinct_texts")
    buckets = 1 + texts.count() // BUCKET_TEXTS
    texts = texts.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        # Eight bytes name a digest here; the rare two that share them share a filter entry.
        seed, segment, segments, table = build_filter(np.unique(_keys(rows["digest"])))
        return pd.DataFrame([(rows["bucket"].iloc[0], seed, segment, segments, table.tobytes())])

    filters = texts.select("bucket", "digest").groupBy("bucket").applyInPandas(
        build, "bucket long, seed int, segment int, segments int, slots binary"
    )
    return Snapshot(texts, saved(filters, "text_filters"), buckets)


def screened(texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The rows of ``texts`` (distinct digests) that the snapshot may know."""
    # A batch far larger than the snapshot is cut into slices, each with a copy of the filter.
    slices = 1 + texts.count() // (BUCKET_TEXTS * snapshot.buckets)
    asked = texts.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(snapshot.buckets))).withColumn(
        "slice", F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(slices))
    )
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))
    filters = snapshot.filters.withColumn("slice", every)

    columns = texts.columns

    def screen(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or known.empty:
            return rows.iloc[:0][columns]
        f = known.iloc[0]
        hit = passes(_keys(rows["digest"]), f.seed, f.segment, f.segments, np.frombuffer(f.slots, np.uint8))
        return rows.loc[hit, columns]

    return asked.groupBy("bucket", "slice").cogroup(filters.groupBy("bucket", "slice")).applyInPandas(screen, texts.schema)


def _unlike(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Digests of ``pairs`` (digest, old_id, new_id) behind which the two texts differ in some byte."""
    wanted = pairs.select(F.explode(F.array("old_id", "new_id")).alias("doc_id"), "digest")
    _, candidates = split_rows(docs, "doc_id", wanted)
    text = ascii_lower(F.coalesce("text", F.lit(""))).alias("text")
    both = candidates.select("doc_id", text).join(wanted, "doc_id")
    return both.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b").select("digest")


def group_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups of equal texts over stored documents ``old`` and a batch ``new``.

    Returns one row per document of both: doc_id, keep_id (the largest doc_id of
    the group), group_size and digest. Texts are equal when identical after
    lower-casing A-Z; NULL counts as empty. Rows that repeat a doc_id count as
    copies of each other. A NULL doc_id is never kept before another. Either
    side may be empty.
    """
    digested = saved(
        digests(old).withColumn("is_new", F.lit(False)).unionAll(digests(new).withColumn("is_new", F.lit(True))), "digests"
    )
    snapshot = freeze(digested.where("not is_new").drop("is_new"))
    batch = saved(_distinct(digested.where("is_new")), "batch_texts")
    known = snapshot.texts.select("digest", F.col("keep_id").alias("old_id"), F.col("copies").alias("old_copies"))
    pairs = saved(screened(batch, snapshot).withColumnRenamed("keep_id", "new_id").join(known, "digest"), "known_texts")
    texts = old.select("doc_id", "text").unionAll(new.select("doc_id", "text"))
    same = pairs.join(_unlike(pairs, texts), "digest", "left_anti").select(
        "digest", F.greatest("old_id", "new_id").alias("both_id"), (F.col("copies") + F.col("old_copies")).alias("both")
    )
    groups = snapshot.texts.select("digest", "keep_id", "copies", F.lit(False).alias("is_new")).unionAll(
        batch.withColumn("is_new", F.lit(True))
    )
    merged = saved(
        groups.join(same, "digest", "left").select(
            "digest",
            "is_new",
            F.coalesce("both_id", "keep_id").alias("keep_id"),
            F.coalesce("both", "copies").alias("group_size"),
        ),
        "text_groups",
    )
    return digested.join(merged, ["digest", "is_new"]).select("doc_id", "keep_id", "group_size", "digest")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts.

    The earlier half of the document numbers stands for what is stored, the
    later half for the batch that comes in.
    """
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((first or 0) + (last or 0)) // 2
    later = F.coalesce(F.col("doc_id") > middle, F.lit(True))
    return group_copies(docs.where(~later), docs.where(later)).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

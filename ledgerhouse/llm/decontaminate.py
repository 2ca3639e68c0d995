"""Finding passages of evaluation benchmarks in documents.

A benchmark item is cut into windows of ten words. A window occurs where all
its words do, so one shingle of it, the rarest in the corpus, is enough to find
every place worth a closer look; there, the whole window is compared word by
word. Documents are read once and only shingles that some item has leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.screening import bit_set, without
from ledgerhouse.llm.shingles import shingle_hashes
from ledgerhouse.llm.tables import read_corpus, saved

WINDOW, SHINGLE = 10, 5  # words
FILTER_BITS = 26  # the filter of item shingles has 2^26 bits (8 MB), whatever the benchmark's size

# Digits, letters and all bytes beyond ASCII make up words, A-Z lower-cased; the rest separates them.
_WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def item_windows(items: DataFrame) -> DataFrame:
    """Windows of each item: item_id, ``window`` (its words), ``length`` and ``tokens`` (hashes of its shingles).

    Items of fewer words than a window are one window, those without words none.
    """
    schema = pa.schema(
        [("item_id", pa.string()), ("window", pa.string()), ("length", pa.int32()), ("tokens", pa.list_(pa.int64()))]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                words = words_of(text.as_py())
                for at in range(max(1, len(words) - WINDOW + 1) if words else 0):
                    window = words[at : at + WINDOW]
                    tokens = shingle_hashes(window, min(SHINGLE, len(window))).view(np.int64).tolist()
                    text = b" ".join(window).decode()
                    rows.append({"item_id": item.as_py(), "window": text, "length": len(window), "tokens": tokens})
            yield pa.RecordBatch.from_pylist(rows, schema)

    columns = [F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")]
    return items.select(*columns).mapInArrow(cut, "item_id string, window string, length int, tokens array<bigint>")


def shingle_filter(windows: DataFrame) -> np.ndarray:
    """A bit set of fixed size with a bit for each shingle of ``windows``."""
    words = bit_set(windows.select(F.explode("tokens").alias("hash")), FILTER_BITS).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words["at"].to_numpy(np.int64)] = words["word"].to_numpy(np.int64)
    return table.view(np.uint64)


def shared_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per row of ``docs``: a number ``row``, doc_id, ``n_words`` and ``hits``, the places of shingles that some item may have.

    A hit has the shingle's hash ``token``, its position ``at``, and the words
    ``around`` it that a window with this shingle can reach, ``lead`` of them before.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(shingle_filter(windows))
    # Shorter ones only exist if some item has fewer words than a shingle: five lengths at most.
    lengths = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]
    hit = pa.struct([("token", pa.int64()), ("at", pa.int32()), ("lead", pa.int32()), ("around", pa.list_(pa.string()))])

    def look(text: bytes | None) -> tuple[int, list[dict]]:
        words, hits = words_of(text), []
        for length in lengths:
            tokens = shingle_hashes(words, length)
            slots = tokens >> np.uint64(64 - FILTER_BITS)
            known = table.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)
            reach = WINDOW - length if length == SHINGLE else 0
            for at in np.flatnonzero(known).tolist():
                first = max(0, at - reach)
                around = [w.decode() for w in words[first : at + length + reach]]
                hits.append({"token": int(tokens[at].view(np.int64)), "at": at, "lead": at - first, "around": around})
        return len(words), hits

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [look(text.as_py()) for text in batch["text"]]
            counts, hits = [n for n, _ in found], [h for _, h in found]
            columns = [batch["row"], batch["doc_id"], pa.array(counts, pa.int64()), pa.array(hits, pa.list_(hit))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_words", "hits"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    hits = "array<struct<token:bigint,at:int,lead:int,around:array<string>>>"
    return rows.mapInArrow(search, f"row bigint, doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, hits {hits}")


def rarest_shingles(windows: DataFrame, hits: DataFrame) -> DataFrame:
    """For each distinct window the shingle that the corpus has least often, and its ``offset``.

    Windows of which some shingle occurs nowhere can't occur either and drop out.
    """
    counts = hits.groupBy("token").agg(F.count("*").alias("times"))
    shingles = windows.select("window", "length", F.size("tokens").alias("n"), F.posexplode("tokens").alias("offset", "token"))
    return (
        shingles.distinct()
        .join(counts, "token")
        .groupBy("window", "length", "n")
        .agg(F.min(F.struct("times", "offset", "token")).alias("rarest"), F.count("*").alias("known"))
        .where("known = n")
        .select("window", "length", "rarest.offset", "rarest.token")
    )


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` rows with what they share with ``items``: doc_id, n_words, n_hit, item_ids.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. ``n_hit`` counts the words inside any window of any item,
    ``item_ids`` lists (as sorted strings) the items whose windows occur. One row
    comes out per row of ``docs``, repeated rows included. NULL and empty texts
    have no words; without items nothing is hit. A NULL item_id counts as no item,
    though its windows are found.
    """
    windows = saved(item_windows(items), "item_windows")
    searched = saved(shared_shingles(docs.select("doc_id", "text"), windows), "shared_shingles")
    hits = searched.select("row", F.inline("hits"))
    rarest = saved(rarest_shingles(windows, hits), "rarest_shingles")
    start = F.col("lead") - F.col("offset")
    there = F.array_join(F.slice("around", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")
    places = hits.join(rarest, "token").where((start >= 0) & (there == F.col("window")))
    places = saved(places.select("row", "window", (F.col("at") - F.col("offset")).alias("start"), "length"), "item_places")
    words = (
        places.select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
        .distinct()
        .groupBy("row")
        .agg(F.count("*").alias("n_hit"))
    )
    of = (
        places.select("row", "window")
        .distinct()
        .join(windows.select("window", "item_id"), "window")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        searched.select("row", "doc_id", "n_words")
        .join(words.join(of, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window with any of ``items``, all columns as they are.

    Rows without doc_id can't be told apart and stay.
    """
    dirty = contaminated(docs, items).where("n_hit > 0").select("doc_id").distinct()
    return without(docs, "doc_id", saved(dirty, "contaminated"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that are inside a benchmark passage, and the items they come from."""
    found = contaminated(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

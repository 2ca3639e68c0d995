"""Near-duplicate documents by SetSketch registers, verified on whole shingle sets.

1. Each document's set of five-word shingles is sketched. Documents with equal
   sets form one class and go on as one.
2. Bands of registers bring together classes that may be alike.
3. Within such a neighbourhood the registers of two classes tell jointly how
   likely a similarity at the threshold is; likely pairs are compared on their
   whole sets. Only links that join two groups are looked for, so a large group
   of near copies takes far fewer comparisons than it has pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.components import components
from ledgerhouse.llm.screening import split_rows, without
from ledgerhouse.llm.shingles import mixed, shingle_hashes
from ledgerhouse.llm.tables import read_corpus, saved

SHINGLE = 5  # words
PERCENT = 85  # least similarity unless another is asked for: 100 * intersection >= PERCENT * union
ROWS = 5  # registers in a band
MISSED = 1e-6  # of the pairs at the threshold, about so many share no band
BASE, RATE, TOP = 1.001, 20.0, 65_535  # register k stands for minima around BASE^-k
DOUBT = 15.0  # a pair is given up if the threshold is e^-15 times as likely as the best guess
TASK_TEXTS, TASK_SHINGLES = 1000, 2_000_000  # what one task compares, about
PIVOTS = 32


def band_count(percent: int) -> int:
    """How many bands it takes: two sets at the threshold share one with probability (percent / 100)^ROWS."""
    return 1 if percent >= 100 else math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS)))


def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of ``count`` hash functions."""
    random = np.random.default_rng(20)
    factors = random.integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, random.integers(0, 1 << 63, count, dtype=np.uint64)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct shingle hashes; the whole sequence is one shingle if it has fewer words."""
    words = (text or b"").lower().split()
    return np.unique(shingle_hashes(words, min(SHINGLE, len(words)))) if words else np.empty(0, np.uint64)


def registers(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The SetSketch of a set that is not empty, with one register for each of the hash ``functions``.

    For each register every element draws an exponential value from its hash;
    the least of them is kept on a truncated exponential scale. The sketch of a
    union is the larger register of each pair.
    """
    factors, shifts = functions
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for part in np.array_split(shingles, 1 + len(shingles) // 4096):
        least = np.minimum(least, (part * factors[:, None] + shifts[:, None]).min(axis=1))
    values = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, TOP).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of registers."""
    keys = np.arange(1, len(sketch) // ROWS + 1, dtype=np.uint64)
    for column in sketch.reshape(-1, ROWS).T.astype(np.uint64):
        keys = mixed(keys * np.uint64(TOP + 2) + column + np.uint64(1))
    return keys


def likely(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` (sketches) may reach ``percent`` with ``one``.

    Counted are the registers in which one side is larger, and the other. With
    the known set sizes, their joint likelihood depends on the similarity alone.
    """
    more, less = (one > others).sum(axis=1)[:, None], (one < others).sum(axis=1)[:, None]
    share = (size / (size + sizes))[:, None]
    similarity = np.union1d(np.arange(0, 101, 5), percent) / 100

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    up, down = chance(share - (1 - share) * similarity), chance(1 - share - share * similarity)
    same = np.clip(1 - up - down, 1e-9, 1)
    fit = more * np.log(up) + less * np.log(down) + (len(one) - more - less) * np.log(same)
    alike = fit[:, similarity >= percent / 100].max(axis=1) >= fit.max(axis=1) - DOUBT
    return alike & (100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes))


def links(
    texts: list[bytes], sketches: np.ndarray, sizes: np.ndarray, groups: np.ndarray, asks: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Verified links that join the ``groups`` (labels) of similar texts, as pairs of positions.

    Rows that ask are compared with all rows of other groups. If all rows ask,
    those of the largest group needn't: a link out of it has another end.
    """
    sets: dict[int, np.ndarray] = {}

    def of(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingle_set(texts[i])
        return sets[i]

    _, groups = np.unique(groups, return_inverse=True)
    waiting, found = asks.copy(), []
    while True:
        spared = np.argmax(np.bincount(groups)) if asks.all() else -1
        left = np.flatnonzero(waiting & (groups != spared))
        if not len(left):
            return found
        one = left[0]
        waiting[one] = False
        others = np.flatnonzero((groups != groups[one]) & (waiting | ~asks))
        others = others[likely(sketches[one], sizes[one], sketches[others], sizes[others], percent)]
        for other in others.tolist():
            if groups[other] != groups[one]:
                shared = len(np.intersect1d(of(one), of(other), assume_unique=True))
                if 100 * shared >= percent * (sizes[one] + sizes[other] - shared):
                    groups[groups == groups[other]] = groups[one]
                    found.append((int(one), other))


def _sketched(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set, band keys and registers of each document."""
    functions = hash_functions(band_count(percent) * ROWS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys, sketches = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py())
                registered = registers(shingles, functions) if len(shingles) else None
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                keys.append(band_keys(registered).view(np.int64) if len(shingles) else None)
                sketches.append(registered.tobytes() if len(shingles) else None)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    fields = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch binary"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(sketch, fields)


def _linked(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each ``area`` of ``rows`` (task, area, id, part, asks, n_shingles, sketch, text)."""

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        pairs = []
        for _, near in task.groupby("area", sort=False):
            if len(near) > 1:
                sketches = np.frombuffer(b"".join(near["sketch"]), np.uint16).reshape(len(near), -1)
                ids = near["id"].to_numpy()
                columns = [near[name].to_numpy() for name in ("n_shingles", "part", "asks")]
                joined = links(list(near["text"]), sketches, *columns, percent)
                pairs += [(ids[i], ids[j]) for i, j in joined]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return rows.groupBy("task").applyInPandas(compare, "a bigint, b bigint")


def _compared(near: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """All links (a, b) that join similar texts of ``near`` (area, id, n_shingles, sketch, text).

    Small areas share tasks. A large one is dealt out over several, each with
    the same few pivots, through which groups of different tasks find each
    other. Then ``bands`` (band, id) tell which groups may still have a link: of texts that
    share a band, those outside its largest group are compared, in blocks, with all
    others. So boilerplate that chains many texts into one area doesn't make all of them meet.
    """
    sizes = near.groupBy("area").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"))
    load = F.greatest(F.col("texts") / TASK_TEXTS, F.col("shingles") / TASK_SHINGLES)
    sizes = saved(sizes.withColumn("tasks", F.ceil(load)), "area_sizes")
    bins = 1 + int(sizes.where("tasks = 1").agg(F.sum(load)).first()[0] or 0)
    dealt = near.join(sizes.select("area", "texts", "tasks"), "area").withColumn("part", F.col("id"))
    small = dealt.where("tasks = 1").withColumn("task", F.concat_ws("/", F.lit("s"), F.pmod(F.xxhash64("area"), F.lit(bins))))
    pivot = F.pmod(F.xxhash64("id", F.lit(1)), F.col("texts")) < PIVOTS
    own = F.pmod(F.xxhash64("id"), F.col("tasks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)
    large = dealt.where("tasks > 1")
    spread = large.withColumn("slice", F.explode(F.when(pivot, everywhere).otherwise(F.array(own))))
    spread = spread.withColumn("task", F.concat_ws("/", "area", "slice")).drop("slice")
    found = saved(_linked(small.unionAll(spread).withColumn("asks", F.lit(True)), percent), "links")
    if not sizes.where("tasks > 1").head(1):
        return found

    parts = large.select("id").join(components(found), F.col("id") == F.col("node"), "left")
    shared = saved(bands.join(parts.select("id", F.coalesce("component", "id").alias("part")), "id"), "bands_of_large_areas")
    # Most bands only hold texts that are linked by now.
    open_bands = shared.groupBy(F.col("band").alias("area")).agg(F.count("*").alias("texts"), F.min("part").alias("one"), F.max("part").alias("other"))
    open_bands = open_bands.where("one <> other").select("area", F.ceil(F.col("texts") / TASK_TEXTS).alias("tasks"))
    members = saved(shared.withColumnRenamed("band", "area").join(open_bands, "area"), "open_bands")
    bins = 1 + members.where("tasks = 1").count() // TASK_TEXTS
    largest = members.groupBy("area", "part").agg(F.count("*").alias("n")).groupBy("area").agg(F.max_by("part", "n").alias("main"))
    outside = members.join(largest, "area").where("part <> main").select("area", "id", "part", "tasks")
    blocks = outside.groupBy("area").agg(F.ceil(F.count("*") / TASK_TEXTS).alias("blocks"))
    outside = saved(outside.join(blocks, "area"), "outside_main_group")
    block = F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks"))
    asking = outside.select("area", "id", "part", "tasks", block.alias("block"), F.explode(everywhere).alias("slice"), F.lit(True).alias("asks"))
    asked = members.join(outside.select("area", "blocks").distinct(), "area").select(
        "area", "id", "part", "tasks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), own.alias("slice"), F.lit(False).alias("asks")
    )
    # A text that asks in the task in which it is also asked is there once.
    placed = asking.unionAll(asked).groupBy("area", "id", "part", "tasks", "block", "slice").agg(F.max("asks").alias("asks"))
    packed = F.concat_ws("/", F.lit("s"), F.pmod(F.xxhash64("area"), F.lit(bins)))
    task = F.when(F.col("tasks") == 1, packed).otherwise(F.concat_ws("/", "area", "block", "slice"))
    again = placed.withColumn("task", task).join(near.select("id", "n_shingles", "sketch", "text"), "id")
    return found.unionAll(saved(_linked(again, percent), "links"))


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups of near-duplicates: doc_id, n_shingles and component_id, the group's smallest doc_id.

    Words are separated by ASCII white space, A-Z lower-cased. Two documents are
    linked if their sets of five-word shingles share at least ``percent``
    % of their union; a group is what links connect. NULL, empty and blank texts have no
    shingles and stay alone, shorter ones than five words are one shingle. Rows
    with a NULL doc_id stay alone, rows that repeat a doc_id get their row each.
    """
    sketched = saved(_sketched(docs, percent), "sketches")
    first = F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("first")
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = saved(filled.groupBy("set_key").agg(first).select("set_key", "first.*"), "distinct_sets")
    members = classes.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    heads = members.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b")
    shared = saved(members.join(saved(heads, "shared_bands"), "band"), "band_members")
    areas = saved(components(shared.select("a", "b")), "areas")
    near = areas.select(F.col("component").alias("area"), F.col("node").alias("id"))
    near = near.join(classes.select(F.col("doc_id").alias("id"), "n_shingles", "sketch"), "id")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("binary").alias("text"))
    _, texts = split_rows(texts, "id", areas.select("node"))
    texts = saved(texts.join(near, "id").dropDuplicates(["id"]), "near_texts")
    groups = components(_compared(texts, shared.select("band", F.col("a").alias("id")), percent))
    named = classes.join(groups, F.col("doc_id") == F.col("node"), "left")
    named = saved(named.select("set_key", F.coalesce("component", "doc_id").alias("component_id")), "set_groups")
    return sketched.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each group of near-duplicates (see :func:`near_copies`)."""
    copies = near_copies(docs, percent).where("doc_id <> component_id").select("doc_id")
    return without(docs, "doc_id", saved(copies, "near_copies"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one that stays."""
    found = near_copies(read_corpus(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

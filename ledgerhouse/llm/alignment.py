"""Which tokens of two tokenizers cover the same text, and how often in the whole corpus.

Both tokenizers cut a text at a space or line feed after a word. So words are
aligned, each distinct one of a block of texts once, and a document is the sequence of
its words. Counts of linked token pairs are summed over all blocks; each block then
gets back the counts of its own pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerhouse.llm.batches import bounded, sums
from ledgerhouse.llm.encoding import WORD, Encoder, byte_alphabet, tokenizer_file
from ledgerhouse.llm.tables import read_corpus, saved

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK = 1_000_000  # bytes of text that share a list of pairs
BLOCKS_AT_ONCE = 8  # what a task holds in memory; a block takes a few megabytes
KEPT = 100_000  # words whose ids are looked up again in later blocks
_SPACE = "▁"  # how pieces write a space


class Aligned(NamedTuple):
    """Words with, for each, how many tokens, groups and links it has; and what those are."""

    n_a: np.ndarray  # 0 where the tokens don't give back the word
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    texts: list[str]  # groups as `a1,a2|b1;a3|b2`
    links: np.ndarray  # a * 2^32 + b for every overlap, word after word


def group_numbers(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval: groups end where no interval runs on."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order][1:] >= reach[:-1])
    return groups


def _lengths(names: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, names), np.int64, len(names))


def _joined(texts: pa.Array, lengths: np.ndarray, between: str) -> pa.Array:
    """Each run of ``texts`` as one text; the runs follow one another."""
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(ends, texts), between)


def _spelled(names: list[bytes], ids: np.ndarray, counts: np.ndarray, whole: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which words, whose bytes follow one another in ``whole``, are what their tokens spell."""
    right = sums(_lengths(names)[ids], counts) == sizes
    spelled = np.frombuffer(b"".join(map(names.__getitem__, ids[np.repeat(right, counts)].tolist())), np.uint8)
    same = spelled == whole[np.repeat(right, sizes)]
    right[right] = sums(same, sizes[right]) == sizes[right]
    return right


class Aligner:
    """A byte-level tokenizer A beside a piece tokenizer B."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Encoder(byte_level, plain=True, kept=KEPT)
        self.b = SentencePieceProcessor(model_proto=pieces)
        value = {char: byte for byte, char in enumerate(byte_alphabet())}
        self.a_bytes = [b""] * self.a.tokenizer.get_vocab_size()
        for token, number in self.a.tokenizer.get_vocab().items():
            self.a_bytes[number] = bytes(value[c] for c in token) if set(token) <= value.keys() else token.encode()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(rf"[^\s{_SPACE}][\n {_SPACE}]", name) for name in names):
            raise ValueError("pieces of this model run across words")
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(_SPACE, " ").encode() for i, name in enumerate(names)
        ]
        self.lead = len(self.b.encode("x"))  # tokens of a letter put before each word to keep its white space

    def align(self, words: list[str]) -> Aligned:
        packed = [self.a[word] for word in words]
        b = [ids[self.lead :] for ids in self.b.encode(["x" + word for word in words], num_threads=1)]
        n_a = np.fromiter(map(len, packed), np.int64, len(words)) // self.a.width
        n_b = np.fromiter(map(len, b), np.int64, len(words))
        a_ids = np.frombuffer(b"".join(packed), f"<u{self.a.width}").astype(np.int64)
        b_ids = np.fromiter(chain.from_iterable(b), np.int64, n_b.sum())
        sizes = np.fromiter((len(word.encode()) for word in words), np.int64, len(words))
        whole = np.frombuffer("".join(words).encode(), np.uint8)
        kept = _spelled(self.a_bytes, a_ids, n_a, whole, sizes) & _spelled(self.b_bytes, b_ids, n_b, whole, sizes)
        a_ids, b_ids = a_ids[np.repeat(kept, n_a)], b_ids[np.repeat(kept, n_b)]
        n_a, n_b = n_a * kept, n_b * kept

        a_size, b_size = (_lengths(names)[ids] for names, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids)))
        a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
        a_start, b_start = a_end - a_size, b_end - b_size
        groups = group_numbers(np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end]))
        a_groups, b_groups = np.split(groups, [len(a_ids)])
        count = int(groups.max()) + 1 if len(groups) else 0
        sides = (_joined(pa.array(ids).cast("string"), np.bincount(g, minlength=count), ",") for ids, g in ((a_ids, a_groups), (b_ids, b_groups)))
        last_of_group = np.cumsum(np.bincount(a_groups, minlength=count)) - 1
        n_groups = np.bincount(np.repeat(np.arange(len(words)), n_a)[last_of_group], minlength=len(words))
        texts = _joined(pc.binary_join_element_wise(*sides, "|"), n_groups, ";").to_pylist()

        first = np.searchsorted(b_end, a_start, side="right")
        overlaps = np.searchsorted(b_start, a_end, side="left") - first
        partner = np.arange(overlaps.sum()) + np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps)
        links = np.repeat(a_ids << 32, overlaps) + b_ids[partner]
        return Aligned(n_a, n_b, n_groups, sums(overlaps, n_a), texts, links)


_BLOCKS = {
    "block": "bigint",
    "doc_id": "array<bigint>",
    **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "array<bigint>"),
    "groups_sha256": "array<string>",
    # The words of all documents in sequence, and the pairs that each distinct word links.
    **dict.fromkeys(("lengths", "words", "word_links", "links"), "array<int>"),
    **dict.fromkeys(("pair", "times"), "array<bigint>"),
}


def _blocks(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Blocks of aligned documents, a row each, with how often each pair is linked in the block."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(byte_level, pieces), TaskContext.get().partitionId() << 33
        for piece in bounded(batches, BLOCK):
            index: dict[str, int] = {}
            coded = [
                [index.setdefault(word, len(index)) for word in WORD.findall(" " + text.as_py())] if text.as_py() else []
                for text in piece["text"]
            ]
            aligned = aligner.align(list(index))
            broken = set(np.flatnonzero(aligned.n_a == 0).tolist())
            coded = [[] if broken and not broken.isdisjoint(words) else words for words in coded]
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            words = np.fromiter(chain.from_iterable(coded), np.int64, lengths.sum())
            texts = (";".join([aligned.texts[w] for w in codes]) for codes in coded)
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts]
            pairs, links = np.unique(aligned.links, return_inverse=True)
            uses = np.repeat(np.bincount(words, minlength=len(index)), aligned.n_links)
            times = np.bincount(links, uses, len(pairs)).astype(np.int64)
            columns = [piece["doc_id"].to_pylist()]
            columns += [sums(part[words], lengths) for part in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)]
            columns += [digests, lengths, words, aligned.n_links, links, pairs, times]
            kinds = [pa.int64()] * 5 + [pa.string()] + [pa.int32()] * 4 + [pa.int64()] * 2
            lists = [pa.array([column], pa.list_(kind)) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists], list(_BLOCKS))
            number += 1

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in _BLOCKS.items()))


def _totals(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their links; ``pairs`` are all pairs of the block."""
    if not block.num_rows:
        return pa.table({})
    flat = {name: block[name].combine_chunks().flatten() for name in block.column_names if name != "block"}
    ordered = pairs.sort_by("pair")
    words, lengths, links, word_links = (flat[name].to_numpy() for name in ("words", "lengths", "links", "word_links"))
    totals = {}
    for name in ("best", "n"):
        by_word = sums(ordered[name].to_numpy()[links], word_links)
        totals[name] = pa.array(sums(by_word[words], lengths))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    columns = [*(flat[name] for name in names), totals["best"], totals["n"], flat["groups_sha256"]]
    return pa.table(columns, names=[*names, "n_best", "count_sum", "groups_sha256"])


def aligned_documents(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """How the tokens of two tokenizers (their files' contents) align in each text of ``docs``.

    A takes a space and the text, B puts the space there itself. Tokens that share
    a byte are linked; a group holds what links connect. Per row of
    ``docs``: doc_id, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, and over these
    links ``n_best`` (those whose pair is linked most often in the corpus among all pairs of
    its B token, ties included) and ``count_sum`` (how often their pairs are linked, summed),
    then ``groups_sha256``. Texts that are NULL or empty, or that a tokenizer changes, have no
    tokens: zeros and an empty text.
    """
    blocks = saved(_blocks(docs, byte_level, pieces), "aligned_blocks", BLOCKS_AT_ONCE)
    linked = blocks.select("block", F.inline(F.arrays_zip("pair", "times")))
    counts = linked.groupBy("pair").agg(F.sum("times").alias("n")).where("n > 0")
    # A token of B has at most as many pairs as A has tokens.
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    ranked = saved(counts.withColumn("best", (F.col("n") == most).cast("bigint")), "pair_counts")
    known = linked.select("block", "pair").join(ranked, "pair", "left")
    known = known.select(F.col("block").alias("of_block"), "pair", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "best")])
    fields = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return blocks.drop("pair", "times").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_totals, fields)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of every document between a byte-level and a piece vocabulary."""
    return aligned_documents(read_corpus(spark, folder, "documents"), tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES))

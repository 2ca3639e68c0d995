"""Tokenized documents as binary files: one long array of ids, and where each document begins.

A file holds a header, two ascending sequences (document boundaries and
doc_ids) and the ids as little-endian numbers of two or four bytes. Ascending
sequences are Elias-Fano encoded: low bits as they are, high bits as gaps between
set bits. That takes about two bits a document more than the low bits, and any
element can be read by itself.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.batches import bounded
from ledgerhouse.llm.encoding import Encoder, tokenizer_file
from ledgerhouse.llm.tables import read_corpus, saved
from ledgerhouse.session import run_folder

VOCABULARY, END = "byte_bpe_50k.json", 2
FILE_IDS = 16_000_000  # a file is closed once it has so many ids
SLICE = 4_000_000  # bytes of text encoded together
BLOCK = 64  # bytes of high bits that share an entry of the directory
_HEADER = "<8s4q"  # name of the format, bytes an id, rows without doc_id, bytes of the two sequences
_SEQUENCE = "<4q"  # elements, first one, low bits, bytes of high bits
FORMAT = b"TOKENS01"


class Ascending:
    """An Elias-Fano encoded sequence of whole numbers that never falls."""

    def __init__(self, size: int, first: int, low_bits: int, directory: np.ndarray, high: np.ndarray, low: np.ndarray):
        self.size, self.first, self.low_bits = size, first, low_bits
        self.directory, self.high, self.low = directory, high, low

    @classmethod
    def of(cls, values: np.ndarray) -> Ascending:
        size, first = len(values), int(values[0]) if len(values) else 0
        # Doc_ids may span more than 63 bits, so differences are taken as unsigned numbers.
        above = values.astype(np.int64).view(np.uint64) - np.array(first, np.int64).view(np.uint64)
        low_bits = max(0, (int(above[-1]) // size).bit_length() - 1) if size else 0
        places = (above >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        high = np.zeros(-(-(int(places[-1]) + 1 if size else 0) // (8 * BLOCK)) * 8 * BLOCK, np.uint8)
        high[places] = 1
        directory = np.concatenate([[0], np.cumsum(high.reshape(-1, 8 * BLOCK).sum(axis=1, dtype=np.uint32))[:-1]])
        low = (above[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(np.uint8) & 1
        bits = (np.packbits(part, bitorder="little") for part in (high, low))
        return cls(size, first, low_bits, directory[: len(high) // (8 * BLOCK)].astype("<u4"), *bits)

    def select(self, at: np.ndarray) -> np.ndarray:
        """The elements number ``at``, from 0."""
        at = np.asarray(at, np.int64)
        found = np.empty(len(at), np.int64)
        for start in range(0, len(at), 4096):
            part = at[start : start + 4096]
            block = np.searchsorted(self.directory, part, side="right") - 1
            ones = np.unpackbits(self.high.reshape(-1, BLOCK)[block], axis=1, bitorder="little").cumsum(axis=1, dtype=np.int32)
            place = block * 8 * BLOCK + (ones == (part - self.directory[block] + 1)[:, None]).argmax(axis=1)
            bits = part[:, None] * self.low_bits + np.arange(self.low_bits)
            low = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(np.uint64)
            low = (low << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            above = ((place - part).astype(np.uint64) << np.uint64(self.low_bits)) + low
            found[start : start + 4096] = (above + np.array(self.first, np.int64).view(np.uint64)).view(np.int64)
        return found

    def to_bytes(self) -> bytes:
        head = struct.pack(_SEQUENCE, self.size, self.first, self.low_bits, len(self.high))
        return head + self.directory.tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> Ascending:
        size, first, low_bits, length = struct.unpack_from(_SEQUENCE, data)
        rest, listed = data[struct.calcsize(_SEQUENCE) :], length // BLOCK * 4
        high, low = rest[listed : listed + length], rest[listed + length :]
        return cls(size, first, low_bits, np.frombuffer(rest[:listed], "<u4"), np.frombuffer(high, np.uint8), np.frombuffer(low, np.uint8))


class TokenFile:
    """A file's contents: ``ids`` of all documents, ``bounds`` between them and ``doc_ids``."""

    def __init__(self, data: bytes | memoryview):
        name, self.width, self.unnamed, bounds, names = struct.unpack_from(_HEADER, data)
        if name != FORMAT:
            raise ValueError("not a file of tokenized documents")
        view, at = memoryview(data), struct.calcsize(_HEADER)
        self.bounds = Ascending.from_bytes(view[at : at + bounds])
        self.doc_ids = Ascending.from_bytes(view[at + bounds : at + bounds + names])
        self.ids = np.frombuffer(view[at + bounds + names :], f"<u{self.width}")

    def __len__(self) -> int:
        return self.bounds.size - 1

    def document(self, at: int) -> np.ndarray:
        """The ids of document number ``at`` of the file."""
        start, end = self.bounds.select([at, at + 1])
        return self.ids[start:end]


def file_bytes(doc_ids: list[int | None], texts: list[bytes], width: int) -> bytes:
    """A file of documents in ascending order of doc_id, those without one first."""
    ends = np.cumsum([0, *map(len, texts)]) // width
    named = np.array([d for d in doc_ids if d is not None], np.int64)
    bounds, names = Ascending.of(ends).to_bytes(), Ascending.of(named).to_bytes()
    header = struct.pack(_HEADER, FORMAT, width, len(doc_ids) - len(named), len(bounds), len(names))
    return b"".join([header, bounds, names, *texts])


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` as this process reaches it, and the path on it."""
    uri = path.replace("s3a://", "s3://", 1) if ":/" in path else f"file://{path}"
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, vocabulary: bytes, end: int, folder: str, file_ids: int = FILE_IDS) -> DataFrame:
    """Tokenize ``docs`` into files under ``folder``; one row per file: ``path``, ``documents``, ``tokens``, ``start``.

    Documents follow one another in ascending order of doc_id (whole numbers),
    those without one first, and each ends with the id ``end``. NULL texts are
    empty. ``start`` counts the ids in all files before. A file is closed after
    ``file_ids`` ids, so tasks hold no more than that and one document. Tasks that
    run again write new files; only files in the result count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(vocabulary), TaskContext.get().partitionId()
        last, number = encoder.packed([end]), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def closed() -> pa.RecordBatch:
            path, size = f"{folder}/{part:06}-{number:06}-{uuid.uuid4().hex}.tokens", sum(map(len, texts)) // encoder.width
            system, place = _place(path)
            system.create_dir(place.rpartition("/")[0], recursive=True)
            with system.open_output_stream(place) as out:
                out.write(file_bytes(doc_ids, texts, encoder.width))
            row = {"part": part, "number": number, "path": path, "documents": len(texts), "tokens": size}
            doc_ids.clear()
            texts.clear()
            return pa.RecordBatch.from_pylist([row])

        held = 0
        for piece in bounded(batches, SLICE):
            for doc_id, text in zip(piece["doc_id"].to_pylist(), piece["text"].to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text or "") + last)
                held += len(texts[-1]) // encoder.width
                if held >= file_ids:
                    yield closed()
                    number, held = number + 1, 0
        if texts:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The text's hash keeps rows that share a doc_id from all landing in one task.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    files = saved(ranged.mapInArrow(write, "part bigint, number bigint, path string, documents bigint, tokens bigint"), "token_files")
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of ``files`` (path, start): doc_id, ``start``, ``n_tokens``, and the checksum ``ids_crc32``.

    The checksum is taken over the ids as little-endian numbers of four bytes.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                system, place = _place(path)
                with system.open_input_file(place) as source:
                    file = TokenFile(source.read_buffer())
                bounds = file.bounds.select(np.arange(len(file) + 1))
                sums = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                names = pd.array([None] * file.unnamed + file.doc_ids.select(np.arange(file.doc_ids.size)).tolist(), "Int64")
                yield pd.DataFrame({"doc_id": names, "start": start + bounds[:-1], "n_tokens": np.diff(bounds), "ids_crc32": sums})

    # One file at a time, dealt out over all tasks.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = files.select("path", "start").repartition(tasks, "path")
    return dealt.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the files they were written to."""
    target, _ = run_folder(spark, "token_files")
    docs = read_corpus(spark, folder, "documents")
    return read_token_files(saved(write_token_files(docs, tokenizer_file(VOCABULARY), END, target), "token_file_list"))

"""Token files, token alignment and resampling, each against plain Python over rows made up for the test."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerhouse.llm import alignment, importance
from ledgerhouse.llm.encoding import Encoder, byte_alphabet, tokenizer_file
from ledgerhouse.llm.tables import saved_folders
from ledgerhouse.llm.token_files import Ascending, TokenFile, _place, read_token_files, write_token_files

DOCS = "doc_id bigint, text string, rank string, start bigint, block bigint"
TEXTS = [
    "The quick brown fox's tail, isn't it?  Two  spaces\n\nand lines \n with\ttabs. ",
    "Größe, naïve façade; 東京 ½ x² 100,000.50!!! (see #12)",
    "a b c\x1cd\x85e \r\n f;\r\n\r\n",
    "under▁score <|endoftext|> <s> </s> [INST]",
    " ",
    "",
    None,
    "x" * 3000 + " é́ 😀😀 " + "word " * 2000,
    "the quick brown fox's tail",
    "the quick brown fox's tail",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 - 20, text, "r", 5, 6) for i, text in enumerate(TEXTS)]
    rows += [(1, TEXTS[0], None, None, None)] * 2 + [(None, TEXTS[1], None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_words_encode_like_whole_texts():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        file = tokenizer_file(name)
        encoder, plain = Encoder(file), Tokenizer.from_str(file.decode())
        for text in filter(None, TEXTS):
            assert encoder.encode(text) == encoder.packed(plain.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("values", [[], [5], [0, 0, 0], [-(2**63), 0, 2**63 - 1], [3, 3, 4, 900, 900, 10**12], range(0, 60_000, 7)])
def test_ascending_sequences(values):
    values = np.array(values, np.int64)
    stored = Ascending.of(values).to_bytes()
    again = Ascending.from_bytes(memoryview(stored))
    assert (again.select(np.arange(len(values))) == values).all()
    assert again.select(np.arange(len(values))[::-3]).tolist() == values[::-3].tolist()


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(Ascending.of(ends).to_bytes()) * 8 < 13 * len(ends)


def test_files_give_back_every_document(spark, docs, scratch_dir):
    file = tokenizer_file("byte_bpe_50k.json")
    files = write_token_files(docs, file, 2, scratch_dir, file_ids=500)
    listed = sorted(files.collect(), key=lambda r: r.start)
    assert len(listed) > 1 and sum(r.documents for r in listed) == docs.count()
    plain, start, want = Tokenizer.from_str(file.decode()), 0, []
    ordered = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row in ordered:
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 2]
        want.append((row.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = read_token_files(files).collect()
    assert _sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == _sorted(want)
    # Without gaps, in order of doc_id.
    at = 0
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == at
        at += row.n_tokens
    assert at == start
    in_order = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert in_order == [r.doc_id for r in ordered]
    system, place = _place(listed[-1].path)
    last = TokenFile(system.open_input_file(place).read_buffer())
    assert last.document(len(last) - 1).tolist()[-1] == 2
    nothing = write_token_files(docs.limit(0), file, 2, scratch_dir)
    assert read_token_files(nothing).collect() == []


def _aligned(texts):
    """Token alignment as two walks over the same bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    value = {char: byte for byte, char in enumerate(byte_alphabet())}

    def b_bytes(i):
        byte = re.fullmatch("<0x(..)>", b.id_to_piece(i))
        return bytes([int(byte[1], 16)]) if byte else b.id_to_piece(i).replace("▁", " ").encode()

    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids = (a.encode(whole.decode()).ids, b.encode(text)) if text else ([], [])
        parts = [bytes(value[c] for c in a.id_to_token(i)) for i in ids[0]], [b_bytes(i) for i in ids[1]]
        if not text or any(b"".join(side) != whole for side in parts):
            found.append(None)
            continue
        ends = [np.cumsum([len(p) for p in side]).tolist() for side in parts]
        i = j = 0
        links, groups, group = [], [], ([], [])
        while i < len(ids[0]):
            links.append((ids[0][i], ids[1][j]))
            one, two = ends[0][i], ends[1][j]
            if one <= two:
                group[0].append(str(ids[0][i]))
                i += 1
            if two <= one:
                group[1].append(str(ids[1][j]))
                j += 1
            if one == two:
                groups.append("|".join(map(",".join, group)))
                group = ([], [])
        counts.update(links)
        found.append((len(ids[0]), len(ids[1]), groups, links))
    best = defaultdict(int)
    for (_, two), n in counts.items():
        best[two] = max(best[two], n)
    for one in found:
        if one is None:
            yield (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, groups, links = one
            most = sum(counts[link] == best[link[1]] for link in links)
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            yield (n_a, n_b, len(groups), len(links), most, sum(counts[link] for link in links), digest)


def test_alignment(spark, docs):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    rows = docs.collect()
    want = [(row.doc_id, *one) for row, one in zip(rows, _aligned([r.text for r in rows]), strict=True)]
    assert _sorted(alignment.aligned_documents(docs, *files).collect()) == _sorted(want)
    assert sum(row[1] == 0 for row in want) >= 3
    assert alignment.aligned_documents(docs.limit(0), *files).collect() == []


def _features(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().translate(bytes(range(256)).lower()))
    runs = [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run) % 10_000 for run in runs]


def test_resampling(spark, docs):
    target = spark.createDataFrame([(1, TEXTS[0]), (2, None), (3, "FOX's tail")], "item_id int, text string")
    texts = [r.text for r in target.collect()]
    rows = docs.collect()
    source, wanted = (Counter(b for text in side for b in _features(text)[1]) for side in ([r.text for r in rows], texts))
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    scored = []
    for row in rows:
        words, buckets = _features(row.text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in buckets)
        share = (int(hashlib.sha256(f"7:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((row.doc_id, words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    drawn = sorted((r for r in scored if r[1] >= 5), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    got = importance.resampled(docs, target, percent=50, least_words=5, seed=7).collect()
    assert _sorted(r[:5] for r in got) == _sorted(scored)
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) // 2 + 1))
    assert [(r.doc_id, r.score) for r in ranked] == [(r[0], r[4]) for r in drawn[: len(drawn) // 2]]
    assert {r.weight for r in importance.resampled(docs, target.limit(0)).collect()} != {None}
    assert importance.resampled(docs.limit(0), target).collect() == []


def test_tasks_hold_few_blocks_of_aligned_texts_at_once(spark):
    # Each text fills more than half a block.
    docs = spark.range(20).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 120_000).alias("text"))
    with saved_folders() as folders:
        aligned = alignment.aligned_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    files = [pq.ParquetFile(path).metadata for path in Path(next(f for f in folders if "aligned_blocks" in f)).glob("*.parquet")]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(groups) == 20 and max(groups) <= 8
    assert aligned.where("n_a >= 120000").count() == 20

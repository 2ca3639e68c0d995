"""Deduplication and decontamination against brute force on small rows."""

import random
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from ledgerhouse.llm import decontaminate, exact_dedup, line_dedup, near_dedup

DOCS = "doc_id long, text string, n long, component string, hits int"


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, 1, "x", 2) for i, t in enumerate(texts)], DOCS)


def test_filter_lets_all_members_pass():
    for size in (0, 1, 2, 50, 20_000):
        keys = np.unique(np.random.default_rng(size).integers(0, 1 << 63, size, dtype=np.uint64))
        built = exact_dedup.build_filter(keys)
        assert exact_dedup.passes(keys, *built).all()
        others = np.random.default_rng(size + 1).integers(0, 1 << 63, 20_000, dtype=np.uint64)
        assert exact_dedup.passes(others, *built).mean() < 0.02 or size < 3


@pytest.mark.parametrize("stored", [0, 3, 8])
def test_exact_copies_across_snapshot_and_batch(spark, stored):
    texts = ["Aa", None, "b", "aA", "É", "é", "", "AA"]
    old, new = table(spark, texts[:stored]), table(spark, texts[stored:], stored)
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.group_copies(old, new).collect()}
    assert got == {0: (7, 3), 3: (7, 3), 7: (7, 3), 1: (6, 2), 6: (6, 2), 2: (2, 1), 4: (4, 1), 5: (5, 1)}


def test_line_passages_keep_their_first_copy(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", None, "", "s\ns\ns\ns\ns", "b\nc\nd"]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeats(table(spark, texts)).collect()}
    assert got[0] == (texts[0], []) and got[1] == ("x\ny", [1, 2, 3, 4]) and got[2] == ("a\nb", [])
    assert got[3] == (None, []) and got[4] == ("", []) and got[5] == ("s\ns\ns", [3, 4]) and got[6] == ("", [0, 1, 2])


def test_later_copies_of_a_passage_go_though_their_documents_repeat(spark):
    texts = ["x\na\nb\nc\nz", "U\nV\na\nb\nc\nW\nX", "U\nV\na\nb\nc\nW\nX"]
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "U\nV\nW\nX", 2: ""}


def test_long_lines_and_pairs_are_passages(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short, half, rest = words("a", 51), words("b", 50), words("c", 30), words("d", 21)
    texts = [long, f"x\n{long}\ny", long, short, short, f"{half}\n{rest}", f"x\n{half}\n{rest}", f"{half}\ny", f"{long}\nz\n{long}"]
    got = {r.doc_id: r.removed_lines for r in line_dedup.without_repeats(table(spark, texts)).collect()}
    assert got == {0: [], 1: [1], 2: [0], 3: [], 4: [], 5: [], 6: [1, 2], 7: [], 8: [0, 2]}


def varied(seed, size, changes):
    """A text of ``size`` words of which ``changes`` were replaced by others."""
    words = [f"w{seed}_{i}" for i in range(size)]
    pick = random.Random(f"{seed}/{changes}")
    for _ in range(changes):
        words[pick.randrange(size)] = f"new{pick.random()}"
    return " ".join(words)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("texts_per_task", [1000, 6])
def test_near_copies_match_brute_force(spark, monkeypatch, texts_per_task):
    monkeypatch.setattr(near_dedup, "TASK_TEXTS", texts_per_task)
    monkeypatch.setattr(near_dedup, "PIVOTS", 2)
    texts = [varied(s, 150, c) for s in range(4) for c in range(9)] + ["One two", "one TWO", None, "", " \n", "a b c d e f"]
    sets = [shingles(t) for t in texts]
    near = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                near[i].add(j)
    for _ in texts:
        for i in list(near):
            near[i] |= set().union(*(near[j] for j in near[i]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_copies(table(spark, texts)).collect()}
    assert got == {i: (len(s), min(near[i] | {i})) for i, s in enumerate(sets)}
    kept = near_dedup.without_near_copies(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in got if got[i][1] == i) and len(kept.columns) == 5


def test_boilerplate_does_not_make_all_texts_meet(spark, monkeypatch):
    """Texts that share a template but aren't near copies are each compared in a few tasks, however many there are."""
    monkeypatch.setattr(near_dedup, "TASK_TEXTS", 40)
    monkeypatch.setattr(near_dedup, "PIVOTS", 2)
    compare, work = near_dedup._linked, []

    def counted(rows, percent):
        work.append(rows.count())
        return compare(rows, percent)

    monkeypatch.setattr(near_dedup, "_linked", counted)
    template = " ".join(f"t{i}" for i in range(45))
    texts = [f"{template} " + " ".join(f"w{i}_{j}" for j in range(55)) for i in range(900)]
    assert near_dedup.near_copies(table(spark, texts)).where("doc_id <> component_id").count() == 0
    assert len(work) == 2 and sum(work) < 4 * len(texts)


def test_empty_and_repeated_rows_have_their_groups(spark):
    assert near_dedup.near_copies(table(spark, []).limit(0)).collect() == []
    long = " ".join(f"w{i}" for i in range(30_000))
    twice = table(spark, [long, long + " more"]).unionAll(table(spark, [long]))
    assert sorted(tuple(r) for r in near_dedup.near_copies(twice).collect()) == [(0, 29_996, 0), (0, 29_996, 0), (1, 29_997, 0)]


def test_functions_load_where_the_package_is_missing():
    sent = cloudpickle.dumps((near_dedup.shingle_set, near_dedup.registers, near_dedup.hash_functions))
    code = "import sys, pickle; a, b, c = pickle.loads(sys.stdin.buffer.read()); print(len(b(a(b'a b c'), c(5))))"
    got = subprocess.run([sys.executable, "-I", "-c", code], input=sent, capture_output=True, cwd="/", check=False)
    assert got.stdout.strip() == b"5", got.stderr.decode()


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:93] + ["new"] * 11), " ".join(["other"] * 19 + words[19:])]
    sets = [shingles(t) for t in texts]
    shares = [len(sets[0] & s) / len(sets[0] | s) for s in sets[1:]]
    assert 0.80 <= shares[0] < 0.85 and shares[1] < 0.80
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert near_dedup.without_near_copies(table(spark, texts)).count() == 3
    assert all((1 - (p / 100) ** near_dedup.ROWS) ** near_dedup.band_count(p) <= 1e-6 for p in (50, 80, 85, 99, 100))


def test_benchmark_windows_word_by_word(spark):
    item = "The quick brown fox jumps over the lazy dog near old river banks"
    items = spark.createDataFrame([(7, item), (8, "tiny item"), (9, None), (10, "..."), (11, item)], "item_id long, text string")
    docs = table(spark, [f"so: {item.upper()}!", "quick brown fox jumps over the lazy dog near", "a TINY, item.", None, "", item + " x " + item])
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.contaminated(docs, items).collect()}
    assert got == {0: (14, 13, ["11", "7"]), 1: (9, 0, []), 2: (3, 2, ["8"]), 3: (0, 0, []), 4: (0, 0, []), 5: (27, 26, ["11", "7"])}
    clean = decontaminate.without_contaminated(docs, items)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 3, 4] and clean.columns == docs.columns
    assert decontaminate.contaminated(docs, items.limit(0)).where("n_hit > 0").count() == 0

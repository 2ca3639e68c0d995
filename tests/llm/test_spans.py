"""Spans and line removal against plain Python, on made-up texts with more matches than one block holds."""

import random
import re

from pyspark.sql import functions as F

from ledgerhouse.llm.line_dedup import repeated_lines, without_repeats
from ledgerhouse.llm.spans import BLOCK, SPAN, apart, found

TEXT = "doc_id bigint, text string"


def test_found_gives_every_match_in_place(spark):
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("ab1ü🙂 ") for _ in range(n)) for n in (0, 1, 5, 40 * BLOCK)] + ["ab" * BLOCK, "1ab" * (2 * BLOCK), "zz", None]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT)
    for pattern, least in (("[ab]+", 2), ("1", 1)):
        for row in docs.select("doc_id", found(F.col("text"), pattern, 4, 0, least).alias("spans")).collect():
            matches = re.finditer(pattern, texts[row.doc_id] or "")
            assert [tuple(s) for s in row.spans] == [(m.start(), 4, m.end()) for m in matches if len(m[0]) >= least]


def test_apart_leaves_out_overlapping_spans(spark):
    rnd = random.Random(1)

    def spans(most, kind):
        starts = [rnd.randint(0, 99) for _ in range(rnd.randint(0, most))]
        return [(start, kind, start + rnd.randint(1, 9)) for start in starts]

    rows = [(spans(9, 3), spans(5, 0)) for _ in range(300)] + [(spans(3 * BLOCK, 3), spans(3, 0))]
    table = spark.createDataFrame(rows, f"a array<{SPAN}>, b array<{SPAN}>")
    for a, b, left in table.select("a", "b", apart(F.col("a"), F.col("b"))).collect():
        want = [tuple(s) for s in a if not any(o.start < s.end and s.start < o.end for o in b)]
        assert sorted(map(tuple, left)) == sorted(want)


def test_repeated_passages_against_plain_python(spark):
    rnd = random.Random(5)
    texts = {i: "\n".join(rnd.choice("abc") for _ in range(rnd.randint(0, 14))) for i in range(40)} | {40: "", 41: "a"}
    docs = spark.createDataFrame([*texts.items(), (42, None)], TEXT)
    first, want = {}, {}
    for doc, text in texts.items():
        lines, gone = text.split("\n"), set()
        for at in range(len(lines) - 2):
            where = first.setdefault(tuple(lines[at : at + 3]), (doc, at))
            if where != (doc, at):
                gone |= set(range(max(at, where[1] + 3) if where[0] == doc else at, at + 3))
        want[doc] = sorted(gone)
    assert {r.doc_id: r.lines for r in repeated_lines(docs).collect()} == {doc: gone for doc, gone in want.items() if gone}
    cut = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert cut.pop(42) is None
    assert cut == {doc: "\n".join(x for i, x in enumerate(text.split("\n")) if i not in want[doc]) for doc, text in texts.items()}

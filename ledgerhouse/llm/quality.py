"""Text quality from weak labels.

Simple rules of thumb vote on every text: good, bad or no opinion. How far each
rule can be trusted is estimated from how the rules agree, by expectation
maximisation over all votes. The posterior labels then train a linear model on
hashed word shapes, which scores texts that no rule speaks up about as well.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.tables import read_corpus

SAMPLE = 20_000  # documents the linear model is fitted on; the votes of all are counted
FEATURES = 256
GOOD, BAD, NONE = 1, 0, 2

_CAPITALS, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_LETTERS = _CAPITALS + _CAPITALS.lower() + bytes(range(128, 256))
_USUAL = _LETTERS + _DIGITS + b" \t\n\r\x0b\x0c.,;:?'\"()-"
# The shape of a text: capitals A, other letters a, digits 0, the rest as it is.
_SHAPE = bytes(65 if c in _CAPITALS else 97 if c in _LETTERS else 48 if c in _DIGITS else c for c in range(256))


def votes(text: bytes) -> list[int]:
    """The opinion of each rule.

    They object to symbols, capitals, words that repeat their neighbour, a
    dominant word, odd word lengths and word ends, a poor vocabulary, and
    punctuation that is not that of sentences. Shares of few words say nothing.
    """
    words = text.split()
    if not words:
        return [BAD] + [NONE] * 7
    letters = len(text) - len(text.translate(None, _LETTERS))
    counts = Counter(words)
    stops = sum(w[-1] in b".,;:?" for w in words) / len(words)
    objections = [
        len(text.translate(None, _USUAL)) >= 0.1 * sum(map(len, words)),
        len(text) - len(text.translate(None, _CAPITALS)) >= 0.5 * max(4, letters),
        sum(map(eq, words, words[1:])) >= 0.2 * len(words),
        abs(sum(map(len, words)) / len(words) - 6) >= 7,
        max(counts.values()) >= 0.3 * len(words),
        sum(w[-1] in _LETTERS for w in words) / len(words) + stops <= 0.6,
        len(counts) < len(words) ** 0.7,
        not 0.02 <= stops <= 0.4,
    ]
    opinions = [BAD if objects else GOOD for objects in objections]
    return opinions if len(words) >= 20 else opinions[:4] + [NONE] * 4


def shapes(text: bytes) -> np.ndarray:
    """Shares of the word endings' shapes, and of words that repeat the one before, in hashed places."""
    words = text.translate(_SHAPE).split()
    out = np.zeros(FEATURES)
    for shape, times in Counter(w[-3:] for w in words).items():
        out[crc32(shape) % FEATURES] += times
    plain = text.split()
    out[crc32(b"repeated") % FEATURES] += sum(map(eq, plain, plain[1:]))
    return out / max(1, len(words))


def posteriors(patterns: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """Probability that a text with each pattern of votes is good.

    Expectation maximisation: how often each rule objects to bad and to good
    texts tells how likely each text is to be good, and the other way round. At
    first every objection counts, as bad texts are mostly bad in one way only.
    """
    spoke, objects = patterns != NONE, patterns == BAD
    good = np.where(objects.any(axis=1), 0.1, 0.9)
    for _ in range(turns):
        weights = np.stack([(1 - good) * counts, good * counts])
        rates = (weights @ objects + [[1.0], [0.1]]) / (weights @ spoke + 2)
        scores = np.log(rates) @ objects.T + np.log(1 - rates) @ (spoke & ~objects).T
        scores += np.log(weights.sum(axis=1) + 1)[:, None]
        good = 1 / (1 + np.exp(np.clip(scores[0] - scores[1], -500, 500)))
    return good


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, turns: int = 25) -> np.ndarray:
    """Logistic regression on soft ``labels`` by Newton's method; the last weight is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """What :func:`fit` learned: one weight for each hashed place, and a constant."""

    weights: np.ndarray


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def fit(docs: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A model learned from ``docs`` without labels.

    The votes on all texts are counted; about ``sample`` documents, chosen by a
    hash of doc_id and text, train the linear model. An empty table gives a model that
    calls every text good.
    """

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": ["".join(map(str, votes(text))) for text in batch["text"]]})

    counted = _texts(docs).mapInPandas(vote, "votes string").groupBy("votes").count().toPandas()  # 2^8 + 2^4 rows at most
    if counted.empty:
        return QualityModel(np.append(np.zeros(FEATURES), 1.0))
    patterns = np.array([list(map(int, v)) for v in counted["votes"]])
    total = counted["count"].to_numpy(float)
    good = dict(zip(counted["votes"], posteriors(patterns, total), strict=True))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels = [good.get("".join(map(str, votes(text))), 0.5) for text in batch["text"]]
            rows = [shapes(text).astype(np.float32).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"label": labels, "features": rows})

    one_in = max(1, round(total.sum() / sample))
    chosen = _texts(docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(one_in)) == 0))
    rows = chosen.mapInPandas(describe, "label double, features binary").toPandas()
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(rows), FEATURES)
    return QualityModel(fit_weights(features.astype(float), rows["label"].to_numpy()))


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``_quality``, the probability that ``text`` is good; 0 for NULL, empty and blank texts."""
    weights = model.weights

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        lines = np.array([shapes(t) @ weights[:-1] if t.strip() else -np.inf for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(lines + weights[-1], -700, 700))) * np.isfinite(lines))

    return docs.withColumn("_quality", score(F.coalesce("text", F.lit("")).cast("binary")))


def good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, by a model fitted on ``docs``; columns as they are."""
    return scored(docs, fit(docs)).where(F.col("_quality") >= least).drop("_quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to train on."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return scored(docs, fit(docs)).select("doc_id", F.col("_quality").alias("quality"), (F.col("_quality") >= 0.5).alias("kept"))

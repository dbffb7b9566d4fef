"""A text quality classifier that learns from trusted good texts and unlabelled web text.

Positive-unlabelled learning: good texts are labelled, bad ones are only known to hide
in the unlabelled text. With the share of good text as class prior, the risk on bad
texts is the risk on unlabelled text less the part that good texts contribute. That
difference is kept from falling below zero, which stops the network from memorising
the trusted texts. A small network is trained on a bounded sample; every text is scored.

Features describe form, not language or topic: repetition, marks, case, word and line
shape of the whole text. Defined results: a null text is empty and gets a score like
any other; without trusted texts every score is the class prior.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

_CLASS = np.zeros(256, np.int64)  # of each byte: 0 other marks, 1 lower, 2 upper, 3 digit, 4 white space, 5 end marks, 6 non-ASCII
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t\n\r\x0b\x0c", b".,;:'\"?()-", bytes(range(128, 256))), 1):
    _CLASS[list(_bytes)] = _kind
FEATURES = 20


def features(text: bytes | None) -> np.ndarray:
    """Twenty numbers that describe the form of a whole UTF-8 text."""
    text = text or b""
    out = np.zeros(FEATURES)
    words = text.split()
    if not words:
        out[0] = 1
        return out
    n = len(words)
    shares = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=7) / len(text)
    counts = Counter(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, n)
    last = Counter([w[-1] for w in words])
    marked = sum(c for b, c in last.items() if b < 128 and _CLASS[b] == 0)
    bare = sum(c for w, c in counts.items() if len(w) < 4 and not w.isalnum() and w.isascii())
    out[1:8] = np.sqrt(shares)
    out[8] = np.log1p(n) / 10
    out[9] = np.log(len(counts) + 1) / np.log(n + 1)
    out[10] = len(counts) / n
    out[11] = max(counts.values()) / n
    out[12] = sum(map(bytes.__eq__, words, words[1:])) / n
    out[13] = len(set(lines)) / len(lines)
    out[14] = marked / n
    out[15] = bare / n
    out[16] = min(lengths.mean(), 40) / 10
    out[17] = min(lengths.std(), 40) / 10
    out[18] = len(set(zip(words, words[1:], words[2:], strict=False))) / max(1, n - 2)
    out[19] = min(n / len(lines), 200) / 50
    return out


def _batch_features(column: pa.Array) -> np.ndarray:
    return np.array([features(t.as_py()) for t in column]).reshape(-1, FEATURES)


@dataclass(frozen=True)
class Model:
    """A network with one hidden layer on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float] | None
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability that each row is a good text."""
        if self.layers is None:
            return np.full(len(x), self.prior)
        w, b, v, c = self.layers
        z = np.tanh((x - self.mean) / self.scale @ w + b) @ v + c
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 600,
        rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> Model:
    """Train by Adam on the non-negative unbiased risk with logistic loss."""
    both = np.concatenate([good, unlabelled]) if len(good) + len(unlabelled) else np.zeros((1, FEATURES))
    mean, scale = both.mean(0), both.std(0) + 0.01
    if not len(good) or not len(unlabelled):
        return Model(mean, scale, None, prior)
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, FEATURES ** -0.5, (FEATURES, hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in weights], [np.zeros_like(p) for p in weights]
    x, n = (both - mean) / scale, len(good)
    for step in range(1, steps + 1):
        h = np.tanh(x @ weights[0] + weights[1])
        z = np.clip(h @ weights[2] + weights[3], -30, 30)
        p = 1 / (1 + np.exp(-z))
        as_bad = np.logaddexp(0, z)
        pull = np.zeros(len(x))  # the gradient of the risk in z
        if as_bad[n:].mean() - prior * as_bad[:n].mean() >= 0:
            pull[:n] = prior * ((p[:n] - 1) - p[:n]) / n
            pull[n:] = p[n:] / (len(x) - n)
        else:  # the estimate went below zero: undo that part instead
            pull[:n], pull[n:] = prior * p[:n] / n, -p[n:] / (len(x) - n)
        back = np.outer(pull, weights[2]) * (1 - h * h)
        grads = [x.T @ back + decay * weights[0], back.sum(0), h.T @ pull + decay * weights[2], np.array([pull.sum()])]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return Model(mean, scale, (weights[0], weights[1], weights[2], float(weights[3][0])), prior)


def held_out(id_col: Column, folds: int = 5) -> Column:
    """Whether a document is kept out of training: one in ``folds``, by its id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _sample(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, most: int) -> np.ndarray:
    """The features of at most ``most`` documents among ``ids``, drawn by a hash of the id."""
    drawn = ids.orderBy(F.xxhash64("_id", F.lit(7)), "_id").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_batch_features(batch.column(0)).tolist(), pa.list_(pa.float64()))], names=["x"])

    texts = docs.join(F.broadcast(drawn), docs[id_col] == F.col("_id"), "left_semi").select(F.col(text_col).cast("binary").alias("t"))
    return np.array([r.x for r in texts.mapInArrow(run, "x array<double>").collect()]).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          most: int = 5000) -> Model:
    """Train on at most ``most`` trusted good texts and as many unlabelled ones, none of them held out.

    The class prior is the share of good texts among the labels that are not held out.
    """
    known = labels.where(~held_out(F.col(id_col)) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("good"))
    prior = known.agg(F.avg("good")).first()[0]
    prior = 0.5 if prior is None else min(max(float(prior), 0.01), 0.99)
    good = _sample(docs, known.where("good = 1").select("_id"), id_col, text_col, most)
    anyone = docs.where(~held_out(F.col(id_col)) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"))
    return fit(good, _sample(docs, anyone, id_col, text_col, most), prior)


def score_quality(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is good."""
    kept = docs.drop("score")
    place = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_batch_features(batch.column(place).cast(pa.binary())))
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the texts that score below ``least``."""
    model = train(docs, labels, text_col=text_col, **options)
    return score_quality(docs, model, text_col).where(F.col("score") >= least).select(*docs.columns)

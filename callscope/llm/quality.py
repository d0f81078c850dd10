"""Text quality from trusted good documents and unlabelled web text.

Nobody labels bad text here: the classifier learns from documents known to be good
(positives) and from any documents (unlabelled), among which a share ``prior`` is
good too.  It minimises the non-negative unbiased risk

    prior * E_p[loss(+)] + max(0, E_u[loss(-)] - prior * E_p[loss(-)])

and where the second term falls below zero, which only overfitting can cause, it
steps back.  The prior comes from the data: the region where a first classifier
finds positives densest holds at most all good unlabelled text.

A document is described by how it is written (classes of characters and their
neighbours, word lengths, repetition), not by its words, source or language.
Null and empty texts have a description of zeros and get a score like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import words
from callscope.llm.batches import identified, map_texts, read_table
from callscope.llm.components import sorted_unique
from callscope.llm.labelled import descend, fit_logistic, held_out, sample, sigmoid

#: Documents that the fit reads, positive and unlabelled each.
SAMPLE = 10_000

_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".", ",", "!", "?", ";:'\"()-/", "|", "#$%&*@^~_=+<>[]{}\\`"]
_CLASSES = len(_GROUPS) + 2
_CLASS = np.full(256, _CLASSES - 2, np.int64)
for _k, _chars in enumerate(_GROUPS):
    _CLASS[list(_chars.encode())] = _k
_CLASS[0x80:0xC0] = _CLASSES - 1
FEATURES = _CLASSES**2 + 6


def describe(text: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` numbers for each text."""
    data, offsets = words.text_bytes(text)
    n, out = len(text), np.zeros((len(text), FEATURES))
    if not len(data):
        return out
    of = np.repeat(np.arange(n), np.diff(offsets))
    kind = _CLASS[data]
    inside = of[1:] == of[:-1]
    pairs = (of[1:] * _CLASSES + kind[1:]) * _CLASSES + kind[:-1]
    counts = np.bincount(pairs[inside], minlength=n * _CLASSES**2).reshape(n, -1)
    out[:, : _CLASSES**2] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    starts, ends, among = words.word_spans(data, offsets, words.NOT_SPACE)
    hashes = words.hash_spans(words.lower(data), starts, ends)
    runs, run_of = words.windows(hashes, among, 5)
    short = np.concatenate([[0], np.cumsum(ends - starts <= 3)])
    for i, (a, b, c, d) in enumerate(zip(among[:-1].tolist(), among[1:].tolist(), run_of[:-1].tolist(), run_of[1:].tolist())):
        if b > a:
            size = (ends[b - 1] - starts[a]) / (b - a)
            distinct = len(sorted_unique(hashes[a:b]))
            repeated = 1 - len(sorted_unique(runs[c:d])) / (d - c) if d > c else 0
            out[i, -6:] = np.log(size), np.log(b - a), np.log(distinct) / max(np.log(b - a), 1), repeated, (short[b] - short[a]) / (b - a), 1
    return out


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(_ready(x, self.mean, self.scale) @ self.weights)


def _ready(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, least: float = 0.2) -> float:
    """Share of positives among the unlabelled, from scores that rank positives first.

    For any threshold, unlabelled text above it includes that share of the
    positives above it; the smallest ratio over thresholds with enough positives
    comes closest.
    """
    cuts = np.quantile(positive, np.linspace(0, 1 - least, 60))
    above = [(unlabelled >= c).mean() / (positive >= c).mean() for c in cuts]
    return float(np.clip(min(above), 0.05, 0.98))


def fit(positive: np.ndarray, unlabelled: np.ndarray, decay: float = 1e-3) -> Model:
    """Minimise the non-negative risk over descriptions of positive and unlabelled texts."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = _ready(positive, mean, scale), _ready(unlabelled, mean, scale)
    first = fit_logistic(np.vstack([p, u]), np.repeat([1.0, 0.0], [len(p), len(u)]))
    prior = estimate_prior(p @ first, u @ first)

    def gradient(w: np.ndarray) -> np.ndarray:
        zp, zu = p @ w, u @ w
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        of_negative = u.T @ sigmoid(zu) / len(u) - prior * p.T @ sigmoid(zp) / len(p)
        if negative < 0:
            return -of_negative
        return of_negative - prior * p.T @ sigmoid(-zp) / len(p) + decay * w

    return Model(mean, scale, descend(gradient, p.shape[1]))


def _descriptions(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Descriptions of the documents with the given ids, which are at most ``SAMPLE``."""
    chosen = identified(docs).join(F.broadcast(ids.select("doc_id").distinct()), "doc_id")
    rows = map_texts(chosen, "x binary", lambda: lambda batch: [pa.array([r.tobytes() for r in describe(batch.column("text")).astype(np.float32)], pa.binary())])
    found = [np.frombuffer(r.x, np.float32) for r in rows.toLocalIterator()]
    return np.array(found, np.float64).reshape(-1, FEATURES)


def train(docs: DataFrame, good: DataFrame, limit: int = SAMPLE) -> Model | None:
    """Fit on at most ``limit`` documents listed in ``good`` and as many others; None without any of them."""
    positive = _descriptions(docs, sample(good, limit))
    unlabelled = _descriptions(docs, sample(docs.select("doc_id").where(~held_out()), limit))
    return fit(positive, unlabelled) if len(positive) and len(unlabelled) else None


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; 0.5 without a model."""

    def work(batch: pa.RecordBatch):
        scores = model.score(describe(batch.column("text"))) if model else np.full(batch.num_rows, 0.5)
        return batch.column("doc_id"), pa.array(scores)

    return map_texts(identified(docs), "doc_id long, score double", lambda: work)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned without the labels of held-out ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(docs, labels.where((F.col("quality") == 1) & ~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

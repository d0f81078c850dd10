"""Labelled documents for fitting a classifier: bounded samples, held-out rows and logistic fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Every fifth document by checksum; its labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, the same ones in every run: those with the smallest hash of their doc_id."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def descend(gradient, size: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Minimise by Adam from zero; ``gradient`` maps weights to their gradient."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(weights)
        mean = 0.9 * mean + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression; a last column of ones serves as the intercept."""
    return descend(lambda w: x.T @ (sigmoid(x @ w) - y) / len(y) + decay * w, x.shape[1])

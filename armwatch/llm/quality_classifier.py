"""Text quality by regularised quadratic discriminant analysis.

A document becomes a short vector of log-transformed statistics.  Each class gets
a Gaussian whose covariance is shrunk towards the pooled one and towards its own
diagonal.  The Cholesky factors are computed once; scoring solves against them for
the Mahalanobis distances.  The difference of the log densities is calibrated to
a probability on the training rows.

Defined results: a null or empty text is scored like any other.  Where the labels
lack one of the classes, every score is the share of class 1 (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armwatch.llm.columns import ASCII_UPPER
from armwatch.llm.labelled import training_sample

MAX_TRAINING_ROWS = 20_000
TO_POOLED, TO_DIAGONAL, RIDGE = 0.1, 0.1, 1e-3
#: Characters whose rates tell prose from markup, shouting, tables and numbers.
CHAR_CLASSES = (ASCII_UPPER, "#*$%&<>", "|", "!?", ".,;:", "0123456789", "\n")
N_STATISTICS = 6 + len(CHAR_CLASSES)


def statistics(text: str | None) -> list[float]:
    """Log-transformed statistics of one text; all are finite, for an empty text too."""
    raw = (text or "").encode()
    words = raw.lower().split()
    n, distinct, size = len(words), len(set(words)), len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = [n + 1, (distinct + 1) / (n + 1), (size + 1) / (n + 1), (max(map(len, words), default=0) + 1),
              (sum(map(eq, words, words[1:])) + 0.5) / (n + 1), (len(lines) - len(set(lines)) + 0.5) / (len(lines) + 1)]
    rates = [(size - len(raw.translate(None, chars.encode())) + 0.5) / (n + 1) for chars in CHAR_CLASSES]
    return [float(x) for x in np.log(counts + rates)]


@dataclass(frozen=True)
class Discriminant:
    """Class means, cached Cholesky factors, and the calibration slope and intercept."""

    means: np.ndarray
    factors: np.ndarray
    slope: float
    intercept: float

    def log_density_difference(self, x: np.ndarray) -> np.ndarray:
        density = []
        for mean, factor in zip(self.means, self.factors):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(-0.5 * (z * z).sum(axis=0) - np.log(np.diag(factor)).sum())
        return density[1] - density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        if not len(self.factors):
            return np.full(len(x), self.intercept)
        return _probability(self.slope * _compress(self.log_density_difference(x)) + self.intercept)


def _compress(difference: np.ndarray) -> np.ndarray:
    """Keeps far outliers apart without letting them reach exactly 0 or 1."""
    return np.arcsinh(difference)


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _calibrate(difference: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Newton steps of a one-variable logistic regression with a light ridge."""
    x = np.column_stack([_compress(difference), np.ones(len(labels))])
    w = np.zeros(2)
    for _ in range(25):
        p = _probability(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        w = w + np.clip(np.linalg.solve(hessian, x.T @ (labels - p) - 0.1 * w), -2, 2)
    return float(w[0]), float(w[1])


def fit(x: np.ndarray, labels: np.ndarray) -> Discriminant:
    counts = np.bincount(labels, minlength=2)
    if counts.min() < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        return Discriminant(np.empty(0), np.empty(0), 0.0, share)
    groups = [x[labels == k] for k in (0, 1)]
    own = [np.cov(g, rowvar=False) for g in groups]
    pooled = sum(len(g) * s for g, s in zip(groups, own)) / len(x)
    factors = []
    for s in own:
        s = (1 - TO_POOLED) * s + TO_POOLED * pooled
        s = (1 - TO_DIAGONAL) * s + TO_DIAGONAL * np.diag(np.diag(s))
        factors.append(np.linalg.cholesky(s + RIDGE * np.eye(len(s))))
    model = Discriminant(np.array([g.mean(axis=0) for g in groups]), np.array(factors), 1.0, 0.0)
    slope, intercept = _calibrate(model.log_density_difference(x), labels)
    return Discriminant(model.means, model.factors, slope, intercept)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          max_rows: int = MAX_TRAINING_ROWS) -> Discriminant:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold."""
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    rows = training_sample(docs, labels, label, max_rows).select(measure("text").alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), N_STATISTICS)
    return fit(x, rows["label"].to_numpy(dtype=int))


def quality_score(model: Discriminant, text: Column) -> Column:
    """Probability that a text has label 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([statistics(t) for t in texts], dtype=float).reshape(len(texts), N_STATISTICS)
            yield pd.Series(model.score(x))

    return score(text)

"""Toxic text by weak supervision.

Many voters look at a text: one per marker (a number of different words with one
beginning that the labelled rows tie to toxic text), one for a general list of
insults, and pattern voters for shouting and direct address.  Each votes toxic or
abstains; one more votes clean where no marker shows.  A generative label model
estimates, without using the labels again, how often each voter speaks in either
class, discounts voters that speak together beyond what the class explains, and
gives every training row a probability.  A linear classifier over the markers
learns from those probabilities.

Defined results: a null or empty text scores like a text without any marker; with
no toxic training rows only the general list and the patterns vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armwatch.llm.labelled import training_sample

MAX_TRAINING_ROWS = 8_000
#: Common English insults: word beginnings.
INSULTS = ("clown", "disgust", "dumb", "filth", "fool", "garbage", "idiot", "imbecile", "jerk", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
PATTERNS = (re.compile(r"\b(?:shut up|go away|hate you|you are (?:a|an|so)\b)", re.I),
            re.compile(r"(?:\b[A-Z]{4,}\b\W+){3}"), re.compile(r"[!?]{3,}"))
BUCKETS = 1 << 18
PREFIXES = (4, 5, 6, 8, 20)
#: A marker asks for one, two, three or four different words with its beginning.
LEVELS = 4
MAX_MARKERS = 384
CACHED_WORDS = 400_000
_INSULT = -1
_WORD = re.compile(r"[^\W\d_]+")


def _word_buckets(word: str) -> list[int]:
    return [crc32(word[:n].encode()) % BUCKETS for n in PREFIXES if n == PREFIXES[0] or len(word) > n - 1]


def _insult(word: str) -> bool:
    return word.startswith(INSULTS)


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _levels(buckets: np.ndarray) -> np.ndarray:
    """Marker numbers of a text: per bucket, one for each level that its count of words reaches."""
    found, counts = np.unique(buckets, return_counts=True)
    return np.concatenate([found[counts >= level] * LEVELS + level - 1 for level in range(1, LEVELS + 1)])


def describe(text: str | None) -> tuple[np.ndarray, list[int]]:
    """Marker numbers of a text, and the votes that need no training."""
    words = _words(text)
    buckets = np.array([b for w in words for b in _word_buckets(w)], dtype=np.int32)
    fixed = [int(any(map(_insult, words)))] + [int(bool(p.search(text or ""))) for p in PATTERNS]
    return _levels(buckets), fixed


def label_model(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Posterior of class 1 per row of 0/1 ``votes`` by expectation maximisation.

    A voter that correlates with others inside the classes counts for less: its
    log-likelihood ratio is divided by one plus its positive residual correlations.
    """
    posterior = np.where(votes[:, :-1].any(axis=1), 0.9, 0.1 * prior)
    weight = np.ones(votes.shape[1])
    for step in range(rounds):
        toxic = (posterior @ votes + 1) / (posterior.sum() + 2)
        clean = ((1 - posterior) @ votes + 1) / ((1 - posterior).sum() + 2)
        if step == rounds // 2:
            expected = posterior[:, None] * toxic + (1 - posterior)[:, None] * clean
            rest = votes - expected
            scale = np.sqrt((rest * rest).sum(axis=0)) + 1e-9
            together = np.clip((rest.T @ rest) / np.outer(scale, scale), 0, 1)
            np.fill_diagonal(together, 0)
            weight = 1 / (1 + np.where(together > 0.1, together, 0).sum(axis=0))
        ratio = votes * np.log(toxic / clean) + (1 - votes) * np.log((1 - toxic) / (1 - clean))
        logit = ratio @ weight + np.log(prior / (1 - prior))
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


@dataclass(frozen=True)
class ToxicityModel:
    markers: dict[int, float]
    insult: float
    bias: float

    def word_buckets(self) -> "_WordBuckets":
        return _WordBuckets({marker // LEVELS for marker in self.markers})

    def logit(self, text: str | None, word_buckets: "_WordBuckets") -> float:
        counts = Counter(chain.from_iterable(map(word_buckets.__getitem__, _words(text))))
        insult = self.insult if counts.pop(_INSULT, 0) else 0.0
        return self.bias + insult + sum(self.markers.get(bucket * LEVELS + level, 0.0)
                                        for bucket, n in counts.items() for level in range(min(n, LEVELS)))


class _WordBuckets(dict):
    """The buckets of a word that markers use, found on first use; rare words beyond the cache each time."""

    def __init__(self, used: set[int]):
        super().__init__()
        self.used = used

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(b for b in _word_buckets(word) if b in self.used) + (_INSULT,) * _insult(word)
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found


def _fit_linear(x: np.ndarray, target: np.ndarray, rounds: int = 300, ridge: float = 0.002) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps; the last column is the bias."""
    w = np.zeros(x.shape[1])
    ahead, step = w, 4 * len(x) / max(1.0, float(np.linalg.eigvalsh(x.T @ x)[-1]))
    for k in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - step * (x.T @ (p - target) / len(x) + ridge * np.append(ahead[:-1], 0))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


def _without_copies(described: list[tuple[np.ndarray, list[int]]]) -> list[int]:
    """Positions of the rows without near copies, which would make a text's own words look like markers."""
    first: dict[bytes, int] = {}
    for at, (markers, _) in enumerate(described):
        mixed = np.sort((markers.astype(np.uint32) * np.uint32(2654435761)))[:3]
        first.setdefault(mixed.tobytes(), at)
    return list(first.values())


def fit(described: list[tuple[np.ndarray, list[int]]], labels: np.ndarray) -> ToxicityModel:
    """Fit on rows as ``describe`` gives them, with their 0/1 labels."""
    alone = _without_copies(described)
    described, toxic = [described[i] for i in alone], labels[alone] == 1
    n = len(described)
    if not n:
        return ToxicityModel({}, 4.0, -3.0)
    prior = float(np.clip((toxic.sum() + 1) / (n + 10), 0.01, 0.5))
    rows = np.repeat(np.arange(n), [len(m) for m, _ in described])
    seen = np.concatenate([m for m, _ in described]).astype(np.int64)
    in_toxic = np.bincount(seen[toxic[rows]], minlength=BUCKETS * LEVELS)
    in_clean = np.bincount(seen[~toxic[rows]], minlength=BUCKETS * LEVELS)
    odds = np.log((in_toxic + 0.3) / (toxic.sum() + 1)) - np.log((in_clean + 0.3) / ((~toxic).sum() + 1))
    sure = odds / np.sqrt(1 / (in_toxic + 0.3) + 1 / (in_clean + 0.3))
    markers = np.argsort(-sure, kind="stable")[:MAX_MARKERS]
    markers = markers[(in_toxic[markers] >= 3) & (odds[markers] > 2)]
    place = np.full(BUCKETS * LEVELS, -1)
    place[markers] = np.arange(len(markers))
    shown = np.zeros((n, len(markers) + 1))
    at = place[seen]
    shown[rows[at >= 0], at[at >= 0]] = 1
    fixed = np.array([f for _, f in described], dtype=float)
    shown[:, -1] = fixed[:, 0]
    votes = np.column_stack([shown, fixed[:, 1:], ~shown.any(axis=1)])
    w = _fit_linear(np.column_stack([shown, np.ones(n)]), label_model(votes, prior))
    return ToxicityModel({int(m): float(v) for m, v in zip(markers, w)}, float(w[-2]), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold."""
    @F.pandas_udf("markers binary, fixed array<int>")
    def describe_all(texts: pd.Series) -> pd.DataFrame:
        found = [describe(t) for t in texts]
        return pd.DataFrame({"markers": [m.astype(np.int32).tobytes() for m, _ in found], "fixed": [f for _, f in found]})

    rows = training_sample(docs, labels, label, max_rows).select(describe_all("text").alias("d"), "label").select(
        "d.markers", "d.fixed", "label").toPandas()
    described = [(np.frombuffer(m, np.int32), list(f)) for m, f in zip(rows["markers"], rows["fixed"])]
    return fit(described, rows["label"].to_numpy(dtype=int))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        word_buckets = model.word_buckets()
        for texts in batches:
            logit = np.array([model.logit(t, word_buckets) for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logit, -500, 500))))

    return score(text)

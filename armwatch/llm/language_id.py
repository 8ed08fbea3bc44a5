"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ``DIMENSIONS`` signs, drawn from its code point.  Three
letters in a row are bound into one vector: the first letter's signs are rotated by two
places, the second's by one, and all are multiplied, so the same letters in another order
give an unrelated vector.  A text's profile is the sum of the vectors of its letter triples.
A language's prototype is the sum of the profiles, each of length one, of its training
texts.  A text gets the language whose prototype has the largest cosine with its profile;
what all prototypes share says nothing about the language and is taken off both first.

Defined results: a text without letters, or null, is ``UNDETERMINED`` with score 0, as is every text if
nothing was learned; of equally near languages the first in alphabetical order counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNDETERMINED = "und"
#: About so many texts of each language are learned from.
TEXTS_A_LANGUAGE = 4_000
#: Triples bound at once, which bounds the memory for a long text.
TRIPLES = 1 << 13
WORD = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=1 << 14)
def letter_vector(code_point: int) -> np.ndarray:
    return np.random.default_rng(code_point).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def profile(text: str | None) -> np.ndarray | None:
    """The text's profile scaled to length one; None if it has no letter.  Words are set apart by single spaces."""
    words = WORD.findall((text or "").lower())
    if not words:
        return None
    points, letters = np.unique(np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32), return_inverse=True)
    signs = np.stack([letter_vector(int(p)) for p in points])
    first, second = np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1)
    n = len(points)
    triples, counts = np.unique((letters[:-2] * n + letters[1:-1]) * n + letters[2:], return_counts=True)
    total = np.zeros(DIMENSIONS, np.float64)
    for start in range(0, len(triples), TRIPLES):
        t = triples[start:start + TRIPLES]
        bound = first[t // (n * n)] * second[t // n % n] * signs[t % n]
        total += counts[start:start + TRIPLES].astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if length else total


@dataclass(frozen=True)
class Languages:
    names: list[str]
    common: np.ndarray
    prototypes: np.ndarray


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def train(texts: DataFrame) -> Languages:
    """Prototypes of the languages in ``texts`` (id, text, lang); rows with a null language are left out.

    Of languages with more than ``TEXTS_A_LANGUAGE`` texts, about that many are used: those with the
    smallest hashes of their ids.
    """
    known = texts.where(F.col("lang").isNotNull())
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    luck = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    # The model has a vector for each language on the driver, so the languages are few enough to broadcast.
    chosen = known.join(F.broadcast(sizes), "lang").where(luck * F.col("texts") < TEXTS_A_LANGUAGE).select("lang", "text")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = profile(text)
                if found is not None:
                    sums[lang] = sums.get(lang, 0) + found
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": list(sums.values())})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": parts["lang"].iloc[:1], "total": [np.sum(np.stack(parts["total"]), axis=0)]})

    bundled = chosen.mapInPandas(bundle, "lang string, total array<double>")
    rows = sorted(bundled.groupBy("lang").applyInPandas(add, "lang string, total array<double>").collect())
    prototypes = _unit(np.array([r.total for r in rows]).reshape(-1, DIMENSIONS))
    common = prototypes.mean(axis=0) if len(rows) > 1 else np.zeros(DIMENSIONS)
    return Languages([r.lang for r in rows], common, _unit(prototypes - common))


def language(model: Languages, text: Column) -> Column:
    """A struct of lang and score (0 to 1: how near the text is to the language)."""
    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = []
        for one in map(profile, texts):
            if one is None or not model.names:
                found.append((UNDETERMINED, 0.0))
                continue
            # The common part is taken off in the proportion in which the text has it.
            share = one @ model.common / max(model.common @ model.common, 1e-12)
            cosines = model.prototypes @ _unit(one - share * model.common)
            best = int(cosines.argmax())
            found.append((model.names[best], float(np.clip((1 + cosines[best]) / 2, 0, 1))))
        return pd.DataFrame(found, columns=["lang", "score"])

    return of(text)

"""Spelling variants: words that differ by one letter, each with its most usual spelling.

Words are points whose coordinates are their letter counts.  One inserted letter
moves a point by +1 along one axis, one replaced letter by +1 along one axis and -1
along another, so near words are close points, whatever the place of the edit.

The points of each length form a k-d tree.  Its upper levels cut them into cells of
about ``CELL_WORDS`` words, which are the groups that Spark deals over tasks; they are
cut by the medians of a bounded sample of words, so a sample decides how even the cells
are, never what is found.  A word is looked for in the cells of its own length and
of one letter more or less, and there only in those whose box lies within its reach.
Inside a cell the tree goes on down to small leaves, and the few words left are
compared letter by letter.  A cell returns how many near words each of its visitors
has and the most frequent of them, so no list of pairs is ever stored.

Defined results: a null or empty text has no words; repeated rows count as often as they
occur; of equally frequent near words the smallest in code-point order counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwatch.llm.columns import ascii_lower
from armwatch.llm.storage import written

#: Runs of Latin letters.  All of them have code points below 256: one byte each in Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A spelling is taken for a variant of a near one that is so many times as frequent.
DOMINANCE = 5
CELL_WORDS = 10_000
SAMPLED_WORDS = 200_000
LEAF_WORDS = 256
#: Letters compared at once, which bounds the memory of a comparison.
COMPARED = 1 << 24


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """word, n: how often each word of at least ``MIN_LENGTH`` letters occurs, if at least ``MIN_COUNT`` times."""
    words = docs.select(F.explode(F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def letter_matrix(words: list[str]) -> np.ndarray:
    """The letters of equally long words, one row a word."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """One row a word, one column for each letter from "a" on: how often the word has it."""
    n, length = letters.shape
    cells = np.arange(n)[:, None] * 256 + letters
    counts = np.bincount(cells.ravel(), minlength=n * 256).reshape(n, 256)[:, ord("a"):]
    return counts.astype(np.int8 if length < 100 else np.int64)


def on_axes(counts: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """``counts`` on the chosen axes, and all other letters together on a last one."""
    others = counts[:, ~axes].sum(axis=1, dtype=counts.dtype)
    return np.column_stack([counts[:, axes], others])


def median_cut(counts: np.ndarray) -> tuple[int, int] | None:
    """(letter, most): the cut between points with at most so many of a letter, and the others, that is most even."""
    middle = np.median(counts, axis=0).astype(counts.dtype)
    below, upto = (counts < middle).mean(axis=0), (counts <= middle).mean(axis=0)
    uneven = np.abs(np.stack([below, upto]) - 0.5)
    side, axis = np.unravel_index(uneven.argmin(), uneven.shape)
    return (int(axis), int(middle[axis]) - 1 + int(side)) if uneven[side, axis] < 0.5 else None


def grow(counts: np.ndarray, cells: int) -> tuple | None:
    """A tree (letter, most, fewer, more) that cuts the points into about so many cells; None is a cell."""
    cut = median_cut(counts) if cells > 1 and len(counts) > 1 else None
    if cut is None:
        return None
    fewer = counts[:, cut[0]] <= cut[1]
    return *cut, grow(counts[fewer], cells // 2), grow(counts[~fewer], cells - cells // 2)


def reach(difference: int) -> tuple[int, int]:
    """How many letters a near word can have more, and fewer, if it is longer by ``difference``."""
    return (1, 1) if difference == 0 else (max(difference, 0), max(-difference, 0))


def cells_in_reach(tree: tuple | None, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[str, np.ndarray]]:
    """(cell, rows of ``counts``) for every cell of ``tree`` and the points from which it is in reach."""
    axes = counts.shape[1]
    open_boxes = [(tree, "", np.arange(len(counts)), np.zeros(axes, np.int64), np.full(axes, np.iinfo(np.int64).max))]
    while open_boxes:
        node, name, rows, low, high = open_boxes.pop()
        rows = rows[in_reach(counts[rows], low, high, more, fewer)]
        if not len(rows):
            continue
        if node is None:
            yield name, rows
            continue
        axis, most, left, right = node
        lower, upper = high.copy(), low.copy()
        lower[axis], upper[axis] = most, most + 1
        open_boxes += [(left, name + "0", rows, low, lower), (right, name + "1", rows, upper, high)]


def in_reach(counts: np.ndarray, low: np.ndarray, high: np.ndarray, more: int, fewer: int) -> np.ndarray:
    """Which points come into the box from ``low`` to ``high`` by at most so many letters more and fewer."""
    return ((np.maximum(low - counts, 0).sum(axis=1) <= more)
            & (np.maximum(counts - high, 0).sum(axis=1) <= fewer))


def close_points(points: np.ndarray, visitors: np.ndarray, more: int, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (visitors, points) of all pairs in reach, from a k-d tree over ``points``."""
    # One letter more and one fewer are a squared distance of two; sums of squares are exact in floating point.
    exact = np.float32 if points.dtype == np.int8 else np.float64
    boxes = [(np.arange(len(points)), np.arange(len(visitors)))]
    while boxes:
        inside, rows = boxes.pop()
        here = points[inside]
        rows = rows[in_reach(visitors[rows], here.min(axis=0), here.max(axis=0), more, fewer)]
        if not len(rows):
            continue
        cut = median_cut(here) if len(inside) > LEAF_WORDS else None
        if cut:
            left = here[:, cut[0]] <= cut[1]
            boxes += [(inside[left], rows), (inside[~left], rows)]
            continue
        here = here.astype(exact)
        for part in np.array_split(rows, 1 + len(here) * len(rows) // COMPARED):
            guests = visitors[part].astype(exact)
            distance = (guests ** 2).sum(axis=1)[:, None] + (here ** 2).sum(axis=1) - 2 * guests @ here.T
            visitor, point = (distance == more + fewer).nonzero()
            yield part[visitor], inside[point]


def one_edit_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which columns of two letter matrices (one column a word) differ by exactly one replaced or inserted letter."""
    if len(one) == len(other):
        return sum((a != b).astype(np.int64) for a, b in zip(one, other)) == 1
    short, long = (one, other) if len(one) < len(other) else (other, one)

    def equal_letters(pairs) -> np.ndarray:
        still, total = np.ones(short.shape[1], bool), np.zeros(short.shape[1], np.int64)
        for a, b in pairs:
            still &= a == b
            total += still
        return total

    return equal_letters(zip(short, long)) + equal_letters(zip(short[::-1], long[::-1])) >= len(short)


def near_words(cell: pd.DataFrame) -> pd.DataFrame:
    """For the words that visit a cell: how many of its words are near, and the most frequent of those."""
    at_home = cell[cell["at_home"]].sort_values(["n", "word"], ascending=[False, True])
    if at_home.empty:
        return pd.DataFrame()
    found = []
    home = letter_matrix(at_home["word"].tolist())
    counts = letter_counts(home)
    axes = counts.any(axis=0)
    for length, guests in cell.groupby(cell["word"].str.len()):
        letters = letter_matrix(guests["word"].tolist())
        number, best = np.zeros(len(guests), np.int64), np.full(len(guests), len(home))
        close = close_points(on_axes(counts, axes), on_axes(letter_counts(letters), axes), *reach(home.shape[1] - length))
        for visitor, point in close:
            for some in np.array_split(np.arange(len(visitor)), 1 + len(visitor) * length // COMPARED):
                near = one_edit_apart(letters.T[:, visitor[some]], home.T[:, point[some]])
                number += np.bincount(visitor[some][near], minlength=len(guests))
                np.minimum.at(best, visitor[some][near], point[some][near])
        some = number > 0
        form = at_home.iloc[best[some]]
        found.append(pd.DataFrame({"word": guests["word"].to_numpy()[some], "n_near": number[some],
                                   "form": form["word"].to_numpy(), "form_n": form["n"].to_numpy()}))
    return pd.concat(found)


def _trees(words: DataFrame) -> dict[int, tuple]:
    """The upper levels of the tree of each length that has more words than a cell."""
    lengths = words.groupBy(F.char_length("word").alias("length")).agg(F.count(F.lit(1)).alias("words"))
    crowded = {r.length: r.words for r in lengths.where(F.col("words") > CELL_WORDS).collect()}
    if not crowded:
        return {}
    share = min(1.0, SAMPLED_WORDS / sum(crowded.values()))
    picked = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = words.where(F.char_length("word").isin(list(crowded)) & picked).select("word").toPandas()["word"]
    return {length: grow(letter_counts(letter_matrix(same.tolist())), -(-crowded[length] // CELL_WORDS))
            for length, same in sample.groupby(sample.str.len())}


def _visits(words: DataFrame, trees: dict[int, tuple]) -> DataFrame:
    """word, n, cell, at_home: every word in its own cell and in all others where near words can be."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letter_matrix(same["word"].tolist()))
                homes = np.full(len(same), "", object)
                for name, rows in cells_in_reach(trees.get(length), counts, 0, 0):
                    homes[rows] = name
                for difference in (-1, 0, 1):
                    for name, rows in cells_in_reach(trees.get(length + difference), counts, *reach(difference)):
                        yield same.iloc[rows].assign(cell=f"{length + difference}:{name}",
                                                     at_home=(homes[rows] == name) & (difference == 0))

    return words.mapInPandas(deal, "word string, n long, cell string, at_home boolean")


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the end of each word's chain of forms.

    A form is several times as frequent as its word, so chains are short; each round doubles the steps taken.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = written(reached.join(onward, "root", "left")
                          .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                          "roots")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """word, n, n_near, form, form_n and root for every frequent word of ``docs``.

    ``n_near`` counts the frequent words one edit away.  ``form`` is the most frequent
    of them (``form_n`` times) if it is ``DOMINANCE`` times as frequent as the word, else null; ``root`` is
    where following the forms from the word ends.
    """
    words = written(word_counts(docs, text_col), "words")
    near = _visits(words, _trees(words)).groupBy("cell").applyInPandas(near_words, "word string, n_near long, form string, form_n long")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    of_word = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    usual = F.when(F.col("best.form_n") >= DOMINANCE * F.col("n"), F.col("best"))
    found = written(words.join(of_word, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), usual.alias("usual"))
        .select("word", "n", "n_near", "usual.form", "usual.form_n"), "near-words")
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

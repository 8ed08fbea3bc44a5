"""Near-duplicate documents: a set-similarity join on word shingles that skips by set relations.

A text is the set of hashes of its word shingles.  Equal sets are joined once, as
one set with the smallest document id.

*Index lists in blocks by position.*  Every set is sorted by hash.  The index list
of a shingle is cut into blocks by the two shingles at the next positions (the
order is circular), and a set reads only the blocks that continue as it does.  Two
sets that reach the similarity differ in so few places that some three neighbours
are always the same in both: for sets up to ``INDEXED_POSITIONS`` this is certain, and for
larger ones, where only the lowest positions are indexed, two linked sets share
about half of the blocks.  So a set can leave out its few longest ones, which skips
long lists of passages that many unrelated texts quote.  That a pair right at a
similarity of 0.8 shares no more blocks than are left out has a probability of about 1e-12.

*Answers from a similar set's answers.*  In each block, sets are compared with the
centre only: the set whose lists are the longest, as an original's are.  The sets
that met one centre, but are not all linked, form a family with a typical set: the
shingles that most of them have, by a vote among a few.  Two sets differ exactly
where their differences to the typical set differ.  So two linked sets either share
some of those differences, or both are so close to the typical set that they are
linked with its nearest member.  Each set is therefore compared with that member, and
beyond it only with sets that it meets in the first few differences (what a set adds
comes first, then what it lacks).  A group of copies costs one comparison
a member, and so does a family of texts that were edited from one original, each in
another way.

Defined results: texts without words have an empty set and are linked with
nothing; texts shorter than a shingle are one shingle; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armwatch.llm import bit_filter
from armwatch.llm.components import connected_components
from armwatch.llm.storage import written

INDEXED_POSITIONS = 96
RUN = 3
#: Blocks that two large linked sets share at least.
SHARED_BLOCKS = 4
#: Sets that share a difference with more than so many others form a family of their own.
LONG_BLOCK = 64
#: So many sets of each family vote on its typical set.  Any set would do for finding all links; a typical
#: one saves comparisons.
VOTERS = 31
MAX_FILTER_BYTES = 64 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(parts: list[np.ndarray]) -> np.ndarray:
    """One well-mixed 64-bit hash per position of equally long hash arrays."""
    total = np.zeros_like(parts[0])
    for part in parts:
        total = (total ^ part) * _ODD
        total ^= total >> np.uint64(29)
    return total


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes (unsigned) of the text's words, A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    if len(words) < width:
        return _mixed([np.array([h]) for h in [np.uint64(len(words)), *hashes]])
    return np.unique(_mixed([hashes[i:len(hashes) - width + 1 + i] for i in range(width)]))


def position_blocks(shingles: np.ndarray) -> np.ndarray:
    """Hashes of the blocks that the set is filed under: each low position with its next two."""
    n = len(shingles)
    if n <= RUN:
        return np.empty(0, np.int64)
    start = np.arange(min(n, INDEXED_POSITIONS))
    return _mixed([shingles[(start + i) % n] for i in range(RUN)]).view(np.int64)


def _fingerprints(text: Column, width: int) -> Column:
    @F.pandas_udf("n long, key binary, blocks array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t, width) for t in texts]
            yield pd.DataFrame({"n": [len(s) for s in sets], "key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "blocks": [position_blocks(s) for s in sets]})

    return of(text)


def _whole_sets(text: Column, width: int) -> Column:
    @F.pandas_udf("array<long>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, width).view(np.int64) for t in texts])

    return of(text)


def difference(one: np.ndarray, typical: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """In how many shingles ``one`` and ``typical`` differ, and the first of them.

    A set linked with ``one`` differs from it in at most ``most_differences``
    shingles, so one more than that many are enough to meet it.
    """
    apart = np.concatenate([one[~np.isin(one, typical)], typical[~np.isin(typical, one)]])
    return len(apart), apart[:most_differences(len(one), percent) + 1]


def typical_set(voters: list[np.ndarray]) -> np.ndarray:
    """The sorted shingles that more than half of the sets have."""
    shingles, votes = np.unique(np.concatenate(voters), return_counts=True)
    return shingles[2 * votes > len(voters)]


def most_differences(n: int | Column, percent: int) -> int | Column:
    """The most shingles in which a set of ``n`` can differ from one that is linked with it."""
    if isinstance(n, Column):
        return F.floor(n * (100 - percent) / percent)
    return n * (100 - percent) // percent


def _differences(one: Column, typical: Column, percent: int) -> Column:
    @F.pandas_udf("apart long, first array<long>")
    def of(ones: pd.Series, others: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([difference(a, b, percent) for a, b in zip(ones, others)], columns=["apart", "first"])

    return of(one, typical)


def _typical(voters: Column) -> Column:
    @F.pandas_udf("array<long>")
    def of(families: pd.Series) -> pd.Series:
        return families.map(typical_set)

    return of(voters)


def _possibly_in(rows: DataFrame, column: str, ids: DataFrame, n_ids: int) -> DataFrame:
    """The ``rows`` whose ``column`` is in the one column of ``ids``, and few others; nothing is shuffled but the ids."""
    blocks = bit_filter.block_count(n_ids, MAX_FILTER_BYTES)
    wanted = bit_filter.build(ids.select(F.xxhash64(ids.columns[0])), blocks)
    hashed = rows.withColumn("hash", F.xxhash64(column))
    return bit_filter.test(hashed, "hash", wanted, blocks, "maybe").where("maybe").select(rows.columns)


class _Verifier:
    """Exact comparisons of pairs, from the whole sets of the documents that are in any pair."""

    def __init__(self, docs: DataFrame, ids: DataFrame, n_ids: int, width: int, percent: int):
        maybe = _possibly_in(docs, "id", ids, n_ids)
        sets = maybe.select("id", _whole_sets(F.col("text"), width).alias("shingles")).dropDuplicates(["id"])
        self.sets = written(sets, "shingle-sets")
        self.percent = percent

    def _sets(self, id_name: str, set_name: str) -> DataFrame:
        return self.sets.select(F.col("id").alias(id_name), F.col("shingles").alias(set_name))

    def linked(self, pairs: DataFrame, label: str) -> DataFrame:
        """Those of ``pairs`` (node, other) that reach the similarity."""
        shared = F.size(F.array_intersect("set_a", "set_b"))
        either = F.size("set_a") + F.size("set_b") - shared
        pairs = written(pairs, f"{label}-pairs")
        n = pairs.count()
        sets = lambda id_name, set_name: _possibly_in(self._sets(id_name, set_name), id_name, pairs.select(id_name).distinct(), n)
        both = pairs.join(sets("node", "set_a"), "node").join(sets("other", "set_b"), "other")
        return written(both.where(100 * shared >= self.percent * either).select("node", "other"), label)

    def _typical_sets(self, met: DataFrame) -> DataFrame:
        """other, typical: for each centre, the shingles that most of up to ``VOTERS`` sets around it have."""
        voters = met.groupBy("other", F.pmod(F.xxhash64("node"), F.lit(VOTERS)).alias("seat")).agg(F.min("node").alias("node"))
        return (voters.join(self._sets("node", "shingles"), "node").groupBy("other")
                .agg(F.collect_list("shingles").alias("voters")).select("other", _typical(F.col("voters")).alias("typical")))

    def differences(self, met: DataFrame) -> DataFrame:
        """``met`` (node, weight, other) with n, apart and first: the differences to the typical set around ``other``."""
        found = met.join(self._sets("node", "shingles"), "node").join(self._typical_sets(met), "other").select(
            "node", "weight", "other", F.size("shingles").alias("n"),
            _differences(F.col("shingles"), F.col("typical"), self.percent).alias("d"))
        return written(found.select("node", "weight", "other", "n", "d.apart", "d.first"), "differences")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """id, n_shingles and component_id (smallest id reachable by links) for every row of ``docs``.

    Two documents link when 100 * |intersection| >= percent * |union| of their
    sets; ``percent`` is at least 75.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.select("id", _fingerprints(F.col("text"), width).alias("f"))
    prints = written(found.select("id", "f.n", "f.key", "f.blocks"), "fingerprints")
    first = prints.where("n > 0").groupBy("key").agg(F.min("id").alias("set_id"))
    sets = prints.join(first.select(F.col("set_id").alias("id")).distinct(), "id", "left_semi")
    links = _links(texts, sets.dropDuplicates(["id"]), width, percent)
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
    of_set = first.join(groups, "set_id", "left").select("key", F.coalesce("component", "set_id").alias("component"))
    return prints.select("id", "n", F.when(F.col("n") > 0, F.col("key")).alias("key")).join(of_set, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _links(texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (node, other) whose components are those of all links between different sets."""
    allowed = 1 - percent / 100
    postings = sets.select("id", F.explode("blocks").alias("block")).repartition("block")
    lists = postings.groupBy("block").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    # Each difference breaks at most RUN blocks, which is a bound for small sets.
    shared = F.least(F.lit(SHARED_BLOCKS), F.ceil(F.col("n") * (1 - RUN * allowed) - 1e-9))
    of_set = Window.partitionBy("id")
    longest_first = of_set.orderBy(F.desc("length"), "block")
    filed = written(postings.join(lists, "block").join(sets.select("id", "n"), "id").withColumn("place", F.row_number().over(longest_first))
                    .withColumn("weight", F.sum("length").over(of_set))
                    .where(F.col("place") >= shared).select("id", "weight", "block"), "index-lists")
    members = filed.select("id").distinct()
    verifier = _Verifier(texts, members, members.count(), width, percent)
    stars = verifier.linked(_nearest_centres(filed), "stars")

    # Lists in which sets of different groups meet: each set's differences to the typical set around the centre.
    met = written(_mixed_lists(filed, stars).select(F.col("id").alias("node"), "weight", F.col("centre").alias("other"))
                  .distinct(), "families")
    apart = verifier.differences(met)
    # Sets whose differences together are few enough to be linked without sharing any are both linked with the nearest.
    distance = (100 + percent) * F.col("apart") - (100 - percent) * F.col("n")
    nearest = apart.groupBy("other").agg(F.min_by("node", F.struct(distance, "node")).alias("nearest"))
    to_nearest = apart.select("node", "other").join(nearest, "other").where("node != nearest").select(
        "node", F.col("nearest").alias("other")).distinct()
    known = written(stars.unionByName(verifier.linked(to_nearest, "nearest-links")), "known-links")
    lists = (apart.select(F.col("node").alias("id"), "weight", "n", "apart", "other", F.posexplode("first").alias("at", "shingle"))
             .select("id", "weight", "n", "apart", "at", F.xxhash64("other", "shingle").alias("block")))
    left = written(_mixed_lists(lists, known), "difference-lists")

    # Differences that many sets share are a family within the family, with a centre of its own.
    crowded = left.where(F.col("length") > LONG_BLOCK)
    if not crowded.isEmpty():
        known = written(known.unionByName(verifier.linked(_nearest_centres(crowded), "inner-stars")), "known-links")
        left = written(_mixed_lists(left.select(lists.columns), known), "difference-lists")
    side = lambda s: left.select("block", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "apart", "at", "root")])
    # Before the first shingle that two sets share here, each has only shingles that the other lacks:
    # of the most differences that two linked sets can have, those on its own side.
    between = F.floor((F.col("n_a") + F.col("n_b")) * (100 - percent) / (100 + percent))
    own = lambda s, t: 2 * F.col(f"at_{s}") <= between + F.col(f"apart_{s}") - F.col(f"apart_{t}")
    pairs = (side("a").where(2 * F.col("at_a") <= most_differences(F.col("n_a"), percent)).join(side("b"), "block")
             .where("root_a != root_b and (apart_a < apart_b or apart_a = apart_b and id_a < id_b)")
             .where(own("a", "b") & own("b", "a"))
             .select(F.least("id_a", "id_b").alias("node"), F.greatest("id_a", "id_b").alias("other")).distinct())
    return known.unionByName(verifier.linked(pairs, "last-links"))


def _centre() -> Column:
    """The set of a list that has the longest lists itself; of equal ones the smallest."""
    return F.max_by("id", F.struct("weight", -F.col("id")))


def _nearest_centres(lists: DataFrame) -> DataFrame:
    """For each set in ``lists`` (id, weight, block): the centre that it meets in most lists."""
    centres = lists.groupBy("block").agg(_centre().alias("met"))
    met = lists.join(centres, "block").where("id != met").groupBy("id", "met").agg(F.count(F.lit(1)).alias("blocks"))
    return met.groupBy(F.col("id").alias("node")).agg(F.max_by("met", F.struct("blocks", -F.col("met"))).alias("other"))


def _mixed_lists(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``lists`` (id, weight, block, ...) in lists where sets of different groups meet, with root, centre and length."""
    roots = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("root"))
    placed = lists.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = (placed.groupBy("block").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                         _centre().alias("centre"), F.count(F.lit(1)).alias("length"))
             .where("low < high").select("block", "centre", "length"))
    return placed.join(mixed, "block")


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group of near duplicates."""
    groups = near_duplicate_groups(docs, width, percent, id_col, text_col)
    dropped = written(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), "near-duplicates")
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)

"""Mixing document sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they come) and normalised.  The exponent is found by bisection: as
flat as the repetition limit allows, or as natural as the target entropy allows.
The token budget is the smallest that reads every source at least once, so no
document is lost; smaller sources are repeated.

A source's documents are dealt into blocks of about ``BLOCK_TOKENS``.  Every pass
reads the blocks in a new random order; whole passes take all of them, and the last,
partial pass stops inside the block in which the source's budget ends.

Defined results: an empty text counts as one token; a null source is a source of its
own; an empty table gives an empty mixture.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armwatch.llm.columns import SPACE
from armwatch.llm.storage import written

MAX_REPEATS = 2.0
BLOCK_TOKENS = 200_000
SEED = 17


def entropy(tokens: np.ndarray, sources: np.ndarray, exponent: float) -> float:
    """Entropy in nats of the weights when ``sources[i]`` sources hold ``tokens[i]`` tokens each."""
    power = (tokens / tokens.max()) ** exponent
    share = power / (power * sources).sum()
    return float(-(sources * share * np.log(share)).sum())


def find_exponent(tokens: np.ndarray, sources: np.ndarray, max_repeats: float, min_entropy: float | None = None) -> float:
    """By bisection: the largest exponent that reaches ``min_entropy``, or else the flattest; never beyond ``max_repeats``."""
    if not len(tokens):
        return 1.0

    def bisect(holds_above) -> float:
        low, high = 0.0, 1.0
        if holds_above(low):
            return low
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (low, middle) if holds_above(middle) else (middle, high)
        return high

    most = tokens.max() / tokens.min()
    flattest = bisect(lambda e: most ** (1 - e) <= max_repeats)
    if min_entropy is None:
        return flattest
    return max(flattest, bisect(lambda e: entropy(tokens, sources, e) < min_entropy))


def mix(docs: DataFrame, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None,
        source_col: str = "source", text_col: str = "text", id_col: str = "doc_id", into: str = "mix") -> DataFrame:
    """``docs`` repeated as the mixture asks, each copy with a struct column ``into``, which replaces one of that name.

    It has weight (the source's target weight), tokens, pass, and order: sorting
    a source's rows by pass and order gives its block permutations.
    """
    source = F.xxhash64(F.col(source_col))
    draw = F.xxhash64(F.col(id_col), F.lit(SEED))
    words = F.filter(F.split(F.col(text_col), SPACE + "+"), lambda w: w != "")
    tokens = F.greatest(F.size(words), F.lit(1)).cast("long")
    sized = written(docs.select(source.alias("_source"), draw.alias("draw"), tokens.alias("tokens")), "mix-sizes")
    plan = written(_plan(sized, max_repeats, min_entropy), "mix-plan")
    last_pass = written(_last_pass(sized, plan), "mix-last-pass")

    planned = (docs.withColumns({"_source": source, "_draw": draw})
               .join(plan, "_source").withColumn("_block", F.pmod("_draw", "_blocks"))
               .join(last_pass, ["_source", "_block"], "left"))
    copies = F.col("_passes") + F.coalesce((F.col("_draw") <= F.col("_until")).cast("long"), F.lit(0))
    columns = [F.col(c) for c in docs.columns if c != into]
    return (planned.withColumn("_pass", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
            .select(*columns, F.struct(
                F.col("_weight").alias("weight"), tokens.alias("tokens"), F.col("_pass").alias("pass"),
                F.struct(_turn(F.col("_pass")).alias("block"), F.col("_draw").alias("draw")).alias("order")).alias(into)))


def _turn(pass_: Column) -> Column:
    """A block's random place in a pass."""
    return F.xxhash64("_source", "_block", pass_.cast("int"), F.lit(SEED))


def _plan(sized: DataFrame, max_repeats: float, min_entropy: float | None) -> DataFrame:
    """Per source: target weight, whole passes, tokens of the partial pass, and number of blocks."""
    shares = written(sized.groupBy("_source").agg(F.sum("tokens").alias("total")), "source-shares")
    # Sources of nearly equal size are counted together, so the summary stays small for any number of sources.
    summary = shares.groupBy(F.round(F.log("total"), 3).alias("size")).agg(F.count(F.lit(1)).alias("sources")).toPandas()
    exponent = find_exponent(np.exp(summary["size"].to_numpy(dtype=float)), summary["sources"].to_numpy(dtype=float),
                             max_repeats, min_entropy)
    largest, norm = shares.agg(F.max("total"), F.sum(F.pow("total", F.lit(exponent)))).first()
    repeats = F.pow(F.lit(float(largest or 1)) / F.col("total"), F.lit(1 - exponent))
    return shares.select(
        "_source", F.ceil(F.col("total") / BLOCK_TOKENS).alias("_blocks"),
        (F.pow("total", F.lit(exponent)) / F.lit(float(norm or 1))).alias("_weight"),
        F.floor(repeats).alias("_passes"), ((repeats - F.floor(repeats)) * F.col("total")).alias("_budget"))


def _last_pass(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The blocks that the partial pass reads, each up to and including the draw ``_until``."""
    placed = sized.join(plan, "_source").withColumn("_block", F.pmod("draw", "_blocks"))
    permuted = Window.partitionBy("_source").orderBy("_turn", "_block").rowsBetween(Window.unboundedPreceding, 0)
    blocks = (placed.groupBy("_source", "_block", "_budget", "_passes").agg(F.sum("tokens").alias("size"))
              .withColumn("_turn", _turn(F.col("_passes") + 1)).withColumn("end", F.sum("size").over(permuted))
              .withColumn("left", F.col("_budget") - (F.col("end") - F.col("size"))).where("left > 0"))
    whole = blocks.where("left >= size").select("_source", "_block", F.lit((1 << 63) - 1).alias("_until"))
    inside = Window.partitionBy("_source", "_block").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    cut = (placed.select("_source", "_block", "draw", "tokens")
           .join(blocks.where("left < size").select("_source", "_block", "left"), ["_source", "_block"])
           .withColumn("read", F.sum("tokens").over(inside)).where("read <= left")
           .groupBy("_source", "_block").agg(F.max("draw").alias("_until")))
    return whole.unionByName(cut)

"""Exact duplicates of whole texts, with two Bloom passes before any shuffle.

The first pass counts, per filter bit, how many rows set it; bits that two or more
rows set form the filter of possibly repeated texts.  The second pass tests every
row against it: a row that fails is certainly alone and passes straight through,
and only the others are shuffled and grouped by their SHA-256.

Defined results: a null text counts as empty; of equal texts the row with the
largest id stays; a null id loses to any other; of rows equal in text and id one
stays (``keep_one``).  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwatch.llm import bit_filter

MAX_FILTER_BYTES = 64 << 20


def _marked(rows: DataFrame, max_filter_bytes: int) -> DataFrame:
    """``rows`` (with a column ``text``) plus ``hash`` and ``maybe``, true where the text may occur twice."""
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    blocks = bit_filter.block_count(rows.count(), max_filter_bytes)
    repeated = bit_filter.build(hashed.select("hash"), blocks, at_least=2)
    return bit_filter.test(hashed, "hash", repeated, blocks, "maybe")


def duplicate_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    ``kept`` is true on the row whose id is the group's ``keep_id`` (on each of
    them, when rows repeat in id and text).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marked = _marked(rows, max_filter_bytes).select(
        "id", "maybe", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    alone = marked.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    maybe = marked.where("maybe").select("id", "text_sha256")
    groups = maybe.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    together = maybe.join(groups, "text_sha256").select("id", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(together).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """The rows of ``docs`` without exact duplicates, all columns unchanged."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))
    marked = _marked(rows, max_filter_bytes)
    order = F.struct(F.col("id").isNotNull(), F.col("id"))
    kept = (marked.where("maybe").groupBy(F.sha2(F.col("text").cast("binary"), 256).alias("sha"))
            .agg(F.max_by("row", order).alias("row")))
    return marked.where(~F.col("maybe")).select("row.*").unionByName(kept.select("row.*"))

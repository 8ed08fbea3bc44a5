"""Stacked expiry, folded exactly in bounded pieces.

Under stacked expiry every small row leaves a deadline, and a deadline left
over from an earlier arming can end a later one, so the state at a row depends
on history.  Two facts keep the work bounded:

* **Quiet gaps.**  Where an account's clock reaches every earlier small row's
  deadline, all of them fire and the state is empty.  Such a row starts a
  *segment*; segments are folded independently, each from the empty state,
  with a SQL ``aggregate`` over its sorted rows.
* **Blocks with verified guesses.**  An account that is never quiet for a full
  window makes long segments.  For the hot accounts (the only ones that can
  have segments longer than a block), a segment is cut into blocks of
  ``block_rows`` rows.  Block b starts from a *guess*: the state reached by
  replaying the last half of block b-1 from empty.  After folding, each guess
  is compared with the true end state of block b-1; block 0 starts empty, so
  when all guesses match, every block started from its true state.  Blocks
  whose guess was wrong are folded again from the previous block's end state,
  and the check repeats until nothing changes.  Each round fixes at least the
  first wrong block of a segment, so this ends, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armwatch.operators.sequence import KeyedSequence, Prior
from armwatch.session import work_dir

#: A task holds the rows of a block in memory, and half as many of the block before.
BLOCK_ROWS = 20_000
#: Accounts with more rows than this are folded in blocks, the others in whole segments.
ROWS_PER_CHUNK = 50_000


def _step(window: Column, match_zip: Column):
    def step(s, x):
        fired = F.exists(s["dl"], lambda d: d <= x["clock"])
        kept = F.filter(s["dl"], lambda d: d > x["clock"])
        armed = s["armed"] & ~fired
        remembered = F.when(~fired, s["rem"])
        deadline = x["clock"] + window
        on_small = F.struct(
            F.lit(True).alias("armed"), deadline.alias("rem"), x["zip"].alias("zip"),
            F.when(F.array_contains(kept, deadline), kept)
             .otherwise(F.concat(kept, F.array(deadline))).alias("dl"),
            s["hits"].alias("hits"))
        hit = armed & (~match_zip | F.coalesce(s["zip"] == x["zip"], F.lit(False)))
        on_large = F.struct(
            F.lit(False).alias("armed"), F.lit(None).cast("long").alias("rem"),
            F.lit(None).cast("string").alias("zip"),
            F.when(armed, F.array_remove(kept, remembered)).otherwise(kept).alias("dl"),
            F.when(hit, F.concat(s["hits"], F.array(x["out"]))).otherwise(s["hits"]).alias("hits"))
        return F.when(x["small"], on_small).otherwise(on_large)
    return step


def _with_hits(state: Column, out_type) -> Column:
    return F.struct(state["armed"].alias("armed"), state["rem"].alias("rem"), state["zip"].alias("zip"),
                    state["dl"].alias("dl"), F.array().cast(T.ArrayType(out_type)).alias("hits"))


def _state(s: Column) -> Column:
    return F.struct(s["armed"].alias("armed"), s["rem"].alias("rem"), s["zip"].alias("zip"), s["dl"].alias("dl"))


def _canonical(s: Column) -> Column:
    """What matters of a state: armed, its deadline and zip when armed, the pending set."""
    return F.struct(s["armed"].alias("armed"), F.when(s["armed"], s["rem"]).alias("rem"),
                    F.when(s["armed"], s["zip"]).alias("zip"), F.array_sort(s["dl"]).alias("dl"))


def _empty(out_type) -> Column:
    return F.struct(F.lit(False).alias("armed"), F.lit(None).cast("long").alias("rem"),
                    F.lit(None).cast("string").alias("zip"),
                    F.array().cast(T.ArrayType(T.LongType())).alias("dl"),
                    F.array().cast(T.ArrayType(out_type)).alias("hits"))


def segments(seqs: KeyedSequence) -> DataFrame:
    """The rows of ``seqs`` with ``_seg`` (order position of the segment's
    first row) and ``_before`` / ``_base`` (rows of the key before this row and
    before the segment's first row)."""
    df = seqs.prior(seqs.frame, Prior(
        maximum={"_small_clock_max": F.when(F.col("_small"), F.col("_clock"))},
        count={"_before": F.lit(True)}))
    df = df.withColumn("_start", F.col("_small_clock_max").isNull()
                       | (F.col("_clock") >= F.col("_small_clock_max") + F.col("window_ms")))
    position = F.struct(*[F.col(c) for c in seqs.order])
    df = seqs.prior(df, Prior(last={"_seg": (F.col("_start"), position),
                                    "_base": (F.col("_start"), F.col("_before"))}))
    return (df.withColumn("_seg", F.when(F.col("_start"), position).otherwise(F.col("_seg")))
              .withColumn("_base", F.when(F.col("_start"), F.col("_before")).otherwise(F.col("_base"))))


def stacked_alerts(seqs: KeyedSequence, out_cols: list[str], block_rows: int | None = None) -> DataFrame:
    """Alerts under stacked expiry for the non-neutral rows of ``seqs``."""
    return hits(fold(seqs, out_cols, block_rows))


def hits(folded: DataFrame) -> DataFrame:
    return folded.select(F.explode("_hits").alias("a")).select("a.*")


def final_states(folded: DataFrame, keys: list[str]) -> DataFrame:
    """For each key its ``state`` after its last row (armed, rem, zip, dl: pending deadlines) and the position ``_seg``
    of a row at or before that one."""
    last = F.max_by(F.struct("_seg", F.col("_e").alias("state")), F.struct("_seg", "_block"))
    return folded.groupBy(*keys).agg(last.alias("last")).select(*keys, "last.*")


def fold(seqs: KeyedSequence, out_cols: list[str], block_rows: int | None = None) -> DataFrame:
    """Each key's rows folded piece by piece: ``_seg``, ``_block``, the end state ``_e`` and the alerts ``_hits``."""
    keys = seqs.keys
    df = segments(seqs)

    out_struct = F.struct(*[F.col(c) for c in out_cols])
    out_type = df.select(out_struct.alias("o")).schema["o"].dataType
    element = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(seqs.order)],
                       F.col("_small").alias("small"), F.col("_clock").alias("clock"),
                       F.col("zip_code").alias("zip"), out_struct.alias("out"))
    step = _step(F.col("window_ms"), F.col("match_zip"))

    if seqs.hot is None:
        return _fold_segments(df, keys, keys, element, out_type, step)
    hot = F.broadcast(seqs.hot.select(*keys))
    # The other keys have one chunk each, so grouping by it as well keeps their rows where they are.
    plain = _fold_segments(df.join(hot, keys, "left_anti"), keys, seqs.part_cols, element, out_type, step)
    blocks = _fold_blocks(df.join(hot, keys, "left_semi"), keys, element, out_type, step,
                          int(block_rows or min(seqs.rows_per_chunk, BLOCK_ROWS)))
    return plain.unionByName(blocks)


def _fold_segments(df, keys, part_cols, element, out_type, step) -> DataFrame:
    grouped = (df.groupBy(*part_cols, "_seg")
               .agg(F.array_sort(F.collect_list(element)).alias("_rows"),
                    F.first("window_ms").alias("window_ms"), F.first("match_zip").alias("match_zip")))
    folded = grouped.select(*keys, "_seg", F.aggregate("_rows", _empty(out_type), step).alias("_end"))
    return folded.select(*keys, "_seg", F.lit(0).cast("long").alias("_block"), _state(F.col("_end")).alias("_e"),
                         F.col("_end.hits").alias("_hits"))


def _fold_blocks(df, keys, element, out_type, step, block_rows: int) -> DataFrame:
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/stacked-blocks")
    lead_rows = max(1, block_rows // 2)
    df = df.withColumn("_pos", F.col("_before") - F.col("_base"))
    df = df.withColumn("_block", F.expr(f"_pos div {block_rows}"))
    own = df.select(*keys, "_seg", "_block", element.alias("e"), F.lit(False).alias("_lead"),
                    "window_ms", "match_zip")
    # the tail of each block is replayed ahead of the next block to guess its start
    tail = df.filter(F.expr(f"_pos % {block_rows}") >= block_rows - lead_rows).select(
        *keys, "_seg", (F.col("_block") + 1).alias("_block"), element.alias("e"), F.lit(True).alias("_lead"),
        "window_ms", "match_zip")
    grouped = (own.unionByName(tail).groupBy(*keys, "_seg", "_block").agg(
        F.array_sort(F.collect_list(F.when(~F.col("_lead"), F.col("e")))).alias("_own"),
        F.array_sort(F.collect_list(F.when(F.col("_lead"), F.col("e")))).alias("_lead_rows"),
        F.first("window_ms").alias("window_ms"), F.first("match_zip").alias("match_zip"))
        .filter(F.size("_own") > 0))
    part = keys + ["_seg", "_block"]
    rows = [*part, "_own", "window_ms", "match_zip"]

    def folded(blocks: DataFrame) -> DataFrame:
        # A column of its own for each fold: an expression that names a fold several times would run it as often.
        ended = blocks.select(*rows, "_g", F.aggregate("_own", _with_hits(F.col("_g"), out_type), step).alias("_end"))
        return ended.select(*rows, "_g", _state(F.col("_end")).alias("_e"), F.col("_end.hits").alias("_hits"))

    guessed = grouped.select(*rows, F.aggregate("_lead_rows", _empty(out_type), step).alias("_g"))
    blocks = folded(guessed.select(*rows, _state(F.col("_g")).alias("_g"))).checkpoint()
    while True:
        w = Window.partitionBy(*keys, "_seg").orderBy("_block")
        checked = blocks.select(*part, "_g", F.lag("_e").over(w).alias("_pe"))
        wrong = checked.filter((F.col("_block") > 0)
                               & ~_canonical(F.col("_g")).eqNullSafe(_canonical(F.col("_pe"))))
        wrong = wrong.select(*part, "_pe").checkpoint()
        if wrong.limit(1).count() == 0:
            break
        redone = folded(blocks.join(wrong, part, "inner").select(*rows, F.col("_pe").alias("_g")))
        blocks = blocks.join(wrong.select(*part), part, "left_anti").unionByName(redone).checkpoint()
    return blocks.select(*part, "_e", "_hits")

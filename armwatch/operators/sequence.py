"""Ordered per-key sequences that stay balanced when one key is huge.

Every detector looks at an account's transactions in order and needs facts
about the *earlier* rows of the same account: the previous row, the last row
matching a test, the largest clock so far, how many rows came before.  The
plain way is a window partitioned by account, which sends each account to one
task; a fleet card holding a third of all rows would then be one task.

``KeyedSequence`` splits such hot keys into contiguous ranges of the order
column ("chunks").  Each chunk is scanned on its own with window functions, a
small per-chunk summary is scanned across chunks, and the carry from earlier
chunks is joined back.  The result is exactly that of one window per key.
Ordinary keys stay in chunk 0, so for them the plan is one shuffle and one
sort, with no extra join work.

Hot keys are found with one aggregation (count, min and max of the order column
per key) whose output is bounded: at most ``rows / rows_per_chunk`` keys can
exceed ``rows_per_chunk`` rows.  The list is checked against ``max_hot_keys``
before it is collected and broadcast; when more keys qualify, the chunk size
grows until the list fits.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK = "_chunk"
DEFAULT_ROWS_PER_CHUNK = 500_000
DEFAULT_MAX_HOT_KEYS = 200_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass
class Prior:
    """What to compute from the earlier rows of the same key.

    ``last``: name -> (condition, value): the value at the latest earlier row
    where the condition holds.  ``maximum``: name -> value: largest value over
    earlier rows.  ``count``: name -> condition: number of earlier rows where
    the condition holds.  ``reverse=True`` looks at later rows instead.
    """
    last: dict = field(default_factory=dict)
    maximum: dict = field(default_factory=dict)
    count: dict = field(default_factory=dict)
    reverse: bool = False


class KeyedSequence:
    """Rows of ``df`` seen as one ordered sequence per ``keys``.

    ``order`` lists ascending sort columns; rows must be unique on them within
    a key.  The first order column must be numeric: hot keys are cut into
    ranges of it.  ``frame`` is the input with a ``_chunk`` column, hash
    partitioned by keys and chunk; later calls to :meth:`prior` keep that
    partitioning so that stacking several scans adds no shuffle.
    """

    def __init__(self, df: DataFrame, keys, order, *, rows_per_chunk: int | None = None,
                 max_hot_keys: int | None = None, dedup: list[str] | None = None):
        self.keys = list(keys)
        self.order = list(order)
        self.rows_per_chunk = int(rows_per_chunk or DEFAULT_ROWS_PER_CHUNK)
        self.max_hot_keys = int(max_hot_keys or DEFAULT_MAX_HOT_KEYS)
        self.spark = df.sparkSession
        self.hot = self._hot_keys(df)
        # Ordinary keys are whole sequences; only hot keys get a chunk column.
        self.part_cols = self.keys + ([CHUNK] if self.hot is not None else [])
        chunked = self._with_chunks(df)
        chunked = chunked.repartition(*[F.col(k) for k in self.part_cols])
        if dedup:
            # Copies share the key and the chunk, so this reuses the shuffle.
            first = Window.partitionBy(*self.part_cols, *dedup).orderBy(*dedup)
            chunked = (chunked.withColumn("_copy", F.row_number().over(first))
                       .filter(F.col("_copy") == 1).drop("_copy"))
        self.frame = chunked

    def part(self, rows: DataFrame) -> KeyedSequence:
        """The sequences of some of the rows: ``rows`` are rows of ``frame``, possibly with more columns."""
        found = copy(self)
        found.frame = rows
        return found

    def keep(self, kept: list[DataFrame]) -> KeyedSequence:
        """Store the sorted-out rows on the executors' disks, so that several scans share one shuffle.

        ``kept`` gets what the caller has to unpersist once the results are written.
        """
        self.frame = self.frame.persist(StorageLevel.DISK_ONLY)
        kept.append(self.frame)
        return self

    # -- hot keys ---------------------------------------------------------
    def _hot_keys(self, df: DataFrame) -> DataFrame | None:
        o = self.order[0]
        stats = (df.groupBy(*self.keys)
                 .agg(F.count(F.lit(1)).alias("_n"), F.min(o).alias("_lo"), F.max(o).alias("_hi")))
        while True:
            rows = stats.filter(F.col("_n") > self.rows_per_chunk).limit(self.max_hot_keys + 1).collect()
            if len(rows) <= self.max_hot_keys:
                break
            # Too many hot keys to ship as a small table: use bigger chunks.
            self.rows_per_chunk *= 4
        if not rows:
            return None
        key_fields = [df.schema[k] for k in self.keys]
        schema = T.StructType(key_fields + [
            T.StructField("_lo", T.LongType()), T.StructField("_span", T.LongType())])
        data = []
        for r in rows:
            n_chunks = -(-r["_n"] // self.rows_per_chunk)
            width = int(r["_hi"]) - int(r["_lo"]) + 1
            data.append(tuple(r[k] for k in self.keys) + (int(r["_lo"]), max(1, -(-width // n_chunks))))
        return self.spark.createDataFrame(data, schema)

    def _with_chunks(self, df: DataFrame) -> DataFrame:
        if self.hot is None:
            return df
        o = F.col(self.order[0]).cast("long")
        joined = df.join(F.broadcast(self.hot), self.keys, "left")
        chunk = F.coalesce(F.floor((o - F.col("_lo")) / F.col("_span")).cast("long"), F.lit(0).cast("long"))
        return joined.withColumn(CHUNK, chunk).drop("_lo", "_span")

    # -- scans ------------------------------------------------------------
    def _ordering(self, reverse: bool) -> list[Column]:
        return [F.col(c).desc() if reverse else F.col(c).asc() for c in self.order]

    def prior(self, df: DataFrame, spec: Prior) -> DataFrame:
        """Add the columns of ``spec`` to ``df`` (which must come from ``frame``)."""
        within = (Window.partitionBy(*self.part_cols)
                  .orderBy(*self._ordering(spec.reverse))
                  .rowsBetween(Window.unboundedPreceding, -1))
        out = df
        for name, (cond, value) in spec.last.items():
            out = out.withColumn(name, F.last(F.when(_col(cond), _col(value)), ignorenulls=True).over(within))
        for name, value in spec.maximum.items():
            out = out.withColumn(name, F.max(_col(value)).over(within))
        for name, cond in spec.count.items():
            out = out.withColumn(name, F.coalesce(
                F.sum(F.when(_col(cond), F.lit(1)).otherwise(F.lit(0))).over(within), F.lit(0)).cast("long"))
        if self.hot is None:
            return out
        return self._carry(df, out, spec)

    def _carry(self, src: DataFrame, out: DataFrame, spec: Prior) -> DataFrame:
        order_key = F.struct(*[F.col(c) for c in self.order])
        pick = F.min_by if spec.reverse else F.max_by
        aggs = []
        for name, (cond, value) in spec.last.items():
            aggs.append(pick(_col(value), F.when(_col(cond), order_key)).alias(name))
        for name, value in spec.maximum.items():
            aggs.append(F.max(_col(value)).alias(name))
        for name, cond in spec.count.items():
            aggs.append(F.sum(F.when(_col(cond), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(name))
        summary = (src.join(F.broadcast(self.hot.select(*self.keys)), self.keys, "left_semi")
                   .groupBy(*self.keys, CHUNK).agg(*aggs))
        chunk_order = F.col(CHUNK).desc() if spec.reverse else F.col(CHUNK).asc()
        across = (Window.partitionBy(*self.keys).orderBy(chunk_order)
                  .rowsBetween(Window.unboundedPreceding, -1))
        carry_cols = []
        for name in spec.last:
            carry_cols.append(F.last(name, ignorenulls=True).over(across).alias("_c_" + name))
        for name in spec.maximum:
            carry_cols.append(F.max(name).over(across).alias("_c_" + name))
        for name in spec.count:
            carry_cols.append(F.sum(name).over(across).alias("_c_" + name))
        carry = summary.select(*self.keys, CHUNK, *carry_cols)
        # One row for each chunk of a hot key: as short a list as that of the hot keys, and the rows stay where they are.
        joined = out.join(F.broadcast(carry), self.keys + [CHUNK], "left")
        for name in spec.last:
            joined = joined.withColumn(name, F.coalesce(F.col(name), F.col("_c_" + name)))
        for name in spec.maximum:
            joined = joined.withColumn(name, F.greatest(F.col(name), F.col("_c_" + name)))
        for name in spec.count:
            joined = joined.withColumn(name, F.col(name) + F.coalesce(F.col("_c_" + name), F.lit(0)).cast("long"))
        return joined.drop(*["_c_" + n for n in [*spec.last, *spec.maximum, *spec.count]])

"""A blocked Bloom filter as a small table, built and tested with SQL functions only.

A value picks one block of 32,768 bits and two bits inside it, so a test reads one
row of the table.  The table never exceeds ``max_bytes`` and can therefore be
broadcast; more values than it is sized for make it denser, which lets more rows
pass, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armwatch.llm.columns import bind

BLOCK_BITS = 32_768
BITS_PER_VALUE = 16


def block_count(n_values: int, max_bytes: int) -> int:
    wanted = -(-max(1, n_values) * BITS_PER_VALUE // BLOCK_BITS)
    return max(1, min(wanted, max_bytes * 8 // BLOCK_BITS))


def _bits(value: Column) -> list[Column]:
    mixed = F.xxhash64(value, F.lit(7))
    return [F.pmod(mixed, F.lit(BLOCK_BITS)), F.pmod(F.shiftright(mixed, 32), F.lit(BLOCK_BITS))]


def build(values: DataFrame, blocks: int, at_least: int = 1) -> DataFrame:
    """The filter of the one hash column of ``values``: bits that ``at_least`` so many rows set."""
    value = F.col(values.columns[0])
    places = values.select(F.pmod(value, F.lit(blocks)).alias("block"),
                           F.explode(F.array(*_bits(value))).alias("bit"))
    hit = places.groupBy("block", "bit").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= at_least)
    return hit.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def test(rows: DataFrame, value: str, bit_filter: DataFrame, blocks: int, into: str) -> DataFrame:
    """``rows`` with a boolean column ``into``: false only where ``value`` is surely not in the filter."""
    def is_set(bits: Column, bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (bit % 8).cast("int")) == 1

    table = F.broadcast(bit_filter.select(F.col("block").alias("_filter_block"), F.col("bits").alias("_filter_bits")))
    first, second = _bits(F.col(value))
    found = rows.join(table, F.pmod(F.col(value), F.lit(blocks)) == F.col("_filter_block"), "left")
    both = bind(F.col("_filter_bits"), lambda b: is_set(b, first) & is_set(b, second))
    return found.withColumn(into, F.coalesce(both, F.lit(False))).drop("_filter_block", "_filter_bits")

"""Seeded synthetic transactions.

Rows follow the distribution of the classic demo transaction source: an account drawn
uniformly from 1..``accounts``, a zip drawn uniformly from ``zips``, an amount
uniform in [0.01, 1000) and event times ``step_ms`` apart.  Every field is a
hash of (seed, row id, field name), so a seed gives the same rows at any
partition count and any executor can recompute a lost partition exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Zip codes drawn by the demo transaction source.
DEFAULT_ZIPS = ("01003", "02115", "78712")
DEFAULT_ACCOUNTS = 5
MIN_AMOUNT = 0.01
MAX_AMOUNT = 1000.0
_UNIT = float(1 << 53)


def _uniform(seed: int, field: str):
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def generate_transactions(spark: SparkSession, rows: int, *, seed: int = 0,
                          accounts: int = DEFAULT_ACCOUNTS, zips=DEFAULT_ZIPS,
                          start_ms: int = 1_769_904_000_000, step_ms: int = 1000,
                          num_partitions: int | None = None) -> DataFrame:
    """``rows`` detailed transactions with ``seq`` = row id and ``ingest_ms`` = ``ts_ms``."""
    ids = spark.range(0, rows, numPartitions=num_partitions)
    account = (F.floor(_uniform(seed, "account") * accounts) + 1).cast("long")
    zip_code = F.element_at(F.array(*[F.lit(z) for z in zips]),
                            (F.floor(_uniform(seed, "zip") * len(zips)) + 1).cast("int"))
    amount = F.lit(MIN_AMOUNT) + _uniform(seed, "amount") * F.lit(MAX_AMOUNT - MIN_AMOUNT)
    ts = F.lit(start_ms) + F.col("id") * F.lit(step_ms)
    return ids.select(F.col("id").alias("seq"), account.alias("account_id"), amount.alias("amount"),
                      ts.alias("ts_ms"), zip_code.alias("zip_code"), ts.alias("ingest_ms"))

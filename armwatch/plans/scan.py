"""Typed loads of stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armwatch.schema import TXN_COLUMNS
from armwatch.sources.tables import read_txn_feed


def transactions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detailed feed in the fixed transaction schema, every row unchanged."""
    return read_txn_feed(spark, data_dir).select(*TXN_COLUMNS)

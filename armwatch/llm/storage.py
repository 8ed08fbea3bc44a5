"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from armwatch.session import fresh_path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back, so lost executors cost no recomputation."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

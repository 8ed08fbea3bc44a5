"""Typed reads of the stored tables.

Every reader checks the stored schema against the fixed one before reading, so a
producer that changes a column type is caught at the start of a job instead of
half way through it.  A table of many part files is checked as a whole: Spark merges the schemas of all
footers in a distributed job, and a probe finds the files that lack a column (:func:`missing_columns`).
"""

from __future__ import annotations

import posixpath
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armwatch.schema import BASIC_TXN_FEED, FRAUD_RULES, TXN_FEED, TXN_TOPIC


class SchemaMismatch(ValueError):
    pass


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def _same_type(stored: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == wanted


def check_schema(stored: T.StructType, wanted: T.StructType, what: str) -> None:
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in wanted.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _same_type(by_name[field.name], field.dataType):
            problems.append(f"{field.name} is {by_name[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


#: Values, as SQL, that sort before or after all real ones of a type.
_OUTSIDE = {"bigint": "-9223372036854775808L", "int": "-2147483648", "double": "-1.7976931348623157E308D", "string": "'\U0010ffff'"}


def missing_columns(spark: SparkSession, path: str, schema: T.StructType) -> list[tuple[str, list[str]]]:
    """A part file of the table that lacks columns of ``schema``, and those columns; empty if there is none.

    Spark reads a column that a file lacks as its default value.  The probe sets a default outside of all real values and
    looks for it, so the statistics in the footers rule out all rows of the files that have the column.
    Columns of other types than numbers and text are not probed.
    """
    probed = [f for f in schema.fields if f.dataType.simpleString() in _OUTSIDE]
    outside = {f.name: _OUTSIDE[f.dataType.simpleString()] for f in probed}
    rows = spark.read.schema(T.StructType([
        T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": outside[f.name]}) for f in probed])).parquet(path)
    found = rows.where(reduce(or_, [F.col(c) == F.expr(v) for c, v in outside.items()])).select(
        "_metadata.file_path", F.array(*[F.when(F.col(c) == F.expr(v), c) for c, v in outside.items()]).alias("lacks"))
    return [(r.file_path, [c for c in r.lacks if c]) for r in found.take(1)]


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing if a part file has another one."""
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path)
    except Exception as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: part files differ in the type of a column") from error
    check_schema(stored.schema, schema, path)
    if len(stored.inputFiles()) > 1:
        for file, columns in missing_columns(spark, path, schema):
            raise SchemaMismatch(f"{file}: missing column {', '.join(columns)}")
    return spark.read.schema(schema).parquet(path)


def read_txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detailed transaction feed, unchanged (repeats, nulls and NaN kept)."""
    return read_typed(spark, table_path(data_dir, "txn_feed"), TXN_FEED)


def read_basic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic feed, with a null ``zip_code`` so it fits the detailed shape."""
    df = read_typed(spark, table_path(data_dir, "basic_txn_feed"), BASIC_TXN_FEED)
    return df.select("seq", "account_id", "amount", "ts_ms",
                     F.lit(None).cast("string").alias("zip_code"), "ingest_ms")


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "txn_topic"), TXN_TOPIC)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "fraud_rules"), FRAUD_RULES)


def distinct_deliveries(df: DataFrame, key: str | list[str] = "seq") -> DataFrame:
    """One row per delivery: rows that repeat a sequence number are copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)

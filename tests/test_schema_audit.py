"""A table is refused if any of its part files has another schema."""

import tempfile

import pytest

from armwatch.plans.scan import transactions_scan
from armwatch.sources.tables import SchemaMismatch
from tests.helpers import txn_frame

ROWS = [(i, 7, float("nan") if i % 3 else 5.0, i * 1000, None if i % 2 else "01003") for i in range(20)]


def _table(spark, *parts):
    folder = tempfile.mkdtemp(prefix="parts-")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/txn_feed.parquet")
    return folder


def test_equal_part_files_are_read_unchanged(spark):
    feed = txn_frame(spark, ROWS)
    # A file without any zip or account is not a file that lacks the columns.
    empty = feed.selectExpr("seq + 100 as seq", "cast(null as bigint) as account_id", "amount", "ts_ms",
                            "cast(null as string) as zip_code", "ingest_ms")
    got = transactions_scan(spark, _table(spark, feed, empty))
    assert sorted(map(str, got.collect())) == sorted(map(str, feed.unionByName(empty).collect()))


@pytest.mark.parametrize("drift, message", [
    (["seq", "account_id", "amount", "ts_ms", "ingest_ms"], "missing column zip_code"),
    (["seq", "amount", "ts_ms", "zip_code", "ingest_ms"], "missing column account_id"),
    (["seq", "account_id", "amount", "ts_ms", "cast(zip_code as int) zip_code", "ingest_ms"], "differ in the type"),
])
def test_one_drifted_part_file_fails(spark, drift, message):
    feed = txn_frame(spark, ROWS)
    with pytest.raises(SchemaMismatch, match=message):
        transactions_scan(spark, _table(spark, feed, feed.selectExpr(*drift), feed))

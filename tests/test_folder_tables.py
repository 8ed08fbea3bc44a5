"""Streaming jobs on tables stored as folders of part files, and jobs that write and resume."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from armwatch.plans import alerts, streams, text
from armwatch.streaming.jobs import StreamPaths

SF = "sf0.01"


@pytest.fixture(scope="module", params=["stored", "reversed"])
def folder_tables(request, data_root):
    """The transaction tables as folders of three part files, whose order in time is the stored one or its reverse."""
    root = tempfile.mkdtemp(prefix="folder-tables-")
    for name in ("txn_feed", "basic_txn_feed", "txn_topic"):
        table = pq.read_table(f"{data_root}/{SF}/{name}.parquet")
        os.mkdir(f"{root}/{name}.parquet")
        size = -(-table.num_rows // 3)
        for i in range(3):
            at = i if request.param == "stored" else 2 - i
            path = f"{root}/{name}.parquet/part-{at}.parquet"
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + at, 1_700_000_000 + at))
    return root


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_dedup_keeps_one_row_of_every_delivery(spark, folder_tables, data_root):
    got = _rows(streams.feed_dedup_stream(spark, folder_tables), "seq")
    feed = spark.read.parquet(f"{data_root}/{SF}/txn_feed.parquet")
    assert got == _rows(feed.select("seq").distinct(), "seq")


def test_alert_streams_equal_batch(spark, folder_tables, data_root):
    data_dir = f"{data_root}/{SF}"
    assert _rows(streams.same_zip_alert_stream(spark, folder_tables), "seq") == _rows(
        alerts.same_zip_alerts(spark, data_dir), "seq")
    assert _rows(streams.basic_alert_stream(spark, folder_tables), "seq") == _rows(
        alerts.basic_alerts(spark, data_dir), "seq")


def test_missing_table_fails(spark):
    with pytest.raises(Exception, match="(?i)not exist|not found"):
        streams.feed_dedup_stream(spark, tempfile.mkdtemp(prefix="no-tables-"))


def test_limit_by_bytes_and_resume(spark, data_root):
    data_dir = f"{data_root}/{SF}"
    paths = StreamPaths(tempfile.mkdtemp(prefix="resume-"))
    first = streams.transactions_stream(spark, data_dir, max_bytes_per_trigger=10 << 20, paths=paths).count()
    assert first == spark.read.parquet(f"{data_dir}/txn_feed.parquet").count()
    assert streams.transactions_stream(spark, data_dir, max_bytes_per_trigger=10 << 20, paths=paths).count() == first


def test_backfill_replaces_earlier_output(spark, data_root):
    data_dir, out = f"{data_root}/{SF}", tempfile.mkdtemp(prefix="backfill-")
    want = _rows(alerts.same_zip_alerts_never(spark, data_dir), "seq")
    for runs in (1, 2):
        assert _rows(streams.alert_backfill(spark, data_dir, out), "seq") == want
        # Anyone who reads the folder sees one run only.
        assert _rows(spark.read.parquet(out), "seq") == want
        assert len([f for f in os.listdir(f"{out}/_replaced")] ) == runs - 1


def test_counts_survive_a_replayed_batch(spark, data_root):
    paths = StreamPaths(tempfile.mkdtemp(prefix="counts-"))
    first = _rows(streams.alert_counts_stream(spark, f"{data_root}/{SF}", paths), "zip_code", "day", "alerts", "accounts")
    commits = paths.checkpoint("alerts") + "/commits"
    for name in (f for f in os.listdir(commits) if f.strip(".").split(".")[0] == "0"):
        os.remove(f"{commits}/{name}")
    again = streams.alert_counts_stream(spark, f"{data_root}/{SF}", paths)
    assert _rows(again, "zip_code", "day", "alerts", "accounts") == first


@pytest.mark.parametrize("job", [text.transaction_echo, text.alert_log_lines, text.alert_record_export])
def test_printed_lines_are_the_returned_ones(spark, data_root, job):
    out = tempfile.mkdtemp(prefix="lines-") + "/text"
    lines = job(spark, f"{data_root}/{SF}", out)
    assert _rows(spark.read.text(out), "value") == _rows(lines, "line")
    assert lines.count() > 0


def test_multi_rule_stream_equals_batch(spark, data_root):
    data_dir = f"{data_root}/{SF}"
    assert _rows(streams.multi_rule_alert_stream(spark, data_dir), "rule_name", "seq") == _rows(
        alerts.multi_rule_alerts(spark, data_dir), "rule_name", "seq")

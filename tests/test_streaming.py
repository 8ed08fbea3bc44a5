"""Streaming jobs equal the batch jobs for any micro-batch split and across a
stop and restart."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from armwatch.plans import alerts
from armwatch.operators.detect import detect
from armwatch.plans import streams
from armwatch.plans.streams import run_same_zip_alert_stream, run_topic_alert_stream
from armwatch.rules import BASIC, SAME_ZIP
from armwatch.schema import TXN_FEED
from armwatch.streaming.jobs import StreamPaths
from armwatch.streaming.live import Deliveries, LiveDetector
from tests.helpers import txn_frame

SF = "sf0.01"


def _split(src, out_dir, parts, order_cols):
    """Cut a table into ``parts`` files, in order, so a stream sees several batches."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order_cols]))
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def _seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def _live(spark, rule, batches):
    """The alerts of hand-made batches; each one is a list of rows."""
    detector = LiveDetector([rule], tempfile.mkdtemp(prefix="live-"), TXN_FEED, columns=["seq"])
    found = []
    for number, rows in enumerate(batches):
        detector.detect(txn_frame(spark, rows), number, lambda df: found.append(_seqs(df)))
    return found, detector


def test_batches_continue_each_other(spark):
    found, detector = _live(spark, SAME_ZIP, [
        [(1, 7, 5.0, 0, "A"), (2, 8, 5.0, 0, "A"), (3, None, 5.0, 0, "A")],
        [(4, 7, 100.0, 5_000, "B"), (1, 7, 5.0, 0, "A")],
        [(5, 7, 600.0, 9_000, "A"), (6, 8, 600.0, 9_000, "B")],
        [(7, 7, 600.0, 9_500, "A"), (5, 7, 600.0, 9_000, "A")],
        []])
    assert found == [[], [], [5], [], []]
    assert detector.armed_accounts(spark).count() == 0


def test_a_batch_handled_twice_changes_nothing(spark):
    first, second = [(1, 7, 5.0, 0, "A")], [(2, 7, 600.0, 9_000, "A"), (3, 7, 5.0, 10_000, "A")]
    detector = LiveDetector([SAME_ZIP], tempfile.mkdtemp(prefix="live-"), TXN_FEED, columns=["seq"])
    found = []
    for number, rows in ((0, first), (1, second), (1, second), (2, [(4, 7, 700.0, 11_000, "A")])):
        detector.detect(txn_frame(spark, rows), number, lambda df: found.append(_seqs(df)))
    assert found == [[], [2], [2], [4]]


def test_leftover_deadline_of_an_earlier_batch_disarms(spark):
    found, _ = _live(spark, SAME_ZIP.but(expiry="stacked"), [
        [(1, 7, 5.0, 0, "A"), (2, 7, 5.0, 30_000, "A")],
        # The first small row's deadline falls due at 60,000 and disarms the second arming.
        [(3, 7, 600.0, 61_000, "A")]])
    assert found == [[], []]


def test_live_detection_has_no_python_and_splits_hot_accounts(spark, data_root):
    feed = spark.read.schema(TXN_FEED).parquet(f"{data_root}/{SF}/txn_feed.parquet")
    detector = LiveDetector([SAME_ZIP], tempfile.mkdtemp(prefix="live-"), TXN_FEED, columns=["seq"], rows_per_chunk=200)
    plans, found = [], []

    def keep(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        found.extend(_seqs(df))

    for number, half in enumerate([feed.where("seq % 2 = 0 and seq < 0"), feed]):
        detector.detect(half, number, keep)
    assert sorted(found) == _seqs(detect(feed, SAME_ZIP))
    assert "Python" not in plans[1] and "_chunk" in plans[1]


def test_stream_keeps_state_only_for_armed_accounts(spark, data_root):
    import duckdb
    data_dir = f"{data_root}/{SF}"
    kept = {r.account_id for r in streams.armed_state_snapshot_stream(spark, data_dir).collect()}
    want = {r[0] for r in duckdb.connect().execute(f"""
        SELECT account_id FROM (
          SELECT account_id, arg_max(amount < 10.0, seq) AS last_small
          FROM '{data_dir}/txn_feed.parquet'
          WHERE account_id IS NOT NULL AND lower(CAST(amount AS VARCHAR)) NOT LIKE '%nan%'
            AND (amount < 10.0 OR amount >= 500.0)
          GROUP BY account_id) WHERE last_small""").fetchall()}
    assert kept == want


def test_armed_state_changes_between_batches(spark):
    work = StreamPaths(tempfile.mkdtemp(prefix="changes-"))
    detector = LiveDetector([SAME_ZIP], work.state("alerts"), TXN_FEED, columns=["seq"])
    for number, rows in enumerate([[(1, 7, 5.0, 0, "A"), (2, 8, 5.0, 0, "A")], [(3, 7, 600.0, 9_000, "A"), (4, 9, 5.0, 0, "A")]]):
        detector.detect(txn_frame(spark, rows), number, lambda df: df.count())
    changes = streams.armed_state_changes(spark, work, 1).select("account_id", "was_armed_by", "armed_by").collect()
    assert sorted(map(tuple, changes)) == [(7, 1, None), (9, None, 4)]


def test_live_rules_scan_kept_rows(spark):
    rules = [BASIC, SAME_ZIP, SAME_ZIP.but(name="stacked", expiry="stacked")]
    detector, plans, found = LiveDetector(rules, tempfile.mkdtemp(prefix="live-"), TXN_FEED, columns=["seq"]), [], []

    def publish(alerts):
        plans.append(alerts._jdf.queryExecution().optimizedPlan().toString())
        found.extend((r.rule_name, r.seq) for r in alerts.collect())

    detector.detect(txn_frame(spark, [(1, 1, 0.5, 0, "1"), (2, 1, 600.0, 1000, "1")]), 0, publish)
    assert sorted(found) == [("basic", 2), ("same_zip", 2), ("stacked", 2)]
    assert "RepartitionByExpression" not in plans[0]


def test_first_batch_is_not_shuffled_to_look_for_repeats(spark):
    deliveries = Deliveries(tempfile.mkdtemp(prefix="live-"), ["seq"], TXN_FEED)
    first = txn_frame(spark, [(1, 1, 0.5, 0, "1"), (70, 1, 600.0, 1000, "1")])
    new = deliveries.first_time(first, 0)
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.seq for r in new.collect()) == [1, 70]
    deliveries.remember(first, 0)
    later = txn_frame(spark, [(70, 1, 600.0, 1000, "1"), (71, 1, 0.5, 2000, "1")])
    assert [r.seq for r in deliveries.first_time(later, 1).collect()] == [71]

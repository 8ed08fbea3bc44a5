"""Detector results on hand-made sequences, against stated and derived answers."""

import pytest

from armwatch.operators.detect import detect
from armwatch.rules import BASIC, SAME_ZIP
from tests.helpers import edge_rows, seqs, txn_frame

# Nine fixed demo transactions: three alerts.
FIXED = [(1, 1, 0.50, 1000, "01003"), (2, 2, 100.0, 2000, "02115"), (3, 1, 750.0, 3000, "01003"),
         (4, 3, 0.25, 4000, "78712"), (5, 4, 200.0, 5000, "02115"), (6, 3, 800.0, 6000, "78712"),
         (7, 5, 150.0, 7000, "01003"), (8, 1, 0.75, 8000, "01003"), (9, 1, 900.0, 9000, "01003")]

# Fifteen mixed rows with one out-of-order timestamp (row 13).
MIXED = [(1, 1, 5.0, 1000, "01003"), (2, 2, 100.0, 2000, "02115"), (3, 1, 750.0, 3000, "01003"),
         (4, 3, 2.0, 4000, "78712"), (5, 4, 200.0, 5000, "02115"), (6, 3, 800.0, 6000, "78712"),
         (7, 5, 1.0, 7000, "01003"), (8, 5, 600.0, 8000, "02115"), (9, 6, 3.0, 9000, "78712"),
         (10, 7, 700.0, 10000, "78712"), (11, 8, 0.5, 11000, "02115"), (12, 8, 900.0, 12000, "02115"),
         (13, 1, 0.05, 1005, "01003"), (14, 2, 50.0, 5000, "02115"), (15, 1, 1000.0, 55000, "01003")]


def test_fixed_source(spark):
    df = txn_frame(spark, FIXED)
    assert seqs(detect(df, SAME_ZIP)) == [3, 6, 9]
    assert seqs(detect(df, BASIC)) == [3, 6, 9]


def test_one_alert_and_no_alert(spark):
    one = txn_frame(spark, [(1, 1, 5.0, 1000, "01003"), (2, 2, 50.0, 2000, "02115"), (3, 1, 1000.0, 3000, "01003")])
    none = txn_frame(spark, [(1, 1, 2.0, 1000, "01003"), (2, 2, 501.0, 2000, "02115"), (3, 1, 1000.0, 3000, "78712")])
    assert seqs(detect(one, SAME_ZIP)) == [3]
    assert seqs(detect(none, SAME_ZIP)) == []


@pytest.mark.parametrize("expiry", ["refresh", "stacked", "never"])
def test_mixed_arrival_order(spark, expiry):
    df = txn_frame(spark, MIXED)
    assert seqs(detect(df, SAME_ZIP.but(expiry=expiry))) == [3, 6, 12, 15]


def test_mixed_event_order_and_basic(spark):
    df = txn_frame(spark, MIXED)
    assert seqs(detect(df, SAME_ZIP, order="event_time")) == [3, 6, 12]
    assert seqs(detect(df, BASIC)) == [12, 15]


EDGE = [
    # id, rows, basic refresh, basic stacked, same_zip refresh, same_zip stacked
    ("E1", "0.5@0 100@1/B 600@2", [3], [3], [3], [3]),
    ("E2", "0.5@0 500@1 600@2", [3], [3], [2], [2]),
    ("E3", "1@0 600@1", [], [], [2], [2]),
    ("E4", "10@0 600@1", [], [], [], []),
    ("E5", "0.5@0 600@1 700@2", [2], [2], [2], [2]),
    ("E6", "0.5@0 600@1/B 700@2", [2], [2], [], []),
    ("E7", "0.5@0 0.5@1/B 600@2", [3], [3], [], []),
    ("E8", "0.5@0 600@59.999", [2], [2], [2], [2]),
    ("E9", "0.5@0 600@60", [], [], [], []),
    ("E10", "0.5@0 0.5@50 600@70", [3], [], [3], []),
    ("E11", "0.5@0 0.5@10 600@20 0.5@55 600@65", [3, 5], [3], [3, 5], [3]),
    ("E12", "0.5@0 600@20 0.5@55 600@65", [2, 4], [2, 4], [2, 4], [2, 4]),
    ("E13", "0.5@0 0.5@50 600@70 0.5@100 600@115", [3, 5], [], [3, 5], []),
    ("E14", "0.5@0/null 600@1/null", [2], [2], [], []),
    ("E15", "-20@0 600@1", [2], [2], [2], [2]),
    ("E16", "0.5@0 NaN@1 600@2", [3], [3], [3], [3]),
]


@pytest.mark.parametrize("case", EDGE, ids=[c[0] for c in EDGE])
def test_edge_cases(spark, case):
    cid, spec, b_ref, b_st, z_ref, z_st = case
    df = txn_frame(spark, edge_rows(spec))
    assert seqs(detect(df, BASIC)) == b_ref
    assert seqs(detect(df, BASIC.but(expiry="stacked"))) == b_st
    assert seqs(detect(df, SAME_ZIP)) == z_ref
    assert seqs(detect(df, SAME_ZIP.but(expiry="stacked"))) == z_st
    never = z_ref if cid != "E9" else [2]
    assert seqs(detect(df, SAME_ZIP.but(expiry="never"))) == never


def test_copies_count_once_and_null_accounts_ignored(spark):
    rows = [(1, 1, 0.5, 0, "01003"), (1, 1, 0.5, 0, "01003"), (2, None, 0.5, 10, "01003"),
            (3, 1, 600.0, 20, "01003"), (3, 1, 600.0, 20, "01003"), (4, None, 600.0, 30, "01003")]
    assert seqs(detect(txn_frame(spark, rows), SAME_ZIP)) == [3]


def test_several_rules_shuffle_the_rows_once(spark):
    rows = txn_frame(spark, [(1, 7, 0.5, 0, "A"), (2, 7, 5.0, 1_000, "A"), (3, 7, 600.0, 2_000, "A")])
    found = detect(rows, [BASIC, SAME_ZIP, BASIC.but(name="never", expiry="never")])
    assert sorted((r.rule_name, r.seq) for r in found.collect()) == [("basic", 3), ("never", 3), ("same_zip", 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and plan.index("Generate") < plan.index("RepartitionByExpression")


@pytest.mark.parametrize("ids", [["seq"], ["account_id", "seq"]])
def test_kept_rows_serve_the_scans_of_all_rules(spark, ids):
    rules = [BASIC, SAME_ZIP, SAME_ZIP.but(name="stacked", expiry="stacked"), BASIC.but(name="basic_stacked", expiry="stacked")]
    txns = txn_frame(spark, [(i, i % 3, 1.0 * (i % 2 * 700) + 0.5, i * 1000, "1") for i in range(300)])
    kept = []
    # Chunks of 40 rows split every account.
    alerts = detect(txns, rules, order=["seq", *ids[:-1]], ids=ids, rows_per_chunk=40, kept=kept)
    assert "RepartitionByExpression" not in alerts._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(alerts.collect()) == sorted(detect(txns, rules).collect())
    assert len(kept) == 1
    for used in kept:
        used.unpersist()

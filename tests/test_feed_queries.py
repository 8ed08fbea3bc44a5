"""Queries over the stored feeds, checked against the sequential model and
against plain SQL run by DuckDB over the same files."""

import duckdb
import pytest

from armwatch.plans import alerts, explain, quality
from tests import model

SF = "sf0.01"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/{SF}"


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in ["txn_feed", "basic_txn_feed", "txn_topic", "fraud_rules"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _rows(con, table):
    cols = ["seq", "account_id", "amount", "ts_ms", "zip_code", "ingest_ms"]
    zip_expr = "zip_code" if table == "txn_feed" else "NULL"
    got = con.execute(f"SELECT seq, account_id, amount, ts_ms, {zip_expr}, ingest_ms FROM {table}").fetchall()
    return [dict(zip(cols, r)) for r in got]


def _seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


CASES = [
    ("same_zip_alerts", "txn_feed", model.SAME_ZIP, dict(expiry="refresh")),
    ("same_zip_alerts_stacked", "txn_feed", model.SAME_ZIP, dict(expiry="stacked")),
    ("same_zip_alerts_never", "txn_feed", model.SAME_ZIP, dict(expiry="never")),
    ("same_zip_alerts_event_order", "txn_feed", model.SAME_ZIP, dict(expiry="refresh", order="event_time")),
    ("same_zip_alerts_ingest_clock", "txn_feed", model.SAME_ZIP, dict(expiry="refresh", clock="ingest_ms")),
    ("reference_parity_alerts", "txn_feed", model.SAME_ZIP, dict(expiry="stacked", clock="ingest_ms")),
    ("basic_alerts", "basic_txn_feed", model.BASIC, dict(expiry="refresh")),
    ("basic_alerts_stacked", "basic_txn_feed", model.BASIC, dict(expiry="stacked")),
    ("basic_alerts_never", "basic_txn_feed", model.BASIC, dict(expiry="never")),
]


@pytest.mark.parametrize("name,table,rule,kw", CASES, ids=[c[0] for c in CASES])
def test_alerts_match_sequential_model(spark, duck, data_dir, name, table, rule, kw):
    want = sorted(r["seq"] for r in model.run(_rows(duck, table), **rule, **kw))
    assert _seqs(getattr(alerts, name)(spark, data_dir)) == want


@pytest.mark.parametrize("name,table,rule,kw", CASES, ids=[c[0] for c in CASES])
def test_alerts_on_tables_with_nulls_and_repeats(spark, data_root, name, table, rule, kw):
    odd = f"{data_root}/odd"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{odd}/{table}.parquet'")
    want = sorted(r["seq"] for r in model.run(_rows(con, table), **rule, **kw))
    assert _seqs(getattr(alerts, name)(spark, odd)) == want


SQL = {
    "same_zip_alerts": alerts.SAME_ZIP_ALERTS_SQL,
    "basic_alerts": alerts.BASIC_ALERTS_SQL,
    "same_zip_alerts_never": alerts.SAME_ZIP_ALERTS_NEVER_SQL,
    "basic_alerts_never": alerts.BASIC_ALERTS_NEVER_SQL,
    "same_zip_alerts_event_order": alerts.SAME_ZIP_ALERTS_EVENT_ORDER_SQL,
    "same_zip_alerts_ingest_clock": alerts.SAME_ZIP_ALERTS_INGEST_CLOCK_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_alerts_match_sql(spark, duck, data_dir, name):
    got = sorted(tuple(r) for r in getattr(alerts, name)(spark, data_dir).collect())
    want = sorted(tuple(r) for r in duck.execute(SQL[name]).fetchall())
    assert [g[1] for g in got] == [w[1] for w in want]
    assert got == want


def test_multi_rule_alerts_match_model(spark, duck, data_dir):
    feed = _rows(duck, "txn_feed")
    got = alerts.multi_rule_alerts(spark, data_dir).select("rule_name", "seq").collect()
    rules = duck.execute("SELECT * FROM fraud_rules").fetchall()
    assert len(rules) == 8
    for name, small, large, inclusive, window, match_zip, expiry in rules:
        want = sorted(r["seq"] for r in model.run(feed, small_below=small, large_from=large, inclusive=inclusive,
                                                  window_ms=window, match_zip=match_zip, expiry=expiry))
        assert sorted(r.seq for r in got if r.rule_name == name) == want, name


def test_expiry_modes_nest(spark, data_dir):
    rows = alerts.expiry_mode_diff(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert (not r.stacked or r.refresh) and (not r.refresh or r.never)


def test_explanations_agree_with_alerts(spark, data_dir):
    alert_seqs = _seqs(alerts.same_zip_alerts(spark, data_dir))
    zm = explain.zip_match(spark, data_dir)
    assert _seqs(zm.filter("zip_match")) == alert_seqs
    outcomes = explain.arming_outcomes(spark, data_dir)
    assert sorted(r.next_seq for r in outcomes.filter("outcome = 'alert'").collect()) == alert_seqs
    ev = explain.alert_evidence(spark, data_dir)
    assert _seqs(ev) == alert_seqs
    assert all(r.gap_ms < 60000 for r in ev.collect())
    mism = explain.zip_mismatch_disarms(spark, data_dir)
    assert mism.count() == zm.filter("NOT zip_match").count()


def test_account_sequences_are_gapless(spark, duck, data_dir):
    seq = explain.account_sequences(spark, data_dir)
    want = duck.execute("""
        SELECT seq, account_id, row_number() OVER (PARTITION BY account_id ORDER BY seq) AS pos
        FROM (SELECT DISTINCT seq, account_id FROM txn_feed WHERE account_id IS NOT NULL)""").fetchall()
    assert sorted(tuple(r) for r in seq.collect()) == sorted(want)


def test_out_of_order_rows(spark, duck, data_dir):
    want = duck.execute("""
        SELECT seq, account_id, ts_ms, pm FROM (
          SELECT *, max(ts_ms) OVER (PARTITION BY account_id ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
          FROM (SELECT DISTINCT seq, account_id, ts_ms FROM txn_feed WHERE account_id IS NOT NULL))
        WHERE ts_ms < pm""").fetchall()
    assert sorted(tuple(r) for r in quality.out_of_order_rows(spark, data_dir).collect()) == sorted(want)


def test_stacked_segment_sizes(spark, duck, data_dir):
    import math
    from collections import defaultdict
    by_account = defaultdict(dict)
    for r in _rows(duck, "txn_feed"):
        a = r["amount"]
        if r["account_id"] is None or a is None or math.isnan(a) or not (a < 10.0 or a >= 500.0):
            continue
        by_account[r["account_id"]][r["seq"]] = r
    want = {}
    for acct, rows in by_account.items():
        sizes, max_small = [], None
        for seq in sorted(rows):
            r = rows[seq]
            if max_small is None or r["ts_ms"] >= max_small + 60000:
                sizes.append(0)
            sizes[-1] += 1
            if r["amount"] < 10.0:
                max_small = r["ts_ms"] if max_small is None else max(max_small, r["ts_ms"])
        want[acct] = (len(sizes), sum(sizes), max(sizes))
    got = {r.account_id: (r.segments, r.rows, r.longest)
           for r in explain.stacked_segment_sizes(spark, data_dir).collect()}
    assert got == want

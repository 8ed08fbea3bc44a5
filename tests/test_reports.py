"""Tuning and summary reports against brute force."""

import duckdb
import pytest

from armwatch.plans import reports
from tests import model

SF = "sf0.01"


@pytest.fixture(scope="module")
def feed(data_root):
    con = duckdb.connect()
    rows = con.execute(f"SELECT seq, account_id, amount, ts_ms, zip_code, ingest_ms "
                       f"FROM '{data_root}/{SF}/txn_feed.parquet'").fetchall()
    return [dict(zip(["seq", "account_id", "amount", "ts_ms", "zip_code", "ingest_ms"], r)) for r in rows]


def _same_zip(feed, small, large, window):
    return model.run(feed, small_below=small, large_from=large, inclusive=True, window_ms=window,
                     match_zip=True, expiry="refresh")


def test_threshold_sweep_matches_model(spark, data_root, feed):
    got = {(r.small_below, r.large_from, r.window_ms): (r.alerts, r.accounts)
           for r in reports.threshold_sweep(spark, f"{data_root}/{SF}").collect()}
    assert len(got) == 48
    for s in reports.SWEEP_SMALL:
        for l_ in reports.SWEEP_LARGE:
            for w in reports.SWEEP_WINDOWS:
                a = _same_zip(feed, s, l_, w)
                assert got[(s, l_, w)] == (len(a), len({r["account_id"] for r in a})), (s, l_, w)


@pytest.mark.parametrize("budget", [0, 5, 40, 100000])
def test_budget_search_matches_model(spark, data_root, feed, budget):
    row = reports.alert_budget_threshold_search(spark, f"{data_root}/{SF}", budget=budget).collect()
    assert len(row) == 1
    large_from, alerts = row[0]
    if large_from is None:
        assert len(_same_zip(feed, 10.0, 5000.0, 60000)) > budget
        assert alerts == len(_same_zip(feed, 10.0, 5000.0, 60000))
        return
    assert alerts == len(_same_zip(feed, 10.0, large_from, 60000)) <= budget
    if large_from > 100:
        assert len(_same_zip(feed, 10.0, large_from - 1, 60000)) > budget


def test_alert_latency_by_day(spark, data_root, feed):
    from collections import defaultdict
    alerts = {r["seq"] for r in _same_zip(feed, 10.0, 500.0, 60000)}
    # arming rows: the previous non-neutral row of each alert, from the model's view of the feed
    import math
    seen, by_acct = set(), defaultdict(list)
    for r in sorted(feed, key=lambda r: r["seq"]):
        a = r["amount"]
        if r["seq"] in seen or r["account_id"] is None or math.isnan(a) or not (a < 10.0 or a >= 500.0):
            continue
        seen.add(r["seq"])
        by_acct[r["account_id"]].append(r)
    per_day = defaultdict(list)
    for rows in by_acct.values():
        for prev, cur in zip(rows, rows[1:]):
            if cur["seq"] in alerts:
                per_day[cur["ts_ms"] // 86_400_000].append(cur["ingest_ms"] - prev["ingest_ms"])
    got = {r.day.toordinal(): r for r in reports.alert_latency_by_day(spark, f"{data_root}/{SF}").collect()}
    import datetime
    epoch = datetime.date(1970, 1, 1).toordinal()
    assert set(got) == {epoch + d for d in per_day}
    for d, lat in per_day.items():
        r = got[epoch + d]
        assert r.alerts == len(lat) and r.max_latency_ms == max(lat)
        assert r.p50_latency_ms in lat and r.p99_latency_ms in lat

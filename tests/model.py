"""A plain sequential model of the detection rule, used as the test oracle.

It walks each account's rows one by one exactly as the rule is stated, with
none of the shortcuts the Spark operators take.
"""

from __future__ import annotations

import math
from collections import defaultdict


def _num(a):
    return a is not None and not (isinstance(a, float) and math.isnan(a))


def classify(amount, small_below, large_from, inclusive):
    if not _num(amount):
        return "neutral"
    if amount < small_below:
        return "small"
    if (amount >= large_from) if inclusive else (amount > large_from):
        return "large"
    return "neutral"


def run(rows, *, small_below, large_from, inclusive, window_ms, match_zip, expiry,
        order="arrival", clock="ts_ms"):
    """rows: dicts with seq, account_id, amount, ts_ms, zip_code (and the clock).

    Returns the alerting rows (dicts), in processing order.
    """
    seen = set()
    by_account = defaultdict(list)
    for r in rows:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        if r["account_id"] is None or r.get(clock) is None:
            continue
        by_account[r["account_id"]].append(r)
    alerts = []
    for acct, rs in by_account.items():
        if order == "arrival":
            rs.sort(key=lambda r: r["seq"])
        else:
            rs.sort(key=lambda r: (r["ts_ms"], r["seq"]))
        armed = False
        arm_clock = None
        arm_zip = None
        deadlines = set()
        remembered = None
        for r in rs:
            cls = classify(r["amount"], small_below, large_from, inclusive)
            if cls == "neutral":
                continue
            c = r[clock]
            if expiry == "stacked":
                due = {d for d in deadlines if d <= c}
                if due:
                    deadlines -= due
                    armed = False
                    remembered = None
            if cls == "small":
                armed = True
                arm_clock = c
                arm_zip = r["zip_code"]
                if expiry == "stacked":
                    remembered = c + window_ms
                    deadlines.add(remembered)
                continue
            # large
            if armed:
                inside = True
                if expiry == "refresh":
                    inside = (c - arm_clock) < window_ms
                zip_ok = (not match_zip) or (arm_zip is not None and r["zip_code"] is not None
                                              and arm_zip == r["zip_code"])
                if inside and zip_ok:
                    alerts.append(r)
                if expiry == "stacked":
                    deadlines.discard(remembered)
                    remembered = None
            armed = False
    return alerts


BASIC = dict(small_below=1.0, large_from=500.0, inclusive=False, window_ms=60_000, match_zip=False)
SAME_ZIP = dict(small_below=10.0, large_from=500.0, inclusive=True, window_ms=60_000, match_zip=True)

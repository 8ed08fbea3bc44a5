"""Random sequences, biased towards bounds, ties and repeats, against the
sequential model, for every expiry mode, order and clock."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from armwatch.operators.detect import detect
from armwatch.rules import BASIC, SAME_ZIP
from tests import model
from tests.helpers import as_dicts, txn_frame

AMOUNTS = st.sampled_from([0.0, -5.0, 0.5, 0.999, 1.0, 5.0, 9.99, 10.0, 50.0, 499.99, 500.0, 500.01,
                           750.0, float("nan")])
ZIPS = st.sampled_from(["01003", "02115", None, "01003 "])
TIMES = st.sampled_from([0, 1000, 30_000, 59_999, 60_000, 60_001, 90_000, 120_000])

row = st.tuples(st.integers(1, 3), AMOUNTS, TIMES, ZIPS, st.integers(0, 3))


def _build(raw):
    rows, clock = [], 0
    for i, (acct, amount, step, zip_code, ingest_jump) in enumerate(raw, start=1):
        clock += step // 4
        ts = clock + (step if i % 3 == 0 else -step // 3)
        rows.append((i, acct, amount, ts, zip_code, clock + ingest_jump * 20_000))
        if i % 7 == 0:
            rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("expiry", ["refresh", "stacked", "never"])
@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=st.lists(row, min_size=1, max_size=40))
def test_detector_matches_model(spark, expiry, raw):
    rows = _build(raw)
    df = txn_frame(spark, rows).cache()
    for base, params in [(SAME_ZIP, model.SAME_ZIP), (BASIC, model.BASIC)]:
        rule = base.but(expiry=expiry)
        for order, clock in [("arrival", "ts_ms"), ("arrival", "ingest_ms"), ("event_time", "ts_ms")]:
            want = sorted(r["seq"] for r in model.run(as_dicts(rows), **params, expiry=expiry,
                                                      order=order, clock=clock))
            got = sorted(r.seq for r in detect(df, rule, order=order, clock=clock).select("seq").collect())
            assert got == want, (rule, order, clock)
    df.unpersist()

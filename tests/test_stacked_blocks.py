"""Stacked expiry on accounts that are never quiet for a full window: long
segments are folded in verified blocks and must equal the sequential model."""

import pytest

from armwatch.operators import stacked
from armwatch.operators.detect import detect, sequence
from armwatch.rules import Rule
from armwatch.sources.synthetic import generate_transactions
from tests import model

# Half the amounts are small and half large, so each account arms every few
# seconds and no quiet gap of a full window ever occurs.
DENSE = Rule("dense", 500.0, 500.0, True, 60_000, True, "stacked")


@pytest.mark.parametrize("block_rows", [40, 333])
def test_long_segments_match_model(spark, block_rows):
    df = generate_transactions(spark, 4000, seed=9, accounts=3, step_ms=700).cache()
    rows = [r.asDict() for r in df.collect()]
    want = sorted(r["seq"] for r in model.run(
        rows, small_below=500.0, large_from=500.0, inclusive=True, window_ms=60_000,
        match_zip=True, expiry="stacked"))
    assert want
    got = sorted(r.seq for r in detect(df, DENSE, rows_per_chunk=block_rows).select("seq").collect())
    assert got == want
    plain = sorted(r.seq for r in detect(df, DENSE).select("seq").collect())
    assert plain == want
    df.unpersist()


def test_clock_running_backwards_still_exact(spark):
    # arrival order disagrees with the clock: every third row is stamped 50 s early
    from pyspark.sql import functions as F
    df = generate_transactions(spark, 3000, seed=4, accounts=2, step_ms=900)
    df = df.withColumn("ts_ms", F.when(F.col("seq") % 3 == 0, F.col("ts_ms") - 50_000).otherwise(F.col("ts_ms")))
    df = df.cache()
    rows = [r.asDict() for r in df.collect()]
    want = sorted(r["seq"] for r in model.run(
        rows, small_below=500.0, large_from=500.0, inclusive=True, window_ms=60_000,
        match_zip=False, expiry="stacked"))
    rule = DENSE.but(match_zip=False)
    assert sorted(r.seq for r in detect(df, rule, rows_per_chunk=50).select("seq").collect()) == want
    df.unpersist()


def test_blocks_stay_small_however_large_the_chunks_are(spark, monkeypatch):
    monkeypatch.setattr(stacked, "BLOCK_ROWS", 100)
    df = generate_transactions(spark, 1200, seed=9, accounts=1, step_ms=700)
    folded = stacked.fold(sequence(df, [DENSE], rows_per_chunk=600), ["seq"])
    assert folded.count() >= 12

"""Hot-key splitting gives exactly the results of one window per key."""

from pyspark.sql import functions as F

from armwatch.operators.detect import detect
from armwatch.operators.sequence import KeyedSequence, Prior
from armwatch.rules import BASIC, SAME_ZIP
from armwatch.sources.tables import read_txn_feed


def _scan(df, rows_per_chunk):
    seqs = KeyedSequence(df, ["account_id"], ["seq"], rows_per_chunk=rows_per_chunk, dedup=["seq"])
    out = seqs.prior(seqs.frame, Prior(
        last={"prev_seq": (F.lit(True), F.col("seq")), "prev_small": (F.col("amount") < 10, F.col("seq"))},
        maximum={"max_ts": F.col("ts_ms")}, count={"before": F.lit(True)}))
    out = seqs.prior(out, Prior(last={"next_seq": (F.lit(True), F.col("seq"))}, reverse=True))
    return sorted(tuple(r) for r in out.select("seq", "prev_seq", "prev_small", "max_ts", "before", "next_seq").collect()), seqs


def test_chunked_scan_matches_plain_scan(spark, data_root):
    df = read_txn_feed(spark, f"{data_root}/sf0.01").filter(F.col("account_id").isNotNull())
    plain, s1 = _scan(df, 10**9)
    chunked, s2 = _scan(df, 300)
    assert s1.hot is None
    assert s2.hot is not None and s2.hot.count() >= 1
    assert plain == chunked


def test_detector_with_split_hot_accounts(spark, data_root):
    df = read_txn_feed(spark, f"{data_root}/sf0.01")
    for rule in [SAME_ZIP, SAME_ZIP.but(expiry="stacked"), SAME_ZIP.but(expiry="never"), BASIC]:
        a = sorted(r.seq for r in detect(df, rule).select("seq").collect())
        b = sorted(r.seq for r in detect(df, rule, rows_per_chunk=200).select("seq").collect())
        assert a == b, rule


def test_batch_detector_has_one_exchange_and_no_python(spark, data_root):
    df = read_txn_feed(spark, f"{data_root}/sf0.01")
    plan = detect(df, SAME_ZIP)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_all_rules_at_once_with_split_hot_accounts(spark, data_root):
    from armwatch.operators.detect import collect_rules
    from armwatch.sources.tables import read_rules
    d = f"{data_root}/sf0.01"
    df = read_txn_feed(spark, d)
    rules = collect_rules(read_rules(spark, d))
    plain = sorted(tuple(r) for r in detect(df, rules).select("rule_name", "seq").collect())
    split = sorted(tuple(r) for r in detect(df, rules, rows_per_chunk=150).select("rule_name", "seq").collect())
    assert plain == split


def test_too_many_hot_keys_grow_the_chunks(spark, data_root):
    df = read_txn_feed(spark, f"{data_root}/sf0.01").filter(F.col("account_id").isNotNull())
    seqs = KeyedSequence(df, ["account_id"], ["seq"], rows_per_chunk=2, max_hot_keys=3, dedup=["seq"])
    assert seqs.rows_per_chunk > 2
    assert seqs.hot is None or seqs.hot.count() <= 3
    plain, _ = _scan(df, 10**9)
    out = seqs.prior(seqs.frame, Prior(last={"prev_seq": (F.lit(True), F.col("seq"))}))
    got = dict((r.seq, r.prev_seq) for r in out.select("seq", "prev_seq").collect())
    assert got == {row[0]: row[1] for row in plain}

"""Text renderings."""

import math
import random
import struct

from pyspark.sql import functions as F

from armwatch.functions.text import alert_log_line, double_text, transaction_echo_line
from armwatch.plans.text import fan_out
from tests.helpers import txn_frame


def jvm_double(x):
    """Shortest round-trip decimal in the JVM's layout, computed in Python."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    r = repr(x)
    neg = r.startswith("-")
    r = r.lstrip("-")
    mant, _, exp = r.partition("e")
    exp = int(exp or 0)
    int_part, _, frac = mant.partition(".")
    digits = (int_part + frac).lstrip("0")
    point = len(int_part) + exp - (len(int_part + frac) - len((int_part + frac).lstrip("0")))
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            s = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            s = digits + "0" * (point - len(digits)) + ".0"
        else:
            s = digits[:point] + "." + digits[point:]
    else:
        s = digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)
    return ("-" if neg else "") + s


def test_double_text_matches_shortest_round_trip(spark):
    rnd = random.Random(7)
    values = [750.0, 0.5, -12.25, 1e7, 8.5e-4, 0.001, 1e-3, 9999999.999, 2e23, 1e23, 5e-324, 0.0, -0.0,
              float("nan"), float("inf"), 100.0, 1.0e-5, 123456789.0, 0.1, 1 / 3]
    for _ in range(3000):
        values.append(struct.unpack("d", struct.pack("Q", rnd.getrandbits(64)))[0])
        values.append(round(rnd.uniform(-2000, 20000), rnd.randint(0, 7)))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.select("x", double_text(F.col("x")).alias("s")).collect()
    bad = [(r.x, r.s, jvm_double(r.x)) for r in got if r.s != jvm_double(r.x)]
    assert not bad, bad[:5]


def test_fraud_log_lines_of_the_fixed_source(spark):
    rows = [(3, 1, 750.0, 3000, "01003"), (6, 3, 800.0, 6000, "78712"), (9, 1, 900.0, 9000, "01003")]
    lines = [r.l for r in txn_frame(spark, rows).select(alert_log_line().alias("l")).orderBy("seq").collect()]
    assert lines == ["FRAUD DETECTED - Account: 1, Timestamp: 3000, Zip: 01003, Amount: $750.0",
                     "FRAUD DETECTED - Account: 3, Timestamp: 6000, Zip: 78712, Amount: $800.0",
                     "FRAUD DETECTED - Account: 1, Timestamp: 9000, Zip: 01003, Amount: $900.0"]


def test_transaction_echo_keeps_nulls_and_text(spark):
    rows = [(1, None, float("nan"), 5, None), (2, 7, 1.0e7, 6, " 0211é")]
    got = [r.l for r in txn_frame(spark, rows).select(transaction_echo_line().alias("l")).orderBy("seq").collect()]
    assert got == [
        "Generated Transaction: DetailedTransaction{accountId=null, amount=NaN, timestamp=5, zipCode='null'}",
        "Generated Transaction: DetailedTransaction{accountId=7, amount=1.0E7, timestamp=6, zipCode=' 0211é'}"]


def test_fan_out_detects_once_for_both_printouts(spark, tmp_path):
    txns = txn_frame(spark, [(1, 7, 5.0, 1000, "1"), (2, 7, 600.0, 2000, "1"), (2, 7, 600.0, 2000, "1"), (3, None, 1.0, 3000, None)])
    report = fan_out(txns, str(tmp_path / "out"))
    assert "Window" not in report._jdf.queryExecution().optimizedPlan().toString()
    for sink, folder, seqs in (("transaction", "transactions", [1, 2, 3]), ("alert", "alerts", [2])):
        rows = report.where(F.col("sink") == sink).orderBy("seq").collect()
        assert [r.seq for r in rows] == seqs
        lines = [r.value for r in spark.read.text(str(tmp_path / "out" / folder)).collect()]
        assert sorted(lines) == sorted(line for r in rows for line in r.block.split("\n"))

"""The seeded generator: value ranges and partition independence."""

from pyspark.sql import functions as F

from armwatch.operators.detect import detect
from armwatch.rules import SAME_ZIP
from armwatch.sources.synthetic import generate_transactions


def test_values_follow_the_source_distribution(spark):
    df = generate_transactions(spark, 20000, seed=3)
    s = df.agg(F.min("account_id"), F.max("account_id"), F.min("amount"), F.max("amount"),
               F.countDistinct("zip_code"), F.min("ts_ms"), F.max("ts_ms")).first()
    assert (s[0], s[1]) == (1, 5)
    assert 0.01 <= s[2] and s[3] < 1000.0
    assert s[4] == 3
    assert s[6] - s[5] == 1000 * (20000 - 1)
    counts = [r["count"] for r in df.groupBy("account_id").count().collect()]
    assert min(counts) > 3500 and max(counts) < 4500


def test_same_rows_at_any_partition_count(spark):
    a = generate_transactions(spark, 5000, seed=11, num_partitions=1).collect()
    b = generate_transactions(spark, 5000, seed=11, num_partitions=7).collect()
    assert sorted(a) == sorted(b)


def test_generated_feed_raises_alerts(spark):
    df = generate_transactions(spark, 100000, seed=5)
    n = detect(df, SAME_ZIP).count()
    # about a third of a percent of rows alert under the stock same-zip rule
    assert 100 < n < 700

"""The shared events table read as transactions gives known alert counts.

Mapping: event_id -> seq, user_id -> account, value -> amount, ts -> ts_ms and
the ``k`` property picks one of three stand-in zips.  Rules keep their small
bounds and comparisons, with large = 100 and a 24 h window, because the stock
bounds give no alert on this table.
"""

import pytest
from pyspark.sql import functions as F

from armwatch.operators.detect import detect
from armwatch.rules import BASIC, SAME_ZIP

DAY = 86_400_000
EXPECTED = {
    # sf: (basic refresh, stacked, never, same_zip refresh, stacked, never)
    "sf0.001": (4, 4, 8, 15, 13, 24),
    "sf0.01": (43, 42, 145, 123, 109, 246),
}


def _events_as_transactions(spark, path):
    e = spark.read.parquet(path)
    zips = F.array(F.lit("01003"), F.lit("02115"), F.lit("78712"))
    k = F.get_json_object("props", "$.k").cast("int")
    return e.select(F.col("event_id").alias("seq"), F.col("user_id").alias("account_id"),
                    F.col("value").alias("amount"),
                    F.unix_millis(F.col("ts").cast("timestamp")).alias("ts_ms"),
                    F.element_at(zips, k % 3 + 1).alias("zip_code"))


@pytest.mark.parametrize("sf", sorted(EXPECTED))
def test_event_counts(spark, data_root, sf):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = _events_as_transactions(spark, f"{data_root}/{sf}/events.parquet").cache()
    got = []
    for base in (BASIC, SAME_ZIP):
        for expiry in ("refresh", "stacked", "never"):
            got.append(detect(df, base.but(large_from=100.0, window_ms=DAY, expiry=expiry)).count())
    df.unpersist()
    assert tuple(got) == EXPECTED[sf]

"""Fixed schemas of the inputs and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# A detailed transaction as delivered: arrival sequence, card account, amount,
# event time and zip code as typed by the terminal, and the arrival clock.
TXN_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("ingest_ms", T.LongType()),
])

# The basic feed has no zip code.
BASIC_TXN_FEED = T.StructType([f for f in TXN_FEED.fields if f.name != "zip_code"])

# Raw broker messages.
TXN_TOPIC = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Detection rules.
FRAUD_RULES = T.StructType([
    T.StructField("rule_name", T.StringType()),
    T.StructField("small_below", T.DoubleType()),
    T.StructField("large_from", T.DoubleType()),
    T.StructField("large_inclusive", T.BooleanType()),
    T.StructField("window_ms", T.LongType()),
    T.StructField("match_zip", T.BooleanType()),
    T.StructField("expiry", T.StringType()),
])

TXN_COLUMNS = [f.name for f in TXN_FEED.fields]

# Columns of a detailed alert: copied from the alerting (large) transaction.
ALERT_COLUMNS = ["account_id", "seq", "ts_ms", "zip_code", "amount"]
BASIC_ALERT_COLUMNS = ["account_id", "seq", "ts_ms", "amount"]

ALERT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])

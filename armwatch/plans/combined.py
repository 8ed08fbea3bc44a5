"""Detection across all sources of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwatch.operators.detect import collect_rules, detect
from armwatch.plans.topic import TopicLanding
from armwatch.session import fresh_path
from armwatch.sources.tables import read_basic_feed, read_rules, read_topic, read_txn_feed

#: Transactions that arrive at the same time are taken in this order.
SOURCES = ["detailed", "basic", "topic"]


def one_history(detailed: DataFrame, basic: DataFrame, topic: DataFrame) -> DataFrame:
    """The transactions of all sources with one arrival clock (``arrival_us``) and ids that are unique across them
    (``source_no``, ``part`` and ``number``).  The topic comes typed, as ``topic_ingest`` lands it."""
    def same_shape(df: DataFrame, source: str, arrival_us, part, number) -> DataFrame:
        return df.select(F.lit(SOURCES.index(source)).alias("source_no"), arrival_us.alias("arrival_us"), part.cast("int").alias("part"),
                         number.alias("number"), "account_id", "ts_ms", "zip_code", "amount")

    feeds = [same_shape(df, name, F.col("ingest_ms") * 1000, F.lit(0), F.col("seq"))
             for name, df in (("detailed", detailed), ("basic", basic))]
    messages = same_shape(topic, "topic", F.unix_micros("broker_ts"), F.col("topic_partition"), F.col("msg_offset"))
    return feeds[0].unionByName(feeds[1]).unionByName(messages)


def all_source_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts of every rule over each account's transactions from both feeds and the topic, in order of arrival.

    So a small transaction in one source and a large one in another are found.  The alerts are written to ``alerts`` below ``out_dir``
    and unusable messages, with the reason, to ``quarantine``.
    """
    out_dir = out_dir or fresh_path(spark, "all_source_alerts")
    messages = TopicLanding(out_dir).land(read_topic(spark, data_dir))
    history = one_history(read_txn_feed(spark, data_dir), read_basic_feed(spark, data_dir), messages)
    ids = ["source_no", "part", "number"]
    rules = collect_rules(read_rules(spark, data_dir))
    kept: list[DataFrame] = []
    alerts = detect(history, rules, order=["arrival_us", *ids], ids=ids, columns=[*ids, "account_id", "ts_ms", "zip_code", "amount"], kept=kept)
    if len(rules) == 1:
        alerts = alerts.withColumn("rule_name", F.lit(rules[0].name))
    source = F.array(*map(F.lit, SOURCES))[F.col("source_no")]
    txn_id = F.when(source == "topic", F.concat_ws(":", "part", "number")).otherwise(F.col("number").cast("string"))
    named = alerts.select("rule_name", source.alias("source"), txn_id.alias("txn_id"), "account_id", "ts_ms", "zip_code", "amount")
    named.write.parquet(f"{out_dir}/alerts")
    for used in kept:
        used.unpersist()
    return spark.read.schema(named.schema).parquet(f"{out_dir}/alerts")

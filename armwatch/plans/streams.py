"""Streaming jobs.

Every ``run_...`` function starts a named query that keeps its outputs, state and checkpoint
below ``paths`` and resumes from there.  With ``available_now=False`` it runs until it is stopped.  The other
functions run a job once over what is stored now and return the result; called again with the
same ``paths`` they read only new input, and by default they start afresh in a new folder of the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from armwatch.functions.text import alert_log_line, text_or_null
from armwatch.functions.time import utc_day
from armwatch.operators.detect import collect_rules, detect
from armwatch.plans.topic import MESSAGE_IDS, TopicLanding
from armwatch.rules import BASIC, SAME_ZIP
from armwatch.schema import ALERT_COLUMNS, ALERT_SCHEMA, BASIC_ALERT_COLUMNS, BASIC_TXN_FEED, TXN_FEED, TXN_TOPIC
from armwatch.session import fresh_path, work_dir
from armwatch.sources.tables import read_rules, read_txn_feed
from armwatch.streaming.event_time import EventTimeDetector
from armwatch.streaming.jobs import StreamPaths, alert_log, feed_stream, read_stream, start_batches, start_detector, wait_all, write_append
from armwatch.streaming.live import Deliveries, LiveDetector
from armwatch.streaming.tables import KeyedTable, batch_name, publish, read_batches, replace_output

#: Stored history is read in batches of about so many bytes.
BATCH_BYTES = 1 << 30


def _paths(spark, label) -> StreamPaths:
    return StreamPaths(fresh_path(spark, label))


def _source(spark, source_dir, table, schema, glob=None, max_files_per_trigger=None) -> DataFrame:
    """The named table of ``source_dir``, or with ``glob`` the matching files right in it, in bounded batches."""
    limits = {"max_files_per_trigger": max_files_per_trigger} if max_files_per_trigger else {
        "max_bytes_per_trigger": BATCH_BYTES}
    if glob:
        return read_stream(spark, source_dir, schema, glob=glob, **limits)
    return feed_stream(spark, source_dir, table, schema, **limits)


def run_same_zip_alert_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, *,
                              glob: str | None = None, max_files_per_trigger: int | None = None,
                              available_now: bool = True, rule=SAME_ZIP, name: str = "same_zip_alerts",
                              max_lateness_ms: int | None = None, then=()) -> StreamingQuery:
    """The deployed job: feed folder -> same-zip alerts table and alert log.

    ``max_lateness_ms`` (how far event time may lag arrival) lets armed accounts
    expire; without it only idle ones are dropped."""
    return start_detector(_source(spark, source_dir, "txn_feed", TXN_FEED, glob, max_files_per_trigger), rule, paths,
                          name=name, then=[alert_log(paths, alert_log_line()), *then], available_now=available_now,
                          max_lateness_ms=max_lateness_ms)


def same_zip_alert_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Same-zip alerts produced by the streaming detector over the feed folder."""
    paths = paths or _paths(spark, "same_zip_alert_stream")
    wait_all([run_same_zip_alert_stream(spark, data_dir, paths)])
    return read_batches(spark, paths.sink("alerts"), ALERT_SCHEMA)


def run_basic_alert_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, *, glob: str | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """The basic feed -> basic alerts table and alert log."""
    raw = _source(spark, source_dir, "basic_txn_feed", BASIC_TXN_FEED, glob, max_files_per_trigger)
    line = F.concat(F.lit("FRAUD DETECTED - Account: "), text_or_null(F.col("account_id")),
                    F.lit(", Timestamp: "), text_or_null(F.col("ts_ms")))
    return start_detector(raw.withColumn("zip_code", F.lit(None).cast("string")), BASIC, paths, name="basic_alerts",
                          columns=BASIC_ALERT_COLUMNS, then=[alert_log(paths, line)], available_now=available_now)


def basic_alert_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Basic alerts produced by the streaming detector over the basic feed."""
    paths = paths or _paths(spark, "basic_alert_stream")
    wait_all([run_basic_alert_stream(spark, data_dir, paths)])
    return read_batches(spark, paths.sink("alerts"), T.StructType([ALERT_SCHEMA[c] for c in BASIC_ALERT_COLUMNS]))


def run_multi_rule_alert_stream(spark: SparkSession, source_dir: str, rules, paths: StreamPaths, *, glob: str | None = None,
                                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """The feed -> alerts of every rule."""
    return start_detector(_source(spark, source_dir, "txn_feed", TXN_FEED, glob, max_files_per_trigger), rules, paths,
                          name="multi_rule_alerts", available_now=available_now)


def multi_rule_alert_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """All rules of the rule table (read once at start) applied to the feed stream."""
    rules = collect_rules(read_rules(spark, data_dir))
    paths = paths or _paths(spark, "multi_rule_alert_stream")
    wait_all([run_multi_rule_alert_stream(spark, data_dir, rules, paths)])
    names = [T.StructField("rule_name", T.StringType())] if len(rules) > 1 else []
    return read_batches(spark, paths.sink("alerts"), T.StructType([*names, *ALERT_SCHEMA.fields]))


def alert_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the same-zip detector (no expiry, as a bounded run) once over the
    stored history and write its alerts to ``out_dir`` (by default one fixed folder of the work folder), in place of
    an earlier run's."""
    out_dir = out_dir or f"{work_dir(spark)}/alert_backfill"
    replace_output(detect(read_txn_feed(spark, data_dir), SAME_ZIP.but(expiry="never")), out_dir)
    return spark.read.schema(ALERT_SCHEMA).parquet(out_dir).select(ALERT_COLUMNS)


TOPIC_ALERT_COLUMNS = [*MESSAGE_IDS, "account_id", "ts_ms", "zip_code", "amount"]


def run_topic_alert_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, *, glob: str | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Raw messages -> typed transactions, quarantine and same-zip alerts, each message being parsed once."""
    landing = TopicLanding(paths.root)

    def prepare(batch: DataFrame, number: int) -> DataFrame:
        return landing.land(batch, number).withColumn("broker_us", F.unix_micros("broker_ts"))

    return start_detector(_source(spark, source_dir, "txn_topic", TXN_TOPIC, glob, max_files_per_trigger), SAME_ZIP, paths,
                          name="topic_alerts", columns=TOPIC_ALERT_COLUMNS, prepare=prepare, unique=True,
                          order=["broker_us", *MESSAGE_IDS], ids=MESSAGE_IDS, available_now=available_now)


def topic_alert_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Same-zip alerts straight from raw broker messages (bad ones quarantined)."""
    paths = paths or _paths(spark, "topic_alert_stream")
    wait_all([run_topic_alert_stream(spark, data_dir, paths)])
    fields = {f.name: f for f in [*TXN_TOPIC.fields, *ALERT_SCHEMA.fields]}
    return read_batches(spark, paths.sink("alerts"), T.StructType([fields[c] for c in TOPIC_ALERT_COLUMNS]))


def run_feed_dedup_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, *, glob: str | None = None,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """The feed -> the first delivery of every ``seq``."""
    deliveries = Deliveries(paths.state("feed"), ["seq"], TXN_FEED)

    def handle(batch: DataFrame, number: int) -> None:
        publish(deliveries.first_time(batch.dropDuplicates(["seq"]), number), paths.sink("feed"), batch_name(number))
        deliveries.remember(batch, number)

    return start_batches(_source(spark, source_dir, "txn_feed", TXN_FEED, glob, max_files_per_trigger), handle,
                         paths.checkpoint("feed"), name="feed_dedup", available_now=available_now)


def feed_dedup_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """The feed as a stream with repeated deliveries of a seq removed."""
    paths = paths or _paths(spark, "feed_dedup_stream")
    wait_all([run_feed_dedup_stream(spark, data_dir, paths)])
    return read_batches(spark, paths.sink("feed"), TXN_FEED)


def transactions_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None, paths: StreamPaths | None = None) -> DataFrame:
    """Stored transactions replayed as a stream in micro-batches of so many files or bytes
    (by default 1 GB); only one of the two limits can be set."""
    paths = paths or _paths(spark, "transactions_stream")
    if not max_files_per_trigger and not max_bytes_per_trigger:
        max_bytes_per_trigger = BATCH_BYTES
    src = feed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger,
                      max_bytes_per_trigger=max_bytes_per_trigger)
    q = write_append(src, paths.sink("feed"), paths.checkpoint("feed"), name="transactions")
    wait_all([q])
    return spark.read.schema(TXN_FEED).parquet(paths.sink("feed"))


def alert_counts(paths: StreamPaths) -> KeyedTable:
    """Live alert counts by zip, UTC day and account; a batch changes only the counts of its own alerts."""
    schema = T._parse_datatype_string("zip_code string, day date, account_id long, alerts long")
    return KeyedTable(paths.state("counts"), schema, ["zip_code", "day", "account_id"], {"alerts": F.sum("alerts")})


def alert_counts_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Live same-zip alert counts per zip and UTC day, updated with every batch of alerts."""
    paths = paths or _paths(spark, "alert_counts_stream")
    table = alert_counts(paths)

    def count(alerts: DataFrame, number: int) -> None:
        by_account = alerts.groupBy("zip_code", utc_day(F.col("ts_ms")).alias("day"), "account_id")
        table.change(by_account.agg(F.count(F.lit(1)).alias("alerts")), number)

    wait_all([run_same_zip_alert_stream(spark, data_dir, paths, then=[count])])
    return table.read(spark).groupBy("zip_code", "day").agg(F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("accounts"))


def watermarked_alert_stream(spark: SparkSession, data_dir: str, lateness: str = "10 minutes",
                             paths: StreamPaths | None = None) -> DataFrame:
    """Streaming same-zip detection in event-time order with a lateness bound."""
    paths = paths or _paths(spark, "watermarked_alert_stream")
    detector = EventTimeDetector(SAME_ZIP, paths.state("alerts"), lateness)

    def handle(batch: DataFrame, number: int) -> None:
        detector.detect(batch, number, lambda alerts: publish(alerts, paths.sink("alerts"), batch_name(number)))

    wait_all([start_batches(feed_stream(spark, data_dir), handle, paths.checkpoint("alerts"), name="watermarked_alerts")])
    return read_batches(spark, paths.sink("alerts"), ALERT_SCHEMA)


def armed_state(spark: SparkSession, paths: StreamPaths, before: int | None = None) -> DataFrame:
    """The transactions that arm accounts in the same-zip job that runs, or ran, with ``paths``.

    With ``before`` as they stood before the batch of that number, of which the last few can be asked for.
    """
    detector = LiveDetector([SAME_ZIP], paths.state("alerts"), TXN_FEED, columns=ALERT_COLUMNS)
    return detector.armed_accounts(spark, before).select(
        "account_id", "seq", F.col("ts_ms").alias("armed_ms"), (F.col("ts_ms") + SAME_ZIP.window_ms).alias("expires_ms"), "zip_code")


def armed_state_changes(spark: SparkSession, paths: StreamPaths, batch: int) -> DataFrame:
    """account_id, was_armed_by and armed_by (seq) of the accounts whose arming ``batch`` changed."""
    earlier = armed_state(spark, paths, batch).select("account_id", F.col("seq").alias("was_armed_by"))
    later = armed_state(spark, paths, batch + 1).select("account_id", F.col("seq").alias("armed_by"))
    return earlier.join(later, "account_id", "full").where(~F.col("was_armed_by").eqNullSafe(F.col("armed_by")))


def armed_state_snapshot_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """The accounts that the live same-zip detector holds armed.

    With the ``paths`` of a running job this reads its state and starts nothing; without, it runs the job over the
    stored feed first."""
    if not paths:
        paths = _paths(spark, "armed_state_snapshot_stream")
        wait_all([run_same_zip_alert_stream(spark, data_dir, paths)])
    return armed_state(spark, paths)

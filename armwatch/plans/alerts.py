"""Alert jobs over the stored feeds.

Each job reads the feed it needs, runs the detector with one rule variant and
returns one row per alerting large transaction (columns copied from it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwatch.operators.detect import collect_rules, detect
from armwatch.rules import BASIC, SAME_ZIP
from armwatch.schema import ALERT_COLUMNS, BASIC_ALERT_COLUMNS
from armwatch.session import stored
from armwatch.sources.tables import read_basic_feed, read_rules, read_txn_feed

# The same-zip rule as plain SQL over txn_feed (refresh expiry, arrival
# order): the previous non-neutral row of the account must be small, less than
# a minute earlier, and in the same non-null zip.  NaN is recognised through
# its text form, which no engine can fold away from file statistics.
SAME_ZIP_ALERTS_SQL = """
WITH d AS (
  SELECT * FROM txn_feed
  WHERE account_id IS NOT NULL AND lower(CAST(amount AS VARCHAR)) NOT LIKE '%nan%'
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), nn AS (
  SELECT *, amount < 10.0 AS small FROM d
  WHERE amount < 10.0 OR amount >= 500.0
), l AS (
  SELECT *, lag(small) OVER w AS p_small, lag(ts_ms) OVER w AS p_ts, lag(zip_code) OVER w AS p_zip
  FROM nn WINDOW w AS (PARTITION BY account_id ORDER BY seq)
)
SELECT account_id, seq, ts_ms, zip_code, amount FROM l
WHERE NOT small AND p_small AND ts_ms - p_ts < 60000 AND p_zip = zip_code
"""

# The basic rule as plain SQL over basic_txn_feed.
BASIC_ALERTS_SQL = """
WITH d AS (
  SELECT * FROM basic_txn_feed
  WHERE account_id IS NOT NULL AND lower(CAST(amount AS VARCHAR)) NOT LIKE '%nan%'
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), nn AS (
  SELECT *, amount < 1.0 AS small FROM d
  WHERE amount < 1.0 OR amount > 500.0
), l AS (
  SELECT *, lag(small) OVER w AS p_small, lag(ts_ms) OVER w AS p_ts
  FROM nn WINDOW w AS (PARTITION BY account_id ORDER BY seq)
)
SELECT account_id, seq, ts_ms, amount FROM l
WHERE NOT small AND p_small AND ts_ms - p_ts < 60000
"""

# Same-zip rule with no expiry.
SAME_ZIP_ALERTS_NEVER_SQL = SAME_ZIP_ALERTS_SQL.replace("AND ts_ms - p_ts < 60000 ", "")

# Basic rule with no expiry.
BASIC_ALERTS_NEVER_SQL = BASIC_ALERTS_SQL.replace("AND ts_ms - p_ts < 60000", "")

# Same-zip rule in event-time order.
SAME_ZIP_ALERTS_EVENT_ORDER_SQL = SAME_ZIP_ALERTS_SQL.replace(
    "PARTITION BY account_id ORDER BY seq", "PARTITION BY account_id ORDER BY ts_ms, seq")

# Same-zip rule with the window on the arrival clock.
SAME_ZIP_ALERTS_INGEST_CLOCK_SQL = (
    SAME_ZIP_ALERTS_SQL
    .replace("lag(ts_ms) OVER w AS p_ts", "lag(ingest_ms) OVER w AS p_ts")
    .replace("ts_ms - p_ts < 60000", "ingest_ms - p_ts < 60000"))


# The basic rule over the detailed feed (for the rule comparison).
_BASIC_ON_DETAILED_SQL = BASIC_ALERTS_SQL.replace("basic_txn_feed", "txn_feed")

# Large rows flagged by either stock rule on the detailed feed.
RULE_OVERLAP_SQL = f"""
WITH b AS ({_BASIC_ON_DETAILED_SQL}), z AS ({SAME_ZIP_ALERTS_SQL})
SELECT coalesce(b.seq, z.seq) AS seq, coalesce(b.account_id, z.account_id) AS account_id,
       b.seq IS NOT NULL AS basic_alert, z.seq IS NOT NULL AS same_zip_alert
FROM b FULL OUTER JOIN z ON b.seq = z.seq
"""

# Same-zip alerts that differ between arrival and event-time order.
ORDER_MODE_DIFF_SQL = f"""
WITH a AS ({SAME_ZIP_ALERTS_SQL}), e AS ({SAME_ZIP_ALERTS_EVENT_ORDER_SQL})
SELECT coalesce(a.seq, e.seq) AS seq, coalesce(a.account_id, e.account_id) AS account_id,
       a.seq IS NOT NULL AS arrival, e.seq IS NOT NULL AS event_time
FROM a FULL OUTER JOIN e ON a.seq = e.seq
WHERE a.seq IS NULL OR e.seq IS NULL
"""


def same_zip_alerts(spark: SparkSession, data_dir: str, *, rows_per_chunk: int | None = None) -> DataFrame:
    """Flagship: under 10 then at least 500 within a minute, same account and zip."""
    return detect(read_txn_feed(spark, data_dir), SAME_ZIP, rows_per_chunk=rows_per_chunk).select(*ALERT_COLUMNS)


def same_zip_alerts_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-zip rule with a deadline per small row; any passing deadline disarms."""
    return detect(read_txn_feed(spark, data_dir), SAME_ZIP.but(expiry="stacked")).select(*ALERT_COLUMNS)


def same_zip_alerts_never(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-zip rule without expiry, as a bounded run that ends before any timer."""
    return detect(read_txn_feed(spark, data_dir), SAME_ZIP.but(expiry="never")).select(*ALERT_COLUMNS)


def same_zip_alerts_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-zip rule with each account's rows taken by event time (ts_ms, seq)."""
    return detect(read_txn_feed(spark, data_dir), SAME_ZIP, order="event_time").select(*ALERT_COLUMNS)


def same_zip_alerts_ingest_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-zip rule with the minute measured on the arrival clock (ingest_ms)."""
    return detect(read_txn_feed(spark, data_dir), SAME_ZIP, clock="ingest_ms").select(*ALERT_COLUMNS)


def reference_parity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-zip detector with processing-time timers: arrival order, stacked
    deadlines, and expiry measured on the arrival clock."""
    return detect(read_txn_feed(spark, data_dir), SAME_ZIP.but(expiry="stacked"),
                  clock="ingest_ms").select(*ALERT_COLUMNS)


def basic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic rule (under 1 then over 500 within a minute) on the basic feed."""
    return detect(read_basic_feed(spark, data_dir), BASIC).select(*BASIC_ALERT_COLUMNS)


def basic_alerts_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect(read_basic_feed(spark, data_dir), BASIC.but(expiry="stacked")).select(*BASIC_ALERT_COLUMNS)


def basic_alerts_never(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect(read_basic_feed(spark, data_dir), BASIC.but(expiry="never")).select(*BASIC_ALERT_COLUMNS)


def multi_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of the rule table over the detailed feed in one pass; the alerts are also stored."""
    rules = collect_rules(read_rules(spark, data_dir))
    kept: list[DataFrame] = []
    alerts = detect(read_txn_feed(spark, data_dir), rules, kept=kept)
    return stored(alerts.select("rule_name", *ALERT_COLUMNS), "multi_rule_alerts", kept)


def _flags(txns: DataFrame, named_rules: dict, **kw) -> DataFrame:
    """One row per seq alerting under at least one rule, with a flag per rule."""
    rules = [r.but(name=n) for n, r in named_rules.items()]
    alerts = detect(txns, rules, **kw)
    return (alerts.groupBy("seq", "account_id")
            .agg(*[F.max(F.col("rule_name") == n).alias(n) for n in named_rules]))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which large transactions of the detailed feed each stock rule flags."""
    out = _flags(read_txn_feed(spark, data_dir), {"basic_alert": BASIC, "same_zip_alert": SAME_ZIP})
    return out.select("seq", "account_id", "basic_alert", "same_zip_alert")


def expiry_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-zip alerts under the three expiry modes, side by side."""
    out = _flags(read_txn_feed(spark, data_dir), {
        "refresh": SAME_ZIP, "stacked": SAME_ZIP.but(expiry="stacked"), "never": SAME_ZIP.but(expiry="never")})
    return out.select("seq", "account_id", "refresh", "stacked", "never")


def order_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-zip alerts that change between arrival and event-time order."""
    txns = read_txn_feed(spark, data_dir)
    a = detect(txns, SAME_ZIP).select("seq", "account_id", F.lit(True).alias("arrival"))
    e = detect(txns, SAME_ZIP, order="event_time").select("seq", "account_id", F.lit(True).alias("event_time"))
    both = a.join(e, ["seq", "account_id"], "full_outer")
    return (both.select("seq", "account_id",
                        F.coalesce("arrival", F.lit(False)).alias("arrival"),
                        F.coalesce("event_time", F.lit(False)).alias("event_time"))
            .filter(F.col("arrival") != F.col("event_time")))

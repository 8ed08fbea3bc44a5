"""Data-quality reports on the feeds: repeats, resends, lateness, zip shapes,
amount profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armwatch.functions.amounts import amount_class, is_large, is_small
from armwatch.functions.time import utc_day
from armwatch.operators.sequence import KeyedSequence, Prior
from armwatch.rules import SAME_ZIP
from armwatch.sources.tables import distinct_deliveries, read_txn_feed

QUANTILE_ACCURACY = 100_000


def _feed(spark, data_dir) -> DataFrame:
    return distinct_deliveries(read_txn_feed(spark, data_dir))


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: rows, small/large/neutral counts (same-zip bounds), active
    period and number of distinct zip texts."""
    r = SAME_ZIP
    t = _feed(spark, data_dir).filter(F.col("account_id").isNotNull())
    small = is_small(F.col("amount"), r.small_below)
    large = is_large(F.col("amount"), r.large_from, r.large_inclusive)
    return t.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(small, 1)).alias("small"),
        F.count(F.when(large, 1)).alias("large"), F.count(F.when(~small & ~large, 1)).alias("neutral"),
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
        F.countDistinct("zip_code").alias("zips"))


def hot_account_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day, every account's share and rank of the rows that are small or large
    under the same-zip rule: how far hot accounts have to be split."""
    r = SAME_ZIP
    acts = is_small(F.col("amount"), r.small_below) | is_large(F.col("amount"), r.large_from, r.large_inclusive)
    rows = (_feed(spark, data_dir).where(F.col("account_id").isNotNull() & acts)
            .groupBy(utc_day(F.col("ingest_ms")).alias("day"), "account_id").agg(F.count(F.lit(1)).alias("rows")))
    day = Window.partitionBy("day")
    return rows.select("day", "account_id", "rows", (F.col("rows") / F.sum("rows").over(day)).alias("share"),
                       F.rank().over(day.orderBy(F.desc("rows"))).cast("long").alias("rank"))


def daily_amount_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and same-zip class: rows and total amount (NaN left out)."""
    r = SAME_ZIP
    t = _feed(spark, data_dir)
    cls = amount_class(F.col("amount"), r.small_below, r.large_from, r.large_inclusive)
    return (t.groupBy(utc_day(F.col("ts_ms")).alias("day"), cls.alias("class"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(F.when(~F.isnan("amount"), F.col("amount"))), F.lit(0.0)).alias("total_amount")))


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries repeating an earlier one's content under a new seq.

    Content is (account, amount, event time, zip) with null zip equal to null
    and NaN equal to NaN.  The smallest seq per content comes from an
    aggregation; the rows are then matched to it by a join, which adaptive
    execution splits if one content group is huge.
    """
    t = _feed(spark, data_dir).filter(F.col("account_id").isNotNull())
    content = ["account_id", "amount", "ts_ms", "zip_code"]
    firsts = (t.groupBy(*content).agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).drop("_n"))
    g = firsts.alias("g")
    x = t.alias("x")
    cond = [F.col(f"x.{c}").eqNullSafe(F.col(f"g.{c}")) for c in content]
    joined = x.join(g, cond, "inner")
    return joined.filter(F.col("x.seq") != F.col("g.first_seq")).select(
        F.col("x.seq").alias("seq"), F.col("g.first_seq").alias("first_seq"))


def replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence numbers delivered more than once, with the number of copies."""
    t = read_txn_feed(spark, data_dir)
    return t.groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def _lag(t: DataFrame) -> DataFrame:
    return t.select("*", (F.col("ingest_ms") - F.col("ts_ms")).alias("lag"),
                    utc_day(F.col("ts_ms")).alias("day"))


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: rows, rows over a minute late, rows ahead of their
    event time, and the largest lag."""
    t = _lag(_feed(spark, data_dir))
    return t.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("lag") > 60_000, 1)).alias("late_rows"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("ahead_rows"), F.max("lag").alias("max_lag_ms"))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily 50/99/99.9th percentiles of arrival lag."""
    t = _lag(_feed(spark, data_dir))
    q = F.percentile_approx("lag", [0.5, 0.99, 0.999], QUANTILE_ACCURACY)
    return t.groupBy("day").agg(q.alias("q")).select(
        "day", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p99", "p999"])])


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily 1/50/99/99.9th percentiles of amounts (NaN left out)."""
    t = _feed(spark, data_dir).filter(~F.isnan("amount"))
    q = F.percentile_approx("amount", [0.01, 0.5, 0.99, 0.999], QUANTILE_ACCURACY)
    return t.groupBy(utc_day(F.col("ts_ms")).alias("day")).agg(q.alias("q")).select(
        "day", *[F.col("q")[i].alias(n) for i, n in enumerate(["p01", "p50", "p99", "p999"])])


def out_of_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived after a later-stamped row of the same account."""
    t = read_txn_feed(spark, data_dir).filter(F.col("account_id").isNotNull())
    seqs = KeyedSequence(t, ["account_id"], ["seq"], dedup=["seq"])
    df = seqs.prior(seqs.frame, Prior(maximum={"prior_max_ts_ms": F.col("ts_ms")}))
    return df.filter(F.col("ts_ms") < F.col("prior_max_ts_ms")).select(
        "seq", "account_id", "ts_ms", "prior_max_ts_ms")


FIVE = r"\A[0-9]{5}\z"
PLUS4 = r"\A[0-9]{5}-[0-9]{4}\z"
SHORT = r"\A[0-9]{1,4}\z"


def zip_shape(z):
    """Shape of a zip text: null, empty, five_digit, zip_plus4, padded,
    short_digits or other (ASCII digits only; padding is spaces)."""
    trimmed = F.trim(z)
    return (F.when(z.isNull(), F.lit("null"))
            .when(F.length(z) == 0, F.lit("empty"))
            .when(z.rlike(FIVE), F.lit("five_digit"))
            .when(z.rlike(PLUS4), F.lit("zip_plus4"))
            .when(trimmed.rlike(FIVE) | trimmed.rlike(PLUS4), F.lit("padded"))
            .when(z.rlike(SHORT), F.lit("short_digits"))
            .otherwise(F.lit("other")))


def zip_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct accounts per zip shape."""
    t = _feed(spark, data_dir)
    return t.groupBy(zip_shape(F.col("zip_code")).alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("account_id").alias("accounts"))


# Plain SQL statements of these reports over txn_feed (NaN tested through its
# text form).
_DEDUP_SQL = """
WITH d AS (
  SELECT *, lower(CAST(amount AS VARCHAR)) LIKE '%nan%' AS is_nan,
         CAST(floor(ts_ms / 86400000) AS INTEGER) AS day_num
  FROM txn_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
)
"""

# Per-account activity profile.
ACCOUNT_ACTIVITY_SUMMARY_SQL = _DEDUP_SQL + """
SELECT account_id, count(*) AS rows,
       count(*) FILTER (WHERE NOT is_nan AND amount < 10.0) AS small,
       count(*) FILTER (WHERE NOT is_nan AND amount >= 500.0) AS large,
       count(*) FILTER (WHERE is_nan OR (amount >= 10.0 AND amount < 500.0)) AS neutral,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(DISTINCT zip_code) AS zips
FROM d WHERE account_id IS NOT NULL GROUP BY account_id
"""

# Daily volume by same-zip class.
DAILY_AMOUNT_CLASS_COUNTS_SQL = _DEDUP_SQL + """
SELECT DATE '1970-01-01' + day_num AS day,
       CASE WHEN is_nan THEN 'neutral' WHEN amount < 10.0 THEN 'small' WHEN amount >= 500.0 THEN 'large'
            ELSE 'neutral' END AS class,
       count(*) AS rows, coalesce(sum(amount) FILTER (WHERE NOT is_nan), 0.0) AS total_amount
FROM d GROUP BY ALL
"""

# Sequence numbers delivered more than once.
REPLAYED_ROWS_SQL = """
SELECT seq, count(*) AS copies FROM txn_feed GROUP BY seq HAVING count(*) > 1
"""

# Content resent under a new sequence number.
RESENT_TRANSACTIONS_SQL = _DEDUP_SQL + """
, g AS (
  SELECT seq, min(seq) OVER (PARTITION BY account_id, CASE WHEN is_nan THEN 'nan' ELSE CAST(amount AS VARCHAR) END,
                                         ts_ms, zip_code) AS first_seq
  FROM d WHERE account_id IS NOT NULL
)
SELECT seq, first_seq FROM g WHERE seq <> first_seq
"""

# Daily late-arrival counts.
ARRIVAL_LAG_BY_DAY_SQL = _DEDUP_SQL + """
SELECT DATE '1970-01-01' + day_num AS day, count(*) AS rows,
       count(*) FILTER (WHERE ingest_ms - ts_ms > 60000) AS late_rows,
       count(*) FILTER (WHERE ingest_ms - ts_ms < 0) AS ahead_rows, max(ingest_ms - ts_ms) AS max_lag_ms
FROM d GROUP BY ALL
"""

# Rows that arrived after a later-stamped row of the same account.
OUT_OF_ORDER_ROWS_SQL = """
SELECT seq, account_id, ts_ms, pm AS prior_max_ts_ms FROM (
  SELECT *, max(ts_ms) OVER (PARTITION BY account_id ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM (SELECT DISTINCT seq, account_id, ts_ms FROM txn_feed WHERE account_id IS NOT NULL))
WHERE ts_ms < pm
"""

# Zip code shapes.
ZIP_SHAPES_SQL = _DEDUP_SQL + """
SELECT CASE WHEN zip_code IS NULL THEN 'null'
            WHEN length(zip_code) = 0 THEN 'empty'
            WHEN regexp_full_match(zip_code, '[0-9]{5}') THEN 'five_digit'
            WHEN regexp_full_match(zip_code, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus4'
            WHEN regexp_full_match(trim(zip_code, ' '), '[0-9]{5}|[0-9]{5}-[0-9]{4}') THEN 'padded'
            WHEN regexp_full_match(zip_code, '[0-9]{1,4}') THEN 'short_digits'
            ELSE 'other' END AS shape,
       count(*) AS rows, count(DISTINCT account_id) AS accounts
FROM d GROUP BY ALL
"""

# Each account's share of a day's small and large rows, by arrival day.
HOT_ACCOUNT_SHARE_BY_DAY_SQL = """
WITH n AS (
  SELECT CAST(make_timestamp(ingest_ms * 1000) AS DATE) AS day, account_id, count(DISTINCT seq) AS rows
  FROM txn_feed
  WHERE account_id IS NOT NULL AND lower(CAST(amount AS VARCHAR)) NOT LIKE '%nan%' AND (amount < 10.0 OR amount >= 500.0)
  GROUP BY ALL)
SELECT day, account_id, rows, rows / sum(rows) OVER (PARTITION BY day) AS share,
       rank() OVER (PARTITION BY day ORDER BY rows DESC) AS rank
FROM n
"""

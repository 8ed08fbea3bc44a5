"""Explanations of the same-zip rule, row by row.

These jobs show *why* the detector did or did not alert: which arming a large
transaction found, whether its zip matched, how each arming ended, and the
per-account sequence the rule walks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwatch.functions.amounts import amount_class, is_large, is_small
from armwatch.operators.detect import annotate, sequence
from armwatch.operators.sequence import KeyedSequence, Prior
from armwatch.operators.stacked import segments
from armwatch.rules import BASIC, SAME_ZIP
from armwatch.sources.tables import distinct_deliveries, read_txn_feed


def _same_zip_annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate(read_txn_feed(spark, data_dir), SAME_ZIP)


def zip_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large rows that found their account armed: stored zip, own zip, match."""
    a = _same_zip_annotated(spark, data_dir).filter(F.col("_large") & F.col("_armed"))
    return a.select("seq", "account_id", F.col("_prev.zip_code").alias("stored_zip"),
                    "zip_code", F.col("_zip_match").alias("zip_match"))


def zip_mismatch_disarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Armed large rows whose zip did not match: disarmed without an alert."""
    a = _same_zip_annotated(spark, data_dir).filter(F.col("_large") & F.col("_armed") & ~F.col("_zip_match"))
    return a.select("seq", "account_id", "ts_ms", "amount",
                    F.col("_prev.zip_code").alias("stored_zip"), "zip_code")


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each same-zip alert with the small transaction that armed it."""
    a = _same_zip_annotated(spark, data_dir).filter("_alert")
    return a.select("seq", "account_id", "zip_code", "amount", "ts_ms",
                    F.col("_prev.seq").alias("small_seq"), F.col("_prev.amount").alias("small_amount"),
                    F.col("_prev.ts_ms").alias("small_ts_ms"),
                    (F.col("ts_ms") - F.col("_prev.ts_ms")).alias("gap_ms"))


def expired_armings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small rows whose minute passed before the account's next non-neutral row."""
    a = _same_zip_annotated(spark, data_dir)
    prev = F.col("_prev")
    expired = prev["small"] & ((F.col("_clock") - prev["clock"]) >= F.col("window_ms"))
    return a.filter(F.coalesce(expired, F.lit(False))).select(
        prev["seq"].alias("seq"), "account_id", prev["ts_ms"].alias("ts_ms"),
        (prev["ts_ms"] + F.col("window_ms")).alias("deadline_ms"), F.col("seq").alias("next_seq"))


def arming_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every same-zip arming ended: alert, mismatch, rearmed, expired or open."""
    seqs = sequence(read_txn_feed(spark, data_dir), [SAME_ZIP])
    nxt_value = F.struct(F.col("seq").alias("seq"), F.col("_small").alias("small"),
                         F.col("_clock").alias("clock"), F.col("zip_code").alias("zip_code"))
    df = seqs.prior(seqs.frame, Prior(last={"_next": (F.lit(True), nxt_value)}, reverse=True))
    nxt = F.col("_next")
    outcome = (F.when(nxt.isNull(), F.lit("open"))
               .when(nxt["clock"] >= F.col("_clock") + F.col("window_ms"), F.lit("expired"))
               .when(nxt["small"], F.lit("rearmed"))
               .when(F.coalesce(nxt["zip_code"] == F.col("zip_code"), F.lit(False)), F.lit("alert"))
               .otherwise(F.lit("mismatch")))
    return df.filter("_small").select("seq", "account_id", nxt["seq"].alias("next_seq"),
                                      outcome.alias("outcome"))


def armed_accounts(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    """Accounts armed under the same-zip rule at ``as_of_ms`` (default: the
    latest event time in the feed), with the arming row and its expiry.

    The latest non-neutral row per account is a plain aggregation (``max_by``),
    combined map-side, so a hot account costs no more than any other.
    """
    txns = read_txn_feed(spark, data_dir)
    if as_of_ms is None:
        as_of_ms = txns.agg(F.max("ts_ms")).first()[0]
    rule = SAME_ZIP
    small = is_small(F.col("amount"), rule.small_below)
    large = is_large(F.col("amount"), rule.large_from, rule.large_inclusive)
    last = (txns.filter(F.col("account_id").isNotNull() & (F.col("ts_ms") <= F.lit(as_of_ms)) & (small | large))
            .groupBy("account_id")
            .agg(F.max_by(F.struct(small.alias("small"), F.col("seq"), F.col("ts_ms"), F.col("zip_code")),
                          F.col("seq")).alias("l")))
    return (last.filter(F.col("l.small") & ((F.lit(as_of_ms) - F.col("l.ts_ms")) < rule.window_ms))
            .select("account_id", F.col("l.seq").alias("armed_seq"), F.col("l.ts_ms").alias("armed_ts_ms"),
                    F.col("l.zip_code").alias("zip_code"),
                    (F.col("l.ts_ms") + F.lit(rule.window_ms)).alias("expires_ms")))


def stacked_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, how its same-zip rows split into stacked-expiry segments.

    A segment starts where the clock has passed every earlier small row's
    deadline; its length is what a stacked fold must walk in order.  Accounts
    with long segments are never quiet for a full window (fleet cards,
    scripted testing) and are the expensive ones to fold.
    """
    seqs = sequence(read_txn_feed(spark, data_dir), [SAME_ZIP.but(expiry="stacked")])
    per_segment = segments(seqs).groupBy("account_id", "_seg").agg(F.count(F.lit(1)).alias("n"))
    return per_segment.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("n").cast("long").alias("rows"),
        F.max("n").cast("long").alias("longest"))


def _all_rows_sequence(spark: SparkSession, data_dir: str) -> KeyedSequence:
    txns = read_txn_feed(spark, data_dir).filter(F.col("account_id").isNotNull())
    return KeyedSequence(txns, ["account_id"], ["seq"], dedup=["seq"])


def pair_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every consecutive pair of an account's rows judged by the same-zip tests
    (no time check): small first, large second, same account, same zip."""
    seqs = _all_rows_sequence(spark, data_dir)
    prev_value = F.struct("seq", "amount", "zip_code")
    df = seqs.prior(seqs.frame, Prior(last={"_p": (F.lit(True), prev_value)}))
    p = F.col("_p")
    rule = SAME_ZIP
    out = df.filter(p.isNotNull()).select(
        p["seq"].alias("prev_seq"), "seq", "account_id",
        is_small(p["amount"], rule.small_below).alias("is_small"),
        is_large(F.col("amount"), rule.large_from, rule.large_inclusive).alias("is_large"),
        F.lit(True).alias("same_account"),
        F.coalesce(p["zip_code"] == F.col("zip_code"), F.lit(False)).alias("same_zip"))
    return out.withColumn("should_alert", F.col("is_small") & F.col("is_large")
                          & F.col("same_account") & F.col("same_zip"))


def account_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's position in its account's arrival-ordered sequence."""
    seqs = _all_rows_sequence(spark, data_dir)
    df = seqs.prior(seqs.frame, Prior(count={"_before": F.lit(True)}))
    return df.select("seq", "account_id", (F.col("_before") + 1).alias("pos"))


def classify_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every delivery under the basic and the same-zip rule."""
    txns = distinct_deliveries(read_txn_feed(spark, data_dir))
    a = F.col("amount")
    return txns.select(
        "seq",
        amount_class(a, BASIC.small_below, BASIC.large_from, BASIC.large_inclusive).alias("basic_class"),
        amount_class(a, SAME_ZIP.small_below, SAME_ZIP.large_from, SAME_ZIP.large_inclusive).alias("same_zip_class"))


# Plain SQL statements of these jobs over txn_feed.  ``nn`` holds the
# deduplicated rows with a known account and a non-NaN amount (NaN is tested
# through its text form so no engine can fold it away from file statistics)
# that are small (< 10) or large (>= 500), with the previous and next such row
# of the account in arrival order.
_NON_NEUTRAL_SQL = """
WITH d AS (
  SELECT * FROM txn_feed
  WHERE account_id IS NOT NULL AND lower(CAST(amount AS VARCHAR)) NOT LIKE '%nan%'
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), nn AS (
  SELECT *, amount < 10.0 AS small,
         lag(seq) OVER w AS p_seq, lag(amount < 10.0) OVER w AS p_small, lag(ts_ms) OVER w AS p_ts,
         lag(zip_code) OVER w AS p_zip, lag(amount) OVER w AS p_amount,
         lead(seq) OVER w AS n_seq, lead(amount < 10.0) OVER w AS n_small, lead(ts_ms) OVER w AS n_ts,
         lead(zip_code) OVER w AS n_zip
  FROM d WHERE amount < 10.0 OR amount >= 500.0
  WINDOW w AS (PARTITION BY account_id ORDER BY seq)
)
"""

# Large rows that found their account armed, with both zips.
ZIP_MATCH_SQL = _NON_NEUTRAL_SQL + """
SELECT seq, account_id, p_zip AS stored_zip, zip_code, coalesce(p_zip = zip_code, false) AS zip_match
FROM nn WHERE NOT small AND p_small AND ts_ms - p_ts < 60000
"""

# Armed large rows disarmed by a zip that did not match.
ZIP_MISMATCH_DISARMS_SQL = _NON_NEUTRAL_SQL + """
SELECT seq, account_id, ts_ms, amount, p_zip AS stored_zip, zip_code
FROM nn WHERE NOT small AND p_small AND ts_ms - p_ts < 60000 AND NOT coalesce(p_zip = zip_code, false)
"""

# Each alert with its arming small row.
ALERT_EVIDENCE_SQL = _NON_NEUTRAL_SQL + """
SELECT seq, account_id, zip_code, amount, ts_ms, p_seq AS small_seq, p_amount AS small_amount,
       p_ts AS small_ts_ms, ts_ms - p_ts AS gap_ms
FROM nn WHERE NOT small AND p_small AND ts_ms - p_ts < 60000 AND p_zip = zip_code
"""

# Small rows whose minute ran out before the next non-neutral row.
EXPIRED_ARMINGS_SQL = _NON_NEUTRAL_SQL + """
SELECT seq, account_id, ts_ms, ts_ms + 60000 AS deadline_ms, n_seq AS next_seq
FROM nn WHERE small AND n_seq IS NOT NULL AND n_ts >= ts_ms + 60000
"""

# How each small row's arming ended.
ARMING_OUTCOMES_SQL = _NON_NEUTRAL_SQL + """
SELECT seq, account_id, n_seq AS next_seq,
       CASE WHEN n_seq IS NULL THEN 'open'
            WHEN n_ts >= ts_ms + 60000 THEN 'expired'
            WHEN n_small THEN 'rearmed'
            WHEN coalesce(n_zip = zip_code, false) THEN 'alert'
            ELSE 'mismatch' END AS outcome
FROM nn WHERE small
"""

# Every consecutive pair of an account's deduplicated rows.
PAIR_VERDICTS_SQL = """
WITH d AS (
  SELECT *, lower(CAST(amount AS VARCHAR)) LIKE '%nan%' AS is_nan FROM txn_feed
  WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), p AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(amount) OVER w AS p_amount, lag(is_nan) OVER w AS p_nan,
         lag(zip_code) OVER w AS p_zip
  FROM d WINDOW w AS (PARTITION BY account_id ORDER BY seq)
)
SELECT prev_seq, seq, account_id,
       (NOT p_nan AND p_amount < 10.0) AS is_small, (NOT is_nan AND amount >= 500.0) AS is_large,
       true AS same_account, coalesce(p_zip = zip_code, false) AS same_zip,
       (NOT p_nan AND p_amount < 10.0) AND (NOT is_nan AND amount >= 500.0)
         AND coalesce(p_zip = zip_code, false) AS should_alert
FROM p WHERE prev_seq IS NOT NULL
"""

# Arrival position of each delivery within its account.
ACCOUNT_SEQUENCES_SQL = """
SELECT seq, account_id, row_number() OVER (PARTITION BY account_id ORDER BY seq) AS pos
FROM (SELECT DISTINCT seq, account_id FROM txn_feed WHERE account_id IS NOT NULL)
"""

# Amount classes of every delivery.
CLASSIFY_AMOUNTS_SQL = """
WITH d AS (
  SELECT seq, amount, lower(CAST(amount AS VARCHAR)) LIKE '%nan%' AS is_nan FROM txn_feed
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
)
SELECT seq,
  CASE WHEN is_nan THEN 'neutral' WHEN amount < 1.0 THEN 'small' WHEN amount > 500.0 THEN 'large'
       ELSE 'neutral' END AS basic_class,
  CASE WHEN is_nan THEN 'neutral' WHEN amount < 10.0 THEN 'small' WHEN amount >= 500.0 THEN 'large'
       ELSE 'neutral' END AS same_zip_class
FROM d
"""

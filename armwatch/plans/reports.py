"""Summaries of the alerts, and rule tuning.

All summaries are aggregations that Spark combines map-side, so an account or
zip with a huge share of alerts is reduced within each task before the shuffle.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armwatch.functions.amounts import is_small
from armwatch.functions.time import utc_day
from armwatch.operators.detect import annotate
from armwatch.operators.sequence import KeyedSequence, Prior
from armwatch.plans.alerts import SAME_ZIP_ALERTS_SQL, multi_rule_alerts, same_zip_alerts
from armwatch.plans.explain import alert_evidence
from armwatch.rules import SAME_ZIP
from armwatch.sources.tables import read_txn_feed

QUANTILE_ACCURACY = 100_000


def alert_counts_by_zip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-zip alerts and alerting accounts per zip code (exact text) and UTC day."""
    return zip_day_counts(same_zip_alerts(spark, data_dir))


def zip_day_counts(alerts: DataFrame) -> DataFrame:
    return (alerts.groupBy("zip_code", utc_day(F.col("ts_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("account_id").alias("accounts")))


def alert_counts_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alerting account: alert count, first and last alert, total amount, zips."""
    a = same_zip_alerts(spark, data_dir)
    return a.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"), F.sum("amount").alias("total_amount"),
        F.countDistinct("zip_code").alias("zips"))


def top_alerting_accounts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` accounts with most same-zip alerts (ties by account id)."""
    counts = same_zip_alerts(spark, data_dir).groupBy("account_id").agg(F.count(F.lit(1)).alias("alerts"))
    top = counts.orderBy(F.col("alerts").desc(), F.col("account_id").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("alerts").desc(), F.col("account_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "alerts")


def approx_alerting_accounts_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct alerting accounts per zip (1% rsd)."""
    a = same_zip_alerts(spark, data_dir)
    return a.groupBy("zip_code").agg(F.approx_count_distinct("account_id", 0.01).cast("double").alias("accounts"))


def alert_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count and approximate 50/90/99th percentiles of arming-to-alert gap."""
    e = alert_evidence(spark, data_dir)
    q = F.percentile_approx("gap_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return e.agg(F.count(F.lit(1)).alias("alerts"), q.alias("q")).select(
        "alerts", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def alerts_per_rule_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alerts and alerting accounts for every rule of the rule table."""
    a = multi_rule_alerts(spark, data_dir)
    return (a.groupBy("rule_name", utc_day(F.col("ts_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("account_id").alias("accounts")))


def alert_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the alert: same-zip alerts, and the arrival-clock delay
    from the arming small transaction to the alerting one (approximate median
    and 99th percentile, exact maximum).  It tells how quickly a live detector
    must react and how long arming state must survive on the arrival clock."""
    a = annotate(read_txn_feed(spark, data_dir), SAME_ZIP).filter("_alert")
    lat = a.select(utc_day(F.col("ts_ms")).alias("day"),
                   (F.col("ingest_ms") - F.col("_prev.ingest_ms")).alias("latency_ms"))
    q = F.percentile_approx("latency_ms", [0.5, 0.99], QUANTILE_ACCURACY)
    return lat.groupBy("day").agg(F.count(F.lit(1)).alias("alerts"), q.alias("q"),
                                  F.max("latency_ms").alias("max_latency_ms")).select(
        "day", "alerts", F.col("q")[0].alias("p50_latency_ms"), F.col("q")[1].alias("p99_latency_ms"),
        "max_latency_ms")


SWEEP_SMALL = (1.0, 2.0, 5.0, 10.0)
SWEEP_LARGE = (100.0, 200.0, 300.0, 500.0)
SWEEP_WINDOWS = (60_000, 300_000, 3_600_000)


def arming_candidates(txns: DataFrame, small_bounds, *, min_large: float,
                      rows_per_chunk: int | None = None) -> DataFrame:
    """Large-row candidates for a family of same-zip rules, in one pass.

    For each small bound ``s`` (index ``i``), a row j with a non-NaN amount
    gets ``_k{i}`` (time and zip of the account's last earlier row under
    ``s``) and ``_b{i}`` (largest non-NaN amount strictly between that row and
    j; -inf if none).  Under large bound ``L`` (inclusive) the previous
    non-neutral row of j is that small row exactly when ``_b{i} < L <=
    amount_j``, so every (s, L, window) result follows from these columns
    without running the detector per rule.
    """
    # Rows between all small and all large bounds can change no rule of the family.
    relevant = ~F.isnan("amount") & ((F.col("amount") < max(small_bounds)) | (F.col("amount") >= min_large))
    t = txns.filter(F.col("account_id").isNotNull() & F.col("ts_ms").isNotNull() & relevant)
    seqs = KeyedSequence(t, ["account_id"], ["seq"], rows_per_chunk=rows_per_chunk, dedup=["seq"])
    smalls = [is_small(F.col("amount"), b) for b in small_bounds]
    last = {f"_k{i}": (sm, F.struct("ts_ms", "zip_code")) for i, sm in enumerate(smalls)}
    count = {f"_n{i}": sm for i, sm in enumerate(smalls)}
    df = seqs.prior(seqs.frame, Prior(last=last, count=count))
    floor = F.lit(float("-inf"))
    maxima = {}
    for i, sm in enumerate(smalls):
        df = df.withColumn(f"_r{i}", F.col(f"_n{i}") + F.when(sm, 1).otherwise(0))
        value = F.when(~sm & ~F.isnan("amount"), F.col("amount")).otherwise(floor)
        maxima[f"_m{i}"] = F.struct(F.col(f"_r{i}").alias("run"), value.alias("amount"))
    df = seqs.prior(df, Prior(maximum=maxima))
    df = df.filter(~F.isnan("amount") & (F.col("amount") >= F.lit(min_large)))
    cols = ["account_id", "seq", "ts_ms", "zip_code", "amount"]
    for i in range(len(small_bounds)):
        between = F.when(F.col(f"_m{i}.run") == F.col(f"_r{i}"), F.col(f"_m{i}.amount")).otherwise(floor)
        df = df.withColumn(f"_b{i}", between)
        cols += [f"_k{i}", f"_b{i}"]
    return df.select(*cols)


def threshold_sweep(spark: SparkSession, data_dir: str, small_bounds=SWEEP_SMALL,
                    large_bounds=SWEEP_LARGE, windows=SWEEP_WINDOWS) -> DataFrame:
    """Same-zip alert counts over a grid of small bounds, large bounds and windows.

    All grid points come from one pass (see :func:`arming_candidates`): each
    candidate row is expanded only into the grid points where it alerts, then
    counted.  Grid points without alerts are kept with zero counts.
    """
    cand = arming_candidates(read_txn_feed(spark, data_dir), small_bounds, min_large=min(large_bounds))
    # One row per (candidate, small bound) whose arming row exists and matches the zip ...
    per_small = F.explode(F.array(*[
        F.struct(F.lit(float(b)).alias("s"), F.col(f"_k{i}.ts_ms").alias("k_ts"),
                 F.col(f"_k{i}.zip_code").alias("k_zip"), F.col(f"_b{i}").alias("b"))
        for i, b in enumerate(small_bounds)]))
    armed = (cand.select("account_id", "ts_ms", "zip_code", "amount", per_small.alias("x")).select(
        "account_id", "amount", "x.s", (F.col("ts_ms") - F.col("x.k_ts")).alias("gap"), "x.b",
        (F.col("x.k_zip") == F.col("zip_code")).alias("zip_ok"))
        .filter(F.col("zip_ok") & F.col("gap").isNotNull() & (F.col("amount") >= F.col("s"))))
    # ... then per (large bound, window): plain, code-generated tests.
    grid_lw = F.explode(F.array(*[F.struct(F.lit(float(l_)).alias("l"), F.lit(int(w)).cast("long").alias("w"))
                                  for l_, w in product(large_bounds, windows)]))
    hits = (armed.select("*", grid_lw.alias("g"))
            .filter((F.col("amount") >= F.col("g.l")) & (F.col("b") < F.col("g.l")) & (F.col("gap") < F.col("g.w"))))
    per_account = hits.groupBy(F.col("s").alias("small_below"), F.col("g.l").alias("large_from"),
                               F.col("g.w").alias("window_ms"), "account_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_account.groupBy("small_below", "large_from", "window_ms").agg(
        F.sum("n").alias("alerts"), F.count(F.lit(1)).alias("accounts"))
    grid = spark.createDataFrame(
        [(float(s), float(l_), int(w)) for s, l_, w in product(small_bounds, large_bounds, windows)],
        "small_below double, large_from double, window_ms long")
    full = grid.join(counts, ["small_below", "large_from", "window_ms"], "left")
    return full.select("small_below", "large_from", "window_ms",
                       F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
                       F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"))


def alert_budget_threshold_search(spark: SparkSession, data_dir: str, budget: int = 100,
                                  lowest: int = 100, highest: int = 5000) -> DataFrame:
    """Least whole large bound L in [lowest, highest] whose same-zip alert count
    (small < 10, large >= L, one minute) is within ``budget``.

    Raising L turns rows below it neutral, so a large row's previous
    non-neutral row moves back.  For a large row j with last earlier small row
    k, let B be the largest amount strictly between them.  Then j alerts under L
    exactly when B < L <= amount_j and k passes the time and zip tests.  Each
    row thus contributes one interval of L; the counts for all L come from a
    difference array over the L range, with no per-L detector run.
    """
    rule = SAME_ZIP
    c = arming_candidates(read_txn_feed(spark, data_dir), [rule.small_below], min_large=lowest)
    between = F.col("_b0")
    cand = c.filter(F.col("_k0").isNotNull() & ((F.col("ts_ms") - F.col("_k0.ts_ms")) < rule.window_ms)
                    & F.coalesce(F.col("_k0.zip_code") == F.col("zip_code"), F.lit(False)))
    lo = F.greatest(F.lit(lowest), F.when(between == float("-inf"), F.lit(lowest))
                    .otherwise(F.floor(between).cast("long") + 1))
    hi = F.least(F.lit(highest), F.floor("amount").cast("long"))
    spans = cand.select(lo.cast("long").alias("lo"), hi.cast("long").alias("hi")).filter("lo <= hi")
    deltas = (spans.select(F.col("lo").alias("L"), F.lit(1).alias("d"))
              .unionByName(spans.select((F.col("hi") + 1).alias("L"), F.lit(-1).alias("d")))
              .groupBy("L").agg(F.sum("d").alias("d")))
    bounds = spark.range(lowest, highest + 1).withColumnRenamed("id", "L")
    # The L range has (highest - lowest + 1) rows; the running sum over it is bounded.
    w = Window.orderBy("L").rowsBetween(Window.unboundedPreceding, 0)
    counts = (bounds.join(deltas, "L", "left")
              .select("L", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long").alias("alerts")))
    best = counts.filter(F.col("alerts") <= budget).agg(F.min("L").alias("L"))
    last = counts.filter(F.col("L") == highest).select(F.col("alerts").alias("fallback"))
    picked = counts.join(best, "L", "inner").select(F.col("L").cast("double").alias("large_from"), "alerts")
    none = last.select(F.lit(None).cast("double").alias("large_from"), F.col("fallback").alias("alerts"))
    # One or two rows: the chosen bound if any, else the fallback.
    return picked.unionByName(none).orderBy(F.col("large_from").asc_nulls_last()).limit(1)


# Plain SQL statements of the alert summaries over txn_feed, built on the
# same-zip rule's statement.
def _over_alerts(body: str) -> str:
    return f"WITH alerts AS ({SAME_ZIP_ALERTS_SQL})\n{body}"


ALERT_COUNTS_BY_ZIP_DAY_SQL = _over_alerts("""
SELECT zip_code, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day,
       count(*) AS alerts, count(DISTINCT account_id) AS accounts
FROM alerts GROUP BY ALL
""")

ALERT_COUNTS_BY_ACCOUNT_SQL = _over_alerts("""
SELECT account_id, count(*) AS alerts, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       sum(amount) AS total_amount, count(DISTINCT zip_code) AS zips
FROM alerts GROUP BY account_id
""")

TOP_ALERTING_ACCOUNTS_SQL = _over_alerts("""
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, account_id) AS INTEGER) AS rank, account_id, alerts
FROM (SELECT account_id, count(*) AS alerts FROM alerts GROUP BY account_id)
QUALIFY rank <= 100
""")

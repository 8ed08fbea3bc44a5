"""Text outputs: transaction echo, alert log lines, record export, fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwatch.functions.text import (
    alert_block, alert_log_line, alert_record_text, transaction_block, transaction_echo_line)
from armwatch.operators.detect import detect
from armwatch.plans.alerts import same_zip_alerts
from armwatch.rules import SAME_ZIP
from armwatch.session import fresh_path, stored
from armwatch.sources.tables import distinct_deliveries, read_txn_feed


def write_lines(df: DataFrame, path: str) -> None:
    """Write the ``line`` column as a text folder (one line per row)."""
    df.select(F.col("line").alias("value")).write.mode("errorifexists").text(path)


def _printed(lines: DataFrame, out_dir: str | None, label: str) -> DataFrame:
    """``lines``, also written as text to ``out_dir`` or a new folder of the work folder."""
    kept = stored(lines, label)
    write_lines(kept, out_dir or fresh_path(lines.sparkSession, f"{label}-text"))
    return kept


def transaction_echo(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every delivery rendered as the labelled transaction record line
    and written as a text folder."""
    t = distinct_deliveries(read_txn_feed(spark, data_dir))
    return _printed(t.select("seq", transaction_echo_line().alias("line")), out_dir, "transaction_echo")


def alert_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each same-zip alert as the fraud log line, also written as text."""
    return _printed(same_zip_alerts(spark, data_dir).select("seq", alert_log_line().alias("line")), out_dir,
                    "alert_log")


def alert_record_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each same-zip alert as labelled record text, also written as text."""
    return _printed(same_zip_alerts(spark, data_dir).select("seq", alert_record_text().alias("line")), out_dir,
                    "alert_records")


def fan_out(txns: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Send one input to a transaction printout and, through the same-zip
    detector (no expiry, as in a bounded run), to an alert printout.

    The deduplicated input is stored so that both outputs read it once, and so are the alerts.
    With ``out_dir`` both printouts are written as text folders, compressed with gzip.
    """
    once = stored(distinct_deliveries(txns), "fan_out_input")
    printed = once.select(F.lit("transaction").alias("sink"), "seq", transaction_block().alias("block"))
    alerts = stored(detect(once, SAME_ZIP.but(expiry="never")), "fan_out_alerts")
    alerted = alerts.select(F.lit("alert").alias("sink"), "seq", alert_block().alias("block"))
    if out_dir:
        printed.select(F.col("block").alias("value")).write.mode("errorifexists").text(f"{out_dir}/transactions", compression="gzip")
        alerted.select(F.col("block").alias("value")).write.mode("errorifexists").text(f"{out_dir}/alerts", compression="gzip")
    return printed.unionByName(alerted)


def fan_out_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction and alert printouts of the feed, written and returned."""
    return fan_out(read_txn_feed(spark, data_dir), fresh_path(spark, "fan_out"))

"""Event-time ordered detection on a stream, with a lateness bound.

The watermark trails the latest event time by the lateness bound.  A row older than the watermark on arrival is dropped as
too late, and a row is judged once the watermark has passed it, when no earlier row can follow.  Whether it alerts depends only on the
rows of the window before it, so all that a batch hands on are the rows from one window before the watermark onwards.  Each
batch goes through the batch detector, so hot accounts are split there as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armwatch.operators.detect import detect, non_neutral_rows
from armwatch.rules import Rule
from armwatch.schema import ALERT_COLUMNS, ALERT_SCHEMA
from armwatch.streaming.tables import Files, batch_name, publish

WATERMARK = T.StructType([T.StructField("watermark", T.LongType())])


class EventTimeDetector:
    """Finds the alerts of one micro-batch after the other, in order of event time; its state lies below ``root``."""

    def __init__(self, rule: Rule, root: str, lateness: str = "10 minutes"):
        if rule.expiry != "refresh":
            raise ValueError("only refresh expiry forgets what lies a window back")
        self.rule, self.root, self.lateness = rule, root, lateness
        self._written: list[str] = []

    def detect(self, batch: DataFrame, number: int, deliver) -> None:
        """Pass the alerts that batch ``number`` settles to ``deliver``, then store the rows that later ones need."""
        spark, before = batch.sparkSession, batch_name(number - 1)
        rows = non_neutral_rows(batch, [self.rule]).select(ALERT_COLUMNS)
        passed = 0
        if Files(spark, self.root).exists(f"{self.root}/watermark/{before}"):
            passed = spark.read.schema(WATERMARK).parquet(f"{self.root}/watermark/{before}").first()[0]
        rows = rows.where(F.col("ts_ms") >= passed)
        allowed = F.expr(f"unix_millis(timestamp_millis(0) + interval '{self.lateness}')")
        latest = rows.agg(F.max("ts_ms") - allowed).first()[0]
        watermark = passed if latest is None else max(passed, latest)
        if Files(spark, self.root).exists(f"{self.root}/recent/{before}"):
            rows = rows.unionByName(spark.read.schema(ALERT_SCHEMA).parquet(f"{self.root}/recent/{before}"))
        alerts = detect(rows, self.rule, order="event_time")
        deliver(alerts.where((F.col("ts_ms") >= passed) & (F.col("ts_ms") < watermark)))
        recent = rows.where(F.col("ts_ms") >= watermark - self.rule.window_ms).dropDuplicates(["account_id", "seq"])
        if not Files(spark, self.root).exists(f"{self.root}/recent/{batch_name(number)}"):
            self._written.append(publish(recent, f"{self.root}/recent", batch_name(number)))
        publish(spark.createDataFrame([(watermark,)], WATERMARK).coalesce(1), f"{self.root}/watermark", batch_name(number))
        # The batch before this one is still needed if this one is handled again.
        while len(self._written) > 2:
            Files(spark, self.root).remove(self._written.pop(0))

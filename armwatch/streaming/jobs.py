"""Streaming jobs: feeds in, alerts and logs out, restartable from checkpoints.

Every job reads a folder as a file stream with a fixed schema and appends to
tables batch by batch, with a checkpoint, so a stopped job resumes
where it left off and a table never holds an alert twice.  With
``available_now=True`` a job stops once the input present at start has been
consumed, as a backfill does; otherwise it runs until it is stopped.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from armwatch.operators.detect import collect_rules
from armwatch.schema import ALERT_COLUMNS, TXN_FEED
from armwatch.sources.tables import table_path
from armwatch.streaming.live import LiveDetector
from armwatch.streaming.tables import Files, batch_name, publish


@dataclass
class StreamPaths:
    """Where one job keeps its outputs and checkpoints."""
    root: str

    def sink(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def checkpoint(self, name: str) -> str:
        return posixpath.join(self.root, "_checkpoints", name)

    def state(self, name: str) -> str:
        return posixpath.join(self.root, "_state", name)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, *, glob: str | None = None,
                max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream with a fixed schema and bounded batches."""
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(folder)


def write_append(df: DataFrame, path: str, checkpoint: str, *, name: str | None = None,
                 available_now: bool = True, fmt: str = "parquet",
                 processing_time: str | None = None) -> StreamingQuery:
    w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def wait_all(queries) -> None:
    """Wait until the queries end; a failed one raises its error."""
    for q in queries:
        q.awaitTermination()


def start_detector(txns: DataFrame, rules, paths: StreamPaths, *, name: str, columns=None, prepare=None, then=(),
                   available_now: bool = True, **options) -> StreamingQuery:
    """Detect alerts batch by batch and append them to the table ``paths.sink("alerts")``.

    ``prepare(batch, number)`` turns a batch into transactions, if it is not that yet.  Every function in ``then`` gets the
    stored alerts of a batch and its number.  ``options`` are those of :class:`~armwatch.streaming.live.LiveDetector`.
    With several rules the alerts have a ``rule_name``.
    """
    rules = collect_rules(rules)
    columns = list(columns or ALERT_COLUMNS)
    detectors: list[LiveDetector] = []

    def handle(batch: DataFrame, number: int) -> None:
        found = prepare(batch, number) if prepare else batch
        if not detectors:
            detectors.append(LiveDetector(rules, paths.state("alerts"), found.schema, columns=columns, **options))

        def deliver(alerts: DataFrame) -> None:
            alerts = alerts.select(*(["rule_name"] if len(rules) > 1 else []), *columns)
            stored = publish(alerts, paths.sink("alerts"), batch_name(number))
            for sink in then:
                sink(batch.sparkSession.read.schema(alerts.schema).parquet(stored), number)

        detectors[0].detect(found, number, deliver)

    return start_batches(txns, handle, paths.checkpoint("alerts"), name=name, available_now=available_now)


def alert_log(paths: StreamPaths, line: Column):
    """A sink that writes ``line`` for each alert to the text folder ``paths.sink("alert_log")``."""
    def write(alerts: DataFrame, number: int) -> None:
        publish(alerts.select(line.alias("value")), paths.sink("alert_log"), batch_name(number), "text")
    return write


def start_batches(stream: DataFrame, handle, checkpoint: str, *, name: str, available_now: bool = True) -> StreamingQuery:
    """Call ``handle(batch, number)`` for every micro-batch; a batch cut short by a stop is handled again."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def feed_stream(spark: SparkSession, data_dir: str, table: str = "txn_feed", schema=TXN_FEED,
                **limits) -> DataFrame:
    """A stored table as a stream, whether it is one file or a folder of part files.

    ``limits`` are those of :func:`read_stream`.  A table that does not exist fails.
    """
    path = table_path(data_dir, table)
    if Files(spark, path).is_folder(path):
        return read_stream(spark, path, schema, **limits)
    return read_stream(spark, data_dir, schema, glob=f"{table}.parquet", **limits)

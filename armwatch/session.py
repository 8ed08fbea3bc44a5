"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "armwatch", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    UTC session time (days are UTC calendar dates), AQE with skew-join
    splitting, and Arrow for the pandas-based streaming state.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stream outputs and lineage cuts go there so that
    any executor can reach them.  When the session names none, a folder below
    the session's table warehouse (the cluster's shared table storage) is used
    and recorded as the checkpoint folder; the library never picks a
    machine-local temporary folder.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
        value = warehouse.rstrip("/") + "/_armwatch_work"
        spark.conf.set(CHECKPOINT_CONF, value)
    return value.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, kept: Iterable[DataFrame] = ()) -> DataFrame:
    """``df`` written as a Parquet table below the work folder, and read back from there.  What was ``kept`` for it is released."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    for used in kept:
        used.unpersist()
    return df.sparkSession.read.schema(df.schema).parquet(path)

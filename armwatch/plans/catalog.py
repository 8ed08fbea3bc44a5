"""Every job by name, for the command line."""

from __future__ import annotations

import inspect

from armwatch.plans import alerts, combined, corrections, explain, quality, reports, scan, streams, text, topic

_MODULES = (alerts, explain, reports, quality, corrections, combined, topic, scan, text, streams)


def _is_job(module, name: str, value) -> bool:
    """Jobs are the public functions of (spark, data_dir) that their module defines."""
    return (inspect.isfunction(value) and value.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"])


_JOBS = {name: value for module in _MODULES for name, value in vars(module).items() if _is_job(module, name, value)}

JOB_NAMES = tuple(_JOBS)

#: Jobs that can also run without end, as ``f(spark, source_dir, paths, available_now=False)``.
LIVE_JOBS = {
    "same_zip_alert_stream": streams.run_same_zip_alert_stream,
    "basic_alert_stream": streams.run_basic_alert_stream,
    "topic_alert_stream": streams.run_topic_alert_stream,
    "feed_dedup_stream": streams.run_feed_dedup_stream,
}


def job(name: str):
    if name not in _JOBS:
        raise KeyError(f"unknown job {name!r}")
    return _JOBS[name]

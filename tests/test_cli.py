"""The command line lists and runs jobs."""

import os
import tempfile
import threading
import time

from armwatch.__main__ import main
from armwatch.plans.catalog import JOB_NAMES, job


def test_every_listed_job_resolves():
    assert len(JOB_NAMES) == len(set(JOB_NAMES))
    for name in JOB_NAMES:
        assert callable(job(name))


def test_run_a_job_to_text(spark, data_root, capsys):
    assert main(["--list"]) == 0
    assert "same_zip_alerts" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "lines")
    assert main(["alert_log_lines", f"{data_root}/sf0.001", "--out", out, "--text"]) == 0
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines and all(line.startswith("FRAUD DETECTED - Account: ") for line in lines)


def test_follow_runs_until_stopped(spark, data_root):
    out = tempfile.mkdtemp(prefix="follow-")
    job = threading.Thread(target=main, args=[["basic_alert_stream", f"{data_root}/sf0.001", "--follow", out]])
    job.start()
    deadline = time.monotonic() + 120
    while not (os.path.isdir(f"{out}/alerts") and spark.streams.active) and time.monotonic() < deadline:
        time.sleep(0.5)
    (query,) = [q for q in spark.streams.active if q.name == "basic_alerts"]
    query.processAllAvailable()
    assert job.is_alive()
    query.stop()
    job.join(60)
    assert not job.is_alive()
    assert spark.read.parquet(f"{out}/alerts/*").count() > 0

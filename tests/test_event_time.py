"""Event-time detection across micro-batches with a lateness bound."""

import tempfile

from armwatch.rules import SAME_ZIP
from armwatch.streaming.event_time import EventTimeDetector
from tests.helpers import seqs, txn_frame


def test_rows_are_judged_by_event_time_once_the_watermark_passed(spark):
    detector, found, plans = EventTimeDetector(SAME_ZIP, tempfile.mkdtemp(prefix="event-time-"), "1 minute"), [], []

    def deliver(alerts):
        plans.append(alerts._jdf.queryExecution().executedPlan().toString())
        found.append(seqs(alerts))

    batches = [
        [(1, 7, 600.0, 110_000, "A"), (2, 8, 5.0, 100_000, "A"), (3, 7, 5.0, 105_000, "A")],
        # The small row of account 9 arrives after its large one; account 8 gets a row between its two.
        [(4, 9, 600.0, 120_000, "A"), (5, 8, 600.0, 130_000, "A"), (3, 7, 5.0, 105_000, "A")],
        [(6, 9, 5.0, 90_000, "A"), (7, 8, 5.0, 125_000, "B"), (8, 1, 5.0, 300_000, "A")],
        # Too late: the watermark stands at 240,000.
        [(9, 1, 600.0, 239_999, "A"), (10, 1, 600.0, 310_000, "A"), (11, 2, 5.0, 400_000, "A")]]
    for number, rows in enumerate(batches):
        detector.detect(txn_frame(spark, rows), number, deliver)
    assert found == [[], [], [1, 4], [10]]
    # Handled again, as after a stop.
    detector.detect(txn_frame(spark, batches[3]), 3, deliver)
    assert found[-1] == [10] and not any("Python" in plan or "Pandas" in plan for plan in plans)

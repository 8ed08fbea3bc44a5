"""One history from both feeds and the broker topic."""

import datetime
import json
import os
import tempfile

from armwatch.plans.combined import all_source_alerts
from armwatch.rules import BASIC, SAME_ZIP, rules_frame
from armwatch.schema import BASIC_TXN_FEED, TXN_TOPIC
from tests.helpers import txn_frame


def test_pairs_split_between_sources(spark):
    folder = tempfile.mkdtemp(prefix="all-sources-")

    def write(df, name):
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    def message(partition, offset, second, account, amount, zip_code="A"):
        body = {"accountId": account, "amount": amount, "timestamp": second * 1000, "zipCode": zip_code}
        return partition, offset, datetime.datetime.fromtimestamp(second, datetime.timezone.utc), None, json.dumps(body)

    write(rules_frame(spark, [BASIC, SAME_ZIP]), "fraud_rules")
    # (seq, account, amount, ts_ms, zip, ingest_ms)
    write(txn_frame(spark, [(900, 1, 0.5, 1_000, "A"), (901, 2, 0.5, 1_000, "A"), (902, 3, 0.5, 5_000, "A"), (902, 3, 0.5, 5_000, "A"),
                            (903, 4, 0.5, 1_000, "A")]), "txn_feed")
    write(spark.createDataFrame([(5, 2, 600.0, 2_000, 2_000), (6, 3, 700.0, 5_000, 5_000), (7, 4, 0.5, 2_000, 2_000),
                                 (8, None, 700.0, 2_000, 2_000)], BASIC_TXN_FEED), "basic_txn_feed")
    write(spark.createDataFrame([message(3, 12, 2, 1, 600.0), message(3, 12, 2, 1, 600.0), message(0, 13, 3, 4, 800.0),
                                 (1, 1, None, None, "{broken")], TXN_TOPIC), "txn_topic")
    out = os.path.join(folder, "out")
    got = sorted((r.rule_name, r.source, r.txn_id, r.account_id) for r in all_source_alerts(spark, folder, out).collect())
    assert got == [
        ("basic", "basic", "5", 2), ("basic", "basic", "6", 3), ("basic", "topic", "0:13", 4), ("basic", "topic", "3:12", 1),
        # The other large rows find a missing zip: their own or that of the small row before them.
        ("same_zip", "topic", "3:12", 1)]
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["bad_json"]

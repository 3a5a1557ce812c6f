"""Documented streaming edge cases on hand-built messages, and the metrics split law."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from tests import reference as R
from tests.test_topic import GOLDEN_CLOCK_US, GOLDEN_MODEL, _golden
from txnwatch.operators import metrics as M
from txnwatch.operators import scoring as S
from txnwatch.operators.publish import encode_messages

RECORD = "transaction_id string, transaction_timestamp string, transaction_amount double, sender_account string, receiver_account string, transaction_type string, transaction_status string"


def _write_batches(spark, folder, batches):
    """Each batch of record tuples becomes one captured-message file, written in order."""
    offset = 0
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, RECORD)
        msgs = encode_messages(df, 1).select(
            "key",
            "value",
            F.lit("txn-events").alias("topic"),
            F.lit(0).alias("partition"),
            (F.lit(offset) + F.monotonically_increasing_id() % 1000).cast("long").alias("offset"),
            F.timestamp_micros(F.lit(R.micros(dt.datetime(2024, 1, 1, 3, 0)) + i)).alias("timestamp"),
            F.lit(0).alias("timestamp_type"),
        )
        msgs.coalesce(1).write.parquet(str(folder / f"batch-{i}"))
        offset += 1000
        time.sleep(0.05)
    return folder


def _record(tid, ts, amount, sender, status="completed"):
    return (tid, ts, amount, sender, "account-000009", "transfer", status)


# Made-up transactions for these tests: one sender's burst around midnight.
T = {
    "t2": _record("t2", "2024-01-01 00:00:20", 6000.75, "account-000002"),
    "t3": _record("t3", "2024-01-01 00:00:25.5", 4000.25, "account-000002", "failed"),
    "t4": _record("t4", "2024-01-01 00:00:30", 3000.00, "account-000002"),
    "t5": _record("t5", "2024-01-01 00:00:59.999999", 2000.10, "account-000002"),
}


def test_metrics_add_up_over_any_split(spark, sf001):
    from txnwatch.plans.common import deduplicated, frozen_model

    tx = deduplicated(spark, sf001)
    verdicts = S.transaction_verdicts(tx, frozen_model(spark, sf001), 60, 30).cache()
    whole = M.transaction_grain_metrics(M.weighted_rows(verdicts), GOLDEN_CLOCK_US).collect()[0]
    parts = [verdicts.filter(F.abs(F.xxhash64("transaction_id")) % 3 == i) for i in range(3)]
    rows = [M.transaction_grain_metrics(M.weighted_rows(p), GOLDEN_CLOCK_US).collect()[0] for p in parts]
    for c in M.METRIC_COUNTERS:
        assert sum(r[c] for r in rows) == whole[c], c
    verdicts.unpersist()


def test_golden_rows_decode_and_score_in_batch(spark):
    assert {r["transaction_id"] for r in S.transaction_verdicts(_golden(spark), GOLDEN_MODEL, 60, 30).filter("is_fraud").collect()} == {"t2", "t3", "t4", "t5"}

"""Jobs over stored tables, the keyed-table store and alert merging."""

from __future__ import annotations

import datetime as dt
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tests import reference as R
from tests.compare import assert_same_rows
from txnwatch.operators import metrics as M
from txnwatch.plans import store, topic
from txnwatch.plans.reference_sql import reference_sql

SQL = reference_sql()
KEYED = {
    "metrics_totals": None,
    "dashboard_summary": None,
    "summary_by_day": 1,
    "metrics_table_checks": 2,
    "validate_archive_rows": 1,
    "archive_daily_totals": 3,
    "alert_latency": 1,
    "alert_latency_daily": 1,
}


def test_empty_metrics_table_summary(spark):
    schema = "updated_at timestamp, " + ", ".join(f"{c} int" for c in M.METRIC_COUNTERS)
    empty = spark.createDataFrame([], schema)
    row = M.dashboard_summary(empty).collect()[0]
    assert row["updated_at"] is None
    assert all(row[c] == 0 for c in row.asDict() if c != "updated_at")


def test_summary_as_json(spark, sf001):
    import json

    doc = json.loads(M.summary_json(store.dashboard_summary(spark, sf001)).collect()[0]["summary"])
    want = store.dashboard_summary(spark, sf001).collect()[0]
    assert doc["total_transactions_count"] == want["total_transactions_count"]
    assert abs(doc["fraud_transactions_pct"] - want["fraud_transactions_pct"]) < 1e-12


def test_metrics_sums_are_64_bit(spark):
    schema = "updated_at timestamp, " + ", ".join(f"{c} int" for c in M.METRIC_COUNTERS)
    big = 2_000_000_000
    rows = [(dt.datetime(2026, 3, 4, h), big, 1, 1, big, 1, 0, 0) for h in range(3)]
    tot = M.metrics_totals(spark.createDataFrame(rows, schema)).collect()[0]
    assert tot["total_transactions_count"] == 3 * big and tot["total_normal_amount"] == 3 * big


def test_checks_find_repeats_across_days(spark):
    schema = "updated_at timestamp, " + ", ".join(f"{c} int" for c in M.METRIC_COUNTERS)
    rows = [
        (dt.datetime(2026, 3, 4, 23, 59), 5, 1, 10, 100, 50, 0, 0),
        (dt.datetime(2026, 3, 5, 0, 1), 5, 1, 10, 100, 50, 0, 0),  # replay after midnight
        (dt.datetime(2026, 3, 5, 0, 2), 3, 4, -1, None, 0, 0, 0),
    ]
    got = {(r["updated_at"], r["issue"]) for r in M.metrics_table_checks(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        (rows[1][0], "repeat_of_previous"),
        (rows[2][0], "fraud_exceeds_total"),
        (rows[2][0], "failed_exceeds_class"),  # 0 normal failed > 3 - 4 normal rows
        (rows[2][0], "negative_counter"),
        (rows[2][0], "null_counter"),
    }


SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType()), StructField("t", TimestampType())])


def test_reconcile_brute_force(spark, sf001):
    topic_rows = {r["transaction_id"]: r for r in R.deduplicated(sf001)}
    want = []
    for a in pq.read_table(f"{sf001}/txn_archive.parquet").to_pylist():
        t = topic_rows.get(a["transaction_id"])
        if t is None:
            continue
        diff = []
        if a["transaction_timestamp"] is None or R.naive_utc(a["transaction_timestamp"]) != t["transaction_timestamp"]:
            diff.append("transaction_timestamp")
        if a["transaction_amount"] is None or a["transaction_amount"] != R.cents(t["transaction_amount"]):
            diff.append("transaction_amount")
        for f in ("sender_account", "receiver_account", "transaction_type", "transaction_status"):
            if a[f] is None or a[f] != t[f]:
                diff.append(f)
        if diff:
            want.append((a["transaction_id"], sorted(diff)))
    assert_same_rows(store.reconcile_archive_with_stream(spark, sf001), want, key_columns=1)


def test_orphans_and_publish_archive(spark, sf001):
    known = {r["transaction_id"] for r in pq.read_table(f"{sf001}/txn_archive.parquet").to_pylist()}
    known |= {r["transaction_id"] for r in R.valid(sf001)}
    alerts = pq.read_table(f"{sf001}/fraud_alerts.parquet").to_pylist()
    want = [(a["transaction_id"], R.naive_utc(a["alert_timestamp"])) for a in alerts if a["transaction_id"] not in known]
    assert_same_rows(store.orphan_alerts(spark, sf001), want, key_columns=1)
    archive = {r["transaction_id"]: r for r in pq.read_table(f"{sf001}/txn_archive.parquet").to_pylist()}
    published = store.publish_archive_messages(spark, sf001).collect()
    complete = [a for a in archive.values() if all(a[f] is not None for f in R.FIELDS)]
    assert len(published) == len(complete)
    for m in published:
        reason, fields = R.decode_value(bytes(m["value"]))
        assert reason is None
        a = archive[fields[0]]
        assert R.parse_ts(fields[1]) == R.naive_utc(a["transaction_timestamp"])
        assert R.cents(fields[2]) == a["transaction_amount"]
        assert fields[3:] == [a["sender_account"], a["receiver_account"], a["transaction_type"], a["transaction_status"]]


def test_backfill_alerts_from_archive(spark, sf001):
    got = {r["transaction_id"]: r["alert_timestamp"] for r in store.backfill_alerts_from_archive(spark, sf001).collect()}
    existing = {r["transaction_id"] for r in pq.read_table(f"{sf001}/fraud_alerts.parquet").to_pylist()}
    assert existing <= set(got)
    flagged = {k for k, v in got.items() if v == dt.datetime(2026, 3, 6)}
    assert flagged and flagged <= set(got)


def test_alert_table_create_replay_and_empty_batch(spark, tmp_path):
    path = str(tmp_path / "alerts")
    rows = lambda *r: spark.createDataFrame([(i, dt.datetime(2026, 3, d)) for i, d in r], store.ALERT_SCHEMA)
    days = lambda df: {r["transaction_id"]: r["alert_timestamp"].day for r in df.collect()}
    stored, new = rows(("a", 5), ("b", 5)), rows(("b", 4), ("c", 4))
    for _ in range(2):
        assert days(store.write_alerts(stored, new, path)) == {"a": 5, "b": 4, "c": 4}
    assert days(store.write_alerts(stored, rows(), path, 2)) == {"a": 5, "b": 4, "c": 4}

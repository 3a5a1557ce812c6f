"""Queries against their reference SQL; topic queries decode the frames in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from txnwatch.plans import history, store, topic
from txnwatch.plans.reference_sql import reference_sql

SQL = reference_sql()

# query -> (module, number of leading key columns; None compares whole rows)
TOPIC_QUERIES = {
    "decode_transaction_messages": (topic, 2),
    "quarantine_bad_messages": (topic, 2),
    "quarantine_reason_daily": (topic, 2),
    "deduplicate_transactions": (topic, 2),
    "features_sliding": (topic, 3),
    "transaction_window_features": (topic, 2),
    "score_windows_frozen": (topic, 3),
    "burst_windows_rule": (topic, 2),
    "flag_suspicious_transactions": (topic, 1),
    "fraud_alerts_batch": (topic, 1),
    "batch_metrics_transaction_grain": (topic, None),
    "batch_metrics_window_grain": (topic, None),
    "cross_model_agreement": (topic, 2),
    "grain_disagreement": (topic, 2),
    "sender_risk_ranking": (topic, 1),
    "receiver_exposure": (topic, 1),
    "fraud_by_transaction_type": (topic, 1),
    "alerts_by_hour": (topic, 1),
    "partition_offset_summary": (topic, 2),
    "late_message_report": (topic, 2),
    "duplicate_delivery_report": (topic, 1),
    "topic_throughput_by_minute": (topic, 1),
    "event_time_rejects": (history, None),
    "message_roundtrip": (history, None),
    "orphan_alerts": (store, 1),
    "reconcile_archive_with_stream": (store, 1),
    "upsert_fraud_alerts": (store, 1),
    "backfill_alerts_from_archive": (store, 1),
    "scaled_features": (history, None),
    "cluster_points": (history, 4),
    "silhouette_frozen": (history, None),
}


@pytest.mark.parametrize("name", sorted(TOPIC_QUERIES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_topic_query_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    module, keys = TOPIC_QUERIES[name]
    want = duck(folder).execute(SQL[name]).fetchall()
    got = getattr(module, name)(spark, folder)
    assert_same_rows(got, want, rel=1e-9, key_columns=keys)

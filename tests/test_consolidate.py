"""The transaction ledger, and a whole run from topic to dashboard that may break off and start again."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from txnwatch.plans import consolidate, store, topic
from txnwatch.plans.reference_sql import reference_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ledger_matches_sql(spark, request, which, tmp_path):
    folder, path = request.getfixturevalue(which), str(tmp_path / "ledger")
    got = consolidate.build_transaction_ledger(spark, folder, path)
    assert_same_rows(got, duck(folder).execute(reference_sql()["build_transaction_ledger"]).fetchall(), key_columns=1)
    assert spark.read.parquet(f"{path}/ledger").count() == got.count()
    ids = pq.read_table(f"{folder}/txn_history.parquet", columns=["transaction_id"]).column(0)
    assert [tuple(r) for r in spark.read.parquet(f"{path}/left_out").collect()] == [("null_id", ids.null_count)]


def test_fields_come_from_the_newest_source_that_has_them(spark):
    at = dt.datetime(2026, 3, 5)
    rows = [
        ("topic", (at, 0, 5), "x", None, 1, None, "r", "", "s"),
        ("topic", (at, 0, 4), "x", at, 9, "older", "older", "t", "s"),
        ("archive", None, "x", None, 2, "a", "b", "c", "d"),
        ("extract", None, "x", at, 3, "e", "f", "g", "h"),
        ("extract", None, "y", None, 7, "e", "f", "g", "h"),
        ("extract", None, "y", at, None, None, None, "z", None),
    ]
    schema = (
        "source string, place struct<timestamp:timestamp,partition:int,offset:bigint>, transaction_id string, transaction_timestamp timestamp, "
        "transaction_amount int, sender_account string, receiver_account string, transaction_type string, transaction_status string"
    )
    merged = consolidate.merge_by_source(spark.createDataFrame(rows, schema))
    assert sorted(tuple(r) for r in merged.collect()) == [("x", at, 1, "a", "r", "", "s", "topic", 3), ("y", at, None, None, None, "z", None, "extract", 1)]


def test_run_repeats_and_recovers(spark, sf001, tmp_path, monkeypatch):
    path = str(tmp_path / "run")

    def breaks(*_):
        raise OSError("the run is cut off here")

    with monkeypatch.context() as patch:
        patch.setattr(consolidate, "batch_metrics_window_grain", breaks)
        with pytest.raises(OSError):
            consolidate.run_topic_to_dashboard(spark, sf001, path=path)
    first = consolidate.run_topic_to_dashboard(spark, sf001, path=path).collect()
    assert consolidate.run_topic_to_dashboard(spark, sf001, path=path).collect() == first

    row, = first
    new, stored = topic.batch_metrics_window_grain(spark, sf001).first(), store.metrics_totals(spark, sf001).first()
    assert row.total_transactions_count == new.total_transactions_count + stored.total_transactions_count
    assert row.updated_at == max(new.updated_at, stored.updated_at)
    assert row.stored_alerts == store.upsert_fraud_alerts(spark, sf001).count()
    assert row.rejected_messages == topic.quarantine_bad_messages(spark, sf001).count()
    known = store.tables.archive(spark, sf001).select("transaction_id").union(topic.deduplicated(spark, sf001).select("transaction_id"))
    assert row.archived_transactions == known.distinct().count()
    rejected = spark.read.parquet(f"{path}/rejected").where("reason is not null")
    assert rejected.where("value is not null").count() > 0

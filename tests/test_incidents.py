"""Incidents of flagged transactions against a plain pass over each sender's transactions."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from txnwatch.plans import topic


@pytest.mark.parametrize("made_up", [False, True])
def test_alert_incidents(spark, monkeypatch, made_up):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    if made_up:  # invented times: pauses of exactly a minute, just over it, and across slots
        start = datetime(2026, 3, 5, 10, 0, 59, 999_999)
        seconds = [0, 60, 120.000001, 150, 150, 209, 400]
        rows = [("s", f"r{k % 3}", start + timedelta(seconds=s), 1.005 * k, True) for k, s in enumerate(seconds)]
        rows += [("S", "r", start, 5.0, True), ("s", "r", start + timedelta(seconds=300), 5.0, False)]
        schema = "sender_account string, receiver_account string, transaction_timestamp timestamp, transaction_amount double, is_fraud boolean"
        verdicts = spark.createDataFrame(rows, schema)
        monkeypatch.setattr(topic, "_verdicts", lambda *_: verdicts)
    else:
        verdicts = topic._verdicts(spark, folder, topic.DEFAULTS)
    wanted, last = [], None
    for r in verdicts.where("is_fraud").orderBy("sender_account", "transaction_timestamp").collect():
        if last is None or r.sender_account != last.sender_account or r.transaction_timestamp - last.transaction_timestamp > timedelta(seconds=60):
            wanted.append([])
        wanted[-1].append(r)
        last = r
    cents = lambda x: Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    wanted = {
        (g[0].sender_account, g[0].transaction_timestamp, g[-1].transaction_timestamp, len(g), len({r.receiver_account for r in g}), sum(cents(r.transaction_amount) for r in g))
        for g in wanted
    }
    assert len(wanted) > 2
    assert {tuple(r) for r in topic.alert_incidents(spark, folder).collect()} == wanted

"""A sender holding a third of all rows: exact results and pre-aggregated plans."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests import reference as R
from tests.compare import assert_same_rows
from tests.test_topic import GOLDEN_MODEL
from txnwatch.operators import scoring as S
from txnwatch.operators import windows as W

SCHEMA = "transaction_id string, transaction_timestamp timestamp, transaction_amount double, sender_account string, is_failed_transaction int"


def _skewed_rows(n=3000):
    # Made-up transactions: a third from one sender, most of them inside one 30-second bucket.
    rng = random.Random(5)
    base = dt.datetime(2026, 3, 4, 12, 0, 0)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            sender = "account-000417"
            ts = base + dt.timedelta(microseconds=rng.randrange(0, 29_000_000 if i % 9 else 600_000_000))
        else:
            sender = f"account-{rng.randrange(1, 200):06d}"
            ts = base + dt.timedelta(microseconds=rng.randrange(0, 3_600_000_000))
        rows.append((f"t{i}", ts, round(rng.uniform(10, 9000), 2), sender, int(rng.random() < 0.05)))
    return rows


def _brute_verdicts(rows):
    tx = [
        {"transaction_id": r[0], "transaction_timestamp": r[1], "transaction_amount": r[2], "sender_account": r[3], "is_failed_transaction": r[4]}
        for r in rows
    ]
    wins = R.windows(tx)
    model = {
        c: {"role": role, "centre_count": cc, "centre_amount": ca, "centre_failed": cf,
            "sigma_count": GOLDEN_MODEL.scales[0], "sigma_amount": GOLDEN_MODEL.scales[1], "sigma_failed": GOLDEN_MODEL.scales[2]}
        for c, role, (cc, ca, cf) in zip(GOLDEN_MODEL.clusters, GOLDEN_MODEL.roles, GOLDEN_MODEL.centres)
    }
    fraud = {k: R.assign(model, w[0], w[1], w[2])[1] for k, w in wins.items()}
    return {
        t["transaction_id"]: sum(fraud[(s, t["sender_account"])] for s in R.window_starts(t["transaction_timestamp"], 60, 30))
        for t in tx
    }


def test_hot_sender_verdicts_are_exact(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = S.transaction_verdicts(df, GOLDEN_MODEL, 60, 30).select("transaction_id", "windows_flagged")
    want = _brute_verdicts(rows)
    assert_same_rows(got, list(want.items()), key_columns=1)
    assert max(want.values()) == 2


def test_bucket_totals_aggregate_before_the_shuffle(spark):
    df = spark.createDataFrame(_skewed_rows(300), SCHEMA)
    plan = S.scored_buckets(df, {"m": GOLDEN_MODEL}, 60, 30)._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange")
    assert "partial_count" in plan[first_exchange:] or "partial_sum" in plan[first_exchange:]
    windows = W.window_features(df, 60, 30)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in windows[windows.rfind("Exchange"):]


def test_hot_window_features_exact(spark):
    rows = _skewed_rows()
    tx = [
        {"transaction_id": r[0], "transaction_timestamp": r[1], "transaction_amount": r[2], "sender_account": r[3], "is_failed_transaction": r[4]}
        for r in rows
    ]
    want = [
        (R.from_micros(s), sender, c, a, f)
        for (s, sender), (c, a, f, _) in R.windows(tx).items()
    ]
    got = W.window_features(spark.createDataFrame(rows, SCHEMA), 60, 30).select(
        "window_start", "sender_account", W.COUNT, W.AMOUNT, W.FAILED
    )
    assert_same_rows(got, want, rel=1e-9, key_columns=2)
    hot = got.filter(F.col("sender_account") == "account-000417").agg(F.max(W.COUNT)).first()[0]
    assert hot > 300

"""Topic jobs against plain-Python brute force, on the sample tables and the odd rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests import reference as R
from tests.compare import assert_same_rows
from txnwatch.operators import metrics as M
from txnwatch.operators import scoring as S
from txnwatch.plans import topic

CLOCK = dt.datetime(2026, 3, 6)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_decode_and_quarantine_cover_every_message(spark, folder):
    ref = R.inspected(folder)
    valid = [r for r in ref if r["reason"] is None]
    want = [
        (r["partition"], r["offset"], r["message_key"], *[r[f] for f in R.FIELDS], r["is_failed_transaction"])
        for r in valid
    ]
    assert_same_rows(topic.decode_transaction_messages(spark, folder), want, key_columns=2)
    bad = [
        (r["partition"], r["offset"], r["reason"], r.get("transaction_id") if r["reason"] == "bad_timestamp" else None)
        for r in ref
        if r["reason"] is not None
    ]
    assert_same_rows(topic.quarantine_bad_messages(spark, folder), bad, key_columns=2)


def test_deduplicate_keeps_first_delivery(spark, folder):
    want = [
        (r["partition"], r["offset"], *[r[f] for f in R.FIELDS], r["is_failed_transaction"])
        for r in R.deduplicated(folder)
    ]
    got = topic.deduplicate_transactions(spark, folder)
    assert_same_rows(got, want, key_columns=2)


def test_features_sliding_brute_force(spark, folder):
    wins = R.windows(R.deduplicated(folder))
    want = [
        (R.from_micros(s), R.from_micros(s + 60_000_000), sender, c, a, f, sorted(ids))
        for (s, sender), (c, a, f, ids) in wins.items()
    ]
    got = topic.features_sliding(spark, folder)
    assert_same_rows(got, want, key_columns=3)
    total = sum(r["window_transactions_count"] for r in got.collect())
    assert total == 2 * len(R.deduplicated(folder))


def test_transaction_window_features_law(spark, folder):
    rows = topic.transaction_window_features(spark, folder).collect()
    wins = R.windows(R.deduplicated(folder))
    per_window = Counter((R.micros(r["window_start"]), r["sender_account"]) for r in rows)
    for (s, sender), (c, a, f, _) in wins.items():
        assert per_window[(s, sender)] == c
    for r in rows:
        c, a, f, _ = wins[(R.micros(r["window_start"]), r["sender_account"])]
        assert r["window_transactions_count"] == c and r["window_failed_transactions"] == f
        assert abs(r["window_total_amount"] - a) <= 1e-6 * max(1.0, abs(a))


def test_flag_suspicious_brute_force(spark, folder):
    ref = R.verdicts(folder)
    want = [
        (tid, row["sender_account"], row["transaction_timestamp"], row["transaction_amount"], n, n > 0)
        for tid, (row, n) in ref.items()
    ]
    assert_same_rows(topic.flag_suspicious_transactions(spark, folder), want, key_columns=1)


def _metrics(ref, windows_per_row=None):
    clock_s = R.epoch_seconds(CLOCK)
    tot = fr = det = nf = ff = 0
    na = fa = Decimal(0)
    for row, n in ref.values():
        lat = clock_s - R.epoch_seconds(row["transaction_timestamp"])
        c = R.cents(row["transaction_amount"])
        failed = row["is_failed_transaction"]
        if windows_per_row is None:
            weights = [(1, n > 0)]
        else:
            weights = [(n, True), (windows_per_row - n, False)]
        for w, fraud in weights:
            tot += w
            if fraud:
                fr += w
                det += w * lat
                fa += w * c
                ff += w * failed
            else:
                na += w * c
                nf += w * failed
    return tot, fr, det, na, fa, nf, ff


def test_batch_metrics_both_grains(spark, folder):
    ref = R.verdicts(folder)
    tot, fr, det, na, fa, nf, ff = _metrics(ref)
    got = topic.batch_metrics_transaction_grain(spark, folder).collect()[0]
    assert tuple(got)[:7] == (tot, fr, det, na, fa, nf, ff)
    assert got["updated_at"] == CLOCK
    tot, fr, det, na, fa, nf, ff = _metrics(ref, 2)
    got = topic.batch_metrics_window_grain(spark, folder).collect()[0]
    assert tuple(got)[:7] == (tot, fr, det, int(na), int(fa), nf, ff)


def test_alert_and_report_laws(spark, sf001):
    ref = R.verdicts(sf001)
    flagged = {tid for tid, (_, n) in ref.items() if n > 0}
    alerts = topic.fraud_alerts_batch(spark, sf001).collect()
    assert {r["transaction_id"] for r in alerts} == flagged
    assert {r["alert_timestamp"] for r in alerts} == {CLOCK}
    hourly = topic.alerts_by_hour(spark, sf001).collect()
    assert sum(r["flagged"] for r in hourly) == len(flagged)
    assert sum(r["transactions"] for r in hourly) == len(ref)
    by_type = topic.fraud_by_transaction_type(spark, sf001).collect()
    assert sum(r["flagged"] for r in by_type) == len(flagged)
    per_sender = Counter(ref[t][0]["sender_account"] for t in flagged)
    ranking = topic.sender_risk_ranking(spark, sf001).collect()
    assert [r["rank"] for r in ranking] == list(range(1, len(ranking) + 1))
    for r in ranking:
        assert r["flagged"] == per_sender[r["sender_account"]]
    counts = [r["flagged"] for r in ranking]
    assert counts == sorted(counts, reverse=True)
    exposure = topic.receiver_exposure(spark, sf001).collect()
    amounts = defaultdict(Decimal)
    for t in flagged:
        amounts[ref[t][0]["receiver_account"]] += R.cents(ref[t][0]["transaction_amount"])
    best = sorted(amounts.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    assert [(r["receiver_account"], r["flagged_amount"]) for r in exposure] == best


def test_grain_and_model_agreement_brute_force(spark, sf001):
    rows = R.deduplicated(sf001)
    models = R.load_models(sf001)
    sliding = R.verdicts(sf001)
    tumbling = R.windows(rows, 60, 60)
    t_fraud = {k: R.assign(models["baseline"], w[0], w[1], w[2])[1] for k, w in tumbling.items()}
    want = Counter()
    for tid, (row, n) in sliding.items():
        s = R.window_starts(row["transaction_timestamp"], 60, 60)[0]
        want[(n > 0, t_fraud[(s, row["sender_account"])])] += 1
    assert_same_rows(topic.grain_disagreement(spark, sf001), [(*k, v) for k, v in want.items()], key_columns=2)
    strict = R.verdicts(sf001, "strict")
    want = Counter((sliding[t][1] > 0, strict[t][1] > 0) for t in sliding)
    assert_same_rows(topic.cross_model_agreement(spark, sf001), [(*k, v) for k, v in want.items()], key_columns=2)


def test_late_messages_brute_force(spark, folder):
    valid = sorted(R.valid(folder), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    want, high = [], None
    for r in valid:
        if high is not None:
            wm = high - dt.timedelta(seconds=10)
            if r["transaction_timestamp"] < wm:
                lateness = (R.micros(wm) - R.micros(r["transaction_timestamp"])) / 1e6
                want.append((r["partition"], r["offset"], r["transaction_id"], r["transaction_timestamp"], wm, lateness))
        high = r["transaction_timestamp"] if high is None else max(high, r["transaction_timestamp"])
    assert_same_rows(topic.late_message_report(spark, folder), want, key_columns=2)


def test_throughput_and_duplicates_brute_force(spark, folder):
    ref = R.inspected(folder)
    firsts = {(r["partition"], r["offset"]) for r in R.deduplicated(folder)}
    per_minute = defaultdict(lambda: [0, 0, 0])
    for r in ref:
        m = r["timestamp"].replace(second=0, microsecond=0)
        per_minute[m][0] += 1
        if r["reason"] is None:
            per_minute[m][1] += 1
            if (r["partition"], r["offset"]) not in firsts:
                per_minute[m][2] += 1
    got = {r["append_minute"]: r for r in topic.topic_throughput_by_minute(spark, folder).collect()}
    assert set(got) == set(per_minute)
    for m, (n, v, red) in per_minute.items():
        g = got[m]
        assert (g["messages"], g["valid"], g["rejected"], g["redelivered"]) == (n, v, n - v, red)
    deliveries = defaultdict(list)
    for r in ref:
        if r["reason"] is None:
            deliveries[r["transaction_id"]].append(r)
    want = []
    for tid, rs in deliveries.items():
        if len(rs) >= 2:
            records = {tuple(r[f] for f in R.FIELDS[1:]) for r in rs}
            ts = [r["timestamp"] for r in rs]
            want.append((tid, len(rs), len(records), min(ts), max(ts)))
    assert_same_rows(topic.duplicate_delivery_report(spark, folder), want, key_columns=1)


def test_partition_summary_brute_force(spark, folder):
    ref = R.inspected(folder)
    by = defaultdict(list)
    for r in ref:
        by[r["partition"]].append(r)
    got = {r["partition"]: r for r in topic.partition_offset_summary(spark, folder).collect()}
    for p, rs in by.items():
        g = got[p]
        offs = [r["offset"] for r in rs]
        assert g["messages"] == len(rs)
        assert g["offset_gaps"] == max(offs) - min(offs) + 1 - len(rs)
        assert g["rejected"] == sum(r["reason"] is not None for r in rs)
        delays = [(R.micros(r["timestamp"]) - R.micros(r["transaction_timestamp"])) / 1e6 for r in rs if r["reason"] is None]
        assert (g["max_event_delay_seconds"] is None) == (not delays)
        if delays:
            assert abs(g["max_event_delay_seconds"] - max(delays)) < 1e-6


def test_approx_distinct_senders_within_bounds(spark, sf001):
    exact = defaultdict(set)
    count = Counter()
    for r in R.deduplicated(sf001):
        h = r["transaction_timestamp"].replace(minute=0, second=0, microsecond=0)
        exact[h].add(r["sender_account"])
        count[h] += 1
    got = topic.approx_distinct_senders_hourly(spark, sf001).collect()
    assert {r["event_hour"] for r in got} == set(exact)
    within = 0
    for r in got:
        e = len(exact[r["event_hour"]])
        assert r["transactions"] == count[r["event_hour"]]
        err = abs(r["active_senders"] - e) / e
        assert err <= 0.15
        within += err <= 0.05
    assert within >= 0.95 * len(got)


# ---------------------------------------------------------------- a documented eight-row batch


def _golden(spark):
    # A made-up eight-row batch covering window edges, a burst and case-sensitive status.
    rows = [
        ("t1", "2024-01-01 00:00:05", 100.50, "account-000001", "completed"),
        ("t2", "2024-01-01 00:00:20", 6000.75, "account-000002", "completed"),
        ("t3", "2024-01-01 00:00:25.5", 4000.25, "account-000002", "failed"),
        ("t4", "2024-01-01 00:00:30", 3000.00, "account-000002", "completed"),
        ("t5", "2024-01-01 00:00:59.999999", 2000.10, "account-000002", "completed"),
        ("t6", "2024-01-01 00:01:00", 50.99, "account-000001", "failed"),
        ("t7", "2024-01-01 00:01:10", 9000.00, "account-000003", "completed"),
        ("t8", "2024-01-01 00:01:15", 20.00, "account-000004", "FAILED"),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, ts string, transaction_amount double, sender_account string, transaction_status string")
    from pyspark.sql import functions as F

    from txnwatch.functions.eventtime import failure_flag, parse_event_time

    return df.select(
        "transaction_id",
        parse_event_time(F.col("ts")).alias("transaction_timestamp"),
        "transaction_amount",
        "sender_account",
        "transaction_status",
        failure_flag(F.col("transaction_status")).alias("is_failed_transaction"),
    )


GOLDEN_MODEL = S.FrozenModel(
    name="golden",
    clusters=(0, 1),
    roles=("normal", "fraud"),
    centres=((1.0, 2500.0, 0.0), (4.0, 15000.0, 0.5)),
    scales=(1.0, 4000.0, 0.5),
)
GOLDEN_CLOCK_US = R.micros(dt.datetime(2024, 1, 1, 0, 2, 0))


def test_golden_batch_verdicts_and_metrics(spark):
    tx = _golden(spark)
    verdicts = S.transaction_verdicts(tx, GOLDEN_MODEL, 60, 30)
    flagged = {r["transaction_id"] for r in verdicts.filter("is_fraud").collect()}
    assert flagged == {"t2", "t3", "t4", "t5"}
    weighted = M.weighted_rows(verdicts)
    t = M.transaction_grain_metrics(weighted, GOLDEN_CLOCK_US).collect()[0]
    assert tuple(t)[:7] == (8, 4, 346, Decimal("9171.49"), Decimal("15001.10"), 1, 1)
    w = M.window_grain_metrics(weighted, 2, GOLDEN_CLOCK_US).collect()[0]
    assert tuple(w)[:7] == (16, 6, 541, 23343, 25002, 2, 2)
    buckets = S.scored_buckets(tx, {"g": GOLDEN_MODEL}, 60, 30)
    wt = M.transaction_grain_metrics(
        buckets.selectExpr("_n", "_secs", "_cents", "_f", "_g_flagged as windows_flagged"), GOLDEN_CLOCK_US
    ).collect()[0]
    assert tuple(wt)[:7] == tuple(t)[:7]


def test_one_class_batch_gives_zero_fraud_totals(spark):
    tx = _golden(spark).filter("transaction_id in ('t1', 't7')")
    verdicts = S.transaction_verdicts(tx, GOLDEN_MODEL, 60, 30)
    t = M.transaction_grain_metrics(M.weighted_rows(verdicts), GOLDEN_CLOCK_US).collect()[0]
    assert t["fraud_transactions_count"] == 0 and t["total_fraud_amount"] == 0 and t["total_detection_time"] == 0
    assert t["total_transactions_count"] == 2

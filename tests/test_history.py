"""Training-extract jobs: reference SQL, brute-force silhouette and Lloyd, model round trip."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck
from txnwatch.operators import training as T
from txnwatch.plans import history
from txnwatch.plans.reference_sql import reference_sql
from txnwatch.sources.csv_extract import read_history_csv, write_history_csv

SQL = reference_sql()

KEYED = {
    "features_tumbling": 3,
    "features_hourly_sliding": 3,
    "busiest_sender_windows": 1,
    "training_anomaly_profile": 1,
    "cluster_distribution": 1,
    "validate_history_rows": 1,
    "failure_flag_profile": 1,
    "feature_scale_statistics": None,
}


@pytest.mark.parametrize("name", sorted(KEYED))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    want = duck(folder).execute(SQL[name]).fetchall()
    got = getattr(history, name)(spark, folder)
    assert_same_rows(got, want, rel=1e-9, key_columns=KEYED[name])


def _points(spark, rows):
    return spark.createDataFrame(rows, "cluster int, _s0 double, _s1 double, _s2 double")


def _brute_silhouette(rows):
    x = np.array([r[1:] for r in rows], dtype=float)
    lab = np.array([r[0] for r in rows])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        a = d[i, own].mean()
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append(0.0 if own.sum() == 1 or max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_closed_form_equals_pairwise(spark):
    rng = np.random.default_rng(7)
    rows = [(0, *rng.normal(0, 1, 3)) for _ in range(40)] + [(1, *rng.normal(4, 1, 3)) for _ in range(9)]
    rows += [(0, 0.5, 0.5, 0.5)] * 3 + [(1, 9.0, 9.0, 9.0)]  # repeated and lone points
    rows = [(c, float(a), float(b), float(d)) for c, a, b, d in rows]
    got = T.silhouette(_points(spark, rows), ["_s0", "_s1", "_s2"]).collect()[0]
    assert got["points"] == len(rows)
    assert math.isclose(got["silhouette"], _brute_silhouette(rows), rel_tol=1e-9)


def test_silhouette_single_point_cluster_and_one_cluster(spark):
    rows = [(0, 0.0, 0.0, 0.0), (0, 1.0, 0.0, 0.0), (1, 5.0, 5.0, 5.0)]
    got = T.silhouette(_points(spark, rows), ["_s0", "_s1", "_s2"]).collect()[0]
    assert math.isclose(got["silhouette"], _brute_silhouette(rows), rel_tol=1e-9)
    one = T.silhouette(_points(spark, rows[:2]), ["_s0", "_s1", "_s2"]).collect()[0]
    assert one["silhouette"] is None and one["points"] == 2


def _brute_lloyd(x, start, max_iter=20, tol=1e-4):
    c = np.array(start, dtype=float)
    counts = None
    for it in range(1, max_iter + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        lab = d.argmin(1)
        new = c.copy()
        counts = [int((lab == k).sum()) for k in range(len(c))]
        for k in range(len(c)):
            if counts[k]:
                new[k] = x[lab == k].mean(0)
        moved = np.sqrt(((new - c) ** 2).sum(1)).max()
        c = new
        if moved <= tol:
            return c, counts, it
    return c, counts, max_iter


def test_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (60, 3)), rng.normal(3, 1, (30, 3))])
    start = [(0.5, 0.5, 0.5), (10.0, 10.0, 10.0), (-50.0, -50.0, -50.0)]  # the last centre gets no points
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "_s0 double, _s1 double, _s2 double")
    got = T.lloyd(df, ["_s0", "_s1", "_s2"], start)
    want_c, want_n, want_it = _brute_lloyd(x, start)
    assert got.iterations == want_it and got.points == want_n
    assert np.allclose(np.array(got.centres), want_c, rtol=1e-9, atol=1e-12)
    assert got.centres[2] == start[2]


def test_refine_centres_lloyd_on_extract(spark, sf001):
    got = history.refine_centres_lloyd(spark, sf001).collect()
    assert sorted(r["cluster"] for r in got) == [0, 1]
    n = history.feature_scale_statistics(spark, sf001).collect()[0]["n"]
    assert sum(r["points"] for r in got) == n
    assert len({r["iterations"] for r in got}) == 1 and 1 <= got[0]["iterations"] <= 20


def test_trained_model_round_trip(spark, sf001, tmp_path):
    rows = history._feature_rows(spark, sf001, history.DEFAULTS).cache()
    trained = T.train(rows)
    path = str(tmp_path / "model")
    T.save(trained, path)
    with pytest.raises(Exception):
        T.save(trained, path)
    loaded = T.load(spark, path)
    assert loaded.fraud_cluster == trained.fraud_cluster
    sizes = Counter(r["prediction"] for r in loaded.pipeline.transform(rows).select("prediction").collect())
    assert sizes[loaded.fraud_cluster] == min(sizes.values())
    frozen = loaded.frozen()
    compare = loaded.pipeline.transform(rows).withColumn(
        "_frozen", frozen.assign(F.col("window_transactions_count"), F.col("window_total_amount"), F.col("window_failed_transactions"))
    )
    assert compare.filter(F.col("_frozen") != F.col("prediction")).count() == 0
    rows.unpersist()


def test_train_cluster_model_report(spark, sf001):
    got = history.train_cluster_model(spark, sf001).collect()
    n = history.feature_scale_statistics(spark, sf001).collect()[0]["n"]
    assert sum(r["transactions"] for r in got) == n
    assert sorted(r["role"] for r in got) == ["fraud", "normal"]
    fraud = [r for r in got if r["role"] == "fraud"][0]
    assert fraud["transactions"] == min(r["transactions"] for r in got)
    assert len({r["silhouette"] for r in got}) == 1


def test_scaled_features_divide_by_sample_deviation(spark, sf001):
    stats = history.feature_scale_statistics(spark, sf001).collect()[0]
    sds = (stats["sd_count"], stats["sd_amount"], stats["sd_failed"])
    for r in history.scaled_features(spark, sf001).limit(500).collect():
        for x, s, sd in zip(r["features"], r["scaled_features"], sds):
            assert math.isclose(s, x / sd if sd else 0.0, rel_tol=1e-12)


def test_csv_extract_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up rows with awkward text: quotes, commas, newlines, spaces, empties.
    rows = [
        ("a", "2026-03-02 00:00:00.5", 1.5, " account-000001", "account-000002", "transfer", "failed"),
        ("b,\"q\"", "2026-03-02 00:00:01", -2.25, "acc\nline", "", "dépôt", "FAILED"),
        (None, "N/A", None, None, "x", None, "completed"),
        ("c", "2026-02-30 00:00:00", 0.0, "s", "r", " payment ", "failed "),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, transaction_timestamp string, transaction_amount double, sender_account string, receiver_account string, transaction_type string, transaction_status string")
    path = str(tmp_path / "extract")
    write_history_csv(df, path)
    got = {r["transaction_id"]: r for r in read_history_csv(spark, path).collect()}
    assert got["a"]["sender_account"] == " account-000001" and got["a"]["is_failed_transaction"] == 1
    assert got['b,"q"']["sender_account"] == "acc\nline" and got['b,"q"']["receiver_account"] is None
    assert got['b,"q"']["is_failed_transaction"] == 0 and got['b,"q"']["transaction_amount"] == -2.25
    assert got[None]["transaction_timestamp"] is None and got[None]["transaction_amount"] is None
    assert got["c"]["transaction_timestamp"] is None and got["c"]["transaction_type"] == " payment "


def test_message_round_trip_law(spark, sf001):
    import pyarrow.parquet as pq

    src = pq.read_table(f"{sf001}/txn_history.parquet").to_pylist()
    fields = list(history.tables.RECORD_FIELDS)
    want = Counter(tuple(r[f] for f in fields) for r in src if all(r[f] is not None for f in fields))
    got = Counter(tuple(r) for r in history.message_roundtrip(spark, sf001).collect())
    assert got == want


def test_approx_quantiles_are_present_and_close(spark, sf001):
    import pyarrow.parquet as pq

    src = pq.read_table(f"{sf001}/txn_history.parquet").to_pylist()
    by_type = {}
    for r in src:
        if r["transaction_amount"] is not None:
            by_type.setdefault(r["transaction_type"], []).append(r["transaction_amount"])
    for r in history.approx_amount_quantiles_by_type(spark, sf001).collect():
        values = sorted(by_type[r["transaction_type"]])
        n = len(values)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_event_time_rejects_and_thresholds(spark, sf001):
    got = history.event_time_rejects(spark, sf001).collect()
    issues = {r["issue"]: r["rows"] for r in history.validate_history_rows(spark, sf001).collect()}
    assert sum(r["source"] == "history" for r in got) == issues["bad_timestamp"]
    with pytest.raises(ValueError):
        history.check_history_thresholds(history.validate_history_rows(spark, sf001), {"repeated_row": 0})


def test_features_without_spread(spark, tmp_path):
    rows = [(f"t{k}", f"2026-03-03 10:{k:02d}:00", f"s{k}", "r", "x", "ok", float(a)) for k, a in enumerate([10, 12, 9000, 9100])]
    names = "transaction_id string, transaction_timestamp string, sender_account string, receiver_account string, transaction_type string, transaction_status string, transaction_amount double"
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "txn_history.parquet"))
    centres = [("baseline", 0, "normal", 1.0, 100.0, 0.0, 1.0, 1.0, 1.0), ("baseline", 1, "fraud", 2.0, 8000.0, 1.0, 1.0, 1.0, 1.0)]
    names = "model_name string, cluster int, role string, centre_count double, centre_amount double, centre_failed double, sigma_count double, sigma_amount double, sigma_failed double"
    spark.createDataFrame(centres, names).write.parquet(str(tmp_path / "kmeans_centres.parquet"))
    got = history.refine_centres_lloyd(spark, str(tmp_path)).orderBy("cluster").collect()
    assert [(r["centre_count"], round(r["centre_amount"], 6), r["centre_failed"], r["points"]) for r in got] == [(0, 11, 0, 2), (0, 9050, 0, 2)]


def test_deviation_of_constant_amounts(spark):
    rows = spark.range(10_000).select(F.lit(1000).alias("w"), F.lit(5000.1).alias("x"), (F.col("id") % 2).cast("double").alias("y"))
    constant, halves = T.weighted_scales(rows, "w", ("x", "y"))
    assert constant == 0 and abs(halves - 0.5) < 1e-6

"""Retraining with a release record, and drift between two distributions."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from txnwatch.operators import training as T
from txnwatch.operators import windows as W
from txnwatch.plans import release, topic
from txnwatch.plans.reference_sql import SQL_DIR, reference_sql
from txnwatch.settings import DEFAULTS

FEATURE_ROWS = (SQL_DIR / "training_feature_rows.sql.part").read_text()


def test_retrained_model_is_released_and_scores(spark, sf001, tmp_path):
    path = str(tmp_path / "releases")
    old, new = release.retrain_and_release_model(spark, sf001, path=path).orderBy("model").collect()
    assert (old.model, new.model) == ("baseline", "candidate")
    assert old[1:3] == new[1:3] and old.released != new.released
    assert new.released == (new.silhouette is not None and (old.silhouette is None or new.silhouette > old.silhouette))

    # The figures of the model in use, from its clusters of the last day's windows.
    con = duck(sf001)
    rows = con.execute(f"""
        WITH {FEATURE_ROWS},
        split AS (SELECT *, window_start::DATE = (SELECT max(window_start::DATE) FROM assigned) AS last FROM assigned)
        SELECT count(*) FILTER (WHERE NOT last), count(*) FILTER (WHERE last),
               count(*) FILTER (WHERE last AND cluster IN (SELECT cluster FROM baseline WHERE role = 'fraud')) FROM split
    """).fetchone()
    assert (old.training_transactions, old.test_transactions, old.flagged) == rows

    model = release.released_model(spark, path)
    assert model.name == ("candidate" if new.released else "baseline")
    windows = W.window_features(topic.deduplicated(spark, sf001), 60)
    assert windows.where(model.is_fraud(*(windows[c] for c in T.FEATURE_COLUMNS)).isNull()).count() == 0


def test_faulty_extract_stops_the_run(spark, sf001, tmp_path):
    with pytest.raises(ValueError, match="null_amount"):
        release.retrain_and_release_model(spark, sf001, DEFAULTS.with_(issue_limits={"null_amount": 0}), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_weighted_windows_train_like_repeated_rows(spark):
    dice = random.Random(4)
    rows = [(n, n * dice.uniform(8, 12), 0) for n in (1, 1, 2, 1, 2, 1)] + [(9, dice.uniform(900, 950), 3) for _ in range(3)]
    schema = f"{W.COUNT} long, {W.AMOUNT} double, {W.FAILED} long"
    windows = spark.createDataFrame(rows, schema)
    model = release.train_on_windows(windows)
    repeated = spark.createDataFrame([r for r in rows for _ in range(r[0])], schema)
    assert model.scales == pytest.approx(T.fit_scales(repeated))
    means = [tuple(sum(r[0] * r[j] for r in group) / sum(r[0] for r in group) for j in range(3)) for group in (rows[:6], rows[6:])]
    by_size = sorted(zip(model.centres, model.roles))
    assert [c for c, _ in by_size] == [pytest.approx(m) for m in means]
    assert [r for _, r in by_size] == ["fraud", "normal"]
    assert release.train_on_windows(windows.limit(0)) is None


def test_largest_gap(spark):
    dice = random.Random(7)
    draw = lambda shift: dice.choice([round(dice.gauss(shift, 50), 2), dice.randrange(4), -1e15, 1e300])
    left, right = [draw(0) for _ in range(300)], [draw(9) for _ in range(200)]
    rows = [("f", float(x), 1, 0) for x in left] + [("f", float(x), 0, 1) for x in right] + [("one side", 1.0, 1, 0)]
    schema = "feature string, value double, left_rows long, right_rows long"
    got = {r.feature: r.max_gap for r in release.largest_gap(spark.createDataFrame(rows, schema), ["feature"]).collect()}
    share = lambda side, x: sum(y <= x for y in side) / len(side)
    assert got == {"f": pytest.approx(max(abs(share(left, x) - share(right, x)) for x in left + right)), "one side": None}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feature_drift_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = duck(folder).execute(reference_sql()["feature_drift"]).fetchall()
    assert_same_rows(release.feature_drift(spark, folder), expected, key_columns=1)

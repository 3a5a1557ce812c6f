"""Totals of a key's past and the next later time, against plain loops over small invented rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck
from txnwatch.operators.timeline import next_time, previous_time, totals_before
from txnwatch.plans import review
from txnwatch.plans.reference_sql import reference_sql

SECOND = 1_000_000


@pytest.mark.parametrize("seconds", [60, 300])
def test_totals_before(spark, seconds):
    dice = random.Random(seconds)
    # One busy key, ties in time, times on slot borders and before 1970, null keys and times.
    times = [dice.choice([dice.randrange(-400, 900) * SECOND, dice.randrange(-7, 15) * 60 * SECOND, dice.randrange(900 * SECOND)]) for _ in range(400)]
    rows = [(k, dice.choice(["busy"] * 6 + ["a", "b", None]), t if dice.random() < 0.95 else None, dice.choice([1, 7, None])) for k, t in enumerate(times)]
    events = spark.createDataFrame(rows, "id int, account string, ts long, amount int")
    probes = events.where("id % 3 = 0")
    got = totals_before(events, probes, ["account"], "id", seconds, {"n": F.lit(1), "amount": F.col("amount")})
    wanted = {}
    for k, account, t, _ in rows:
        if k % 3 == 0 and account is not None and t is not None:
            past = [r for r in rows if r[1] == account and r[2] is not None and t - seconds * SECOND <= r[2] < t]
            wanted[k] = (len(past), sum(r[3] or 0 for r in past))
    assert {r.id: (r.n or 0, r.amount or 0) for r in got.collect()} == wanted
    assert len(set(wanted.values())) > 20
    with pytest.raises(ValueError):
        totals_before(events, probes, ["account"], "id", 90, {"n": F.lit(1)})


def test_next_and_previous_time(spark):
    dice = random.Random(2)
    times = sorted({dice.randrange(0, 3600) * SECOND for _ in range(40)})
    asked = [(k, dice.choice([*times, None, -5, 3601 * SECOND, *(dice.randrange(3600 * SECOND) for _ in range(40))])) for k in range(300)]
    marks = spark.createDataFrame([(t,) for t in times], "ts long")
    got = {r.id: r.found for r in next_time(spark.createDataFrame(asked, "id int, ts long"), marks, "found").collect()}
    assert got == {k: None if t is None else min((x for x in times if x >= t), default=None) for k, t in asked}
    before = {r.ts: r.before for r in previous_time(marks, "before").collect()}
    assert before == dict(zip(times, [None, *times]))
    assert next_time(spark.createDataFrame(asked, "id int, ts long"), marks.limit(0), "found").where("found is not null").count() == 0


@pytest.mark.parametrize("name", ["alert_review_list", "scorer_batch_latency"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reviews_match_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    expected = duck(folder).execute(reference_sql()[name]).fetchall()
    assert_same_rows(getattr(review, name)(spark, folder), expected, key_columns=1)

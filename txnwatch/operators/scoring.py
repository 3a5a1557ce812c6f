"""Scoring windows and transactions with two-cluster models.

A frozen model is a handful of rows (one per cluster) holding each centre and
a per-feature scale in raw units.  It is read once into the driver - its size
is checked first - and turned into a column expression, so scoring is a
projection inside whole-stage code generation: no join, no shuffle, no UDF.

A window's features (count, total amount, failed count) go to the cluster with
the smallest sum of ((x - centre) / scale)^2, ties to the lower cluster number;
a feature whose scale is 0 adds nothing.  The verdict comes from the cluster's
role, never from its number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.operators import windows as W
from txnwatch.settings import DEFAULTS, Settings

FRAUD = "fraud"
NORMAL = "normal"


@dataclass(frozen=True)
class FrozenModel:
    """Cluster centres and feature scales in raw units."""

    name: str
    clusters: tuple[int, ...]
    roles: tuple[str, ...]
    centres: tuple[tuple[float, float, float], ...]
    scales: tuple[float, float, float]

    @property
    def fraud_clusters(self) -> tuple[int, ...]:
        return tuple(c for c, r in zip(self.clusters, self.roles) if r == FRAUD)

    def role_of(self, cluster: int) -> str:
        return self.roles[self.clusters.index(cluster)]

    def distance(self, index: int, count: Column, amount: Column, failed: Column) -> Column:
        terms = []
        for x, centre, scale in zip((count, amount, failed), self.centres[index], self.scales):
            if scale == 0:
                continue
            z = (x.cast("double") - F.lit(float(centre))) / F.lit(float(scale))
            terms.append(z * z)
        if not terms:
            return F.lit(0.0)
        return reduce(lambda a, b: a + b, terms)

    def assign(self, count: Column, amount: Column, failed: Column) -> Column:
        """Cluster number of the nearest centre; null when a feature is null."""
        candidates = [
            F.struct(self.distance(i, count, amount, failed).alias("d"), F.lit(c).alias("c"))
            for i, c in enumerate(self.clusters)
        ]
        nearest = F.array_min(F.array(*candidates)).getField("c")
        known = count.isNotNull() & amount.isNotNull() & failed.isNotNull()
        return F.when(known, nearest)

    def is_fraud(self, count: Column, amount: Column, failed: Column) -> Column:
        """True when the nearest cluster's role is fraud; null when a feature is null."""
        return self.cluster_is_fraud(self.assign(count, amount, failed))

    def cluster_is_fraud(self, cluster: Column) -> Column:
        fraud = self.fraud_clusters
        if not fraud:
            return F.when(cluster.isNotNull(), F.lit(False))
        return cluster.isin(*[F.lit(c) for c in fraud])

    def role(self, cluster: Column) -> Column:
        expr = None
        for c, r in zip(self.clusters, self.roles):
            expr = F.when(cluster == c, F.lit(r)) if expr is None else expr.when(cluster == c, F.lit(r))
        return expr


def load_frozen_models(centres: DataFrame, settings: Settings = DEFAULTS) -> dict[str, FrozenModel]:
    """Read a centres table (model_name, cluster, role, centre_*, sigma_*) into the driver.

    The read is bounded: more than ``settings.max_model_rows`` rows is an error,
    since a model has one row per cluster.  Copies of a (model, cluster) row
    are read once.
    """
    limit = settings.max_model_rows
    rows = (
        centres.select(
            "model_name",
            "cluster",
            "role",
            "centre_count",
            "centre_amount",
            "centre_failed",
            "sigma_count",
            "sigma_amount",
            "sigma_failed",
        )
        .dropDuplicates(["model_name", "cluster"])
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(f"centres table holds more than {limit} rows; not a frozen model table")
    by_model: dict[str, list] = {}
    for row in rows:
        by_model.setdefault(row["model_name"], []).append(row)
    models = {}
    for name, members in by_model.items():
        members.sort(key=lambda r: r["cluster"])
        first = members[0]
        models[name] = FrozenModel(
            name=name,
            clusters=tuple(int(r["cluster"]) for r in members),
            roles=tuple(r["role"] for r in members),
            centres=tuple(
                (float(r["centre_count"]), float(r["centre_amount"]), float(r["centre_failed"]))
                for r in members
            ),
            scales=(float(first["sigma_count"]), float(first["sigma_amount"]), float(first["sigma_failed"])),
        )
    return models


def load_model(centres: DataFrame, name: str, settings: Settings = DEFAULTS) -> FrozenModel:
    models = load_frozen_models(centres.where(F.col("model_name") == name), settings)
    if name not in models:
        raise KeyError(f"no model named {name!r} in the centres table")
    return models[name]


def score_windows(window_df: DataFrame, models: list[FrozenModel]) -> DataFrame:
    """One row per (model, window): cluster and verdict, computed in one pass.

    The models are unrolled into an array of per-model results and exploded,
    so the windows are read once whatever the number of models.
    """
    feats = [F.col(W.COUNT), F.col(W.AMOUNT), F.col(W.FAILED)]
    per_model = []
    for m in models:
        cluster = m.assign(*feats)
        per_model.append(
            F.struct(
                F.lit(m.name).alias("model_name"),
                cluster.alias("cluster"),
                m.cluster_is_fraud(cluster).alias("is_fraud"),
            )
        )
    base = [c for c in window_df.columns]
    return window_df.select(*base, F.inline(F.array(*per_model)))


def scored_buckets(
    tx: DataFrame, models: dict[str, FrozenModel], size_seconds: int, slide_seconds: int
) -> DataFrame:
    """Per (sender, bucket) totals with each model's verdict on the bucket's windows.

    Every transaction of a sender in one slide-wide bucket lies in the same k
    windows, so it shares their verdicts.  For each ``alias -> model`` the
    output has ``_<alias>_fraud_<i>`` (verdict of the window starting i slides
    before the bucket) and ``_<alias>_flagged`` (how many of the k are fraud),
    next to the bucket totals of ``windows.bucket_totals``.
    """
    k = W.windows_per_row(size_seconds, slide_seconds)
    timed = W.with_bucket(tx.filter(F.col(W.TS).isNotNull()), slide_seconds)
    wins = W.bucket_windows(W.bucket_totals(timed), size_seconds, slide_seconds)
    cols = [F.col(c) for c in wins.columns]
    for alias, model in models.items():
        flags = [
            F.coalesce(
                model.is_fraud(F.col(f"_count_{i}"), F.col(f"_amount_{i}"), F.col(f"_failed_{i}")),
                F.lit(False),
            )
            for i in range(k)
        ]
        cols += [flag.alias(f"_{alias}_fraud_{i}") for i, flag in enumerate(flags)]
        cols.append(reduce(lambda a, b: a + b, [f.cast("int") for f in flags]).alias(f"_{alias}_flagged"))
    return wins.select(*cols)


def transaction_verdicts(
    tx: DataFrame, model: FrozenModel, size_seconds: int, slide_seconds: int
) -> DataFrame:
    """Each transaction with the number of its windows scored fraud.

    Adds ``windows_flagged`` (0..k) and ``is_fraud`` (any window fraud) to the
    columns of ``tx``; rows without an event time are dropped.  The verdicts
    are computed per (sender, bucket) and reach the rows by one equi-join.
    """
    timed = W.with_bucket(tx.filter(F.col(W.TS).isNotNull()), slide_seconds)
    buckets = scored_buckets(tx, {"m": model}, size_seconds, slide_seconds)
    verdict = buckets.select(W.SENDER, "_bucket", F.col("_m_flagged").alias("windows_flagged"))
    joined = W.join_buckets(timed, verdict)
    return joined.drop("_bucket").withColumn("is_fraud", F.col("windows_flagged") > 0)

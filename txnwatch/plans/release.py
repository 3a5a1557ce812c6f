"""Retraining the model, choosing the better one, and watching when its inputs drift."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.functions.eventtime import clock_literal
from txnwatch.operators import training as T
from txnwatch.operators import windows as W
from txnwatch.operators.scoring import FRAUD, NORMAL, FrozenModel, load_model
from txnwatch.plans.common import deduplicated, frozen_model
from txnwatch.plans.history import check_history_thresholds, history_transactions, validate_history_rows
from txnwatch.session import new_run_dir, stage
from txnwatch.settings import DEFAULTS, Settings

CANDIDATE = "candidate"
_RELEASES = "released_at timestamp, model_name string, centres_path string"
_REPORT = "model string, training_transactions long, test_transactions long, flagged long, silhouette double, released boolean"


def training_windows(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Sender windows of the extract that have an amount; a window of n transactions stands for n training rows."""
    windows = W.window_features(history_transactions(spark, folder), settings.training_window)
    return windows.where(F.col(W.AMOUNT).isNotNull())


def _points(windows: DataFrame, scales: tuple) -> DataFrame:
    return windows.withColumns({f"_s{i}": F.coalesce(x, F.lit(0.0)) for i, x in enumerate(T.scaled_columns(scales))})


def train_on_windows(windows: DataFrame, name: str = CANDIDATE, k: int = 2, seed: int = 1) -> FrozenModel | None:
    """K-means on scaled window features, each window weighted by its transactions; None without any window.

    The smaller cluster is taken for fraud, on a tie the one that lies further out.
    """
    if windows.isEmpty():
        return None
    scales = tuple(s or 0.0 for s in T.weighted_scales(windows, W.COUNT))
    points = _points(windows, scales).select(array_to_vector(F.array("_s0", "_s1", "_s2")).alias("features"), F.col(W.COUNT).cast("double").alias("weight"))
    fitted = KMeans(k=k, seed=seed, maxIter=20, tol=1e-4, weightCol="weight").fit(points)
    centres = [tuple(float(x) for x in c) for c in fitted.clusterCenters()]
    sizes = {r.prediction: r.n for r in fitted.transform(points).groupBy("prediction").agg(F.sum("weight").alias("n")).collect()}
    fraud = min(range(len(centres)), key=lambda c: (sizes.get(c, 0), -sum(x * x for x in centres[c]), c))
    return FrozenModel(
        name=name,
        clusters=tuple(range(len(centres))),
        roles=tuple(FRAUD if c == fraud else NORMAL for c in range(len(centres))),
        centres=tuple(tuple(x * s for x, s in zip(c, scales)) for c in centres),
        scales=scales,
    )


def release(spark: SparkSession, model: FrozenModel, path: str, settings: Settings = DEFAULTS) -> None:
    """Record that ``model`` is the one to score with from the run's clock on."""
    saved = save_model(spark, model, path)
    record = spark.range(1).select(clock_literal(settings.clock_micros), F.lit(model.name), F.lit(saved)).toDF("released_at", "model_name", "centres_path")
    record.coalesce(1).write.mode("append").parquet(f"{path}/releases")


def save_model(spark: SparkSession, model: FrozenModel, path: str) -> str:
    """Write centres, scales and roles below ``path``; returns the new folder."""
    saved = f"{path}/{new_run_dir(spark, model.name).rsplit('/', 1)[1]}"
    T.centres_frame(spark, model).coalesce(1).write.parquet(saved)
    return saved


def released_model(spark: SparkSession, path: str, settings: Settings = DEFAULTS) -> FrozenModel:
    """The model that was released last; any scoring job takes it."""
    last = spark.read.schema(_RELEASES).parquet(f"{path}/releases").orderBy(F.desc("released_at")).first()
    return load_model(spark.read.schema(T.CENTRES_SCHEMA).parquet(last.centres_path), last.model_name, settings)


def retrain_and_release_model(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, path: str | None = None) -> DataFrame:
    """Train on all days of the extract but the last, compare with the model in use on that day, and release the better one.

    Better is the one whose clusters are further apart (silhouette); the model in use stays on a tie.  Training doesn't start if the extract
    has more faulty rows than ``settings.issue_limits`` allow.  The candidate and the release are written below ``path``.
    """
    if settings.issue_limits:
        check_history_thresholds(validate_history_rows(spark, folder), settings.issue_limits)
    path = path or new_run_dir(spark, "model-releases")
    windows = stage(spark, training_windows(spark, folder, settings).withColumn("day", F.to_date("window_start")), "training-windows")
    last_day = windows.agg(F.max("day")).first()[0]
    test, rest = windows.where(F.col("day") == F.lit(last_day)), windows.where(F.col("day") < F.lit(last_day))
    scales = tuple(s or 0.0 for s in T.weighted_scales(rest, W.COUNT))

    def weight(rows: DataFrame) -> int:
        return rows.agg(F.coalesce(F.sum(W.COUNT), F.lit(0))).first()[0]

    def judge(model: FrozenModel | None) -> tuple[int, float | None]:
        if model is None:
            return 0, None
        cluster = model.assign(F.col(W.COUNT), F.col(W.AMOUNT), F.col(W.FAILED))
        assigned = _points(test, scales).withColumn("cluster", cluster)
        apart = T.silhouette(assigned, ["_s0", "_s1", "_s2"], weight=W.COUNT).first()["silhouette"]
        return weight(assigned.where(model.cluster_is_fraud(F.col("cluster")))), apart

    models = {settings.model_name: frozen_model(spark, folder, settings), CANDIDATE: train_on_windows(rest)}
    judged = {name: judge(model) for name, model in models.items()}
    old, new = (judged[name][1] for name in (settings.model_name, CANDIDATE))
    chosen = CANDIDATE if new is not None and (old is None or new > old) else settings.model_name
    if models[CANDIDATE] and chosen != CANDIDATE:
        save_model(spark, models[CANDIDATE], path)
    release(spark, models[chosen], path, settings)
    sizes = weight(rest), weight(test)
    return spark.createDataFrame([(name, *sizes, *judged[name], name == chosen) for name in models], _REPORT)


# ---------------------------------------------------------------- drift


def _value_range(x: Column) -> Column:
    """A whole number that never falls as ``x`` rises; values within about one percent of each other share it."""
    size = F.floor(F.log2(F.least(F.abs(x), F.lit(1e300)) + 1) * 64).cast("long")
    return F.when(x.isNull() | F.isnan(x), F.lit(1 << 20)).when(x < 0, -size).otherwise(size)


def largest_gap(values: DataFrame, keys: list[str]) -> DataFrame:
    """The largest difference between two cumulative distributions, for each of ``keys``.

    ``values`` holds ``value`` and how many rows of each side have it (``left_rows``, ``right_rows``).  Returns the ``keys`` and ``max_gap``, null
    when a side is empty.  Running counts are taken within narrow ranges of values, and over one row for each range, so no task sorts a
    whole side.
    """
    sides = ["left_rows", "right_rows"]
    counts = values.groupBy(*keys, "value").agg(*[F.sum(s).alias(s) for s in sides]).withColumn("_range", _value_range(F.col("value")))
    ranges = counts.groupBy(*keys, "_range").agg(*[F.sum(s).alias(f"_in_{s}") for s in sides])
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*keys)
    ranges = ranges.select(
        *keys, "_range",
        *[F.coalesce(F.sum(f"_in_{s}").over(lower), F.lit(0)).alias(f"_before_{s}") for s in sides],
        *[F.sum(f"_in_{s}").over(everything).alias(f"_all_{s}") for s in sides],
    )
    upto = Window.partitionBy(*keys, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.select(*keys, "_range", *[F.sum(s).over(upto).alias(s) for s in sides])
    share = [F.try_divide(F.col(f"_before_{s}") + F.col(s), F.col(f"_all_{s}")) for s in sides]
    return counts.join(ranges, [*keys, "_range"]).groupBy(*keys).agg(F.max(F.abs(share[0] - share[1])).alias("max_gap"))


def feature_drift(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """How far the model's inputs on the topic are from those it was trained on.

    For each feature: rows and mean on both sides, and the largest gap between their cumulative distributions (0 to 1).
    """
    topic = W.window_features(deduplicated(spark, folder), settings.training_window)
    weights = {"training": training_windows(spark, folder, settings), "topic": topic}
    sides = None
    for side, windows in weights.items():
        rows = windows.select(
            F.round(F.col(W.AMOUNT), 2).alias(W.AMOUNT), F.col(W.COUNT).cast("double").alias(W.COUNT), F.col(W.FAILED).cast("double").alias(W.FAILED),
            *[(F.col(W.COUNT) if s == side else F.lit(0).cast("long")).alias(f"{s}_rows") for s in weights],
        )
        sides = rows if sides is None else sides.unionByName(rows)
    named = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in T.FEATURE_COLUMNS]))
    counts = ["training_rows", "topic_rows"]
    values = stage(spark, sides.select(*counts, named).groupBy("feature", "value").agg(*[F.sum(c).alias(c) for c in counts]), "feature-values")

    gaps = largest_gap(values.withColumnsRenamed(dict(zip(counts, ["left_rows", "right_rows"]))), ["feature"])
    means = [F.try_divide(F.sum(F.when(F.col(c) > 0, F.col(c) * F.col("value"))), F.sum(c)).alias(c.replace("rows", "mean")) for c in counts]
    sums = values.groupBy("feature").agg(*[F.sum(c).alias(c) for c in counts], *means)
    features = spark.createDataFrame([(c,) for c in T.FEATURE_COLUMNS], "feature string")
    return features.join(sums, "feature", "left").join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "training_mean", "topic_mean", "max_gap"
    )

"""Jobs over the training extract: features, scaling, clustering and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from txnwatch.functions.eventtime import FAILED_STATUS, parse_event_time
from txnwatch.functions import wire
from txnwatch.operators import scoring as S
from txnwatch.operators import training as T
from txnwatch.operators import windows as W
from txnwatch.operators.decode import BAD_TIMESTAMP
from txnwatch.operators.publish import encode_messages
from txnwatch.plans.common import deduplicated, frozen_model, inspected_messages
from txnwatch.session import ensure_checkpoint_dir, new_run_dir, stage
from txnwatch.settings import DEFAULTS, Settings
from txnwatch.sources import tables
from txnwatch.sources.csv_extract import read_history_csv, typed_history

# Transaction types and statuses the producer emits; anything else is non-canonical.
CANONICAL_TYPES = ("transfer", "payment", "deposit", "purchase", "donation")
CANONICAL_STATUSES = ("completed", "failed")

STRING_FIELDS = (
    "transaction_id",
    "transaction_timestamp",
    "sender_account",
    "receiver_account",
    "transaction_type",
    "transaction_status",
)


def history_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with the event time parsed and the failure flag; repeats kept."""
    return typed_history(tables.history(spark, folder))


def csv_history_scan(spark: SparkSession, csv_path: str) -> DataFrame:
    """The training extract as the training job receives it: CSV, header, declared schema."""
    return read_history_csv(spark, csv_path)


def features_tumbling(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Sender features over one-minute tumbling windows of the extract, with sorted ids."""
    return W.window_features(history_transactions(spark, folder), settings.training_window, with_ids=True)


def features_hourly_sliding(
    spark: SparkSession, folder: str, size_seconds: int = 3600, slide_seconds: int = 900
) -> DataFrame:
    """Sender features with window size and slide as parameters (default 1 h every 15 min)."""
    return W.window_features(history_transactions(spark, folder), size_seconds, slide_seconds)


def _feature_rows(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    return T.feature_rows(history_transactions(spark, folder), settings.training_window)


def feature_scale_statistics(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Sample standard deviation of each feature over the per-transaction training rows."""
    return T.scale_statistics(_feature_rows(spark, folder, settings))


def scaled_features(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Assembled and scaled feature vectors, the input the clustering model is fitted on."""
    rows = _feature_rows(spark, folder, settings)
    return T.scaled_vectors(rows, T.fit_scales(rows))


def _assigned_windows(spark: SparkSession, folder: str, settings: Settings) -> tuple[DataFrame, S.FrozenModel]:
    """Tumbling windows with a window amount, each assigned to a cluster of the frozen model.

    Every training row of a window carries the same features, so counts over
    training rows are sums of the window counts: no join back to rows.
    """
    model = frozen_model(spark, folder, settings)
    windows = W.window_features(history_transactions(spark, folder), settings.training_window)
    windows = windows.filter(F.col(W.AMOUNT).isNotNull())
    cluster = model.assign(F.col(W.COUNT), F.col(W.AMOUNT), F.col(W.FAILED))
    return windows.withColumn("cluster", cluster.cast("int")), model


def cluster_distribution(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Training rows per cluster of the frozen model, with share and role."""
    windows, model = _assigned_windows(spark, folder, settings)
    shares = T.cluster_shares(windows, weight=W.COUNT)
    return shares.select(
        "cluster", model.role(F.col("cluster")).alias("role"), "transactions", "percentage"
    )


def cluster_points(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Distinct feature points with their cluster and multiplicity (the 3-D scatter data)."""
    windows, _ = _assigned_windows(spark, folder, settings)
    return windows.groupBy(
        W.COUNT, F.round(W.AMOUNT, 2).alias(W.AMOUNT), W.FAILED, "cluster"
    ).agg(F.sum(W.COUNT).cast("long").alias("transactions"))


def silhouette_frozen(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Silhouette of the scaled training rows under the frozen model's assignments.

    All training rows of a window are the same point, so the scales, the
    per-cluster moments and the mean score are taken over windows weighted
    by their count; the windows are kept for the three passes and the
    one-row result is returned.
    """
    windows, _ = _assigned_windows(spark, folder, settings)
    rows = windows.select("cluster", *T.FEATURE_COLUMNS).persist()
    try:
        sds = T.weighted_scales(rows, W.COUNT)
        points = rows.select("cluster", F.col(W.COUNT).alias("_weight"), *T.scaled_columns(sds))
        result = T.silhouette(points, ["_s0", "_s1", "_s2"], weight="_weight").collect()
    finally:
        rows.unpersist()
    schema = StructType([StructField("silhouette", DoubleType()), StructField("points", LongType())])
    return spark.createDataFrame([tuple(r) for r in result], schema)


def refine_centres_lloyd(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS, max_iter: int = 20, tol: float = 1e-4
) -> DataFrame:
    """Lloyd iterations on the scaled training rows from the frozen model's centres.

    The rows of one tumbling window are the same point, so each iteration runs
    over the windows, weighted by their count (checkpointed once).
    """
    ensure_checkpoint_dir(spark)
    model = frozen_model(spark, folder, settings)
    windows = W.window_features(history_transactions(spark, folder), settings.training_window)
    windows = windows.filter(F.col(W.AMOUNT).isNotNull()).select(*T.FEATURE_COLUMNS).checkpoint(eager=True)
    # A feature without spread is 0 in every point, and so in every centre.
    sds = [sd or 0.0 for sd in T.weighted_scales(windows, W.COUNT)]
    points = windows.select(F.col(W.COUNT).alias("_weight"), *T.scaled_columns(sds))
    start = [tuple(c / s if s else 0.0 for c, s in zip(centre, sds)) for centre in model.centres]
    result = T.lloyd(points, ["_s0", "_s1", "_s2"], start, max_iter, tol, weight="_weight")
    out = [
        (int(cluster), *(x * s for x, s in zip(centre, sds)), int(n), int(result.iterations))
        for cluster, centre, n in zip(model.clusters, result.centres, result.points)
    ]
    schema = StructType(
        [
            StructField("cluster", IntegerType()),
            StructField("centre_count", DoubleType()),
            StructField("centre_amount", DoubleType()),
            StructField("centre_failed", DoubleType()),
            StructField("points", LongType()),
            StructField("iterations", IntegerType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def train_model(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, path: str | None = None):
    """Fit the scaler and two-cluster k-means on the extract and save them with the fraud cluster.

    An extract with more faulty rows than ``settings.issue_limits`` allow raises an error instead.
    Returns (trained model, checkpointed feature rows, save path).
    """
    if settings.issue_limits:
        check_history_thresholds(validate_history_rows(spark, folder), settings.issue_limits)
    ensure_checkpoint_dir(spark)
    rows = _feature_rows(spark, folder, settings).checkpoint(eager=True)
    trained = T.train(rows)
    path = path or new_run_dir(spark, "kmeans-model")
    T.save(trained, path)
    return trained, rows, path


def train_cluster_model(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Train, save, and report cluster sizes, shares, roles, raw centres and silhouette."""
    trained, rows, _ = train_model(spark, folder, settings)
    frozen = trained.frozen()
    points = T.scaled_array_columns(trained.pipeline.transform(rows)).withColumn(
        "cluster", F.col("prediction").cast("int")
    )
    sil = T.silhouette(points.select("cluster", "_s0", "_s1", "_s2"), ["_s0", "_s1", "_s2"]).first()["silhouette"]
    shares = T.cluster_shares(points)
    centre = {c: frozen.centres[i] for i, c in enumerate(frozen.clusters)}
    centre_col = [
        _pick(F.col("cluster"), {c: v[j] for c, v in centre.items()}).alias(name)
        for j, name in enumerate(("centre_count", "centre_amount", "centre_failed"))
    ]
    return shares.select(
        "cluster",
        frozen.role(F.col("cluster")).alias("role"),
        "transactions",
        "percentage",
        *centre_col,
        F.lit(sil).cast("double").alias("silhouette"),
    )


def _pick(key, values: dict):
    expr = None
    for k, v in values.items():
        expr = F.when(key == k, F.lit(float(v))) if expr is None else expr.when(key == k, F.lit(float(v)))
    return expr


def score_with_trained_model(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Train and save on the extract, reload the saved model, and score the topic's transactions."""
    _, _, path = train_model(spark, folder, settings)
    model = T.load(spark, path).frozen()
    tx = stage(spark, deduplicated(spark, folder), "deduplicated-topic")
    verdicts = S.transaction_verdicts(tx, model, settings.scoring_window, settings.scoring_slide)
    return verdicts.select(
        "transaction_id", F.col("windows_flagged").cast("int").alias("windows_flagged"), "is_fraud"
    )


# ---------------------------------------------------------------- profiles and checks


def validate_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the nine data-quality issues of the extract (every issue listed).

    Identical lines share every issue, so rows are first grouped by all seven
    fields (nulls equal) - which also counts repeats - and the issue counts
    are weighted sums over the groups: one shuffle, partially aggregated.
    """
    raw = tables.history(spark, folder)
    groups = raw.groupBy(*tables.RECORD_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    c = {f: F.col(f) for f in tables.RECORD_FIELDS}
    ts_ok = parse_event_time(c["transaction_timestamp"]).isNotNull()
    issues = {
        "null_id": c["transaction_id"].isNull(),
        "bad_timestamp": ~F.coalesce(ts_ok, F.lit(False)),
        "null_amount": c["transaction_amount"].isNull(),
        "nonpositive_amount": F.coalesce(c["transaction_amount"] <= 0, F.lit(False)),
        "noncanonical_status": c["transaction_status"].isNotNull()
        & ~c["transaction_status"].isin(*CANONICAL_STATUSES),
        "noncanonical_type": c["transaction_type"].isNotNull() & ~c["transaction_type"].isin(*CANONICAL_TYPES),
        "self_transfer": F.coalesce(c["sender_account"] == c["receiver_account"], F.lit(False)),
        "untrimmed_text": _any([F.coalesce(c[f].rlike(r"^\s|\s$"), F.lit(False)) for f in STRING_FIELDS]),
    }
    sums = [F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long").alias(name) for name, cond in issues.items()]
    sums.append((F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated_row"))
    order = [
        "null_id",
        "repeated_row",
        "bad_timestamp",
        "null_amount",
        "nonpositive_amount",
        "noncanonical_status",
        "noncanonical_type",
        "self_transfer",
        "untrimmed_text",
    ]
    totals = groups.agg(*sums)
    pairs = F.array(*[F.struct(F.lit(n).alias("issue"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows")) for n in order])
    return totals.select(F.inline(pairs))


def check_history_thresholds(issue_counts: DataFrame, thresholds: dict[str, int]) -> None:
    """Stop a training run when an issue exceeds its configured threshold."""
    counts = {r["issue"]: r["rows"] for r in issue_counts.collect()}
    over = {k: counts.get(k, 0) for k, limit in thresholds.items() if counts.get(k, 0) > limit}
    if over:
        raise ValueError(f"training extract fails data-quality thresholds: {over}")


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def event_time_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """History rows and decoded topic records whose event time cannot be parsed."""
    raw = tables.history(spark, folder).select("transaction_id", "transaction_timestamp")
    hist = raw.filter(parse_event_time(F.col("transaction_timestamp")).isNull()).select(
        F.lit("history").alias("source"),
        "transaction_id",
        F.col("transaction_timestamp").alias("raw_value"),
    )
    topic = (
        inspected_messages(spark, folder, with_key=False, with_topic=False)
        .filter(F.col("reject_reason") == F.lit(BAD_TIMESTAMP))
        .select(F.lit("topic").alias("source"), "transaction_id", F.col("event_time_text").alias("raw_value"))
    )
    return hist.unionByName(topic)


def failure_flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw status values with their failure flag and row counts."""
    status = F.col("transaction_status")
    return (
        tables.read_table(spark, folder, tables.HISTORY, ["transaction_status"])
        .groupBy(status)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            status,
            F.when(status == F.lit(FAILED_STATUS), F.lit(1)).otherwise(F.lit(0)).alias("is_failed_transaction"),
            "rows",
        )
    )


def training_anomaly_profile(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per UTC event day: volume, large amounts, failures, burst windows and hot-sender share."""
    tx = history_transactions(spark, folder).filter(F.col("transaction_timestamp").isNotNull())
    day = F.to_date("transaction_timestamp")
    daily = tx.groupBy(day.alias("event_day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("transaction_amount") > 5000).alias("large_amount"),
        F.count_if(F.col("is_failed_transaction") == 1).alias("failed"),
    )
    senders = (
        tx.filter(F.col("sender_account").isNotNull())
        .groupBy(day.alias("event_day"), "sender_account")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("event_day")
        .agg(F.max("_n").alias("_hot"))
    )
    windows = W.window_features(tx, settings.training_window)
    bursts = (
        windows.filter(F.col(W.COUNT) >= 3)
        .groupBy(F.to_date("window_start").alias("event_day"))
        .agg(F.count(F.lit(1)).alias("burst_windows"), F.sum(W.COUNT).alias("burst_transactions"))
    )
    return (
        daily.join(senders, "event_day", "left")
        .join(bursts, "event_day", "left")
        .select(
            "event_day",
            "transactions",
            "large_amount",
            "failed",
            F.coalesce("burst_windows", F.lit(0)).cast("long").alias("burst_windows"),
            F.coalesce("burst_transactions", F.lit(0)).cast("long").alias("burst_transactions"),
            (F.coalesce("_hot", F.lit(0)) / F.col("transactions")).alias("hot_sender_share"),
        )
    )


def busiest_sender_windows(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, top: int = 20) -> DataFrame:
    """The busiest one-minute sender windows of the extract (a key-skew check)."""
    windows = W.window_features(history_transactions(spark, folder), settings.training_window)
    order = [F.col(W.COUNT).desc(), F.col("window_start").asc(), F.col("sender_account").asc_nulls_last()]
    best = windows.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "window_start",
        "sender_account",
        W.COUNT,
        W.AMOUNT,
    )


def approx_amount_quantiles_by_type(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount percentiles (50, 90, 99) per transaction type."""
    rows = tables.read_table(spark, folder, tables.HISTORY, ["transaction_type", "transaction_amount"])
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.filter(F.col("transaction_amount").isNotNull())
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("transaction_type", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


# ---------------------------------------------------------------- publishing


def publish_transaction_messages(spark: SparkSession, folder: str, schema_id: int = 1) -> DataFrame:
    """The extract's complete rows as framed topic messages, strings sent as stored."""
    return encode_messages(tables.history(spark, folder), schema_id)


def message_roundtrip(spark: SparkSession, folder: str, schema_id: int = 1) -> DataFrame:
    """Publish the extract's complete rows and decode them again (event time left as text)."""
    messages = publish_transaction_messages(spark, folder, schema_id)
    decoded = wire.decode_record(messages, "value")
    return decoded.filter("_rec_ok").select(*tables.RECORD_FIELDS)

"""Batch jobs over the transaction topic.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  They share one plan shape: decode the topic, keep the first
delivery of each transaction id, and - where a verdict is needed - score
per-(sender, 30 s bucket) totals, which every transaction of the bucket
shares.  Aggregate reports (metrics, hourly series, sender ranking, model
comparisons) are sums over those scored buckets and never join back to single
transactions; only per-transaction outputs do, with one equi-join.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.functions.eventtime import clock_literal
from txnwatch.functions.money import CENTS, sum_cents
from txnwatch.operators import metrics as M
from txnwatch.operators import scoring as S
from txnwatch.operators import windows as W
from txnwatch.operators.decode import quarantined, valid_transactions
from txnwatch.operators.dedup import DEDUP_COLUMNS, first_delivery
from txnwatch.plans.common import deduplicated, frozen_model, frozen_models, inspected_messages, valid_messages
from txnwatch.session import stage
from txnwatch.settings import DEFAULTS, Settings

HOUR_US = 3_600_000_000


def decode_transaction_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction rows of every valid topic message, repeats kept."""
    return valid_transactions(inspected_messages(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message that cannot become a transaction row, with its reason."""
    return quarantined(inspected_messages(spark, folder, with_key=False, with_topic=False))


def deduplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id, from the earliest delivery."""
    return deduplicated(spark, folder).select(*DEDUP_COLUMNS)


def features_sliding(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Sender features over the scorer's sliding windows, with the windows' sorted ids."""
    return W.window_features(
        deduplicated(spark, folder), settings.scoring_window, settings.scoring_slide, with_ids=True
    )


def transaction_window_features(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each transaction with the totals of every sliding window that contains it.

    The deduplicated topic feeds both the window totals and the join back, so it is staged once.
    """
    tx = stage(spark, deduplicated(spark, folder), "deduplicated-topic")
    return W.transaction_windows(tx, settings.scoring_window, settings.scoring_slide)


def _scored(spark: SparkSession, folder: str, settings: Settings, models: dict | None = None) -> DataFrame:
    models = models or {"m": frozen_model(spark, folder, settings)}
    return S.scored_buckets(
        deduplicated(spark, folder), models, settings.scoring_window, settings.scoring_slide
    )


def _verdicts(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    """Per-transaction verdicts.  The deduplicated transactions feed both the
    bucket scoring and the join back, so they are decoded once and staged."""
    model = frozen_model(spark, folder, settings)
    tx = stage(spark, deduplicated(spark, folder), "deduplicated-topic")
    return S.transaction_verdicts(tx, model, settings.scoring_window, settings.scoring_slide)


def flag_suspicious_transactions(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Verdict per deduplicated transaction: fraud windows among its sliding windows."""
    return _verdicts(spark, folder, settings).select(
        "transaction_id",
        "sender_account",
        "transaction_timestamp",
        "transaction_amount",
        F.col("windows_flagged").cast("int").alias("windows_flagged"),
        "is_fraud",
    )


def fraud_alerts_batch(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Alert rows for flagged transactions, all stamped with the run's one clock value."""
    return (
        _verdicts(spark, folder, settings)
        .filter("is_fraud")
        .select("transaction_id", clock_literal(settings.clock_micros).alias("alert_timestamp"))
    )


def _weighted(scored: DataFrame, alias: str = "m") -> DataFrame:
    return scored.select("_n", "_secs", "_cents", "_f", F.col(f"_{alias}_flagged").alias("windows_flagged"))


def batch_metrics_transaction_grain(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Metrics row for the topic as one batch, each transaction counted once."""
    return M.transaction_grain_metrics(_weighted(_scored(spark, folder, settings)), settings.clock_micros)


def batch_metrics_window_grain(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Metrics row counting each transaction once per window, amounts truncated to units."""
    k = W.windows_per_row(settings.scoring_window, settings.scoring_slide)
    return M.window_grain_metrics(_weighted(_scored(spark, folder, settings)), k, settings.clock_micros)


def score_windows_frozen(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every sliding sender window scored by every frozen model."""
    windows = W.window_features(deduplicated(spark, folder), settings.scoring_window, settings.scoring_slide)
    scored = S.score_windows(windows, frozen_models(spark, folder, settings))
    return scored.select(
        "model_name",
        "window_start",
        "sender_account",
        W.COUNT,
        W.AMOUNT,
        W.FAILED,
        F.col("cluster").cast("int").alias("cluster"),
        "is_fraud",
    )


def burst_windows_rule(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS, minimum: int = 3
) -> DataFrame:
    """Sliding windows with at least ``minimum`` transactions, next to the model's verdict."""
    windows = W.window_features(deduplicated(spark, folder), settings.scoring_window, settings.scoring_slide)
    model = frozen_model(spark, folder, settings)
    return windows.filter(F.col(W.COUNT) >= minimum).select(
        "window_start",
        "sender_account",
        W.COUNT,
        W.AMOUNT,
        model.is_fraud(F.col(W.COUNT), F.col(W.AMOUNT), F.col(W.FAILED)).alias("model_flagged"),
    )


def grain_disagreement(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Transactions per (sliding verdict, tumbling verdict) pair.

    A tumbling window of ``training_window`` seconds is the sliding window that
    starts on a multiple of it, so both verdicts come from the same scored
    buckets: no second windowing pass and no join.
    """
    size, slide = settings.scoring_window, settings.scoring_slide
    if settings.training_window != size:
        raise ValueError("tumbling and sliding windows must have the same size")
    k = W.windows_per_row(size, slide)
    scored = _scored(spark, folder, settings)
    size_us = size * 1_000_000
    tumbling = None
    for i in range(k):
        aligned = F.pmod(F.col(f"_start_{i}"), F.lit(size_us).cast("long")) == 0
        verdict = F.col(f"_m_fraud_{i}")
        tumbling = F.when(aligned, verdict) if tumbling is None else tumbling.when(aligned, verdict)
    return (
        scored.groupBy(
            (F.col("_m_flagged") > 0).alias("sliding_fraud"),
            tumbling.alias("tumbling_fraud"),
        )
        .agg(F.sum("_n").cast("long").alias("transactions"))
    )


def cross_model_agreement(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Transactions per (baseline verdict, strict verdict) pair, from one scoring pass."""
    models = {m.name: m for m in frozen_models(spark, folder, settings)}
    scored = _scored(spark, folder, settings, {"b": models["baseline"], "s": models["strict"]})
    return scored.groupBy(
        (F.col("_b_flagged") > 0).alias("baseline_fraud"),
        (F.col("_s_flagged") > 0).alias("strict_fraud"),
    ).agg(F.sum("_n").cast("long").alias("transactions"))


def sender_risk_ranking(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS, top: int = 100
) -> DataFrame:
    """Top senders by flagged transactions, then flagged value, then account."""
    scored = _scored(spark, folder, settings)
    fraud = F.col("_m_flagged") > 0
    per_sender = scored.groupBy("sender_account").agg(
        F.coalesce(F.sum(F.when(fraud, F.col("_n"))), F.lit(0)).cast("long").alias("flagged"),
        F.sum("_n").cast("long").alias("transactions"),
        F.coalesce(F.sum(F.when(fraud, F.col("_cents"))), F.lit(0)).cast(CENTS).alias("flagged_amount"),
    )
    return _top(
        per_sender.filter(F.col("flagged") > 0),
        [F.col("flagged").desc(), F.col("flagged_amount").desc(), F.col("sender_account").asc()],
        top,
    ).select("rank", "sender_account", "flagged", "transactions", "flagged_amount")


def _top(df: DataFrame, order: list, n: int) -> DataFrame:
    """Rows ranked 1..n by ``order``.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best n, one
    task merges them), so only n rows per task ever move; the rank is then
    numbered over those n rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def receiver_exposure(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, top: int = 50) -> DataFrame:
    """Top receiving accounts by the value of flagged transactions sent to them."""
    flagged = _verdicts(spark, folder, settings).filter("is_fraud")
    per_receiver = flagged.groupBy("receiver_account").agg(
        F.count(F.lit(1)).alias("flagged"),
        sum_cents(F.col("transaction_amount")).alias("flagged_amount"),
        F.count_distinct("sender_account").alias("distinct_senders"),
    )
    return _top(
        per_receiver, [F.col("flagged_amount").desc(), F.col("receiver_account").asc()], top
    ).select("rank", "receiver_account", "flagged", "flagged_amount", "distinct_senders")


def alert_incidents(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, gap_seconds: int = 60) -> DataFrame:
    """Flagged transactions of one sender, each at most ``gap_seconds`` after the one before, as one incident.

    Transactions within one slot of ``gap_seconds`` always belong together, so
    only one row per sender and slot is put in order.
    """
    gap = gap_seconds * 1_000_000
    slot = F.floor(F.unix_micros("transaction_timestamp") / gap)
    flagged = _verdicts(spark, folder, settings).filter("is_fraud")
    parts = flagged.groupBy("sender_account", slot.alias("slot"), "receiver_account").agg(
        F.min("transaction_timestamp").alias("first_event"),
        F.max("transaction_timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("transactions"),
        sum_cents(F.col("transaction_amount")).alias("total_amount"),
    )
    parts = stage(spark, parts, "flagged-slots")
    in_order = Window.partitionBy("sender_account").orderBy("slot")
    slots = parts.groupBy("sender_account", "slot").agg(F.min("first_event").alias("first"), F.max("last_event").alias("last"))
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = slots.withColumn("opens", F.coalesce(pause > gap, F.lit(True)).cast("long"))
    slots = slots.select("sender_account", "slot", F.sum("opens").over(in_order).alias("incident"))
    incidents = parts.join(slots, ["sender_account", "slot"]).groupBy("sender_account", "incident")
    return incidents.agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("transactions").alias("transactions"),
        F.count_distinct("receiver_account").alias("receivers"),
        F.sum("total_amount").cast(CENTS).alias("total_amount"),
    ).drop("incident")


def fraud_by_transaction_type(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag rate and value per transaction type as stored."""
    verdicts = _verdicts(spark, folder, settings)
    fraud = F.col("is_fraud")
    return verdicts.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(fraud).alias("flagged"),
        (F.lit(100.0) * F.count_if(fraud) / F.count(F.lit(1))).alias("flagged_pct"),
        sum_cents(F.col("transaction_amount")).alias("total_amount"),
        sum_cents(F.when(fraud, F.col("transaction_amount"))).alias("flagged_amount"),
    )


def alerts_by_hour(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Scored and flagged transactions per UTC event hour, from the scored buckets."""
    if HOUR_US % (settings.scoring_slide * 1_000_000):
        raise ValueError("the slide must divide an hour")
    scored = _scored(spark, folder, settings)
    fraud = F.col("_m_flagged") > 0
    hour = F.timestamp_micros(F.col("_bucket") - F.pmod(F.col("_bucket"), F.lit(HOUR_US).cast("long")))
    return scored.groupBy(hour.alias("event_hour")).agg(
        F.sum("_n").cast("long").alias("transactions"),
        F.coalesce(F.sum(F.when(fraud, F.col("_n"))), F.lit(0)).cast("long").alias("flagged"),
        F.coalesce(F.sum(F.when(fraud, F.col("_f"))), F.lit(0)).cast("long").alias("failed_flagged"),
        F.coalesce(F.sum(F.when(fraud, F.col("_cents"))), F.lit(0)).cast(CENTS).alias("flagged_amount"),
    )


def approx_distinct_senders_hourly(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """Exact transactions and HyperLogLog++ distinct senders per UTC event hour."""
    tx = deduplicated(spark, folder)
    return tx.groupBy(F.date_trunc("hour", "transaction_timestamp").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("sender_account", relative_sd).alias("active_senders"),
    )


# ---------------------------------------------------------------- source monitoring


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offsets, gaps, message and rejected counts, append times, event delay."""
    msgs = inspected_messages(spark, folder, with_key=False)
    valid = F.col("reject_reason").isNull()
    delay = (F.unix_micros("timestamp") - F.unix_micros("transaction_timestamp")) / F.lit(1_000_000.0)
    return (
        msgs.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count_if(~valid).alias("rejected"),
            F.min("timestamp").alias("first_append"),
            F.max("timestamp").alias("last_append"),
            F.max(F.when(valid, delay)).alias("max_event_delay_seconds"),
        )
        .select(
            "topic",
            "partition",
            "messages",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("offset_gaps"),
            "rejected",
            "first_append",
            "last_append",
            "max_event_delay_seconds",
        )
    )


def late_messages(valid: DataFrame, watermark_seconds: int, range_seconds: int = 1) -> DataFrame:
    """Valid messages behind the event-time watermark of everything delivered before them.

    Delivery order is (broker time, partition, offset).  The running maximum
    of event time is computed in two levels so no task sees the whole topic:
    per broker-time range (``range_seconds``) a running max over that range's
    messages, plus the max of all earlier ranges from a per-range summary.
    """
    range_us = range_seconds * 1_000_000
    broker = F.unix_micros("timestamp")
    rows = valid.withColumn("_range", broker - F.pmod(broker, F.lit(range_us).cast("long")))
    in_range = Window.partitionBy("_range")
    ordered = in_range.orderBy("timestamp", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1)
    # Both windows share one shuffle by range.
    rows = rows.select(
        "*",
        F.max("transaction_timestamp").over(ordered).alias("_seen"),
        F.max("transaction_timestamp").over(in_range).alias("_range_max"),
    )
    ranges = rows.groupBy("_range").agg(F.max("_range_max").alias("_range_max"))
    # One row per broker-time range: bounded by the time span, not by the messages.
    before = ranges.select(
        "_range",
        F.max("_range_max")
        .over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior_max"),
    )
    seen = rows.join(before, "_range")
    high = F.greatest(F.col("_seen"), F.col("_prior_max"))
    watermark = F.timestamp_micros(F.unix_micros(high) - F.lit(watermark_seconds * 1_000_000))
    late = seen.withColumn("watermark", watermark).filter(F.col("transaction_timestamp") < F.col("watermark"))
    return late.withColumn(
        "lateness_seconds",
        (F.unix_micros("watermark") - F.unix_micros("transaction_timestamp")) / F.lit(1_000_000.0),
    )


def late_message_report(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Topic transactions a stateful scorer with a 10-second watermark would drop as late."""
    valid = stage(spark, valid_messages(spark, folder), "valid-topic")
    late = late_messages(valid, settings.watermark_seconds)
    return late.select("partition", "offset", "transaction_id", "transaction_timestamp", "watermark", "lateness_seconds")


def topic_throughput_by_minute(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Messages per broker minute with valid, rejected, late and redelivered counts.

    Redelivered = valid messages that are not their id's first delivery, so
    per minute it is valid messages minus first deliveries; no message is
    joined back to its first delivery.
    """
    minute = F.date_trunc("minute", "timestamp").alias("append_minute")
    # Three aggregates read the decoded topic; decode it once.
    msgs = stage(spark, inspected_messages(spark, folder, with_key=False, with_topic=False), "inspected-topic")
    counts = msgs.groupBy(minute).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reject_reason").isNull()).alias("valid")
    )
    valid = valid_transactions(msgs, keep_broker_time=True)
    firsts = first_delivery(valid, keep_broker_time=True).groupBy(minute).agg(F.count(F.lit(1)).alias("_first"))
    late = late_messages(valid, settings.watermark_seconds).groupBy(minute).agg(F.count(F.lit(1)).alias("_late"))
    return (
        counts.join(firsts, "append_minute", "left")
        .join(late, "append_minute", "left")
        .select(
            "append_minute",
            "messages",
            "valid",
            (F.col("messages") - F.col("valid")).alias("rejected"),
            F.coalesce("_late", F.lit(0)).cast("long").alias("late"),
            (F.col("valid") - F.coalesce("_first", F.lit(0))).cast("long").alias("redelivered"),
        )
    )


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids delivered in two or more valid messages."""
    valid = valid_messages(spark, folder)
    record = F.struct(
        "transaction_timestamp",
        "transaction_amount",
        "sender_account",
        "receiver_account",
        "transaction_type",
        "transaction_status",
    )
    return (
        valid.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(record).alias("distinct_records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def quarantine_reason_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected topic messages per UTC broker day and reason, with their share of the day's messages.

    A rise in one reason (say, bad event times after a producer release) shows
    up here before it shows up as missing transactions.
    """
    msgs = inspected_messages(spark, folder, with_key=False, with_topic=False).select(
        F.to_date("timestamp").alias("append_day"), "reject_reason"
    )
    per_reason = msgs.groupBy("append_day", F.col("reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    # The day total is summed over the few (day, reason) rows, valid messages included.
    day_total = F.sum("messages").over(Window.partitionBy("append_day"))
    return (
        per_reason.withColumn("share_pct", F.lit(100.0) * F.col("messages") / day_total)
        .filter(F.col("reason").isNotNull())
        .select("append_day", "reason", "messages", "share_pct")
    )

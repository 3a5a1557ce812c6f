"""Jobs over the stored tables: metrics, archive and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from txnwatch.functions.eventtime import clock_literal, failure_flag, format_event_time, latency_seconds
from txnwatch.functions.money import CENTS, to_cents
from txnwatch.operators import metrics as M
from txnwatch.operators import scoring as S
from txnwatch.plans.common import deduplicated, frozen_model, valid_messages
from txnwatch.operators.publish import encode_messages
from txnwatch.plans.history import CANONICAL_STATUSES, CANONICAL_TYPES
from txnwatch.plans.topic import fraud_alerts_batch
from txnwatch.session import new_run_dir
from txnwatch.settings import DEFAULTS, Settings
from txnwatch.sources import tables
from txnwatch.sources.keyed_table import KeyedTable

# Event-time span the archive is expected to cover: [start, end).
ARCHIVE_SPAN = ("2026-03-02 00:00:00", "2026-03-06 00:00:00")
ALERT_SCHEMA = StructType([StructField("transaction_id", StringType()), StructField("alert_timestamp", TimestampType())])
NON_KEY_FIELDS = tuple(f for f in tables.RECORD_FIELDS if f != "transaction_id")


# ---------------------------------------------------------------- metrics table


def metrics_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time 64-bit sums of the stored metrics counters and the latest update."""
    return M.metrics_totals(tables.metrics(spark, folder))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's one-row KPI summary of every stored metrics row."""
    return M.dashboard_summary(tables.metrics(spark, folder))


def summary_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard KPIs per UTC day of the stored metrics."""
    return M.summary_by_day(tables.metrics(spark, folder))


def metrics_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored metrics rows breaking counter rules or repeating the previous batch."""
    return M.metrics_table_checks(tables.metrics(spark, folder))


# ---------------------------------------------------------------- archive


def validate_archive_rows(spark: SparkSession, folder: str, span: tuple[str, str] = ARCHIVE_SPAN) -> DataFrame:
    """Counts of the seven data-quality issues of the archive (every issue listed)."""
    a = tables.archive(spark, folder)
    c = {f: F.col(f) for f in a.columns}
    start, end = (F.to_timestamp(F.lit(x)) for x in span)
    ts = c["transaction_timestamp"]
    issues = {
        "null_field": _any([c[f].isNull() for f in NON_KEY_FIELDS]),
        "nonpositive_amount": F.coalesce(c["transaction_amount"] <= 0, F.lit(False)),
        "noncanonical_status": c["transaction_status"].isNotNull() & ~c["transaction_status"].isin(*CANONICAL_STATUSES),
        "noncanonical_type": c["transaction_type"].isNotNull() & ~c["transaction_type"].isin(*CANONICAL_TYPES),
        "self_transfer": F.coalesce(c["sender_account"] == c["receiver_account"], F.lit(False)),
        "written_before_event": F.coalesce(c["written_at"] < ts, F.lit(False)),
        "outside_span": F.coalesce((ts < start) | (ts >= end), F.lit(False)),
    }
    counts = a.agg(*[F.count_if(cond).alias(name) for name, cond in issues.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).cast("long").alias("rows")) for n in issues])
    return counts.select(F.inline(pairs))


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def archive_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily archive volume and value by type and status."""
    a = tables.archive(spark, folder).filter(F.col("transaction_timestamp").isNotNull())
    return a.groupBy(
        F.to_date("transaction_timestamp").alias("event_day"), "transaction_type", "transaction_status"
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").cast(CENTS).alias("total_amount"),
        F.count_distinct("sender_account").alias("senders"),
    )


def reconcile_archive_with_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archived transactions whose values differ from what the topic now carries."""
    arch = tables.archive(spark, folder)
    topic = deduplicated(spark, folder).select(
        "transaction_id", *[F.col(f).alias(f"_t_{f}") for f in NON_KEY_FIELDS]
    )
    joined = arch.join(topic, "transaction_id", "inner")

    def differs(field: str):
        mine, theirs = F.col(field), F.col(f"_t_{field}")
        if field == "transaction_amount":
            theirs = to_cents(theirs)
        return mine.isNull() | ~F.coalesce(mine == theirs, F.lit(False))

    names = F.array_compact(F.array(*[F.when(differs(f), F.lit(f)) for f in sorted(NON_KEY_FIELDS)]))
    return (
        joined.select("transaction_id", F.array_sort(names).alias("differing_fields"))
        .filter(F.size("differing_fields") > 0)
    )


def publish_archive_messages(spark: SparkSession, folder: str, schema_id: int = 1) -> DataFrame:
    """Archived rows with all record fields set, republished as framed topic messages."""
    a = tables.archive(spark, folder)
    rows = a.select(
        "transaction_id",
        format_event_time(F.col("transaction_timestamp")).alias("transaction_timestamp"),
        F.col("transaction_amount").cast("double").alias("transaction_amount"),
        *[f for f in NON_KEY_FIELDS if f not in ("transaction_timestamp", "transaction_amount")],
    )
    return encode_messages(rows, schema_id)


# ---------------------------------------------------------------- alerts


def alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from each stored alert's transaction event time to the alert."""
    al = tables.alerts(spark, folder).filter(F.col("alert_timestamp").isNotNull())
    ar = tables.read_table(spark, folder, tables.ARCHIVE, ["transaction_id", "transaction_timestamp"]).filter(
        F.col("transaction_timestamp").isNotNull()
    )
    joined = al.join(ar, "transaction_id", "inner")
    return joined.select(
        "transaction_id",
        "alert_timestamp",
        "transaction_timestamp",
        latency_seconds(F.col("alert_timestamp"), F.col("transaction_timestamp")).alias("latency_seconds"),
    )


def alert_latency_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily alert volume and latency statistics, with an exact lower median.

    The median comes from per-(day, latency) counts and a running sum over
    each day's distinct latencies - exact, and bounded by the number of
    distinct latency values rather than by the alerts.
    """
    al = tables.alerts(spark, folder).filter(F.col("alert_timestamp").isNotNull())
    ar = tables.read_table(
        spark, folder, tables.ARCHIVE, ["transaction_id", "transaction_timestamp", "transaction_amount"]
    ).filter(F.col("transaction_timestamp").isNotNull())
    rows = al.join(ar, "transaction_id", "inner").select(
        F.to_date("alert_timestamp").alias("alert_day"),
        latency_seconds(F.col("alert_timestamp"), F.col("transaction_timestamp")).alias("latency"),
        "transaction_amount",
    )
    daily = rows.groupBy("alert_day").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.avg("latency").alias("mean_latency_seconds"),
        F.min("latency").alias("min_latency_seconds"),
        F.max("latency").alias("max_latency_seconds"),
        F.count_if(F.col("latency") < 0).alias("negative_latency"),
        F.sum("transaction_amount").cast(CENTS).alias("flagged_amount"),
    )
    per_value = rows.groupBy("alert_day", "latency").agg(F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(
        Window.partitionBy("alert_day").orderBy("latency").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    per_value = per_value.withColumn("_cum", running).join(daily.select("alert_day", "alerts"), "alert_day")
    median = (
        per_value.filter(F.col("_cum") >= F.ceil(F.col("alerts") / F.lit(2)))
        .groupBy("alert_day")
        .agg(F.min("latency").alias("median_latency_seconds"))
    )
    return daily.join(median, "alert_day").select(
        "alert_day",
        "alerts",
        "mean_latency_seconds",
        "min_latency_seconds",
        "max_latency_seconds",
        "median_latency_seconds",
        "negative_latency",
        "flagged_amount",
    )


def orphan_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts whose id matches no archived transaction and no valid topic message."""
    al = tables.alerts(spark, folder)
    known = (
        tables.read_table(spark, folder, tables.ARCHIVE, ["transaction_id"])
        .unionByName(valid_messages(spark, folder).select("transaction_id"))
    )
    return al.join(known, "transaction_id", "left_anti")


def write_alerts(stored: DataFrame, new: DataFrame, path: str, batch_id: int = 1) -> DataFrame:
    """Upsert ``new`` alerts into the keyed alert table at ``path`` and return the table.

    An absent table is created from the ``stored`` alerts.  Writing the same batch again changes nothing; later
    batches need higher numbers.  Without new alerts nothing is written.
    """
    table = KeyedTable(stored.sparkSession, path, "transaction_id", ALERT_SCHEMA)
    if table.log().isEmpty():
        table.create_if_absent().compact_from(stored, 0)
    table.upsert(new, batch_id)
    return table.read()


def upsert_fraud_alerts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, path: str | None = None) -> DataFrame:
    """Write this run's alerts to the alert table (at ``path``, else a new one) and return it: new alert times win."""
    new = fraud_alerts_batch(spark, folder, settings)
    return write_alerts(tables.alerts(spark, folder), new, path or new_run_dir(spark, "alerts"))


def archive_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Archived rows typed for scoring: event time, double amount, sender and failure flag."""
    a = tables.archive(spark, folder).filter(
        F.col("transaction_timestamp").isNotNull()
        & F.col("transaction_amount").isNotNull()
        & F.col("sender_account").isNotNull()
    )
    return a.select(
        "transaction_id",
        "transaction_timestamp",
        F.col("transaction_amount").cast("double").alias("transaction_amount"),
        "sender_account",
        "receiver_account",
        "transaction_type",
        "transaction_status",
        failure_flag(F.col("transaction_status")).alias("is_failed_transaction"),
    )


def backfill_alerts_from_archive(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS, path: str | None = None
) -> DataFrame:
    """Score the archive in batch, write its alerts to the alert table (at ``path``, else a new one) and return it."""
    model = frozen_model(spark, folder, settings)
    verdicts = S.transaction_verdicts(
        archive_transactions(spark, folder), model, settings.scoring_window, settings.scoring_slide
    )
    new = (
        verdicts.filter("is_fraud")
        .select("transaction_id", clock_literal(settings.clock_micros).alias("alert_timestamp"))
        .dropDuplicates(["transaction_id"])
    )
    return write_alerts(tables.alerts(spark, folder), new, path or new_run_dir(spark, "alerts"))

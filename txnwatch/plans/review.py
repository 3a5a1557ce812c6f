"""Jobs that help people act on stored alerts and tune the scorer that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.functions.eventtime import latency_seconds
from txnwatch.functions.money import CENTS
from txnwatch.operators.timeline import next_time, previous_time, totals_before
from txnwatch.session import stage
from txnwatch.sources import tables

REVIEW_SECONDS = 24 * 3600


def alert_review_list(spark: SparkSession, folder: str, seconds: int = REVIEW_SECONDS) -> DataFrame:
    """Each stored alert with its archived transaction and what the sender did in the ``seconds`` before.

    Counts, amount and alerts of the sender's earlier transactions, and whether one went to the same receiver; null where the
    account or event time that they depend on isn't known.
    """
    archive = tables.archive(spark, folder).drop("written_at", "transaction_type", "transaction_status")
    alerts = tables.alerts(spark, folder).withColumn("alerted", F.lit(1))
    rows = archive.join(alerts, "transaction_id", "full_outer")
    rows = stage(spark, rows.withColumn("ts", F.unix_micros("transaction_timestamp")), "alerts-and-archive")
    alerted = rows.where("alerted = 1")
    past = totals_before(rows, alerted, ["sender_account"], "transaction_id", seconds, {
        "prior_transactions": F.lit(1),
        "prior_amount": F.col("transaction_amount"),
        "prior_alerts": F.coalesce("alerted", F.lit(0)),
    })
    same = totals_before(rows, alerted, ["sender_account", "receiver_account"], "transaction_id", seconds, {"same_receiver": F.lit(1)})
    known = F.col("sender_account").isNotNull() & F.col("ts").isNotNull()
    return alerted.join(past, "transaction_id", "left").join(same, "transaction_id", "left").select(
        "transaction_id",
        "alert_timestamp",
        "transaction_timestamp",
        "transaction_amount",
        "sender_account",
        "receiver_account",
        F.when(known, F.coalesce("prior_transactions", F.lit(0))).cast("long").alias("prior_transactions"),
        F.when(known, F.coalesce("prior_amount", F.lit(0))).cast(CENTS).alias("prior_amount"),
        F.when(known, F.coalesce("prior_alerts", F.lit(0))).cast("long").alias("prior_alerts"),
        F.when(known & F.col("receiver_account").isNotNull(), F.coalesce("same_receiver", F.lit(0)) > 0).alias("receiver_seen"),
    )


def scorer_batch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows scored, alerts written and detection latency of each stored scorer batch.

    A batch writes its alerts before its metrics row, so an alert belongs to the next metrics row at or after its time.
    Percentiles come from running counts over each batch's distinct latencies.
    """
    batches = tables.metrics(spark, folder).select(F.unix_micros("updated_at").alias("ts"), "updated_at", "total_transactions_count")
    archive = tables.read_table(spark, folder, tables.ARCHIVE, ["transaction_id", "transaction_timestamp"])
    alerts = tables.alerts(spark, folder).where("alert_timestamp is not null").join(archive, "transaction_id", "left")
    latency = latency_seconds(F.col("alert_timestamp"), F.col("transaction_timestamp"))
    alerts = alerts.select(F.unix_micros("alert_timestamp").alias("ts"), latency.alias("latency"))
    written = next_time(alerts, batches, "batch").where("batch is not null")

    counts = written.groupBy("batch", "latency").agg(F.count(F.lit(1)).alias("n"))
    timed = F.when(F.col("latency").isNotNull(), F.col("n"))
    by_latency = Window.partitionBy("batch").orderBy("latency").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({"running": F.sum(timed).over(by_latency), "timed": F.sum(timed).over(Window.partitionBy("batch"))})

    def percentile(percent: int):
        # Whole numbers only: a product with 0.95 could end just above the place that is meant.
        return F.min(F.when(F.col("running") * 100 >= F.col("timed") * percent, F.col("latency"))).alias(f"p{percent}_latency_seconds")

    per_batch = counts.groupBy(F.col("batch").alias("ts")).agg(
        F.sum("n").alias("alerts"), F.max("timed").alias("timed"), percentile(50), percentile(95), F.max("latency").alias("max_latency_seconds")
    )
    return previous_time(batches, "previous").join(per_batch, "ts", "left").select(
        "updated_at",
        ((F.col("ts") - F.col("previous")) / F.lit(1e6)).alias("seconds_since_previous"),
        F.col("total_transactions_count").cast("long").alias("rows_scored"),
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts_written"),
        F.coalesce("timed", F.lit(0)).cast("long").alias("timed_alerts"),
        "p50_latency_seconds",
        "p95_latency_seconds",
        "max_latency_seconds",
    )

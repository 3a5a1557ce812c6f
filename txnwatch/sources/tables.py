"""Readers for the monitoring tables, stored as Parquet under one folder.

Each table is ``<folder>/<name>.parquet``.  The readers select only the
columns a job declares, so Parquet prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.session import ensure_utc

# The tables this package reads and writes.
MESSAGES = "txn_messages"
HISTORY = "txn_history"
ARCHIVE = "txn_archive"
ALERTS = "fraud_alerts"
METRICS = "scorer_metrics"
CENTRES = "kmeans_centres"

# Record fields in wire order.
RECORD_FIELDS = (
    "transaction_id",
    "transaction_timestamp",
    "transaction_amount",
    "sender_account",
    "receiver_account",
    "transaction_type",
    "transaction_status",
)

METRIC_COUNTERS = (
    "total_transactions_count",
    "fraud_transactions_count",
    "total_detection_time",
    "total_normal_amount",
    "total_fraud_amount",
    "normal_failed_count",
    "fraud_failed_count",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read one table; ``columns`` limits the scan to what the caller uses."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HISTORY, RECORD_FIELDS)


def archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE)


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ALERTS, ("transaction_id", "alert_timestamp"))


def metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRICS, ("updated_at",) + METRIC_COUNTERS)


def centres(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CENTRES)

"""Jobs that bring several stored tables together: the transaction ledger, and one whole run from topic to dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnwatch.functions.eventtime import parse_event_time
from txnwatch.functions.money import to_cents
from txnwatch.operators import metrics as M
from txnwatch.operators.decode import inspect_messages
from txnwatch.plans.common import inspected_messages
from txnwatch.plans.store import write_alerts
from txnwatch.plans.topic import batch_metrics_window_grain, fraud_alerts_batch
from txnwatch.session import new_run_dir
from txnwatch.settings import DEFAULTS, Settings
from txnwatch.sources import tables
from txnwatch.sources.keyed_table import KeyedTable
from txnwatch.streaming.jobs import archive_rows, archive_table

#: Newest source first: the first one that knows a field decides it.
SOURCES = ("topic", "archive", "extract")
FIELDS = tuple(f for f in tables.RECORD_FIELDS if f != "transaction_id")
# In this order, the larger row of the extract replaces another of the same id.
_EXTRACT_ORDER = ("transaction_timestamp", "transaction_amount", "sender_account", "receiver_account", "transaction_type", "transaction_status")
METRICS = "updated_at timestamp, " + ", ".join(f"{c} long" for c in tables.METRIC_COUNTERS)
REJECTED = "topic string, partition int, offset long, timestamp timestamp, reason string, key binary, value binary"


def merge_by_source(rows: DataFrame) -> DataFrame:
    """One row per transaction_id from rows of several sources, field by field from the newest source that has a value.

    ``rows`` has ``source`` (one of ``SOURCES``), ``place`` (orders the rows that one source has of an id; the last counts) and the
    record's fields.  Everything is one grouped pass, in which the rows of an id already shrink to one per source before the shuffle.
    """
    last = [F.max(F.when(F.col("source") == s, F.struct("place", *_EXTRACT_ORDER))).alias(s) for s in SOURCES]
    merged = rows.groupBy("transaction_id").agg(*last)

    def newest(field: str) -> Column:
        return F.coalesce(*[F.col(s)[field] for s in SOURCES]).alias(field)

    source = F.coalesce(*[F.when(F.col(s).isNotNull(), F.lit(s)) for s in SOURCES])
    known_to = sum((F.col(s).isNotNull().cast("int") for s in SOURCES[1:]), F.col(SOURCES[0]).isNotNull().cast("int"))
    return merged.select("transaction_id", *[newest(f) for f in FIELDS], source.alias("newest_source"), known_to.alias("sources"))


def build_transaction_ledger(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every transaction that the extract, the archive or the topic knows, once, with its newest values.

    Writes the table ``ledger`` below ``path`` and beside it ``left_out``: how many rows of the extract have no id.
    """
    path = path or new_run_dir(spark, "transaction-ledger")
    cents = to_cents(F.col("transaction_amount")).try_cast("decimal(18,2)")
    place = "struct<timestamp:timestamp,partition:int,offset:bigint>"
    history = tables.history(spark, folder)

    topic = inspected_messages(spark, folder, with_key=False, with_topic=False).where("reject_reason is null")
    topic = topic.withColumns({"transaction_amount": cents, "place": F.struct("timestamp", "partition", "offset").cast(place)})
    extract = history.where("transaction_id is not null")
    extract = extract.withColumns({"transaction_amount": cents, "transaction_timestamp": parse_event_time(F.col("transaction_timestamp"))})
    rows = None
    for source, found in zip(SOURCES, (topic, tables.archive(spark, folder), extract)):
        if "place" not in found.columns:
            found = found.withColumn("place", F.lit(None).cast(place))
        found = found.select(F.lit(source).alias("source"), "place", *tables.RECORD_FIELDS)
        rows = found if rows is None else rows.unionByName(found)

    merge_by_source(rows).write.parquet(f"{path}/ledger")
    left_out = history.where("transaction_id is null").agg(F.lit("null_id").alias("reason"), F.count(F.lit(1)).alias("rows"))
    left_out.write.parquet(f"{path}/left_out")
    return spark.read.parquet(f"{path}/ledger")


def run_topic_to_dashboard(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, path: str | None = None) -> DataFrame:
    """Archive, score and alert on the whole topic, store its metrics, and return the refreshed dashboard record.

    Keeps four keyed tables below ``path``: ``archive``, ``alerts``, ``metrics`` and ``rejected`` (messages that are no transactions, with reason
    and raw bytes).  Absent ones start from the stored tables.  The run's clock numbers its writes, so a run that is repeated, or started again after
    it broke off between two tables, writes the same rows under the same number and changes nothing.
    """
    path = path or new_run_dir(spark, "topic-to-dashboard")
    run = settings.clock_micros

    archive = archive_table(spark, f"{path}/archive")
    if archive.log().isEmpty():
        archive.compact_from(tables.archive(spark, folder), 0)
    valid = inspected_messages(spark, folder, with_key=False, with_topic=False).where("reject_reason is null")
    archive.upsert(archive_rows(valid, run), run)

    alerts = write_alerts(tables.alerts(spark, folder), fraud_alerts_batch(spark, folder, settings), f"{path}/alerts", run)

    metrics = KeyedTable(spark, f"{path}/metrics", "updated_at", StructType.fromDDL(METRICS)).create_if_absent()
    if metrics.log().isEmpty():
        metrics.compact_from(tables.metrics(spark, folder), 0)
    metrics.upsert(batch_metrics_window_grain(spark, folder, settings), run)

    inspected = inspect_messages(tables.messages(spark, folder), keep_raw=True).where("reject_reason is not null")
    rejected = KeyedTable(spark, f"{path}/rejected", ["topic", "partition", "offset"], StructType.fromDDL(REJECTED))
    rejected.create_if_absent().upsert(inspected.withColumnRenamed("reject_reason", "reason"), run)

    counts = {"archived_transactions": archive.read(), "stored_alerts": alerts, "rejected_messages": rejected.read()}
    counts = {name: F.lit(table.count()).cast("long") for name, table in counts.items()}
    return M.dashboard_summary(metrics.read()).withColumns(counts)

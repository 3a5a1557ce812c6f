"""Reading a stretch of the topic again after an outage, to archive what was missed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from txnwatch.operators.decode import inspect_messages
from txnwatch.session import new_run_dir
from txnwatch.settings import DEFAULTS, Settings
from txnwatch.sources import tables
from txnwatch.sources.keyed_table import KeyedTable
from txnwatch.streaming import jobs
from txnwatch.streaming.capture import topic_by_offsets

OUTAGE = (datetime(2026, 3, 5, 11, tzinfo=timezone.utc), datetime(2026, 3, 5, 18, tzinfo=timezone.utc))
READ_SCHEMA = StructType(
    [
        StructField("batch", LongType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("first_offset", LongType()),
        StructField("last_offset", LongType()),
        StructField("messages", LongType()),
        StructField("rejected", LongType()),
    ]
)
FOUND_SCHEMA = StructType([*jobs.ARCHIVE_SCHEMA.fields, StructField("topic", StringType())])
CHOSEN_SCHEMA = StructType([StructField("folder", StringType())])


def add_missed(
    spark: SparkSession,
    messages: str,
    archive: KeyedTable,
    path: str,
    since: datetime,
    until: datetime,
    settings: Settings = DEFAULTS,
    batches: int = 4,
) -> DataFrame:
    """Add to ``archive`` the transactions of a stretch of ``messages`` that it lacks, and report on every partition.

    ``path`` keeps the run's progress: after a failure, call again with the same one to go on where it stopped.  The stream first
    gathers the last delivery of every id; these go to the archive in one write at the end.  Archived rows are never changed.
    """
    read = KeyedTable(spark, f"{path}/read", ["batch", "topic", "partition"], READ_SCHEMA, snapshots=False)
    found = KeyedTable(spark, f"{path}/found", "transaction_id", FOUND_SCHEMA, snapshots=False, version=jobs.ARCHIVE_VERSION)
    chosen = KeyedTable(spark, f"{path}/chosen", "folder", CHOSEN_SCHEMA, snapshots=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        inspected = inspect_messages(batch, with_key=False).persist()
        try:
            counts = inspected.groupBy("topic", "partition").agg(
                F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"),
                F.count(F.lit(1)).alias("messages"),
                F.count("reject_reason").alias("rejected"),
            )
            read.upsert(counts.withColumn("batch", F.lit(batch_id).cast("long")), batch_id + 1)
            valid = inspected.where(F.col("reject_reason").isNull())
            found.upsert(jobs.archive_rows(valid, settings.clock_micros, extra=("topic",)), batch_id + 1)
        finally:
            inspected.unpersist()

    stream = topic_by_offsets(spark, messages, batches, since, until)
    jobs.drain(jobs.run(stream.writeStream.foreachBatch(write), f"{path}/checkpoint", continuous_every="0 seconds"))
    if chosen.read().isEmpty():
        folder = new_run_dir(spark, "missed-transactions")
        found.read(with_version=True).join(archive.read().select("transaction_id"), "transaction_id", "left_anti").write.parquet(folder)
        chosen.upsert(spark.createDataFrame([(folder,)], CHOSEN_SCHEMA), 1)
    # From here on a repeated call writes the same rows again, which changes nothing.
    missed = spark.read.parquet(chosen.read().first().folder)
    archive.upsert(missed, archive.last_batch() + 1)
    added = missed.groupBy("topic", F.col("_partition").alias("partition")).agg(F.count(F.lit(1)).alias("added"))
    report = read.read().groupBy("topic", "partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("messages").alias("messages"),
        F.sum("rejected").alias("rejected"),
    )
    return report.join(added, ["topic", "partition"], "left").fillna(0, ["added"])


def replay_topic_range(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per partition, what a second reading of the hours of an outage found and added to the archive."""
    run = new_run_dir(spark, "replay")
    archive = jobs.archive_table(spark, f"{run}/archive", seed=tables.archive(spark, folder))
    return add_missed(spark, f"{folder}/{tables.MESSAGES}.parquet", archive, f"{run}/progress", *OUTAGE, settings)

"""The streaming fraud scorer.

Topic -> decode -> drop redelivered ids (streaming state) -> ``foreachBatch``.
Each micro-batch:

1. fixes its clock (written once, reused if the batch is replayed);
2. appends its transactions to a transactions table partitioned by ten-minute event slot;
3. adds its per-(sender, 30 s bucket) totals to the bucket state table, re-scores
   every bucket whose windows changed (the touched buckets and their
   neighbours) on the complete totals seen so far;
4. upserts alerts for transactions of fraud buckets and withdraws the alerts
   of buckets that are no longer fraud;
5. writes one metrics row keyed by (stream id, batch id) holding the change
   in the seven counters, so the rows always add up to the metrics of a batch
   run over everything received, however the stream was cut.

State before batch N is read as of batch N-1 and every write of batch N is
tagged N, so replaying a batch after a failure rewrites identical rows and
changes nothing.  Reads of state touch only the event hours near the batch.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from txnwatch.functions.eventtime import clock_literal
from txnwatch.operators import windows as W
from txnwatch.operators import metrics as M
from txnwatch.operators.metrics import METRIC_COUNTERS
from txnwatch.operators.scoring import FrozenModel, scored_buckets
from txnwatch.settings import DEFAULTS, Settings
from txnwatch.sources.keyed_table import KeyedTable, merge_latest
from txnwatch.streaming.jobs import deduplicated_stream, run

HOUR_US = 3_600_000_000
CENTS = DecimalType(38, 2)

TX_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("sender_account", StringType()),
        StructField("_bucket", LongType()),
        StructField("_slot", LongType()),
    ]
)
BUCKET_SCHEMA = StructType(
    [
        StructField("sender_account", StringType()),
        StructField("_bucket", LongType()),
        StructField("_hour", LongType()),
        StructField("_n", LongType()),
        StructField("_a", DoubleType()),
        StructField("_f", LongType()),
        StructField("_cents", CENTS),
        StructField("_secs", LongType()),
        StructField("flagged", IntegerType()),
        StructField("detection", LongType()),
    ]
)
ALERT_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("alert_timestamp", TimestampType()),
        StructField("active", BooleanType()),
    ]
)
METRICS_SCHEMA = StructType(
    [
        StructField("stream_id", StringType()),
        StructField("batch_id", LongType()),
        StructField("updated_at", TimestampType()),
        StructField("total_transactions_count", LongType()),
        StructField("fraud_transactions_count", LongType()),
        StructField("total_detection_time", LongType()),
        StructField("total_normal_amount", CENTS),
        StructField("total_fraud_amount", CENTS),
        StructField("normal_failed_count", LongType()),
        StructField("fraud_failed_count", LongType()),
    ]
)
CLOCK_SCHEMA = StructType([StructField("batch_id", LongType()), StructField("clock_us", LongType())])

TOTALS = ("_n", "_a", "_f", "_cents", "_secs")


SLOT_US = 600_000_000


def _hour_of(bucket):
    return bucket - F.pmod(bucket, F.lit(HOUR_US).cast("long"))


def _slot_of(bucket):
    """Ten-minute slot of a bucket: the partition of the scorer's transaction state."""
    return bucket - F.pmod(bucket, F.lit(SLOT_US).cast("long"))


@dataclass
class ScorerTables:
    spark: SparkSession
    root: str

    def __post_init__(self):
        s, r = self.spark, self.root.rstrip("/")
        # State tables start empty (a table never written reads as empty) and are never compacted.
        self.transactions = KeyedTable(s, f"{r}/transactions", "transaction_id", TX_SCHEMA, ("_slot",), snapshots=False)
        self.buckets = KeyedTable(
            s, f"{r}/buckets", ["sender_account", "_bucket"], BUCKET_SCHEMA, ("_hour",), snapshots=False
        )
        self.alerts = KeyedTable(s, f"{r}/alerts", "transaction_id", ALERT_SCHEMA, snapshots=False)
        self.metrics = KeyedTable(s, f"{r}/metrics", ["stream_id", "batch_id"], METRICS_SCHEMA, snapshots=False)
        self.clocks = KeyedTable(s, f"{r}/clocks", "batch_id", CLOCK_SCHEMA, snapshots=False)


def batch_clock(spark: SparkSession, tables: ScorerTables, batch_id: int, version: int) -> int:
    """The batch's processing time in epoch microseconds, fixed at its first attempt.

    A replayed batch finds its clock in the clocks table, so every row it
    rewrites carries the same time as before.
    """
    known = tables.clocks.log().filter(F.col("batch_id") == batch_id).first()
    if known is not None:
        return int(known["clock_us"])
    now = time.time_ns() // 1_000
    tables.clocks.upsert(spark.createDataFrame([(batch_id, now)], CLOCK_SCHEMA), version, skip_empty=False)
    return now


class StreamScorer:
    """Scores micro-batches of deduplicated transactions with one frozen model."""

    def __init__(self, spark: SparkSession, model: FrozenModel, root: str, settings: Settings = DEFAULTS, stream_id: str | None = None):
        self.spark = spark
        self.model = model
        self.settings = settings
        self.size = settings.scoring_window
        self.slide = settings.scoring_slide
        self.k = W.windows_per_row(self.size, self.slide)
        self.tables = ScorerTables(spark, root)
        self.stream_id = stream_id or uuid.uuid5(uuid.NAMESPACE_URL, root).hex

    # ------------------------------------------------------------ per batch

    def _clock(self, batch_id: int, version: int) -> int:
        return batch_clock(self.spark, self.tables, batch_id, version)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The micro-batch (decode and de-duplication included) is computed once.
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        clock_us = self._clock(batch_id, version)
        clock_s = clock_us // 1_000_000
        slide_us = self.slide * 1_000_000
        reach = self.k - 1

        tx = W.with_bucket(batch.filter(F.col(W.TS).isNotNull()), self.slide)
        tx = tx.withColumns({"_hour": _hour_of(F.col("_bucket")), "_slot": _slot_of(F.col("_bucket"))})
        self.tables.transactions.upsert(tx.select(*TX_SCHEMA.fieldNames()), version, skip_empty=False)
        delta = W.bucket_totals(tx)
        # Event hours whose buckets can change or are needed to re-score.
        offsets = [d * slide_us for d in range(-2 * reach, 2 * reach + 1)]
        hours = sorted(
            r[0]
            for r in tx.select(
                F.explode(F.array(*[_hour_of(F.col("_bucket") + F.lit(o)) for o in offsets])).alias("h")
            )
            .distinct()
            .collect()
        )
        before = self.tables.buckets.read(upto_batch=version - 1, where=F.col("_hour").isin(hours))
        scored = self._rescore(before, delta, clock_s, reach).persist()
        try:
            self._write(scored, version, clock_us)
        finally:
            scored.unpersist()

    def _rescore(self, before: DataFrame, delta: DataFrame, clock_s: int, reach: int) -> DataFrame:
        old = before.select(
            "sender_account",
            "_bucket",
            *[F.col(c).alias(f"_old{c}") for c in TOTALS],
            F.col("flagged").alias("_old_flagged"),
            F.col("detection").alias("_old_det"),
        )
        new = delta.select("sender_account", "_bucket", *[F.col(c).alias(f"_d{c}") for c in TOTALS])
        both = old.join(new, ["sender_account", "_bucket"], "full_outer")
        zero = {"_n": 0, "_a": 0.0, "_f": 0, "_cents": 0, "_secs": 0}
        cols = [F.col("sender_account"), F.col("_bucket")]
        for c in TOTALS:
            cols.append(
                (F.coalesce(F.col(f"_old{c}"), F.lit(zero[c])) + F.coalesce(F.col(f"_d{c}"), F.lit(zero[c]))).alias(c)
            )
        cols += [
            F.col("_d_n").isNotNull().alias("_touched"),
            F.coalesce("_old_n", F.lit(0)).cast("long").alias("_o_n"),
            F.coalesce("_old_f", F.lit(0)).cast("long").alias("_o_f"),
            F.coalesce("_old_cents", F.lit(0).cast(CENTS)).alias("_o_cents"),
            F.coalesce("_old_flagged", F.lit(0)).alias("_o_flagged"),
            F.coalesce("_old_det", F.lit(0)).cast("long").alias("_o_det"),
            F.coalesce("_d_n", F.lit(0)).cast("long").alias("_dn"),
            F.coalesce("_d_secs", F.lit(0)).cast("long").alias("_dsecs"),
        ]
        totals = both.select(*cols)
        wins = W.bucket_windows(totals, self.size, self.slide)
        flags = [
            F.coalesce(
                self.model.is_fraud(F.col(f"_count_{i}"), F.col(f"_amount_{i}"), F.col(f"_failed_{i}")).cast("int"),
                F.lit(0),
            )
            for i in range(self.k)
        ]
        flagged = flags[0]
        for f in flags[1:]:
            flagged = flagged + f
        slide_us = self.slide * 1_000_000
        near = Window.partitionBy("sender_account").orderBy("_bucket").rangeBetween(-reach * slide_us, reach * slide_us)
        scored = wins.select(
            *[F.col(c) for c in totals.columns],
            flagged.alias("flagged"),
            F.max(F.col("_touched").cast("int")).over(near).alias("_affected"),
        ).filter(F.col("_affected") == 1)
        new_fraud = F.col("flagged") > 0
        old_fraud = F.col("_o_flagged") > 0
        clock = F.lit(clock_s).cast("long")
        detection = (
            F.when(new_fraud & old_fraud, F.col("_o_det") + F.col("_dn") * clock - F.col("_dsecs"))
            .when(new_fraud, F.col("_n") * clock - F.col("_secs"))
            .otherwise(F.lit(0).cast("long"))
        )
        return scored.withColumn("detection", detection).withColumn("_hour", _hour_of(F.col("_bucket")))

    def _write(self, scored: DataFrame, version: int, clock_us: int) -> None:
        t = self.tables
        t.buckets.upsert(scored.select(*BUCKET_SCHEMA.fieldNames()), version, skip_empty=False)

        new_fraud = F.col("flagged") > 0
        old_fraud = F.col("_o_flagged") > 0
        clock = clock_literal(clock_us)
        changed = scored.filter(new_fraud | old_fraud).select(
            "sender_account", "_bucket", new_fraud.alias("_fraud")
        )
        # Only the ten-minute slots of buckets whose verdict matters are read.
        slots = [r[0] for r in changed.select(_slot_of(F.col("_bucket"))).distinct().collect()]
        members = t.transactions.read(upto_batch=version, where=F.col("_slot").isin(slots))
        alerts = members.join(changed, ["sender_account", "_bucket"]).select(
            "transaction_id",
            F.when(F.col("_fraud"), clock).alias("alert_timestamp"),
            F.col("_fraud").alias("active"),
        )
        t.alerts.upsert(alerts, version)

        def contribution(fraud, n, cents, f, det):
            return {
                "total_transactions_count": n,
                "fraud_transactions_count": F.when(fraud, n).otherwise(F.lit(0)),
                "total_detection_time": det,
                "total_normal_amount": F.when(fraud, F.lit(0).cast(CENTS)).otherwise(cents),
                "total_fraud_amount": F.when(fraud, cents).otherwise(F.lit(0).cast(CENTS)),
                "normal_failed_count": F.when(fraud, F.lit(0)).otherwise(f),
                "fraud_failed_count": F.when(fraud, f).otherwise(F.lit(0)),
            }

        now = contribution(new_fraud, F.col("_n"), F.col("_cents"), F.col("_f"), F.col("detection"))
        was = contribution(old_fraud, F.col("_o_n"), F.col("_o_cents"), F.col("_o_f"), F.col("_o_det"))
        sums = []
        for name in METRIC_COUNTERS:
            kind = CENTS if "amount" in name else LongType()
            sums.append(F.coalesce(F.sum(now[name] - was[name]), F.lit(0)).cast(kind).alias(name))
        row = scored.agg(*sums).select(
            F.lit(self.stream_id).alias("stream_id"),
            F.lit(version - 1).cast("long").alias("batch_id"),
            clock.alias("updated_at"),
            *METRIC_COUNTERS,
        )
        t.metrics.upsert(row, version, skip_empty=False)

    # ------------------------------------------------------------ results

    def alert_table(self, existing: DataFrame) -> DataFrame:
        """``existing`` alerts merged with this scorer's live alerts (latest write wins)."""
        live = self.tables.alerts.read().filter("active").select("transaction_id", "alert_timestamp")
        return merge_latest(existing.select("transaction_id", "alert_timestamp"), live, "transaction_id")

    def metrics_rows(self) -> DataFrame:
        return self.tables.metrics.read()

    def start(self, messages: DataFrame, checkpoint: str, continuous_every: str | None = None):
        """Run the scorer over a message stream (drain and stop unless ``continuous_every``)."""
        writer = deduplicated_stream(messages).writeStream.foreachBatch(self.process)
        return run(writer, checkpoint, continuous_every)


class PerBatchScorer:
    """Scores each micro-batch on its own rows only.

    This is the behaviour of a scorer that aggregates inside ``foreachBatch``:
    a window whose rows arrive in two micro-batches is scored twice, on each
    part, and no row is ever late.  Alerts and one metrics row per batch go to
    the same keyed tables as ``StreamScorer``; ``grain`` chooses whether the
    metrics count each transaction once (``"transaction"``) or once per window
    with amounts truncated to whole units (``"window"``).
    """

    def __init__(
        self,
        spark: SparkSession,
        model: FrozenModel,
        root: str,
        settings: Settings = DEFAULTS,
        grain: str = "transaction",
        stream_id: str | None = None,
    ):
        if grain not in ("transaction", "window"):
            raise ValueError("grain is 'transaction' or 'window'")
        self.spark = spark
        self.model = model
        self.settings = settings
        self.grain = grain
        self.tables = ScorerTables(spark, root)
        self.stream_id = stream_id or uuid.uuid5(uuid.NAMESPACE_URL, root).hex

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            version = batch_id + 1
            clock_us = batch_clock(self.spark, self.tables, batch_id, version)
            size, slide = self.settings.scoring_window, self.settings.scoring_slide
            buckets = scored_buckets(batch, {"m": self.model}, size, slide).persist()
            try:
                weighted = buckets.select("_n", "_secs", "_cents", "_f", F.col("_m_flagged").alias("windows_flagged"))
                if self.grain == "transaction":
                    row = M.transaction_grain_metrics(weighted, clock_us)
                else:
                    row = M.window_grain_metrics(weighted, W.windows_per_row(size, slide), clock_us)
                fraud = buckets.filter(F.col("_m_flagged") > 0).select("sender_account", "_bucket")
                timed = W.with_bucket(batch.filter(F.col(W.TS).isNotNull()), slide)
                alerts = W.join_buckets(timed, fraud).select(
                    "transaction_id",
                    clock_literal(clock_us).alias("alert_timestamp"),
                    F.lit(True).alias("active"),
                )
                self.tables.alerts.upsert(alerts, version)
                self.tables.metrics.upsert(
                    row.select(
                        F.lit(self.stream_id).alias("stream_id"),
                        F.lit(batch_id).cast("long").alias("batch_id"),
                        "updated_at",
                        *METRIC_COUNTERS,
                    ),
                    version,
                    skip_empty=False,
                )
            finally:
                buckets.unpersist()
        finally:
            batch.unpersist()

    def alert_table(self, existing: DataFrame) -> DataFrame:
        live = self.tables.alerts.read().select("transaction_id", "alert_timestamp")
        return merge_latest(existing.select("transaction_id", "alert_timestamp"), live, "transaction_id")

    def metrics_rows(self) -> DataFrame:
        return self.tables.metrics.read()

    def start(self, messages: DataFrame, checkpoint: str, continuous_every: str | None = None):
        writer = deduplicated_stream(messages).writeStream.foreachBatch(self.process)
        return run(writer, checkpoint, continuous_every)

"""Per-sender features over event-time windows.

Two shapes are produced:

* ``window_features`` - one row per (window, sender): count, total amount,
  failed count and optionally the sorted ids, built with ``groupBy(window(...))``.
* ``bucket_windows`` - for scoring individual transactions.  Rows are first
  combined per (sender, slide-wide bucket); a window of ``size = k * slide`` is
  the sum of k consecutive buckets, so each bucket learns the totals of the k
  windows that contain it from k range frames over its sender's buckets.  The
  frames run over pre-aggregated buckets (bounded by the time span, not by the
  row count), and transactions then pick up their windows with one equi-join
  on (sender, bucket) instead of a per-window explode and regroup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.eventtime import bucket_start_micros, epoch_seconds
from txnwatch.functions.money import to_cents

COUNT = "window_transactions_count"
AMOUNT = "window_total_amount"
FAILED = "window_failed_transactions"
FEATURES = (COUNT, AMOUNT, FAILED)

TS = "transaction_timestamp"
SENDER = "sender_account"


def windows_per_row(size_seconds: int, slide_seconds: int) -> int:
    if size_seconds <= 0 or slide_seconds <= 0 or size_seconds % slide_seconds:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_seconds // slide_seconds


def _feature_aggs(with_ids: bool) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias(COUNT),
        F.sum("transaction_amount").alias(AMOUNT),
        F.sum("is_failed_transaction").cast("long").alias(FAILED),
    ]
    if with_ids:
        missing = (F.count(F.lit(1)) - F.count("transaction_id")).cast("int")
        aggs.append(
            F.concat(
                F.array_sort(F.collect_list("transaction_id")),
                F.array_repeat(F.lit(None).cast("string"), missing),
            ).alias("transactions_ids")
        )
    return aggs


def window_features(
    tx: DataFrame, size_seconds: int, slide_seconds: int | None = None, with_ids: bool = False
) -> DataFrame:
    """Features per (window, sender) for windows [s, s + size), s a multiple of the slide.

    ``tx`` needs transaction_timestamp, sender_account, transaction_amount,
    is_failed_transaction (and transaction_id when ``with_ids``).  Rows with no
    event time belong to no window.  A null sender is its own group.
    """
    slide_seconds = slide_seconds or size_seconds
    windows_per_row(size_seconds, slide_seconds)
    win = F.window(TS, f"{size_seconds} seconds", f"{slide_seconds} seconds")
    grouped = (
        tx.filter(F.col(TS).isNotNull())
        .groupBy(win.alias("_w"), F.col(SENDER))
        .agg(*_feature_aggs(with_ids))
    )
    cols = [
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.col(SENDER),
        *FEATURES,
    ]
    if with_ids:
        cols.append("transactions_ids")
    return grouped.select(*cols)


def with_bucket(tx: DataFrame, slide_seconds: int) -> DataFrame:
    return tx.withColumn("_bucket", bucket_start_micros(F.col(TS), slide_seconds))


def bucket_totals(timed: DataFrame) -> DataFrame:
    """Per (sender, bucket): rows, amount sum, failed rows, exact cents and epoch seconds.

    ``timed`` carries ``_bucket`` (``with_bucket``).  The cents and seconds sums
    let metrics be computed from buckets instead of single transactions.
    """
    return timed.groupBy(SENDER, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("transaction_amount").alias("_a"),
        F.sum("is_failed_transaction").cast("long").alias("_f"),
        F.sum(to_cents(F.col("transaction_amount"))).alias("_cents"),
        F.sum(epoch_seconds(F.col(TS))).alias("_secs"),
    )


def bucket_windows(totals: DataFrame, size_seconds: int, slide_seconds: int) -> DataFrame:
    """Add, per bucket, the features of the k windows containing it.

    For i in 0..k-1, ``_start_i``, ``_count_i``, ``_amount_i``, ``_failed_i``
    describe the window starting i slides before the bucket: the sum of the k
    consecutive buckets it covers, read with a range frame over the sender's
    buckets.  All columns of ``totals`` are kept.
    """
    k = windows_per_row(size_seconds, slide_seconds)
    slide_us = slide_seconds * 1_000_000
    cols = [F.col(c) for c in totals.columns]
    if k == 1:
        # Non-overlapping windows: each bucket is its own window, no frame needed.
        cols += [
            F.col("_bucket").alias("_start_0"),
            F.col("_n").alias("_count_0"),
            F.col("_a").alias("_amount_0"),
            F.col("_f").alias("_failed_0"),
        ]
        return totals.select(*cols)
    by_sender = Window.partitionBy(SENDER).orderBy("_bucket")
    for i in range(k):
        frame = by_sender.rangeBetween(-i * slide_us, (k - 1 - i) * slide_us)
        cols += [
            (F.col("_bucket") - F.lit(i * slide_us)).alias(f"_start_{i}"),
            F.sum("_n").over(frame).alias(f"_count_{i}"),
            F.sum("_a").over(frame).alias(f"_amount_{i}"),
            F.sum("_f").over(frame).alias(f"_failed_{i}"),
        ]
    return totals.select(*cols)


def join_buckets(tx: DataFrame, per_bucket: DataFrame) -> DataFrame:
    """Attach per-bucket columns to each transaction (sender compared null-safely)."""
    right = per_bucket.withColumnRenamed(SENDER, "_b_sender").withColumnRenamed("_bucket", "_b_bucket")
    cond = (tx[SENDER].eqNullSafe(right["_b_sender"])) & (tx["_bucket"] == right["_b_bucket"])
    return tx.join(right, cond, "inner").drop("_b_sender", "_b_bucket")


def transaction_windows(tx: DataFrame, size_seconds: int, slide_seconds: int) -> DataFrame:
    """One row per (transaction, window containing it) with that whole window's totals."""
    k = windows_per_row(size_seconds, slide_seconds)
    timed = with_bucket(tx.filter(F.col(TS).isNotNull()), slide_seconds)
    per_bucket = bucket_windows(bucket_totals(timed), size_seconds, slide_seconds)
    joined = join_buckets(timed.select("transaction_id", SENDER, "_bucket"), per_bucket)
    windows = F.array(
        *[
            F.struct(
                F.timestamp_micros(F.col(f"_start_{i}")).alias("window_start"),
                F.col(f"_count_{i}").alias(COUNT),
                F.col(f"_amount_{i}").alias(AMOUNT),
                F.col(f"_failed_{i}").alias(FAILED),
            )
            for i in range(k)
        ]
    )
    return joined.select("transaction_id", SENDER, F.inline(windows)).select(
        "transaction_id", "window_start", SENDER, *FEATURES
    )

"""De-duplication of redelivered messages by transaction id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.operators.decode import TRANSACTION_COLUMNS

DEDUP_COLUMNS = ("partition", "offset") + TRANSACTION_COLUMNS


def first_delivery(valid: DataFrame, keep_broker_time: bool = False) -> DataFrame:
    """One row per transaction id: the message with the smallest
    (broker timestamp, partition, offset).

    ``valid`` must carry the broker ``timestamp``.  Implemented as a grouped
    ``min`` over a struct whose leading fields are the ordering key, so Spark
    combines partial minima before the shuffle: a hot id never gathers all of
    its deliveries into one task.
    """
    payload = [c for c in DEDUP_COLUMNS if c not in ("partition", "offset")]
    best = F.min(
        F.struct(
            F.col("timestamp").alias("_ts"),
            F.col("partition"),
            F.col("offset"),
            *[F.col(c) for c in payload if c != "transaction_id"],
        )
    ).alias("_first")
    picked = valid.groupBy("transaction_id").agg(best)
    cols = [F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset")]
    for c in payload:
        cols.append(F.col("transaction_id") if c == "transaction_id" else F.col(f"_first.{c}").alias(c))
    if keep_broker_time:
        cols.append(F.col("_first._ts").alias("timestamp"))
    return picked.select(*cols)

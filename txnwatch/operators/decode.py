"""Message decoding: frame checks, record decoding, event time and quarantine.

``inspect_messages`` is the single pass every topic job starts from: it keeps
the message position and broker time, decodes the record, parses the event
time and names the first check a message fails (``reject_reason``, null for a
valid message).  Valid rows and quarantined rows are two filters of it, so the
two sets cover every message exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions import wire
from txnwatch.functions.eventtime import failure_flag, parse_event_time

# Reasons a message cannot become a transaction row, in the order they are checked.
NULL_VALUE = "null_value"
SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNDECODABLE = "undecodable"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (NULL_VALUE, SHORT_FRAME, BAD_MAGIC, UNDECODABLE, BAD_TIMESTAMP)

TRANSACTION_COLUMNS = (
    "transaction_id",
    "transaction_timestamp",
    "transaction_amount",
    "sender_account",
    "receiver_account",
    "transaction_type",
    "transaction_status",
    "is_failed_transaction",
)

VALID_COLUMNS = ("partition", "offset", "message_key") + TRANSACTION_COLUMNS


def reject_reason(value: Column, record_ok: Column, event_time: Column) -> Column:
    length = F.octet_length(value)
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(length < F.lit(wire.HEADER_BYTES), F.lit(SHORT_FRAME))
        .when(wire.frame_byte0(value) != F.lit(wire.MAGIC_BYTE), F.lit(BAD_MAGIC))
        .when(~record_ok, F.lit(UNDECODABLE))
        .when(event_time.isNull(), F.lit(BAD_TIMESTAMP))
    )


def inspect_messages(
    messages: DataFrame,
    fail_on_reject: bool = False,
    keep_raw: bool = False,
    with_key: bool = True,
    with_topic: bool = True,
) -> DataFrame:
    """Decode every message and label it.

    Output: topic, partition, offset, timestamp (broker), message_key, the seven
    record fields with the event time parsed, ``event_time_text`` (the raw
    text), is_failed_transaction and reject_reason (plus the raw key and value
    with ``keep_raw``).  With ``fail_on_reject``
    the first rejected message stops the job with an error naming it.

    Columns cross into the Arrow decoder whole, so Spark cannot prune them
    there; ``with_key=False`` / ``with_topic=False`` leave the message key and
    topic out before decoding (their output columns are then null).
    """
    needed = ["value", "partition", "offset", "timestamp"]
    if with_topic:
        needed.append("topic")
    if with_key or keep_raw:
        needed.append("key")
    decoded = wire.decode_record(messages.select(*needed), "value", prefix="_rec")
    ts = parse_event_time(F.col("transaction_timestamp"))
    reason = reject_reason(F.col("value"), F.col("_rec_ok"), ts)
    fields = [
        F.col("topic") if with_topic else F.lit(None).cast("string").alias("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        (F.col("key").cast("string") if with_key else F.lit(None).cast("string")).alias("message_key"),
        F.col("transaction_id"),
        ts.alias("transaction_timestamp"),
        F.col("transaction_amount"),
        F.col("sender_account"),
        F.col("receiver_account"),
        F.col("transaction_type"),
        F.col("transaction_status"),
        failure_flag(F.col("transaction_status")).alias("is_failed_transaction"),
        F.col("transaction_timestamp").alias("event_time_text"),
        reason.alias("reject_reason"),
    ]
    if keep_raw:
        fields += [F.col("key"), F.col("value")]
    # The decoder is a chain of projections in which each field's position
    # depends on the previous one.  Emitting the result through a one-element
    # generator keeps filters on its columns (valid / rejected) above the
    # chain: pushing them below would inline every position into the filter.
    out = decoded.select(F.inline(F.array(F.struct(*fields))))
    if fail_on_reject:
        out = out.withColumn(
            "reject_reason",
            F.when(
                F.col("reject_reason").isNotNull(),
                F.raise_error(
                    F.format_string(
                        "rejected message at partition %s offset %s: %s",
                        F.col("partition"),
                        F.col("offset"),
                        F.col("reject_reason"),
                    )
                ),
            ).cast("string"),
        )
    return out


def valid_transactions(inspected: DataFrame, keep_broker_time: bool = False) -> DataFrame:
    """Valid messages as typed transaction rows, repeats kept."""
    cols = list(VALID_COLUMNS)
    if keep_broker_time:
        cols = ["timestamp"] + cols
    return inspected.filter(F.col("reject_reason").isNull()).select(*cols)


def quarantined(inspected: DataFrame) -> DataFrame:
    """One row per rejected message with its reason; the id only for bad event times."""
    return inspected.filter(F.col("reject_reason").isNotNull()).select(
        "partition",
        "offset",
        F.col("reject_reason").alias("reason"),
        F.when(F.col("reject_reason") == F.lit(BAD_TIMESTAMP), F.col("transaction_id")).alias(
            "transaction_id"
        ),
    )


def write_quarantine(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write rejected messages with their reason and raw key and value bytes."""
    inspected = inspect_messages(messages, keep_raw=True)
    (
        inspected.filter(F.col("reject_reason").isNotNull())
        .select("topic", "partition", "offset", "timestamp", F.col("reject_reason").alias("reason"), "key", "value")
        .write.mode(mode)
        .parquet(path)
    )

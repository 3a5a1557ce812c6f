"""Publishing transaction rows as topic messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions import wire
from txnwatch.sources.tables import RECORD_FIELDS


def _complete():
    cond = F.col(RECORD_FIELDS[0]).isNotNull()
    for f in RECORD_FIELDS[1:]:
        cond = cond & F.col(f).isNotNull()
    return cond


def complete_rows(rows: DataFrame) -> DataFrame:
    """Rows whose seven record fields are all set (a record has no optional field)."""
    return rows.filter(_complete())


def encode_messages(rows: DataFrame, schema_id: int = 1) -> DataFrame:
    """Topic messages (key, value) for rows whose seven record fields are all set.

    ``transaction_timestamp`` must be text; strings are sent exactly as stored.
    """
    fields = {f: F.col(f) for f in RECORD_FIELDS}
    return complete_rows(rows).select(
        wire.encode_key(F.col("transaction_id")).alias("key"),
        wire.encode_value(fields, schema_id).alias("value"),
    )


@dataclass(frozen=True)
class PublishReport:
    written: int
    skipped: int


def publish(
    rows: DataFrame,
    schema_id: int = 1,
    folder: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
) -> PublishReport:
    """Write the rows' messages to a folder (Parquet) or a Kafka topic and count what was skipped.

    Rows with a null record field cannot be encoded; they are counted, not sent.
    The Kafka path needs the Spark Kafka connector on the classpath.
    """
    counts = rows.agg(F.count_if(_complete()).alias("w"), F.count_if(~_complete()).alias("s")).first()
    messages = encode_messages(rows, schema_id)
    if folder is not None:
        messages.write.mode("append").parquet(folder)
    elif bootstrap_servers and topic:
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
    else:
        raise ValueError("name a folder or a Kafka topic to publish to")
    return PublishReport(written=int(counts["w"]), skipped=int(counts["s"]))

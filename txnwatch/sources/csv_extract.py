"""The training extract as CSV: one header row, seven fields, explicit schema.

Writer and reader use the same dialect: '"' both quotes and escapes, no
white-space trimming (leading spaces are data), empty field = null, and
multi-line values allowed.  The event time is read as text and parsed with the
same strict rule as the topic (``parse_event_time``), so an extract and a
topic never disagree on which times are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from txnwatch.functions.eventtime import failure_flag, parse_event_time
from txnwatch.session import ensure_utc

# Columns of an extract file, in file order.
EXTRACT_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("transaction_timestamp", StringType()),
        StructField("transaction_amount", DoubleType()),
        StructField("sender_account", StringType()),
        StructField("receiver_account", StringType()),
        StructField("transaction_type", StringType()),
        StructField("transaction_status", StringType()),
    ]
)

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}

_STRINGS = [f.name for f in EXTRACT_SCHEMA.fields if isinstance(f.dataType, StringType)]


def write_history_csv(history: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write transaction rows as an extract (one file per partition)."""
    cols = [F.col(f.name).cast(f.dataType) for f in EXTRACT_SCHEMA.fields]
    history.select(*cols).write.mode(mode).options(**_DIALECT).option("quoteAll", "false").csv(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract with the declared schema (no inference) and type it.

    Empty strings become null; other text is kept as is.  The event time is
    parsed (null when malformed) and the failure flag added.
    """
    ensure_utc(spark)
    raw = spark.read.schema(EXTRACT_SCHEMA).options(**_DIALECT).option("multiLine", "true").csv(path)
    return typed_history(raw, empty_as_null=True)


def typed_history(raw: DataFrame, empty_as_null: bool = False) -> DataFrame:
    """Extract rows with the event time parsed and the failure flag added."""
    cols = []
    for f in EXTRACT_SCHEMA.fields:
        c = F.col(f.name)
        if empty_as_null and f.name in _STRINGS:
            c = F.when(c != F.lit(""), c)
        cols.append(c.alias(f.name))
    text = raw.select(*cols)
    return text.select(
        "transaction_id",
        parse_event_time(F.col("transaction_timestamp")).alias("transaction_timestamp"),
        "transaction_amount",
        "sender_account",
        "receiver_account",
        "transaction_type",
        "transaction_status",
        failure_flag(F.col("transaction_status")).alias("is_failed_transaction"),
    )

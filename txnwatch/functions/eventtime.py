"""Event-time, failure-flag and latency expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, space, time, then optionally '.' and 1 to 6
# fraction digits; nothing else.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Text form written to the wire: always six fraction digits.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

FAILED_STATUS = "failed"


def parse_event_time(text: Column) -> Column:
    """Parse event-time text as a UTC instant; null when malformed or not a real time.

    The session must run in UTC (``txnwatch.session.ensure_utc``).
    """
    return F.when(
        text.rlike(EVENT_TIME_REGEX),
        F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)),
    )


def format_event_time(ts: Column) -> Column:
    return F.date_format(ts, WIRE_TIME_FORMAT)


def failure_flag(status: Column) -> Column:
    """1 exactly when the status is the text 'failed' (case and spaces matter), else 0."""
    return F.when(status == F.lit(FAILED_STATUS), F.lit(1)).otherwise(F.lit(0))


def is_failed(status: Column) -> Column:
    return F.coalesce(status == F.lit(FAILED_STATUS), F.lit(False))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def latency_seconds(alert_ts: Column, event_ts: Column) -> Column:
    """Detection latency: both times cut to whole seconds, then subtracted."""
    return epoch_seconds(alert_ts) - epoch_seconds(event_ts)


def clock_literal(micros: int) -> Column:
    """A timestamp literal from epoch microseconds, independent of the session zone."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def bucket_start_micros(ts: Column, width_seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_seconds`` holding ``ts``, in epoch microseconds."""
    width = width_seconds * 1_000_000
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(width).cast("long"))

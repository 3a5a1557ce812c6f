"""A captured topic as a stream with offsets of its own.

Spark's file source takes whole files, so a capture in one large file is one micro-batch.  This source moves through
every partition by message offset instead: a batch holds the next stretch of each partition, whatever files it lies in,
and a restarted query goes on at the offset after its last batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.dataset as pads
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from txnwatch.functions.eventtime import clock_literal
from txnwatch.session import ensure_utc
from txnwatch.streaming.source import MESSAGE_SCHEMA

FORMAT = "captured_topic_offsets"
ARROW_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "value": pa.binary(),
        "topic": pa.string(),
        "partition": pa.int32(),
        "offset": pa.int64(),
        "timestamp": pa.timestamp("us", "UTC"),
        "timestamp_type": pa.int32(),
    }
)
ROWS_PER_ARROW_BATCH = 10_000


@dataclass
class Stretch(InputPartition):
    """Messages of one topic partition in one file, from ``first`` up to but without ``end``."""

    file: str
    topic: str
    partition: int
    first: int
    end: int


class OffsetReader(DataSourceStreamReader):
    """Offsets are the next message of every partition, keyed by topic and partition."""

    def __init__(self, stretches: list[Stretch], batches: int):
        self.stretches = stretches
        self.first: dict[str, int] = {}
        self.end: dict[str, int] = {}
        for s in stretches:
            name = self._name(s)
            self.first[name] = min(s.first, self.first.get(name, s.first))
            self.end[name] = max(s.end, self.end.get(name, s.end))
        self.step = {name: -(-(self.end[name] - first) // batches) for name, first in self.first.items()}
        self.reached: dict[str, int] | None = None

    @staticmethod
    def _name(stretch: Stretch) -> str:
        return f"{stretch.topic}/{stretch.partition}"

    def initialOffset(self) -> dict:
        return self.first

    def latestOffset(self) -> dict:
        reached = self.reached or self.first
        return {name: min(reached[name] + self.step[name], end) for name, end in self.end.items()}

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        # A restarted query plans its last batch again before it asks for more, so this always knows the place reached.
        self.reached = end
        cut = [
            Stretch(s.file, s.topic, s.partition, max(s.first, start[self._name(s)]), min(s.end, end[self._name(s)])) for s in self.stretches
        ]
        return [s for s in cut if s.first < s.end]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(partition.file)
        offset = pads.field("offset")
        wanted = (
            (pads.field("topic") == partition.topic)
            & (pads.field("partition") == partition.partition)
            & (offset >= partition.first)
            & (offset < partition.end)
        )
        data = pads.dataset(path, filesystem=files, format="parquet")
        for batch in data.to_batches(columns=ARROW_SCHEMA.names, filter=wanted, batch_size=ROWS_PER_ARROW_BATCH):
            if batch.num_rows:
                yield batch.cast(ARROW_SCHEMA)


class CapturedTopic(DataSource):
    """Options: ``stretches`` (JSON list of what to read) and ``batches``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return MESSAGE_SCHEMA

    def streamReader(self, schema) -> OffsetReader:
        return OffsetReader([Stretch(*s) for s in json.loads(self.options["stretches"])], int(self.options["batches"]))


def captured_stretches(messages: DataFrame, since: datetime | None = None, until: datetime | None = None) -> list[Stretch]:
    """Where the messages of a capture lie: one entry for each file and topic partition.

    A partition's stretch starts at its lowest offset with a broker time of ``since`` or later.  It ends before the lowest offset
    with a time of ``until`` or later.  Without such a message it goes on to the last one.
    """
    def lowest(since_time: datetime):
        return F.min(F.when(F.col("timestamp") >= clock_literal(_micros(since_time)), F.col("offset")))

    rows = (
        messages.groupBy(F.col("_metadata.file_path").alias("file"), "topic", "partition")
        .agg(
            F.min("offset").alias("first"),
            (F.max("offset") + 1).alias("end"),
            (lowest(since) if since else F.min("offset")).alias("since"),
            (lowest(until) if until else F.lit(None).cast("long")).alias("until"),
        )
        .collect()  # one small row for each file and partition
    )
    start: dict[tuple, int] = {}
    stop: dict[tuple, int] = {}
    for r in rows:
        place = (r.topic, r.partition)
        if r.since is not None:
            start[place] = min(r.since, start.get(place, r.since))
        if r.until is not None:
            stop[place] = min(r.until, stop.get(place, r.until))
    found = []
    for r in rows:
        place = (r.topic, r.partition)
        if place in start:
            first, end = max(r["first"], start[place]), min(r.end, stop.get(place, r.end))
            if first < end:
                found.append(Stretch(r.file, r.topic, r.partition, first, end))
    return sorted(found, key=lambda s: (s.topic, s.partition, s.first, s.file))


def _micros(time: datetime) -> int:
    return round(time.timestamp() * 1_000_000)


def topic_by_offsets(
    spark: SparkSession, path: str, batches: int, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Stream the messages captured at ``path`` in about ``batches`` micro-batches.

    All partitions advance together, each by the same share of its messages.  ``since`` and ``until`` (with a time zone) limit the stream to
    a stretch of broker time, as ``captured_stretches`` defines it.  The files must be readable with pyarrow.  Start
    the query with a processing-time trigger, since Spark drains a source of this kind in one batch otherwise.
    """
    ensure_utc(spark)
    stretches = captured_stretches(spark.read.parquet(path), since, until)
    spark.dataSource.register(CapturedTopic)
    places = json.dumps([[s.file, s.topic, s.partition, s.first, s.end] for s in stretches])
    return spark.readStream.format(FORMAT).option("stretches", places).option("batches", batches).load()

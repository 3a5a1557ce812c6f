"""Removal of lines that many documents share.

A line's key is the line without white space at its ends and with A-Z as a-z.  Two Bloom filters of fixed size
record which keys were seen once and which twice.  Only lines that the second one suspects are shuffled and counted
exactly, so the mass of unique lines never moves.  The confirmed lines then travel to the texts.  Only when there are
more of them than ``LINES_SENT`` are texts shuffled to meet their lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.llm.frames import free_name, read
from txnwatch.llm.words import blocks
from txnwatch.session import stage

MIN_DOCUMENTS = 10
SPACE = b" \t\n\x0b\x0c\r"
#: Filter size in bits: 16 for each line, within these bounds.  A fuller filter only suspects more lines.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30
SLICE_BITS = 1 << 20
POSITIONS_HELD = 4_000_000
#: Most confirmed lines that every task may hold, at 24 bytes each.
LINES_SENT = 2_000_000


def digest(line: bytes) -> bytes:
    return blake2b(line, digest_size=16).digest()


def line_keys(text: str | None) -> list[bytes]:
    return [line.strip(SPACE).lower() for line in (text or "").encode().split(b"\n")]


def _bit_places(digests: bytes | list[bytes], bits: int) -> np.ndarray:
    """Two places in a filter of ``bits`` (a power of two) for each digest."""
    return (np.frombuffer(b"".join(digests), "<u8") & np.uint64(bits - 1)).astype(np.int64).reshape(-1, 2)


def repeat_filter(docs: DataFrame, bits: int) -> np.ndarray:
    """Bytes of the twice-seen filter over the distinct line keys of each document.

    Every task sends the set places of its own two filters, in slices.  Merging a slice, a place becomes twice-seen when two
    tasks have it, or one has it twice.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for text in batch.column(0):
                held.append(_bit_places([digest(k) for k in {*line_keys(text.as_py())} if k], bits).ravel())
                if len(held) % 1000 == 0 and sum(map(len, held)) > POSITIONS_HELD:
                    yield from slices(held)
                    held = []
        yield from slices(held)

    def slices(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        places, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
        numbers = np.unique(places // SLICE_BITS)
        cuts = np.searchsorted(places, [*(numbers * SLICE_BITS), bits])
        for number, a, b in zip(numbers, cuts, cuts[1:]):
            own = (places[a:b] - number * SLICE_BITS).astype("<u4")
            twice = own[counts[a:b] > 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([own.tobytes()]), pa.array([twice.tobytes()])], ["slice", "once", "twice"]
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
        for batch in batches:
            for number, own, again in zip(*(c.to_pylist() for c in batch.columns)):
                if number != current:
                    if current is not None:
                        yield packed(current, twice)
                    current = number
                    once[:] = twice[:] = False
                own = np.frombuffer(own, "<u4")
                twice[own[once[own]]] = True
                twice[np.frombuffer(again, "<u4")] = True
                once[own] = True
        if current is not None:
            yield packed(current, twice)

    def packed(number: int, places: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(places).tobytes()])], ["slice", "bits"])

    merged = (
        docs.select("text")
        .mapInArrow(mark, "slice int, once binary, twice binary")
        .repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(merge, "slice int, bits binary")
    )
    whole = np.zeros(bits // 8, np.uint8)
    for number, part in merged.toLocalIterator():  # bits / 8 bytes in all, at most 128 MB
        whole[number * (SLICE_BITS // 8) : (number + 1) * (SLICE_BITS // 8)] = np.frombuffer(part, np.uint8)
    return whole


def _suspects(docs: DataFrame, columns: dict[str, Column], bits: int) -> DataFrame:
    """``columns`` (of type long) and line for every document and key, as a digest, that the twice-seen filter has."""
    spark = docs.sparkSession
    seen_twice = spark.sparkContext.broadcast(repeat_filter(docs, bits))
    names = [*columns]

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = seen_twice.value
        for batch in batches:
            numbers, found = [], []
            for k, text in enumerate(batch.column("text")):
                digests = [digest(key) for key in {*line_keys(text.as_py())} if key]
                places = _bit_places(digests, bits)
                hit = ((filled[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=1)
                own = [d for d, h in zip(digests, hit) if h]
                numbers += [k] * len(own)
                found += own
            at = pa.array(numbers, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(at) for c in names), pa.array(found, pa.binary())], [*names, "line"])

    rows = docs.select(*(c.alias(name) for name, c in columns.items()), "text")
    return stage(spark, rows.mapInArrow(test, ", ".join(f"{c} long" for c in names) + ", line binary"), "suspected-lines")


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False, once_per_text: bool = False
) -> DataFrame:
    """``docs`` (with doc_id and text) without lines whose key ``min_documents`` rows or more contain.

    With ``keep_first``, the document with the smallest doc_id among those keeps such lines.  The other lines stay as they are.
    Empty and white-space lines have no key and always stay.  Null and empty texts are one empty line and come
    back as they were.  Repeated rows count one by one, or with ``once_per_text`` all rows of equal text as one.
    Columns ``n_lines`` and ``n_dropped`` follow those of ``docs``, under longer names if these are taken.
    """
    row, drop, n_lines, n_dropped = (free_name(docs, n) for n in ("row_hash", "drop_lines", "n_lines", "n_dropped"))
    names = docs.columns
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    lines = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    bits = min(max(1 << (16 * lines - 1).bit_length() if lines else 0, LEAST_BITS), MOST_BITS)
    columns = {"row": F.col(row), "doc_id": F.col("doc_id").cast("long")}
    if once_per_text:
        columns["text_hash"] = F.xxhash64("text")
    suspects = _suspects(rows, columns, bits)
    place = F.struct("doc_id", "row")
    n = F.count_distinct("text_hash") if once_per_text else F.count(F.lit(1))
    repeated = suspects.groupBy("line").agg(n.alias("n"), F.min(place).alias("first")).where(F.col("n") >= min_documents)
    repeated = stage(docs.sparkSession, repeated, "repeated-lines")
    schema = T.StructType([*docs.schema, T.StructField(n_lines, T.LongType()), T.StructField(n_dropped, T.LongType())])
    if repeated.count() <= LINES_SENT:
        unwanted = _sent_lines(repeated, keep_first)
        inputs = rows.select(*names, row)
    else:
        unwanted = _joined_lines(drop)
        dropped = suspects.join(repeated, "line")
        if keep_first:
            dropped = dropped.where(~place.eqNullSafe(F.col("first")))
        dropped = dropped.groupBy(F.col("row").alias(row)).agg(F.collect_set("line").alias(drop))
        inputs = rows.join(dropped, row, "left").select(*names, row, drop)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = batch.column("text").to_pylist()
            keys = [line_keys(text) for text in texts]
            found = np.array([len(k) for k in keys])
            gone = unwanted(batch, row, keys) & np.array([bool(key) for own in keys for key in own])
            ends = np.cumsum(found)
            lost = np.add.reduceat(gone, ends - found, dtype=np.int64)
            for k in np.flatnonzero(lost):
                lines = zip(texts[k].split("\n"), gone[ends[k] - found[k] : ends[k]])
                texts[k] = "\n".join(line for line, g in lines if not g)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.int64()), pa.array(lost)], [*names, n_lines, n_dropped])

    return inputs.mapInArrow(cut, schema)


def _sent_lines(repeated: DataFrame, keep_first: bool) -> Callable[[pa.RecordBatch, str, list[list[bytes]]], np.ndarray]:
    """Which lines of a batch are among ``repeated``, by a sorted list that every task holds."""
    table = repeated.select("line", F.col("first.row").alias("row")).toArrow()
    digests = np.frombuffer(b"".join(table["line"].to_pylist()), "<u8").reshape(-1, 2)
    order = np.argsort(digests[:, 0])
    sent = repeated.sparkSession.sparkContext.broadcast((digests[order], table["row"].to_numpy()[order]))

    def test(batch: pa.RecordBatch, row: str, keys: list[list[bytes]]) -> np.ndarray:
        known, first = sent.value
        own = np.frombuffer(b"".join(digest(key) for k in keys for key in k), "<u8").reshape(-1, 2)
        if not len(known):
            return np.zeros(len(own), bool)
        at = np.minimum(np.searchsorted(known[:, 0], own[:, 0]), len(known) - 1)
        hit = (known[at] == own).all(axis=1)
        if keep_first:
            hit &= first[at] != np.repeat(batch.column(row).to_numpy(), [len(k) for k in keys])
        return hit

    return test


def _joined_lines(drop: str) -> Callable[[pa.RecordBatch, str, list[list[bytes]]], np.ndarray]:
    """Which lines of a batch are in its own column ``drop``."""

    def test(batch: pa.RecordBatch, row: str, keys: list[list[bytes]]) -> np.ndarray:
        unwanted = [set(u or ()) for u in batch.column(drop).to_pylist()]
        return np.array([bool(u) and digest(key) in u for u, k in zip(unwanted, keys) for key in k], bool)

    return test


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines found in ten documents or more are gone from all of them."""
    clean = drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

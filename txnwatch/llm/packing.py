"""Best-fit packing of documents into training sequences, as a tree of local packing rounds.

Every task packs its own items best-fit, longest first.  Bins that are nearly full are final; the others
become single items of the next round, which meets them with those of other tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.frames import read
from txnwatch.llm.tokenizing import default_tokenizer, encoder
from txnwatch.llm.words import blocks
from txnwatch.session import stage

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Bins up to this share of empty places are final before the last round.
NEARLY_FULL = 1 / 256
#: Items per task in a round; their lengths and member lists stay in memory.
ITEMS_PER_TASK = 50_000
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BINS = f"bin long, room int, members array<struct<{PIECE_COLUMNS.replace(' ', ':').replace(',:', ',')}>>"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text), add ``end_id`` to each, and cut those longer than ``capacity``.

    All pieces of a cut document have ``capacity`` tokens but the first, which takes the rest.  A null
    or empty text is one piece with the end id.  Repeated rows give repeated pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            rows = []
            ids, offsets = encoder(tokenizer).encode_texts(part.column("text"), end_id)
            ids = ids.astype("<u4", copy=False)
            for doc_id, first, end in zip(part.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                cuts = [0, *range((end - first - 1) % capacity + 1, end - first + 1, capacity)]
                rows += [
                    (doc_id, k, a, b - a, zlib.crc32(ids[first + a : first + b]))
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECE_COLUMNS)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[list[int]], list[int]]:
    """Best-fit decreasing: item numbers of each bin, and the room left in it.

    ``open_rooms`` has bit r set while a bin with exactly r free places exists, so the tightest bin for an
    item is the lowest set bit from its length on.
    """
    bins: list[list[int]] = []
    rooms: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[target].append(item)
        else:
            room, target = capacity, len(bins)
            bins.append([item])
            rooms.append(capacity)
        rooms[target] = left = room - length
        if left:
            by_room[left].append(target)
            open_rooms |= 1 << left
    return bins, rooms


def _pack_round(items: DataFrame, capacity: int, number: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        made = 0
        # A task of a big scan may hold more than one memory's worth: pack it portion by portion.
        for members in _portions(batches):
            sizes = np.diff(members.offsets.to_numpy())
            lengths = members.flatten().field("length").to_numpy()
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
            bins, rooms = best_fit(np.diff(ends).tolist(), capacity)
            joined = members.take(pa.array([i for b in bins for i in b], pa.int64()))
            counts = np.array([sum(sizes[i] for i in b) for b in bins], np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), joined.flatten())
            ids = (number << 56) + (task << 32) + made + np.arange(len(bins), dtype=np.int64)
            made += len(bins)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(rooms, pa.int32()), lists], ["bin", "room", "members"])

    return items.select("members").mapInArrow(pack, _BINS)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    held: list[pa.Array] = []
    for batch in batches:
        held.append(batch.column(0))
        if sum(map(len, held)) >= ITEMS_PER_TASK:
            yield pa.concat_arrays(held)
            held = []
    if sum(map(len, held)):
        yield pa.concat_arrays(held)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put pieces (see :func:`token_pieces`) into sequences of at most ``capacity`` tokens.

    Returns the pieces with ``sequence_id`` and ``offset``, their gapless place in the sequence.  Rounds
    go on while bins from different tasks can still be merged: until one task has seen all underfull bins, or a round
    saves less than one bin in a hundred.  Without pieces there are no sequences.
    """
    spark = pieces.sparkSession
    nearly_full = int(capacity * NEARLY_FULL)
    items = pieces.select(F.array(F.struct(*pieces.columns)).alias("members"))
    final: list[DataFrame] = []
    number, before = 0, None
    while True:
        bins = stage(spark, _pack_round(items, capacity, number), "packed")
        underfull = bins.where(F.col("room") > nearly_full)
        left = underfull.count()
        tasks = -(-left // ITEMS_PER_TASK)
        if left == 0 or (before is not None and (before[0] == 1 or left > 0.99 * before[1])):
            final.append(bins)
            break
        final.append(bins.where(F.col("room") <= nearly_full))
        items = underfull.repartition(tasks)
        before, number = (tasks, left), number + 1
    packed = final[0]
    for more in final[1:]:
        packed = packed.unionAll(more)
    return packed.select("bin", "members").mapInArrow(_places, f"{PIECE_COLUMNS}, sequence_id long, offset long")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column(1)
        sizes, pieces = np.diff(members.offsets.to_numpy()), members.flatten()
        lengths = pieces.field("length").to_numpy()
        before = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        bin_starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        offsets = before - np.repeat(before[bin_starts], sizes)
        columns = [*pieces.flatten(), pa.array(np.repeat(batch.column(0).to_numpy(), sizes)), pa.array(offsets)]
        yield pa.RecordBatch.from_arrays(columns, [f.name for f in pieces.type] + ["sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode, cut and pack ``docs``; one row per piece with its sequence and place."""
    return pack_pieces(stage(docs.sparkSession, token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(read(spark, folder, "documents"), default_tokenizer())

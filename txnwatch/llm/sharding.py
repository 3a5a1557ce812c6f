"""Shards made of fixed virtual slots.

Every record belongs for good to one of a few thousand slots, by a hash of its id.  A small, versioned map says which
shard holds which slot.  Rebalancing edits the map, so only the records of moved slots change place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.frames import read
from txnwatch.session import new_run_dir, stage

SLOTS = 4096
SHARDS = 8


def record_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, size, text_crc32, virtual_slot.

    ``size`` is the UTF-8 length plus 1 and 1 for a null text, whose checksum is that of no bytes.  Rows with a null
    doc_id share one slot.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def rebalance(shard_of: Sequence[int], slot_bytes: Sequence[int], shards: int) -> list[int]:
    """Edit a slot-to-shard map until no single move brings the fullest and emptiest shard closer.

    Slots move from the fullest shard to the emptiest one, each time the slot whose size is nearest to half their
    difference.  Shards that the map doesn't know yet start empty, so growing moves slots into them.
    """
    shard_of = list(shard_of)
    held = [[] for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        held[shard].append(slot)
    total = [sum(slot_bytes[s] for s in slots) for slots in held]
    while True:
        fullest, emptiest = total.index(max(total)), total.index(min(total))
        gap = total[fullest] - total[emptiest]
        fitting = [s for s in held[fullest] if 0 < slot_bytes[s] < gap]
        if not fitting:
            return shard_of
        slot = min(fitting, key=lambda s: abs(2 * slot_bytes[s] - gap))
        held[fullest].remove(slot)
        held[emptiest].append(slot)
        total[fullest] -= slot_bytes[slot]
        total[emptiest] += slot_bytes[slot]
        shard_of[slot] = emptiest


class SlotMap:
    """Versions of a slot-to-shard map, kept as a table (version, slot, shard) under ``path``.

    A version is one folder of ``slots`` rows and never changes once written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def save(self, version: int, shard_of: Sequence[int]) -> None:
        rows = [(slot, shard) for slot, shard in enumerate(shard_of)]
        self.spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{self.path}/version={version}")

    def load(self, version: int) -> DataFrame:
        return self.spark.read.schema("slot int, shard int").parquet(f"{self.path}/version={version}")


def assign_shards(sized: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``place`` (gapless from 0 within the shard) to the rows of :func:`record_sizes`.

    Rows are numbered within their virtual slot; the counts of the slots before it in the same shard are added.
    """
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = sized.groupBy(F.col("virtual_slot").alias("slot")).agg(F.count(F.lit(1)).alias("rows"))
    bases = slot_map.join(counts, "slot").select(
        F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("base")
    )
    return (
        sized.withColumn("number", F.row_number().over(within) - 1)
        .join(bases, "virtual_slot")
        .withColumn("place", F.col("base") + F.col("number"))
        .drop("base", "number")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents out to eight shards of nearly equal size in bytes.

    Version 1 of the map deals slots out in turn; version 2 is edited by the bytes that the slots hold.
    """
    sized = stage(spark, record_sizes(read(spark, folder, "documents")), "record-sizes")
    slot_bytes = [0] * SLOTS
    for slot, size in sized.groupBy("virtual_slot").agg(F.sum("size")).collect():  # SLOTS rows at most
        slot_bytes[slot] = size
    slot_map = SlotMap(spark, new_run_dir(spark, "slot-map"))
    dealt = [slot % SHARDS for slot in range(SLOTS)]
    slot_map.save(1, dealt)
    slot_map.save(2, rebalance(dealt, slot_bytes, SHARDS))
    return assign_shards(sized, slot_map.load(2)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )

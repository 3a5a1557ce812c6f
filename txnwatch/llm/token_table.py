"""Token ids of documents as an ORC table that readers can split by stripe and prune by document id.

ORC stores integers run-length encoded per stripe, with a row index every 10,000 rows and,
here, a Bloom filter on ``doc_id``.  A lookup of a few documents therefore opens few stripes, and
a full read is shared out stripe by stripe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.frames import read
from txnwatch.llm.tokenizing import default_tokenizer, encoder
from txnwatch.llm.words import blocks
from txnwatch.session import new_run_dir, stage

END_ID = 0


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write (doc_id, token_ids) of ``docs`` (doc_id, text) as ORC files in ascending order of doc_id.

    Every document's ids end with ``end_id``; a null or empty text has only that one.  Rows with a
    null doc_id come first, rows that share a doc_id lie next to each other.  Texts are sorted before they
    are encoded, because they take less room in the shuffle than their ids.  An empty
    table gives an ORC table without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            ids, offsets = encoder(tokenizer).encode_texts(part.column("text"), end_id)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id long, token_ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.compress", "ZSTD")
        .orc(path)
    )


def read_token_table(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The table that :func:`write_token_table` wrote; with ``doc_ids``, only those documents.

    The condition on doc_id reaches the ORC reader, which skips stripes and row groups by it.
    """
    table = spark.read.schema("doc_id long, token_ids array<int>").orc(path)
    return table if doc_ids is None else table.where(F.col("doc_id").isin(doc_ids))


def token_positions(table: DataFrame) -> DataFrame:
    """Where each document lies in the table's stream of ids: doc_id, start, n_tokens, ids_crc32.

    Running totals are taken within each file first; the totals of the files, one row per file, are
    then added up in file order.  ``ids_crc32`` covers the ids as little-endian 32-bit integers.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64()), batch.column(3)],
                ["file", "doc_id", "n_tokens", "ids_crc32", "row"],
            )

    row = F.monotonically_increasing_id()
    measured = table.select(F.input_file_name().alias("file"), "doc_id", "token_ids", row.alias("row")).mapInArrow(
        measure, "file string, doc_id long, n_tokens long, ids_crc32 long, row long"
    )
    measured = stage(table.sparkSession, measured, "token-positions")
    in_order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        measured.groupBy("file")
        .agg(F.sum("n_tokens").alias("total"))
        .select("file", F.coalesce(F.sum("total").over(in_order), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("file").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        measured.withColumn("earlier", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(files, "file")
        .select("doc_id", (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")
    )


def document_token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into an ORC token table and report, from that table, where each one lies."""
    path = new_run_dir(spark, "token-table")
    write_token_table(read(spark, folder, "documents"), path, default_tokenizer())
    return token_positions(read_token_table(spark, path))

"""Token counts of documents that lie in flat token files without any index.

A flat file is nothing but unsigned 16-bit token ids, one document after the other, each closed by an
end-of-document id.  Files are blocks of one stream in the order of their names; a document may begin in
one block and end in a later one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.frames import read
from txnwatch.llm.tokenizing import default_tokenizer, encoder
from txnwatch.llm.words import blocks
from txnwatch.session import new_run_dir, stage

#: The tokenizer's end-of-text id; texts are encoded so that it never comes from their own characters.
END_ID = 50256


def write_flat_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every text of ``docs`` as flat files below ``path``; null counts as empty.

    The text writer puts out bytes as they are and closes each record with a separator, here the two bytes of
    ``end_id``.  So any file system that Spark writes to can hold the files.  Token ids must be below 65,536.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            ids, offsets = encoder(tokenizer, added_tokens_as_text=True).encode_texts(part.column("text"))
            buffers = [None, pa.py_buffer((2 * offsets).astype("<i4")), pa.py_buffer(ids.astype("<u2"))]
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(part), buffers)], ["ids"])

    ids = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(encode, "ids binary")
    end = end_id.to_bytes(2, "little").decode("latin-1")
    ids.select(F.col("ids").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def find_separators(blocks: DataFrame, end_id: int = END_ID) -> DataFrame:
    """For each block (name, content), where its documents end: ``ends`` (places just after an end id), ``n_ids``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, contents = batch.columns
            for name, content in zip(names, contents):
                ids = np.frombuffer(content.as_buffer(), "<u2") if content.is_valid else np.zeros(0, "<u2")
                ends = np.flatnonzero(ids == end_id) + 1
                # A row for every run of documents keeps rows small; the last one also tells the block's length.
                for at in range(0, len(ends) + 1, 10_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()]), pa.array([at], pa.int64()), pa.array([ends[at : at + 10_000]], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64())],
                        ["name", "first", "ends", "n_ids"],
                    )

    return blocks.select("name", "content").mapInArrow(search, "name string, first long, ends array<long>, n_ids long")


def count_tokens(spark: SparkSession, path: str, end_id: int = END_ID) -> DataFrame:
    """One row per document of the flat files below ``path``: document (from 0), start, n_tokens with the end id.

    Blocks are searched on their own.  A prefix scan over one summary row per block (length, number of ends, last end)
    gives the documents and ids before each block and where the document that runs into it began.
    Ids after the last end id are an unfinished document and are reported like the others.  Empty
    files hold no document.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    found = stage(spark, find_separators(files.select(F.col("path").alias("name"), "content"), end_id), "separators")
    earlier = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.groupBy("name").agg(
        F.max("n_ids").alias("n_ids"), F.sum(F.size("ends")).alias("n_ends"), F.max(F.array_max("ends")).alias("last_end")
    )
    base = F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))
    blocks = blocks.withColumn("base", base).withColumn("documents", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)))
    blocks = blocks.withColumn("open_since", F.coalesce(F.max(F.col("base") + F.col("last_end")).over(earlier), F.lit(0)))
    ends = found.join(blocks.select("name", "base", "documents", "open_since"), "name").select(
        "name", "open_since", F.posexplode("ends").alias("k", "at"),
        (F.col("documents") + F.col("first") + F.col("k")).alias("document"), (F.col("base") + F.col("at")).alias("end"),
    )
    in_block = Window.partitionBy("name").orderBy("document")
    closed = ends.withColumn("start", F.coalesce(F.lag("end").over(in_block), "open_since"))
    total = blocks.agg(
        F.sum("n_ends").alias("document"), F.coalesce(F.max(F.col("base") + F.col("last_end")), F.lit(0)).alias("start"), F.sum("n_ids").alias("end")
    ).where("end > start")
    columns = ["document", "start", (F.col("end") - F.col("start")).alias("n_tokens")]
    return closed.select(*columns).unionAll(total.select(*columns))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to flat files and count each document's tokens by scanning them."""
    path = new_run_dir(spark, "flat-tokens")
    write_flat_tokens(read(spark, folder, "documents"), path, default_tokenizer())
    return count_tokens(spark, path)

"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.frames import free_name, read
from txnwatch.llm.host_rules import keep_good_documents
from txnwatch.llm.jaccard_join import keep_one_of_each
from txnwatch.llm.line_dedup import drop_repeated_lines
from txnwatch.llm.packing import pack_documents
from txnwatch.llm.suffix_search import drop_contaminated
from txnwatch.llm.tokenizing import default_tokenizer
from txnwatch.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines of ten different texts or more stay in the first one only; documents that lose all their text go.

    Copies of a text count once: lines that only they share are left for the search for near duplicates to compare.
    """
    lost = free_name(docs, "n_dropped")
    clean = drop_repeated_lines(docs, keep_first=True, once_per_text=True)
    return clean.where((F.col(lost) == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of linked documents, the one with the smallest doc_id stays."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What is left, as pieces with their training sequence and place in it."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written as Parquet and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

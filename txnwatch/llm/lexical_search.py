"""Ranked lexical search: the best documents for each query, by a length-normalised sum of rare terms.

One pass over the texts keeps only postings of terms that a query has, in blocks of documents.  In each block, a query's
documents are grouped by the set of its terms that they hold, found with bit masks over the postings.  A group's terms
bound its scores, so groups are scored from the highest bound down until no other can reach the best ones so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.llm.frames import read
from txnwatch.llm.words import ALPHANUMERIC_FOLDED, blocks, words_of
from txnwatch.session import stage

TOP = 10
#: Bytes of query text that are searched for at a time; more queries take several passes over the documents.
PORTION_BYTES = 8 << 20
#: Documents and postings after which an index block is complete.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 1 << 14, 1 << 20
_MASK_BITS = 62
_INDEX = "n_docs long, n_terms long, doc_ids array<long>, sizes array<long>, first array<int>, doc array<int>, tf array<int>"
_NUMBERS = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())


@dataclass
class Queries:
    """Queries as terms: sorted hashes of all of them, and per query its term numbers and how often it has each."""

    ids: pa.Array
    terms: np.ndarray
    own: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Queries:
        words = words_of(texts, ALPHANUMERIC_FOLDED)
        terms, number = np.unique(words.hash, return_inverse=True)
        return cls(ids, terms, [np.unique(number[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])])


@dataclass
class Statistics:
    """What all documents together say: how many have a term, their terms with repeats, and documents with each searched term."""

    documents: int
    length: int
    frequency: np.ndarray

    def weights(self) -> np.ndarray:
        """Whole thousandths of the natural logarithm of each term's rarity."""
        top = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(top / (2 * int(df) + 1))) for df in self.frequency], np.int64)


class Block:
    """Postings of one index block, by term; ``first`` says where each term's begin."""

    def __init__(self, row: dict[str, np.ndarray], statistics: Statistics):
        self.doc_ids, self.first, self.doc, self.tf = row["doc_ids"], row["first"], row["doc"], row["tf"].astype(np.int64)
        #: A document's length against the mean, in hundredths, a quarter of it fixed.
        self.norm = 25 + 75 * row["sizes"] * statistics.documents // max(statistics.length, 1)
        self.most = np.zeros(len(self.first) - 1, np.int64)
        filled = np.flatnonzero(np.diff(self.first))
        if len(filled):
            at = self.first[filled]
            self.most[filled] = gain(np.maximum.reduceat(self.tf, at), np.minimum.reduceat(self.norm[self.doc], at))

    def groups(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each document, by which of the terms it has, and the highest score each group can reach."""
        group, bound = np.zeros(len(self.norm), np.int64), np.zeros(1, np.int64)
        for k in range(0, len(terms), _MASK_BITS):
            part = terms[k : k + _MASK_BITS]
            mask = np.zeros(len(self.norm), np.int64)
            for bit, term in enumerate(part):
                mask[self.doc[self.first[term] : self.first[term + 1]]] |= 1 << bit
            masks, which = np.unique(mask, return_inverse=True)
            pairs, group = np.unique(group * len(masks) + which, return_inverse=True)
            held = (masks[:, None] >> np.arange(len(part))) & 1
            bound = bound[pairs // len(masks)] + (held @ (weights[k : k + _MASK_BITS] * self.most[part]))[pairs % len(masks)]
        return group, bound

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(docs), np.int64)
        for term, weight in zip(terms, weights):
            a, b = self.first[term], self.first[term + 1]
            if a < b:
                at = a + np.minimum(np.searchsorted(self.doc[a:b], docs), b - a - 1)
                total += np.where(self.doc[at] == docs, weight * gain(self.tf[at], self.norm[docs]), 0)
        return total


def gain(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term that occurs ``tf`` times adds for each unit of its weight: more for each time, less in long documents."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * norm)


class Best:
    """The best (score, document) pairs of one query so far, equal scores by ascending doc_id with null last."""

    def __init__(self, top: int):
        self.top = top
        self.scores, self.ids, self.null = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    @property
    def needed(self) -> int:
        """A document with a lower score can't be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, null: np.ndarray) -> None:
        scores, ids, null = (np.concatenate(x) for x in ((self.scores, scores), (self.ids, ids), (self.null, null)))
        order = np.lexsort((ids, null, -scores))[: self.top]
        order = order[scores[order] > 0]
        self.scores, self.ids, self.null = scores[order], ids[order], null[order]


def search_block(block: Block, null: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Score the documents of a block for one query, most promising groups first."""
    group, bound = block.groups(terms, weights)
    docs = np.flatnonzero(bound[group] >= best.needed)
    docs = docs[np.argsort(-bound[group[docs]], kind="stable")]
    at, size = 0, 8 * best.top
    while at < len(docs) and bound[group[docs[at]]] >= best.needed:
        some = np.sort(docs[at : at + size])
        best.add(block.scores(some, terms, weights), block.doc_ids[some], null[some])
        at, size = at + size, 2 * size


def index_terms(docs: DataFrame, queries) -> DataFrame:
    """Postings of the queries' terms (a broadcast :class:`Queries`) in blocks of documents, with the counts of all their terms."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, held, n_docs, n_postings = queries.value.terms, [], 0, 0
        for part in blocks(batches):
            words = words_of(part.column("text"), ALPHANUMERIC_FOLDED)
            number = np.minimum(np.searchsorted(terms, words.hash), max(len(terms) - 1, 0))
            known = terms[number] == words.hash if len(terms) else np.zeros(len(number), bool)
            keys, tf = np.unique(number[known] * len(part) + words.text[known], return_counts=True)
            term, doc = keys // len(part), keys % len(part)
            held.append((part.column("doc_id"), words.counts, term, doc + n_docs, tf))
            n_docs, n_postings = n_docs + len(part), n_postings + len(tf)
            if n_docs >= BLOCK_DOCUMENTS or n_postings >= BLOCK_POSTINGS:
                yield packed(held, len(terms))
                held, n_docs, n_postings = [], 0, 0
        if held:
            yield packed(held, len(terms))

    def packed(held: list, n_terms: int) -> pa.RecordBatch:
        doc_ids = pa.concat_arrays([h[0] for h in held])
        sizes, term, doc, tf = (np.concatenate([h[k] for h in held]) for k in range(1, 5))
        order = np.lexsort((doc, term))
        used, doc = np.unique(doc[order], return_inverse=True)
        first = np.searchsorted(term[order], np.arange(n_terms + 1))
        lists = [doc_ids.take(pa.array(used)), *(pa.array(x, t) for x, t in zip((sizes[used], first, doc, tf[order]), _NUMBERS[1:]))]
        columns = [pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])]
        columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _INDEX.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(collect, _INDEX)


def statistics_of(index: DataFrame, n_terms: int) -> Statistics:
    """Counts over all blocks of an index; one row per searched term reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for documents, length, first in zip(*batch.columns):
                total += np.concatenate([np.diff(first.values.to_numpy()), [documents.as_py(), length.as_py()]])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["number", "n"])

    total = np.zeros(n_terms + 2, np.int64)
    for number, n in index.select("n_docs", "n_terms", "first").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        total[number] = n
    return Statistics(int(total[-2]), int(total[-1]), total[:-2])


def _search_portion(docs: DataFrame, items: pa.Table, kind: T.DataType, top: int) -> DataFrame:
    spark = docs.sparkSession
    items = items.combine_chunks()
    ids, texts = (c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in items.columns)
    queries = spark.sparkContext.broadcast(Queries.of(ids, texts))
    index = stage(spark, index_terms(docs, queries), "searched-terms")
    statistics = spark.sparkContext.broadcast(statistics_of(index, len(queries.value.terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = queries.value, statistics.value.weights()
        best = [Best(top) for _ in asked.own]
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k].values for name in ("doc_ids", "sizes", "first", "doc", "tf")}
                null = row["doc_ids"].is_null().to_numpy(zero_copy_only=False)
                row["doc_ids"] = row["doc_ids"].fill_null(0)
                block = Block({name: x.to_numpy() for name, x in row.items()}, statistics.value)
                for (terms, times), found in zip(asked.own, best):
                    search_block(block, null, terms, times * weights[terms], found)
        number = np.repeat(np.arange(len(best)), [len(b.scores) for b in best])
        if len(number):
            doc_ids = pa.array(np.concatenate([b.ids for b in best]), mask=np.concatenate([b.null for b in best]))
            scores = pa.array(np.concatenate([b.scores for b in best]))
            yield pa.RecordBatch.from_arrays([pa.array(number), asked.ids.take(pa.array(number)), doc_ids, scores], ["query", "item_id", "doc_id", "score"])

    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", kind)]).add("doc_id", "long").add("score", "long")
    best = index.mapInArrow(search, schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each row of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z as a-z.  Only documents with a score above 0 are
    returned, equal scores by ascending doc_id, null last.  Null texts have no terms, on either side; repeated rows
    count one by one.  Without documents or queries the result is empty.
    """
    queries = queries.select("item_id", F.col("text").cast("string").alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = -(-size // PORTION_BYTES) or 1
    found = None
    for k in range(portions):
        items = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == k).toArrow()
        part = _search_portion(docs, items, queries.schema["item_id"].dataType, top)
        found = part if found is None else found.unionAll(part)
    return found


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

"""Benchmark passages in training documents, found by searching suffix arrays of the training text.

Every block of documents gets an array of its word positions, sorted by the words that follow.  Each suffix of each
benchmark item is looked up in it by binary search, one word deeper at a time, which gives all places that continue
verbatim like the item.  The benchmark travels to the documents; documents aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.llm.frames import free_name, read
from txnwatch.llm.words import ALPHANUMERIC_FOLDED, Words, blocks, words_of
from txnwatch.session import stage

WINDOW = 10
#: Bytes of benchmark text that are sent to the tasks at a time; a larger benchmark takes several passes.
PORTION_BYTES = 32 << 20
_SPAN = T.StructType().add("start", "long").add("length", "long")
MATCH = (
    T.StructType().add("n_words", "long").add("n_hit", "long").add("items", T.ArrayType(T.StringType())).add("spans", T.ArrayType(_SPAN))
)


@dataclass
class TestSuffixes:
    """Distinct windows of benchmark items: word hashes (0 after the end), length, and the items with each."""

    words: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, names: list[str], texts: list[str | None], window: int = WINDOW) -> TestSuffixes:
        """All suffixes of at least ``window`` words, cut to ``window``; a shorter item is one window."""
        words = words_of(pa.array(texts, pa.string()), ALPHANUMERIC_FOLDED)
        counts = words.counts
        left = np.repeat(words.first[1:], counts) - np.arange(len(words.hash))
        at = np.flatnonzero((left >= window) | ((left == counts[words.text]) if len(left) else left == 0))
        table = _following(words, at, window)
        rows, inverse = np.unique(table, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([inverse.ravel(), words.text[at]], axis=1), axis=0)
        first = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))
        return cls(rows, (rows != 0).sum(axis=1), first, pairs[:, 1], names)


def _following(words: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` words from each place on; 0 beyond the end of the text."""
    table = np.zeros((len(at), n), np.uint64)
    ends = words.first[1:][words.text[at]]
    for k in range(n):
        inside = at + k < ends
        table[inside, k] = words.hash[at[inside] + k]
    return table


def _bound(column: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each wanted value between its own ``low`` and ``high`` of a column sorted there."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        value = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((value <= wanted) if after else (value < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_windows(words: Words, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """(window number, word position) of every occurrence of a test window in the texts.

    Positions whose first two words start no test window can't match and are left out of the suffix array.
    """
    starts = np.unique(tests.words[:, 0])
    at = np.flatnonzero(np.isin(words.hash, starts))
    window = tests.words.shape[1]
    if window > 1 and len(at):
        two = _following(words, at, 2)
        pairs = np.unique(tests.words[tests.lengths > 1, 0] * np.uint64(3) + tests.words[tests.lengths > 1, 1])
        single = np.isin(two[:, 0], tests.words[tests.lengths == 1, 0])
        at = at[np.isin(two[:, 0] * np.uint64(3) + two[:, 1], pairs) | single]
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    table = _following(words, at, window)
    order = np.lexsort(table.T[::-1])
    at, table = at[order], table[order]
    number = np.arange(len(tests.lengths))
    low, high = np.zeros(len(number), np.int64), np.full(len(number), len(at), np.int64)
    found = []
    for depth in range(window):
        column, wanted = np.ascontiguousarray(table[:, depth]), tests.words[number, depth]
        low, high = _bound(column, low, high, wanted, after=False), _bound(column, low, high, wanted, after=True)
        ended = (low < high) & (tests.lengths[number] == depth + 1)
        found.append((number[ended], low[ended], high[ended]))
        going = (low < high) & ~ended
        number, low, high = number[going], low[going], high[going]
    number, low, high = (np.concatenate(x) for x in zip(*found))
    sizes = high - low
    places = np.repeat(low - np.concatenate([[0], np.cumsum(sizes)])[:-1], sizes) + np.arange(sizes.sum())
    return np.repeat(number, sizes), at[places]


def match_texts(texts: pa.Array, tests: TestSuffixes) -> list[tuple[int, list[str], list[dict]]]:
    """(words, items found, longest matching stretches) of each text."""
    words = words_of(texts, ALPHANUMERIC_FOLDED)
    results = [(int(n), [], []) for n in words.counts]
    window, at = find_windows(words, tests)
    if not len(at):
        return results
    text = words.text[at]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + tests.lengths[window], -1)
    hit = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
    begins, ends = hit[1:] & ~hit[:-1], hit[:-1] & ~hit[1:]
    edges = words.first[words.first < len(words.hash)]
    begins[edges] |= hit[1:][edges]
    ends[edges] |= hit[:-1][edges]
    for a, b in zip(np.flatnonzero(begins), np.flatnonzero(ends)):
        own = words.text[a]
        results[own][2].append({"start": int(a - words.first[own]), "length": int(b - a)})
    pairs = np.unique(np.stack([text, window], axis=1), axis=0)
    for own in np.unique(pairs[:, 0]):
        found = {int(i) for w in pairs[pairs[:, 0] == own, 1] for i in tests.items[tests.first_item[w] : tests.first_item[w + 1]]}
        results[own][1].extend(sorted({tests.names[i] for i in found}))
    return results


def find_contamination(docs: DataFrame, benchmark: DataFrame, match: str = "match", window: int = WINDOW) -> DataFrame:
    """``docs`` (with text) and a struct column ``match``: n_words, n_hit, items, spans.

    ``benchmark`` has item_id and text.  Words are runs of letters, digits and non-ASCII characters, without case.
    Spans are the longest stretches of words that belong to verbatim windows of ``window`` words of any
    item; n_hit is their total length.  Null or empty texts, on either side, match nothing.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = -(-size // PORTION_BYTES) or 1
    names, column = docs.columns, T.StructField(match, MATCH)
    earlier = free_name(docs, "earlier_match")
    for k in range(portions):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == k).where("text is not null").collect()
        tests = spark.sparkContext.broadcast(TestSuffixes.of([r.item_id or "" for r in rows], [r.text for r in rows], window))
        docs = docs.withColumnRenamed(match, earlier) if k else docs
        docs = docs.mapInArrow(_search(tests, names, match, earlier if k else None), T.StructType([*(docs.schema[n] for n in names), column]))
        docs = stage(spark, docs, "contamination") if k + 1 < portions else docs
    return docs


def _search(tests, names: list[str], match: str, earlier: str | None):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])
        for part in blocks(batches):
            found = match_texts(part.column("text"), tests.value)
            if earlier:
                found = [_merged(new, old) for new, old in zip(found, part.column(earlier).to_pylist())]
            rows = [{"n_words": n, "n_hit": sum(s["length"] for s in spans), "items": items, "spans": spans} for n, items, spans in found]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(rows, kind)], [*names, match])

    return search


def _merged(new: tuple[int, list[str], list[dict]], old: dict) -> tuple[int, list[str], list[dict]]:
    spans: list[dict] = []
    for span in sorted([*new[2], *old["spans"]], key=lambda s: (s["start"], s["length"])):
        if spans and span["start"] <= spans[-1]["start"] + spans[-1]["length"]:
            end = max(spans[-1]["start"] + spans[-1]["length"], span["start"] + span["length"])
            spans[-1] = {"start": spans[-1]["start"], "length": end - spans[-1]["start"]}
        else:
            spans.append(span)
    return new[0], sorted({*new[1], *old["items"]}), spans


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage occurs, with the same columns."""
    match = free_name(docs, "match")
    return find_contamination(docs, benchmark, match).where(F.col(match)["n_hit"] == 0).select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it repeats passages of the benchmark, and of which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort("match.items"), ",")
    return found.select(
        "doc_id", "match.n_words", "match.n_hit", F.size("match.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("match.n_hit") > 0).alias("contaminated"), "match.items", "match.spans",
    )

"""Periodic runs of words in texts, found with a dictionary of basic factors.

A run is a stretch of words that repeats itself with some period, at least twice over, and can't be made longer.  The
dictionary names every stretch of 1, 2, 4, 8 ... words such that equal stretches have equal names.  A run whose period p
lies in [L, 2L) repeats its first L words after p words.  So for each L, the places of a stretch within 2L words of each
other propose all periods.  Places that overlap by half or more form arithmetic progressions and are handled as one, which
keeps the proposals in proportion to the text even where one word is repeated a million times.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.llm.words import SPACED, blocks, mix, words_of

#: Words of the shortest run that counts.
MIN_WORDS = 12
_NO_PLACES = np.zeros(0, np.int64)
_RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
RUNS = T.StructType().add("runs", T.ArrayType(_RUN)).add("collapsed", "string")


@dataclass
class Factors:
    """Places of all stretches of ``length`` words that occur twice or more, in order, with the name of each."""

    length: int
    at: np.ndarray
    name: np.ndarray

    @classmethod
    def named(cls, length: int, at: np.ndarray, keys: np.ndarray) -> Factors:
        _, name, counts = np.unique(keys, return_inverse=True, return_counts=True)
        again = counts[name] > 1
        return cls(length, at[again].astype(np.int32), name[again].astype(np.int32))

    def doubled(self) -> Factors:
        """Stretches of twice the length: a repeated one is made of two repeated halves."""
        second = np.searchsorted(self.at, self.at + self.length)
        whole = second < len(self.at)
        whole[whole] = self.at[second[whole]] == self.at[whole] + self.length
        keys = (self.name[whole].astype(np.int64) << 32) + self.name[second[whole]]
        return Factors.named(2 * self.length, self.at[whole], keys)

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether equal stretches begin at the different places ``a`` and ``b``."""
        if not len(self.at):
            return np.zeros(len(a), bool)
        i, j = (np.minimum(np.searchsorted(self.at, x), len(self.at) - 1) for x in (a, b))
        return (self.at[i] == a) & (self.at[j] == b) & (self.name[i] == self.name[j])

    def proposals(self) -> tuple[np.ndarray, np.ndarray]:
        """(place, period) pairs with periods from ``length`` to below twice that, such that equal stretches begin at
        the place and one period later.  Every run with such a period is among them."""
        order = np.lexsort((self.at, self.name))
        at, name = self.at[order].astype(np.int64), self.name[order]
        near = (np.diff(name) == 0) & (np.diff(at) <= self.length // 2)
        first = np.flatnonzero(np.concatenate([[True], ~near])) if len(at) else _NO_PLACES
        last = np.append(first[1:], len(at)) - 1
        step = np.where(last > first, at[np.minimum(first + 1, len(at) - 1)] - at[first], 0)
        places, periods = [_NO_PLACES], [_NO_PLACES]
        # Progressions of one name are over half a length apart, so at most three later ones are near enough.
        for ahead in (1, 2, 3):
            a = np.arange(max(len(first) - ahead, 0))
            b = a + ahead
            low, high = at[first[b]] - at[last[a]], at[last[b]] - at[first[a]]
            close = (name[first[a]] == name[first[b]]) & (low < 2 * self.length) & (high >= self.length)
            a, b, low, high = a[close], b[close], low[close], high[close]
            gap = np.maximum(np.maximum(step[a], step[b]), 1)
            skipped = np.maximum(-((low - self.length) // gap), 0)
            low = low + skipped * gap
            count = np.maximum((np.minimum(high, 2 * self.length - 1) - low) // gap + 1, 0)
            own = np.repeat(np.arange(len(a)), count)
            period = low[own] + (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * gap[own]
            places.append(np.maximum(at[first[a]][own], at[first[b]][own] - period))
            periods.append(period)
        return np.concatenate(places), np.concatenate(periods)


def _extended(levels: list[Factors], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the longest stretch around each place in which words one period apart are equal."""
    start, end = at.copy(), at + period
    for factors in reversed(levels):
        end[factors.same(end - period, end)] += factors.length
        start[factors.same(start - factors.length, start - factors.length + period)] -= factors.length
    return start, end


def find_periods(words: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``min_words`` words, by start and period.

    ``words`` has the hashes of the words of many texts in a row, ``text`` the number of each word's text.
    """
    factors = Factors.named(1, np.arange(len(words)), mix(words) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    levels, places, periods = [], [_NO_PLACES], [_NO_PLACES]
    while len(factors.at):
        levels.append(factors)
        place, period = factors.proposals()
        order = np.lexsort((place, period))
        place, period = place[order], period[order]
        # Equal stretches that touch and have the same distance belong to the same run.
        fresh = np.ones(len(place), bool)
        fresh[1:] = (np.diff(period) > 0) | (np.diff(place) > factors.length)
        places.append(place[fresh])
        periods.append(period[fresh])
        factors = factors.doubled()
    period = np.concatenate(periods)
    start, end = _extended(levels, np.concatenate(places), period)
    long = end - start >= np.maximum(min_words, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A run also has multiples of its smallest period; all give the same stretch.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (np.diff(start) > 0) | (np.diff(end) > 0)
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _runs_of(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = words_of(texts, SPACED)
    start, end, period = find_periods(words.hash, words.text, min_words)
    own = words.text[start]
    extra = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(extra, start + period, 1)
    np.add.at(extra, end, -1)
    keep = np.cumsum(extra[:-1]) == 0
    collapsed = []
    for k, text in enumerate(texts.to_pylist()):
        tokens = (text or "").encode().split()
        if len(keep) and not (kept := keep[words.first[k] : words.first[k + 1]]).all():
            tokens = [tokens[i] for i in np.flatnonzero(kept)]
        collapsed.append(b" ".join(tokens).decode())
    fields = [pa.array(x) for x in (start - words.first[own], end - start, period)]
    offsets = np.searchsorted(own, np.arange(len(texts) + 1))
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, _RUN.names))
    return pa.StructArray.from_arrays([runs, pa.array(collapsed, pa.string())], RUNS.names)


def with_periodic_runs(docs: DataFrame, result: str = "periodic", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (with text) and a struct column named ``result``: runs, collapsed.

    ``runs`` lists start (word number), length and period of every run by start and period.  ``collapsed`` is the text
    with one period of each run: its words but for those that any run contains after its first period, joined by
    single spaces.  Words are what ASCII white space separates, compared exactly.  Null, empty and short texts have no
    runs; repeated rows are handled one by one, and an empty table gives an empty one.  An existing column named ``result`` is replaced.
    """
    names = [c for c in docs.columns if c.lower() != result.lower()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), _runs_of(part.column("text"), min_words)], [*names, result])

    return docs.select(*names).mapInArrow(search, T.StructType([*(docs.schema[c] for c in names), T.StructField(result, RUNS)]))


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document (doc_id, text): the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = with_periodic_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short")))
    longest = F.array_max(order)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.short")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.short")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

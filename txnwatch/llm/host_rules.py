"""Quality rules judged per host.

Each document is measured by a few rules.  Failures are added up by host and turned into a rate, which an empirical beta prior
pulls towards the usual rate where a host has few documents.  On hosts that mostly serve junk, every
document that fails a rule goes; elsewhere only the plainly bad ones do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.llm.frames import free_name, read
from txnwatch.llm.words import SPACED, Alphabet, blocks, mix, ngrams, text_bytes, words_of
from txnwatch.session import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
#: Symbols per word, and share of repeated lines, above which a document fails a rule.
MAX_SYMBOL_RATE = 0.1
MAX_DUPLICATE_LINES = 0.3
#: More symbols than words: junk wherever it comes from.
JUNK_SYMBOL_RATE = 1.0
#: A host is distrusted when this share of its documents fails.
BAD_HOST_RATE = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_filled_lines")
_LINES = Alphabet(b"\n", fold_case=False)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (text, hash): is it found twice or more in its text, and is it a later one of them."""
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | later, later


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The columns ``COUNTS`` for an array of texts; null has no words."""
    words = words_of(texts, SPACED)
    data, offsets = text_bytes(texts)
    in_word = SPACED.in_word[data]
    at, hashes = ngrams(words, WINDOW)
    covered = np.zeros(len(words.start) + 1, np.int64)
    twice = at[_repeated(words.text[at], hashes)[0]]
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1)
    lines = words_of(texts, _LINES)
    inside = np.concatenate([[0], np.cumsum(in_word)])
    filled = inside[lines.end] > inside[lines.start]
    line_text = lines.text[filled]
    later = _repeated(line_text, lines.hash[filled])[1]
    return [
        words.counts,
        _per_text(in_word & ~_CONTINUES[data], offsets),
        _per_text(_IS_SYMBOL[data], offsets),
        np.bincount(line_text[later], minlength=len(texts)),
        _per_text(np.cumsum(covered[:-1]) > 0, words.first),
        np.bincount(line_text, minlength=len(texts)),
    ]


def with_rule_counts(docs: DataFrame, counts: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and a struct column named ``counts`` with what :func:`measure` finds in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            found = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in measure(part.column("text"))], COUNTS)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), found], [*keep, counts])

    kind = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(counts, kind)])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(count, schema)


def base_failed(c: Column) -> Column:
    """Too short, or too much of it said twice."""
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])


def fails_a_rule(c: Column) -> Column:
    symbols = c["n_symbols"] > MAX_SYMBOL_RATE * c["n_words"]
    return base_failed(c) | symbols | (c["n_dup_lines"] > MAX_DUPLICATE_LINES * c["n_filled_lines"])


def bad_hosts(counted: DataFrame, host: str, counts: str) -> DataFrame:
    """Hosts (one column, ``host``) whose shrunk rate of failing documents is above ``BAD_HOST_RATE``.

    The prior is the beta distribution with the mean and variance that the rates of all hosts have.  With one host, or
    equal rates everywhere, it weighs as much as a thousand documents.  A null host is never judged.
    """
    rates = (
        counted.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(fails_a_rule(F.col(counts)).cast("long")).alias("failed"))
        .withColumn("rate", F.col("failed") / F.col("n"))
    )
    mean, variance = rates.agg(F.avg("rate"), F.var_pop("rate")).first()
    mean = mean or 0.0
    weight = min(max(mean * (1 - mean) / variance - 1, 1.0), 1000.0) if variance else 1000.0
    shrunk = (F.col("failed") + weight * mean) / (F.col("n") + weight)
    return rates.where(shrunk > BAD_HOST_RATE).select(host)


def judge(counted: DataFrame, hosts: DataFrame, host: str, counts: str, kept: str) -> DataFrame:
    """Add the boolean column ``kept`` to the measured documents."""
    marked, c = free_name(counted, "bad_host"), F.col(counts)
    junk = base_failed(c) | (c["n_symbols"] > JUNK_SYMBOL_RATE * c["n_words"])
    joined = counted.join(hosts.withColumn(marked, F.lit(True)), host, "left")
    return joined.withColumn(kept, ~(junk | (F.col(marked).isNotNull() & fails_a_rule(c)))).drop(marked)


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` (with text and a host column) that pass, with the same columns."""
    counts, kept = free_name(docs, "rule_counts"), free_name(docs, "rule_verdict")
    # Written out first, so that Spark sees how small the list is and doesn't shuffle texts to meet it.
    hosts = stage(docs.sparkSession, bad_hosts(with_rule_counts(docs, counts, [host]), host, counts), "bad-hosts")
    return judge(with_rule_counts(docs, counts, docs.columns), hosts, host, counts, kept).where(kept).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document, judged with its source as the host."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    counted = stage(spark, with_rule_counts(docs, "counts", ["doc_id", "source"]), "rule-counts")
    judged = judge(counted, bad_hosts(counted, "source", "counts"), "source", "counts", "kept")
    return judged.select("doc_id", *(F.col("counts")[c].alias(c) for c in COUNTS[:5]), base_failed(F.col("counts")).alias("base_failed"), "kept", "source")

"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks, a bit per language, serves as the Bloom filters of all languages at once: looking an n-gram up gives every
language that has it.  A text's hits are counted per language and corrected for the hits that chance gives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.frames import read
from txnwatch.llm.words import blocks, mix, text_bytes

#: Documents that the n-grams of each language are learned from, about; chosen by a hash of their id.  Languages with fewer use all.
TRAINING_DOCUMENTS = 20_000
#: N-grams per language in the filter; the most frequent ones.
NGRAMS_PER_LANGUAGE = 50_000
#: An n-gram counts for a language if it is at least this share as frequent there as anywhere.
LEAST_SHARE = 0.2
FILTER_PLACES = 1 << 20
UNKNOWN = "und"
_FOLD = np.array([b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256)], np.uint8)
_ASCII_LETTER = np.array([(65 <= b < 91) or (97 <= b < 123) for b in range(256)])


def text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, code) of every run of four bytes of lower-cased letters and single spaces."""
    data, offsets = text_bytes(texts)
    data = _FOLD[data].astype(np.uint32)
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    codes = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    space = data == 32
    good = (text[:-3] == text[3:]) & ~(space[:-3] & space[1:-2]) & ~(space[1:-2] & space[2:-1]) & ~(space[2:-1] & space[3:])
    return text[:-3][good], codes[good]


def _places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(codes.astype(np.uint64) + np.uint64(1))
    last = np.uint64(FILTER_PLACES - 1)
    return (h & last).astype(np.int64), (h >> np.uint64(32) & last).astype(np.int64)


@dataclass
class LanguageFilters:
    """Bit k % 64 at a place of ``masks[k // 64]`` is set when language k has an n-gram there.

    Every 64 languages take 8 MB.  ``by_chance`` is the share of foreign n-grams that each language seems to have.
    """

    languages: list[str]
    masks: list[np.ndarray]
    by_chance: list[float]

    @classmethod
    def build(cls, ngrams: Iterable[tuple[str, list[int]]]) -> LanguageFilters:
        """Filters from each language and the codes of its n-grams."""
        filters = cls([], [], [])
        for k, (lang, codes) in enumerate(ngrams):
            if k % 64 == 0:
                filters.masks.append(np.zeros(FILTER_PLACES, np.uint64))
            own = np.zeros(FILTER_PLACES, bool)
            for places in _places(np.array(codes, np.uint32)):
                own[places] = True
            filters.masks[-1][own] |= np.uint64(1 << k % 64)
            filters.languages.append(lang)
            filters.by_chance.append(np.mean(own) ** 2)
        return filters

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 without any letter or any learned language."""
        data, offsets = text_bytes(texts)
        letters = np.diff(np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])[offsets]) > 0
        for k in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
            letters[k] = any(map(str.isalpha, texts[int(k)].as_py()))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        text, codes = text_ngrams(texts)
        first, second = _places(codes)
        total = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        shares = np.zeros((len(self.languages), len(texts)))
        for k, by_chance in enumerate(self.by_chance):
            if k % 64 == 0:
                found = self.masks[k // 64][first] & self.masks[k // 64][second]
            bit = np.uint64(1 << k % 64)
            hits = np.bincount(text[found & bit > 0], minlength=len(texts)) / total
            shares[k] = np.clip((hits - by_chance) / (1 - by_chance), 0, 1)
        best, scores = shares.argmax(axis=0), shares.max(axis=0) / np.maximum(shares.sum(axis=0), 1e-9)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
        return names, np.where(letters, scores, 0.0)


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Filters from ``labelled`` (doc_id, text, lang); about ``TRAINING_DOCUMENTS`` rows of each lang teach it.

    An n-gram belongs to each language where it is common enough, so that a few wrong labels do no harm.
    Rows without text or lang teach nothing.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null and doc_id is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))  # one row per language
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.lit(float(TRAINING_DOCUMENTS << 40)) / F.col("rows")
    sample = labelled.join(F.broadcast(sizes), "lang").where(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, size=1 << 23):
            text, codes = text_ngrams(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[text].astype(np.uint64)
            keys, counts = np.unique(lang << np.uint64(32) | codes, return_counts=True)
            names = langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
            codes = pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([names, codes, pa.array(counts, pa.int64())], ["lang", "code", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
    ngrams = counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    ngrams = ngrams.withColumn("rate", rate)
    anywhere = F.max("rate").over(Window.partitionBy("code"))
    ranked = ngrams.where(F.col("n") > 1).withColumn("most", anywhere).where(F.col("rate") >= LEAST_SHARE * F.col("most"))
    by_rate = Window.partitionBy("lang").orderBy(F.desc("rate"), "code")
    chosen = ranked.withColumn("rank", F.row_number().over(by_rate)).where(F.col("rank") <= NGRAMS_PER_LANGUAGE)
    by_language = chosen.groupBy("lang").agg(F.collect_list("code").alias("codes")).orderBy("lang")
    return LanguageFilters.build((r.lang, r.codes) for r in by_language.toLocalIterator())


def predict_languages(docs: DataFrame, filters: LanguageFilters, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``, from the column ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            names, scores = shared.value.predict(part.column("text"))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(names, pa.string()), pa.array(scores)], [*keep, "lang_pred", "score"])

    kept = docs.select(*keep).schema
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(predict, kept.add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them and blind to their labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    filters = learn_languages(docs.where(~F.col("held_out")))
    return predict_languages(docs.select("doc_id", "held_out", "text"), filters, ["doc_id", "held_out"])

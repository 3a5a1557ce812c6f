"""Words and word n-grams of many texts at once, as 64-bit hashes.

Texts arrive as Arrow string arrays.  Their UTF-8 bytes lie in one buffer, so a few numpy
passes find every word and hash it; no Python code runs per word.  Two words or n-grams are
taken as equal when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {int(b): np.ones(1, np.uint64) for b in (_BASE, _BASE_INVERSE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; tables of up to two blocks are kept, longer ones made anew."""
    table = _powers[int(base)]
    if len(table) < n:
        table = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if len(table) == 2 * BLOCK_BYTES:
            _powers[int(base)] = table
    return table[:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Hash of each byte range of ``data``; ranges are in order and don't overlap.

    Ranges are taken a block at a time, so that the running sums stay short however long a text is.
    """
    hashes = np.empty(len(start), np.uint64)
    block = start // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(start)] if len(start) else []
    for a, b in zip(cuts, cuts[1:]):
        low, high = start[a], end[b - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(code[data[low:high]] * _power_table(_BASE, high - low), out=sums[1:])
        begin = start[a:b] - low
        hashes[a:b] = mix((sums[end[a:b] - low] - sums[begin]) * _power_table(_BASE_INVERSE, high - low + 1)[begin])
    return hashes


class Alphabet:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.in_word = np.ones(256, bool)
        self.in_word[list(separators)] = False
        byte = np.arange(256, dtype=np.uint64)
        if fold_case:
            byte[65:91] += 32
        self.code = mix(byte + np.uint64(0x1234567))


#: Words are runs of anything but ASCII white space.
SPACED = Alphabet(b" \t\n\x0b\x0c\r", fold_case=False)
SPACED_FOLDED = Alphabet(b" \t\n\x0b\x0c\r", fold_case=True)
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC_FOLDED = Alphabet(
    bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True
)


@dataclass
class Words:
    """Words of a block of texts in order: text number, byte range in ``data``, hash."""

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # per text, number of its first word; one more at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins; null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, alphabet: Alphabet) -> Words:
    if not len(texts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(1, np.int64), none, none, none, none.astype(np.uint64), np.zeros(1, np.int64))
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 2, bool)  # one place before the first byte and one after the last
    inside[1:-1] = alphabet.in_word[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    begins[offsets] |= inside[1:][offsets]  # a word never runs from one text into the next
    ends[offsets] |= inside[:-1][offsets]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = span_hashes(data, start, end, alphabet.code)
    first = np.searchsorted(start, offsets)
    return Words(data, offsets, np.repeat(np.arange(len(texts)), np.diff(first)), start, end, hashes, first)


def _chain(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    total = np.full(len(at), length, np.uint64)
    for k in range(length):
        total = total * _BASE + hashes[at + k]
    return mix(total)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` words within a text."""
    at = np.flatnonzero(words.text[: len(words.text) - n + 1] == words.text[n - 1 :]) if len(words.text) >= n else np.zeros(0, np.int64)
    return at, _chain(words.hash, at, n)


def short_texts(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the whole word sequence of texts with 1 to ``n - 1`` words."""
    found = []
    for length in range(1, n):
        at = words.first[:-1][words.counts == length]
        found.append((at, _chain(words.hash, at, length)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)

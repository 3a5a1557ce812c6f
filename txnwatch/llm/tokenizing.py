"""Byte-level BPE encoding of many texts at once inside Spark tasks."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from txnwatch.llm.words import SPACED, span_hashes, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Places for encoded parts in a Python worker (a power of two), and most ids of a part that is kept.  A
#: place takes 33 bytes; a new part replaces the one that had its place, so the memory never grows.
PLACES = 1 << 20
KEPT_IDS = 6
#: How byte-level BPE splits text before it merges bytes; part of the tokenizer's format.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_BYTE = np.arange(256)
_VISIBLE = (_BYTE > 0x20) & (_BYTE < 0x7F)
#: Bytes that begin a character other than white space.  Those of some non-ASCII white space are left out with their neighbours.
_INK = _VISIBLE | ((_BYTE >= 0xC3) & ~np.isin(_BYTE, [0xE1, 0xE2, 0xE3]))
_LETTER = ((_BYTE | 0x20) >= ord("a")) & ((_BYTE | 0x20) <= ord("z")) & (_BYTE < 0x80)
_MARK = _VISIBLE & ~_LETTER & ~((_BYTE >= 0x30) & (_BYTE <= 0x39))


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else the next unused one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a byte-level tokenizer always begins a new piece.

    These are the starts of texts, a space or the end of a line before a visible character, the character after such a
    line end, and an ASCII mark after an ASCII letter.
    """
    before, here = data[:-1], data[1:]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (before == 0x0A) & _INK[here]
    starts[1:-1] |= (here == 0x0A) & _VISIBLE[before]
    starts[1:-1] |= _LETTER[before] & _MARK[here]
    starts[:-2] |= ((before == 0x20) | (before == 0x0A)) & _INK[here]
    # White space at the end of a text has nothing after it, whatever the next text begins with.
    last = offsets[1:][np.diff(offsets) > 0] - 1
    starts[last[(data[last] == 0x20) | (data[last] == 0x0A)]] = False
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


class TextEncoder:
    """Token ids of texts.

    Texts are cut where the tokenizer always cuts, and each distinct part is encoded once: its ids are then found by its
    64-bit hash.  Tokenizers of other kinds, and texts that contain one of the added tokens, are encoded whole.
    """

    def __init__(self, path: str, added_tokens_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = added_tokens_as_text
        split = self.tokenizer.pre_tokenizer
        self.by_part = (
            isinstance(split, pre_tokenizers.ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
            and self.tokenizer.normalizer is None
        )
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys = np.zeros(PLACES, np.uint64)
        self.keys[0] = 1  # a hash that belongs elsewhere: no place looks filled at first
        self.lengths = np.zeros(PLACES, np.uint8)
        self.ids = np.zeros(PLACES * KEPT_IDS, np.uint32)

    def _encode_part(self, part: bytes) -> bytes:
        if not part.removeprefix(b" ").isalpha():
            return b"".join([self._merge_bytes(piece.encode()) for piece in PIECES.findall(part.decode())])
        return self._merge_bytes(part)

    def _merge_bytes(self, piece: bytes) -> bytes:
        return array("I", [t.id for t in self.merge(piece.decode("latin-1").translate(self.letters))]).tobytes()

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_texts(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin (one more at the end).

        Null is an empty text.  ``end_id``, if given, follows every text's ids.
        """
        texts = pc.fill_null(texts, "")
        whole = pa.array(np.full(len(texts), not self.by_part))
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        whole = whole.to_numpy(zero_copy_only=False)
        ids, offsets = self._encode_by_part(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts)
        if whole.any():
            rows = np.split(ids, offsets[1:-1])
            for k in np.flatnonzero(whole):
                rows[k] = self._encode_whole(texts[k].as_py())
            ids, offsets = np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets

    def _encode_by_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        start = part_starts(data, offsets)
        end = np.append(start[1:], len(data))
        hashes = span_hashes(data, start, end, SPACED.code)
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        known = self.keys[place] == hashes
        source, lengths = place * KEPT_IDS, self.lengths[place].astype(np.int64)
        new, first, which = np.unique(hashes[~known], return_index=True, return_inverse=True)
        at = np.flatnonzero(~known)[first]
        parts = [self._encode_part(data[a:b].tobytes()) for a, b in zip(start[at], end[at])]
        sizes = np.array([len(p) // 4 for p in parts], np.int64)
        fresh, begins = np.frombuffer(b"".join(parts), np.uint32), np.cumsum(sizes) - sizes
        source[~known], lengths[~known] = begins[which], sizes[which]

        first_id = np.cumsum(lengths) - lengths
        source = np.repeat(source - first_id, lengths) + np.arange(lengths.sum())
        kept = np.repeat(known, lengths)
        ids = np.empty(len(source), np.uint32)
        ids[kept] = self.ids[source[kept]]
        ids[~kept] = fresh[source[~kept]]

        short = sizes <= KEPT_IDS
        place = (new[short] & np.uint64(PLACES - 1)).astype(np.int64)
        place, last = np.unique(place[::-1], return_index=True)  # of parts that share a place, one gets it
        pick = np.flatnonzero(short)[::-1][last]
        self.keys[place], self.lengths[place] = new[pick], sizes[pick]
        for k in range(KEPT_IDS):
            longer = sizes[pick] > k
            self.ids[place[longer] * KEPT_IDS + k] = fresh[begins[pick[longer]] + k]
        text_first = np.searchsorted(start, offsets)
        return ids, np.append(first_id, len(ids))[text_first]

    def encode(self, text: str | None) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers."""
        return self.encode_texts(pa.array([text], pa.string()))[0].astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str, added_tokens_as_text: bool = False) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path, added_tokens_as_text)

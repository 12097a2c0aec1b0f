"""Words of text columns and hashes of word sequences, computed with numpy inside tasks.

A word is a run of bytes other than the six ASCII white-space characters, so
UTF-8 text splits at the same places whether read as bytes or as characters.
Hashes are polynomials modulo 2**64 over random byte weights: the hash of any
run is a difference of two running sums, so windows of any length cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
SLICE_BYTES = 2_000_000

BYTE_BASE = 0x9E3779B97F4A7C1B
WORD_BASE = 0xD1342543DE82EF93

IS_SPACE = np.zeros(256, bool)
IS_SPACE[SPACE_BYTES] = True
BYTE_WEIGHTS = np.random.default_rng(20240517).integers(1, 2**64, 256, dtype=np.uint64)
FOLDED_WEIGHTS = BYTE_WEIGHTS.copy()
FOLDED_WEIGHTS[ord("A"):ord("Z") + 1] = BYTE_WEIGHTS[ord("a"):ord("z") + 1]


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.bases = (np.uint64(base), np.uint64(pow(base, -1, 2**64)))
        self.tables = self.make(1024)

    def make(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        out = []
        for base in self.bases:
            table = np.full(n, base, np.uint64)
            table[0] = 1
            out.append(np.cumprod(table, dtype=np.uint64))
        return out[0], out[1]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.tables[0]):
            self.tables = self.make(max(n, 2 * len(self.tables[0])))
        return self.tables[0][:n], self.tables[1][:n]


BYTE_POWERS, WORD_POWERS = Powers(BYTE_BASE), Powers(WORD_BASE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=sums[1:])
    return sums


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and each text's offsets into them; a null text is empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1000) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text, one text at least, to bound working memory."""
    _, offsets = text_buffers(texts)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1
        high = min(max(high, low + 1), low + max_rows, len(texts))
        yield low, high
        low = high


def words_of(texts: pa.Array, fold_case: bool = False, hashed: bool = True) -> Words:
    """Split every text into words; ``fold_case`` hashes A-Z as a-z."""
    data, offsets = text_buffers(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), data, offsets)
    space = IS_SPACE[data]
    opens, closes = np.empty(n, bool), np.empty(n, bool)
    opens[1:], closes[:-1] = space[:-1], space[1:]
    opens[offsets[:-1][offsets[:-1] < n]] = True
    closes[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(opens & ~space)
    ends = np.flatnonzero(closes & ~space) + 1
    hashes = np.zeros(0, np.uint64)
    if hashed:
        powers, inverses = BYTE_POWERS.upto(n)
        sums = running_sums((FOLDED_WEIGHTS if fold_case else BYTE_WEIGHTS)[data], powers)
        hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``values[i:i + length]`` for every start ``i``."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverses = WORD_POWERS.upto(len(values))
    sums = running_sums(values, powers)
    return mixed((sums[length:] - sums[:n]) * inverses[:n] + np.uint64(length))


def owner(bounds: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def whole_windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each start of a window over all words, whether it stays within one text."""
    n = int(bounds[-1]) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    return np.arange(n) + length <= bounds[1:][owner(bounds)[:n]]

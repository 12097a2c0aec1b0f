"""Canonical Huffman codes of limited length, with table-driven decoding of many places at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_BITS = 16


class Code(NamedTuple):
    """Code length and code word of every symbol; the symbol and length for each ``MAX_BITS``-bit prefix."""

    lengths: np.ndarray
    words: np.ndarray
    symbol_at: np.ndarray
    length_at: np.ndarray


def limited_lengths(counts: np.ndarray) -> np.ndarray:
    """Best code lengths of at most ``MAX_BITS`` bits by package-merge; 0 for symbols that do not occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 2**MAX_BITS:
        raise ValueError(f"{len(used)} symbols do not fit codes of {MAX_BITS} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    merged, levels = weights, [np.ones(len(order), bool)]
    for _ in range(MAX_BITS - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        levels.append(rank < len(weights))
    chosen = 2 * len(order) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:chosen].sum())
        lengths[order[:symbols]] += 1
        chosen = 2 * (chosen - symbols)
    return lengths


def canonical(lengths: np.ndarray) -> Code:
    """Code words in order of length, then symbol."""
    lengths = np.asarray(lengths, np.uint8)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.int64(1) << (MAX_BITS - lengths[order].astype(np.int64))
    first = np.cumsum(spans) - spans
    words = np.zeros(len(lengths), np.uint64)
    words[order] = (first >> (MAX_BITS - lengths[order].astype(np.int64))).astype(np.uint64)
    unused = 2**MAX_BITS - int(spans.sum())
    symbol_at = np.concatenate([np.repeat(order, spans), np.zeros(unused, np.int64)]).astype(np.uint32)
    length_at = np.concatenate([np.repeat(lengths[order], spans), np.ones(unused, np.uint8)]).astype(np.int64)
    return Code(lengths, words, symbol_at, length_at)


def encode(ids: np.ndarray, code: Code, every: int) -> tuple[bytes, np.ndarray]:
    """Coded bits, and the bit offset of each ``every``-th id."""
    sizes = code.lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    slots = starts >> 5
    shifted = code.words[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
    n_slots = int(slots[-1]) + 1
    opens = np.flatnonzero(np.diff(slots, prepend=-1))
    sums = np.bitwise_or.reduceat(shifted, opens)
    out = np.zeros(n_slots + 1, np.uint32)
    out[slots[opens]] |= (sums >> np.uint64(32)).astype(np.uint32)
    out[slots[opens] + 1] |= (sums & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return out.astype(">u4").tobytes()[:(int(ends[-1]) + 7) // 8], starts[::every]


def decode(bits: bytes, n: int, checkpoints: np.ndarray, code: Code, every: int) -> np.ndarray:
    """The ``n`` ids; all stretches between checkpoints advance together, one table look-up per id."""
    data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
    three = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    at = np.asarray(checkpoints, np.int64).copy()
    last = 8 * len(three) - 1
    ids = np.empty((every, len(at)), np.uint32)
    for i in range(every):
        prefix = three[at >> 3] >> (8 - (at & 7)).astype(np.uint32) & np.uint32(0xFFFF)
        ids[i] = code.symbol_at[prefix]
        at = np.minimum(at + code.length_at[prefix], last)
    return ids.T.ravel()[:n]

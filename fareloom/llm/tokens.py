"""Token ids of text columns, with each distinct piece of text encoded once per worker.

Both split patterns in use end a token wherever white space begins, and where
punctuation other than an apostrophe follows a Latin letter.  Cutting texts there leaves the ids
unchanged, and the pieces recur so often that few ever reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fareloom.llm.text import IS_SPACE, text_buffers

MAX_PIECES = 600_000
SLICE_BYTES = 6_000_000
WORDS_AT_ONCE = 100
PLAIN_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")

SPACE = "Ġ"
"""How byte-level vocabularies write a space."""

IS_LETTER = np.zeros(256, bool)
IS_LETTER[ord("A"):ord("Z") + 1] = IS_LETTER[ord("a"):ord("z") + 1] = True
IS_VISIBLE = np.zeros(256, bool)
IS_VISIBLE[0x21:0x7F] = True
IS_PUNCTUATION = IS_VISIBLE & ~IS_LETTER
IS_PUNCTUATION[ord("0"):ord("9") + 1] = False
IS_PUNCTUATION[ord("'")] = False


class Tokens(NamedTuple):
    """Ids of several texts in order; text ``i`` owns ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which texts may be cut without changing their tokens."""
    cut = np.zeros(len(data), bool)
    before, here = data[:-1], data[1:]
    latin = np.zeros(len(before), bool)
    latin[1:] = (data[:-2] == 0xC3) & (before[1:] >= 0x80) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    cut[1:] = IS_SPACE[here] & (IS_VISIBLE[before] | latin) | IS_PUNCTUATION[here] & (IS_LETTER[before] | latin)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """A tokenizer file with the ids of the pieces it has met; forgets them all when there are too many."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.by_end = bool(suffix)
        self.marks = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.marks[[i for token, i in vocabulary.items()
                    if (token.endswith(suffix) if suffix else token.startswith(SPACE))]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.starts, self.used = np.zeros(1024, np.uint32), np.zeros(1, np.int64), 0

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum())), sizes

    def ids_of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for plain words, many to a call: the vocabulary marks the ids that start or end a word."""
        ids, _ = self.ids(["".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)])
        marked = np.flatnonzero(self.marks[ids])
        sizes = np.diff(marked, prepend=-1) if self.by_end else np.diff(marked, append=len(ids))
        return (ids, sizes) if len(sizes) == len(words) and sizes.sum() == len(ids) else self.ids(words)

    def learn(self, pieces: list[str]) -> None:
        words = [x for x in pieces if PLAIN_WORD.fullmatch(x)]
        others = [x for x in pieces if not PLAIN_WORD.fullmatch(x)]
        ids, sizes = map(np.concatenate, zip(self.ids_of_words(words), self.ids(others), strict=True))
        need = self.used + len(ids)
        if need > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(max(need, 2 * len(self.flat)) - len(self.flat), np.uint32)])
        self.flat[self.used:need] = ids
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(sizes)])
        self.known.update(zip(chain(words, others), range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.used = need

    def encode(self, texts: pa.Array) -> Tokens:
        data, offsets = text_buffers(texts)
        if not len(data):
            return Tokens(np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64))
        cuts = piece_starts(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts), pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(np.ascontiguousarray(data)))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > MAX_PIECES:
            self.forget()
        if missing := [x for x in distinct if x not in self.known]:
            self.learn(missing)
        entries = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[
            coded.indices.to_numpy(zero_copy_only=False)]
        first = self.starts[entries]
        sizes = self.starts[entries + 1] - first
        ends = np.cumsum(sizes)
        ids = self.flat[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])]
        return Tokens(ids, np.append(0, ends)[np.searchsorted(cuts, offsets)])


ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    if path not in ENCODERS:
        ENCODERS[path] = Encoder(path)
    return ENCODERS[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the one the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_end(tokens: Tokens, end_id: int) -> Tokens:
    """Every text's ids followed by ``end_id``."""
    return Tokens(np.insert(tokens.ids, tokens.bounds[1:], end_id), tokens.bounds + np.arange(len(tokens.bounds)))

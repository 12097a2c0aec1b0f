"""Spelling variants: words that differ by one letter from a far more frequent word.

Two words one edit apart share at least half of their letters at the start or at the end,
so words are dealt into groups by these halves and only compared within a group.  There,
a bitset over the words exists for every (position, letter).  One pass over a word's letters
updates four sets of candidates at once, 64 candidates to a machine word: those equal
so far, and those with one letter replaced, one more or one fewer, which are read from
the neighbouring positions' bitsets.  Pairs are counted where they are found and never stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.storage import stored

LETTERS = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_LETTERS = 300_000
BATCH_CELLS = 500_000
NEXT = 1 << 21
"""Step from one position to the next in a ``position, code point`` number."""


class Index(NamedTuple):
    """Bitsets over the words of a block, and each word's letters as rows of it."""

    bits: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    same: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray


def bitset_rows(rows: np.ndarray, members: np.ndarray, n_rows: int, n_members: int) -> np.ndarray:
    out = np.zeros((n_rows, n_members // 64 + 1), np.uint64)
    np.bitwise_or.at(out, (rows, members >> 6), np.uint64(1) << (members & 63).astype(np.uint64))
    return out


def position_index(words: list[str]) -> Index:
    """One bitset for each (position, letter) that occurs; row 0 is empty and stands for all others."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    first = np.cumsum(lengths) - lengths
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    member = np.repeat(np.arange(len(words)), lengths)
    codes = (np.arange(len(letters)) - first[member]) * NEXT + letters
    known, same = np.unique(codes, return_inverse=True)

    def row_of(wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return np.where(known[at] == wanted, at + 1, 0)

    bits = bitset_rows(same + 1, member, len(known) + 1, len(words))
    return Index(bits, first, lengths, same + 1, row_of(codes + NEXT), row_of(codes - NEXT))


def ones_between(low: np.ndarray, high: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For each range of members, its bits in the machine words ``columns``."""
    def below(end: np.ndarray) -> np.ndarray:
        n = np.clip(end[:, None] - columns * 64, 0, 64)
        return np.where(n == 64, ~np.uint64(0), (np.uint64(1) << np.minimum(n, 63).astype(np.uint64)) - np.uint64(1))
    return below(high) & ~below(low)


def one_edit_apart(index: Index, asked: np.ndarray, low: np.ndarray, high: np.ndarray, columns: np.ndarray,
                   is_short: np.ndarray, half: int, shorter_only: bool, by_end: bool) -> np.ndarray:
    """Bits of the members ``low`` to ``high`` that are one edit from each word of ``asked``, all of one length.

    ``by_end`` leaves out words that share the first ``half`` letters, which the other grouping finds.
    """
    exact = ones_between(low, high, columns)
    replaced, longer, shorter, same_start = (np.zeros_like(exact) for _ in range(4))
    for i in range(int(index.lengths[asked[0]])):
        if i == half and by_end:
            same_start = exact
        at = index.first[asked] + i
        same, ahead, behind = (index.bits[rows[at][:, None], columns] for rows in (index.same, index.ahead, index.behind))
        replaced = replaced & same | exact & ~same
        longer = (longer | exact) & ahead
        shorter = shorter & behind | exact
        exact = exact & same
    short = is_short[columns]
    return (shorter & short if shorter_only else replaced & short | (longer | exact) & ~short) & ~same_start


def near_words_of_block(words: list[str], n: np.ndarray, group: np.ndarray, short: np.ndarray, by_end: np.ndarray):
    """``(member, near words, most frequent one)`` for members with any; groups are runs sorted by falling count."""
    index = position_index(words)
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(words)))
    low, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    span = (low + size - 1 >> 6) - (low >> 6) + 1
    is_short = bitset_rows(np.zeros(int(short.sum()), np.int64), np.flatnonzero(short), 1, len(words))[0]
    lonely = size == 1
    kinds = np.stack([index.lengths, span, short, by_end], 1)[~lonely]
    members = np.flatnonzero(~lonely)
    found: tuple[list, list, list] = ([], [], [])
    if len(members):
        kinds, which = np.unique(kinds, axis=0, return_inverse=True)
        order = np.argsort(which, kind="stable")
        for kind, of_kind in zip(kinds.tolist(), np.split(members[order], np.cumsum(np.bincount(which))[:-1]), strict=True):
            length, width, is_shorter, end = kind
            step = max(BATCH_CELLS // width, 1)
            for asked in (of_kind[i:i + step] for i in range(0, len(of_kind), step)):
                columns = (low[asked] >> 6)[:, None] + np.arange(width)
                near = one_edit_apart(index, asked, low[asked], low[asked] + size[asked], columns, is_short,
                                      (length if is_shorter else length - 1) // 2, not is_shorter, bool(end))
                counts = np.bitwise_count(near).sum(1, dtype=np.int64)
                some = np.flatnonzero(counts)
                word = np.argmax(near[some] != 0, axis=1)
                bits = near[some, word]
                best = columns[some, word] * 64 + np.bitwise_count((bits & -bits) - np.uint64(1))
                for column, values in zip(found, (asked[some], counts[some], best), strict=True):
                    column.append(values)
    return [np.concatenate(x) if x else np.zeros(0, np.int64) for x in found]


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: near words of every member of every group; rows of a group follow each other."""
    def answer(table: pa.Table) -> pa.RecordBatch:
        words, n = table["word"].combine_chunks(), table["n"].to_numpy()
        member, counts, best = near_words_of_block(words.to_pylist(), n, table["half"].to_numpy(),
                                                   table["short"].to_numpy(), table["by_end"].to_numpy())
        return pa.RecordBatch.from_arrays([words.take(pa.array(member)), pa.array(counts), pa.array(-n[best]),
                                           words.take(pa.array(best))], ["word", "n_near", "less", "near"])

    held: list[pa.RecordBatch] = []
    letters = 0
    for batch in batches:
        held.append(batch)
        letters += batch["word"].nbytes
        groups = batch["half"].to_numpy()
        last = int(np.searchsorted(-(groups != groups[-1]).astype(np.int8), 0)) if len(groups) else 0
        if letters > BLOCK_LETTERS and last:
            yield answer(pa.Table.from_batches([*held[:-1], batch.slice(0, last)]))
            held = [batch.slice(last)]
            letters = held[0]["word"].nbytes
    if held:
        yield answer(pa.Table.from_batches(held))


def halves() -> Column:
    """The groups of a word: its start and its end, as the shorter and as the longer word of a pair."""
    length = F.length("word")
    groups = []
    for short in (True, False):
        shorter = length if short else length - 1
        half = F.floor(shorter / 2).cast("int")
        for by_end, part in ((False, F.substring("word", F.lit(1), half)), (True, F.substring("word", length - half + 1, half))):
            groups.append(F.struct(F.xxhash64(shorter, F.lit(by_end), part).alias("half"), shorter.alias("shorter"),
                                   F.lit(short).alias("short"), F.lit(by_end).alias("by_end")))
    return F.array(*groups)


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each chain of ``(word, form)``, reached in steps of doubling length."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def letter_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one row per run of Latin letters in a text, as ``run``, where A-Z become a-z."""
    runs = F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(1)))
    return docs.withColumn("run", runs).withColumn("run", F.translate("run", UPPER, LOWER))


def spelling_variants(words: DataFrame, word_col: str = "word", min_letters: int = 6, min_count: int = 5,
                      factor: int = 5) -> DataFrame:
    """Group the spellings of a word under its most frequent one, from one row per occurrence.

    Words of at least ``min_letters`` code points that occur ``min_count`` times or more are compared.  Returns
    one row per such word: ``word``, ``form`` (of the words one inserted, deleted or replaced code point away,
    the one with the largest count, if that is ``factor`` times the word's own or more; ties go to the first in
    code-point order), ``root`` (the end of the chain of forms, or the word itself), ``n`` (its count), ``n_near``
    (how many words are one edit away) and ``form_n`` (the form's count).  Null words are left out; an
    empty table gives an empty result; other columns are not read.
    """
    counts = stored(words.where(F.length(word_col) >= min_letters).groupBy(F.col(word_col).alias("word"))
                    .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts")
    grouped = counts.select("word", "n", F.inline(halves()))
    order = ["shorter", "by_end", "half", F.desc("n"), "word"]
    found = grouped.repartition("half").sortWithinPartitions(*order).select("word", "n", "half", "short", "by_end") \
        .mapInArrow(near_words, "word string, n_near long, less long, near string") \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    is_form = -F.col("best.less") >= factor * F.col("n")
    formed = stored(counts.join(found, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    return formed.join(last_forms(formed.where("form is not null")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Text probabilities from a subword lattice.

A text can be cut into vocabulary pieces in many ways.  Its probability is the sum over
all of them, which a forward recursion in log space adds up without listing them.  A piece's
probability starts from its rank in the existing vocabulary and follows the training texts the more of
them there are.  Every word of the training texts is one more piece, so a word met before can also be
taken whole.  Pieces never cross white space, so words are scored once each and a text is
the sum of its words.

Every text is also scored by plain add-one word frequencies, as a base to compare with.
The most frequent words are looked up in a table of bounded size inside each task; the
others, few as they are, are joined.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.storage import stored
from fareloom.llm.text import owner, slices, words_of
from fareloom.sources.tables import read_table

TABLE_WORDS = 400_000
FLUSH_WORDS = 1_000_000
PRIOR_TOKENS = 10_000.0
DISCOUNT = 0.5
START, END = "▁", "</s>"


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: ``(word, seen, uses)``: occurrences in texts to learn from, and in all."""
    parts, rows = [], 0

    def merged() -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(parts).group_by("word").aggregate([("seen", "sum"), ("uses", "sum")])
        yield from table.select(["word", "seen_sum", "uses_sum"]).rename_columns(["word", "seen", "uses"]).to_batches()

    for batch in batches:
        for low, high in slices(batch["text"], 6_000_000):
            part = batch.slice(low, high - low)
            for learns in (True, False):
                texts = part["text"].filter(pc.equal(part["learns"], learns))
                words = pc.ascii_split_whitespace(pc.ascii_lower(texts)).flatten()
                counted = pc.value_counts(words.filter(pc.not_equal(words, "")))
                values, n = counted.field("values").cast(pa.string()), counted.field("counts")
                parts.append(pa.table({"word": values, "seen": n if learns else pa.array(np.zeros(len(n), np.int64)),
                                       "uses": n}))
                rows += len(n)
        if rows > FLUSH_WORDS:
            yield from merged()
            parts, rows = [], 0
    if parts:
        yield from merged()


def vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def piece_counts(path: str):
    """Task function: how often each vocabulary piece occurs in the words, as the tokenizer cuts them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary(path)
        total = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            cut = model.encode(batch["word"].to_pylist(), num_threads=1)
            sizes = np.fromiter(map(len, cut), np.int64, len(cut))
            ids = np.fromiter((i for x in cut for i in x), np.int64, int(sizes.sum()))
            weights = np.repeat(batch["seen"].to_numpy(), sizes)
            total += np.bincount(ids, weights, len(total)).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])
    return run


def piece_scores(path: str, counts: dict[int, int], n_texts: int) -> dict[str, float]:
    """Log probability of every piece; the vocabulary's ranks weigh as ``PRIOR_TOKENS`` tokens."""
    model = vocabulary(path)
    prior = {i: 1.0 / (2.0 - max(model.get_score(i), -1e6)) for i in range(model.get_piece_size())}
    scale = PRIOR_TOKENS / sum(prior.values())
    total = sum(counts.values()) + n_texts + PRIOR_TOKENS
    weight = {model.id_to_piece(i): counts.get(i, 0) + scale * p for i, p in prior.items()}
    weight[END] += n_texts
    return {piece: math.log(n / total) for piece, n in weight.items()}


def log_probability(word: str, scores: dict[str, float], longest: int) -> float:
    """Log of the summed probability of all ways to cut ``word`` into pieces.

    A character outside the vocabulary can always be spelled in bytes.
    """
    text = START + word
    sums = [0.0]
    for end in range(1, len(text) + 1):
        terms = []
        for start in range(max(0, end - longest), end):
            score = scores.get(text[start:end])
            if score is not None:
                terms.append(sums[start] + score)
        if text[end - 1] not in scores:
            terms.append(sums[-1] + sum(scores[f"<0x{b:02X}>"] for b in text[end - 1].encode()))
        top = max(terms)
        sums.append(top + math.log(sum(math.exp(x - top) for x in terms)) if len(terms) > 1 else top)
    return sums[-1]


def with_whole_words(log_p, seen, train_tokens: int, distinct: int):
    """Add the cut that takes a token whole to the log probability ``log_p`` of all its other cuts.

    Each of the ``distinct`` training tokens gives up ``DISCOUNT`` of its count; together that is
    the share of the vocabulary's pieces.  Without training tokens these have it all.
    """
    if not train_tokens:
        return log_p
    with np.errstate(divide="ignore"):
        whole = np.log(np.maximum(np.subtract(seen, DISCOUNT), 0.0) / train_tokens)
    return np.logaddexp(whole, math.log(DISCOUNT * distinct / train_tokens) + np.asarray(log_p))


def scored_words(scores: dict[str, float], train_tokens: int, distinct: int):
    """Task function: hash, counts and log probability of every word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = max(map(len, scores))
        for batch in batches:
            for low, high in slices(batch["word"], max_rows=100_000):
                part = batch.slice(low, high - low)
                cuts = np.array([log_probability(x, scores, longest) for x in part["word"].to_pylist()])
                found = with_whole_words(cuts, part["seen"].to_numpy(), train_tokens, distinct)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words_of(part["word"]).hashes.view(np.int64)), part["seen"], part["uses"], pa.array(found)],
                    ["word", "seen", "uses", "log_p"])
    return run


def looked_up(table):
    """Task function: each text's sums over frequent words, and one row for each other word.

    ``table`` is a broadcast of sorted word hashes with their counts and log probabilities.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen, log_p = table.value
        for batch in batches:
            for low, high in slices(batch["text"]):
                words = words_of(batch["text"][low:high], fold_case=True)
                text_of = owner(words.bounds)
                at = np.minimum(np.searchsorted(keys, words.hashes), len(keys) - 1)
                known = keys[at] == words.hashes
                at, of, rest = at[known], text_of[known], np.flatnonzero(~known)
                ids, n = batch["id"][low:high], high - low
                sums = [np.bincount(of, x, n) for x in (seen[at] > 0, np.log10(seen[at] + 1.0), log_p[at])]
                names = ["id", "word", "n_words", "n_known", "log_counts", "log_p"]
                yield pa.RecordBatch.from_arrays([
                    ids, pa.nulls(n, pa.int64()), pa.array(np.diff(words.bounds)), pa.array(sums[0].astype(np.int64)),
                    pa.array(sums[1]), pa.array(sums[2])], names)
                if len(rest):
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(text_of[rest])), pa.array(words.hashes[rest].view(np.int64)),
                        *(pa.nulls(len(rest), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names)
    return run


def frequent_words(words: DataFrame, limit: int) -> int:
    """The least number of uses that at most ``limit`` words reach."""
    octave = F.floor(F.log2("uses") * 8)
    steps = words.groupBy(octave.alias("step")).agg(F.count("*").alias("n"), F.min("uses").alias("uses")).collect()
    total, least = 0, 2**62
    for step in sorted(steps, key=lambda r: -r["step"]):
        total += step["n"]
        if total > limit:
            break
        least = step["uses"]
    return least


def score_texts(docs: DataFrame, learns: Column, vocabulary_file: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model learned from those where ``learns`` holds.

    Returns one row per text: the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those
    that occur in the training texts), ``train_tokens``, ``base_score`` (add-one word frequencies)
    and ``score`` (subword lattice).  A-Z count as a-z.  A null or empty text is just its end.  Ids must
    be unique and not null.  With nothing to learn from, pieces keep the vocabulary's probabilities.
    An empty table gives an empty result.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.coalesce(learns, F.lit(False)).alias("learns"))
    counts = stored(texts.select("text", "learns").mapInArrow(word_counts, "word string, seen long, uses long")
                    .groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("uses").alias("uses")), "word-counts")
    n_texts = texts.where("learns").count()
    seen, distinct = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()
    train_tokens, end_known = seen + n_texts, int(n_texts > 0)
    distinct += end_known
    smoothed = math.log10(train_tokens + distinct + 1)

    pieces = counts.where("seen > 0").mapInArrow(piece_counts(vocabulary_file), "piece long, n long") \
        .groupBy("piece").agg(F.sum("n").alias("n")).collect()
    scores = piece_scores(vocabulary_file, {r["piece"]: r["n"] for r in pieces}, n_texts)
    words = stored(counts.mapInArrow(scored_words(scores, train_tokens, distinct),
                                     "word long, seen long, uses long, log_p double"), "word-scores")
    end = float(with_whole_words(scores[END], n_texts, train_tokens, distinct))

    least = frequent_words(words, TABLE_WORDS)
    top = words.where(F.col("uses") >= least).select("word", "seen", "log_p").toArrow()
    keys = np.append(top["word"].to_numpy().view(np.uint64), np.uint64(2**64 - 1))
    order = np.argsort(keys)
    table = spark.sparkContext.broadcast((keys[order], np.append(top["seen"].to_numpy(), 0)[order],
                                          np.append(top["log_p"].to_numpy(), 0.0)[order]))
    found = stored(texts.select("id", "text").mapInArrow(looked_up(table), (
        f"id {kind}, word long, n_words long, n_known long, log_counts double, log_p double")), "text-sums")
    rare = found.where("word is not null").select("id", "word") \
        .join(words.where(F.col("uses") < least), "word").groupBy("id") \
        .agg(F.count_if(F.col("seen") > 0).alias("known_2"), F.sum(F.log10(F.col("seen") + 1.0)).alias("counts_2"),
             F.sum("log_p").alias("p_2"))

    def both(first: str, second: str) -> Column:
        return F.col(first) + F.coalesce(F.col(second), F.lit(0))

    n_tokens = F.col("n_words") + 1
    return found.where("word is null").drop("word").join(rare, "id", "left") \
        .join(texts.select("id", "learns"), "id").select(
            F.col("id").alias(id_col), (~F.col("learns")).alias("held_out"), n_tokens.alias("n_tokens"),
            (both("n_known", "known_2") + end_known).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
            (both("log_counts", "counts_2") + math.log10(n_texts + 1) - n_tokens * smoothed).alias("base_score"),
            ((both("log_p", "p_2") + end) / math.log(10)).alias("score"))


def document_scores(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's log10 probability; one in seven, chosen by a checksum of its id, is not learned from."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    learns = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_texts(read_table(spark, tables, "documents"), learns, path)

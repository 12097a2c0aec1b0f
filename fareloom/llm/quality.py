"""Rule-based quality filtering as a short-circuit cascade.

Every rule is an expression over the text.  The share of texts a rule rejects and the
time it takes are measured on a sample; rules run in order of rejections per second, and a
text that one rule rejects is not shown to the next.  The order changes the cost, never which texts are kept.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.storage import stored
from fareloom.llm.text import WORD_PATTERN
from fareloom.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


class Rule(NamedTuple):
    """``rejects`` is true for a text, never null, that should go."""

    name: str
    rejects: Column


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def occurrences(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern, -1)) - 1


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def stuttered_words(items: Column) -> Column:
    """Words equal to the word before."""
    return F.size(F.filter(F.zip_with(items, F.slice(items, 2, F.greatest(F.size(items), F.lit(1))),
                                      lambda a, b: a == b), lambda same: same))


def window_words(items: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text."""
    def paired(step: int):
        return lambda h: F.zip_with(h, F.slice(h, step + 1, F.greatest(F.size(h), F.lit(1))),
                                    lambda a, b: F.xxhash64(a, b))

    hashes = F.transform(items, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = bind(hashes, paired(step))
    windows = bind(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))

    def covered(windows: Column) -> Column:
        order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(order, lambda s: F.sort_array(F.transform(F.filter(
            s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]).eqNullSafe(F.lit(True))
            | (x["h"] == F.get(s, i + 1)["h"]).eqNullSafe(F.lit(True))), lambda x: x["i"])))
        return bind(starts, lambda s: F.aggregate(
            F.zip_with(s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def text_rules(text: Column) -> list[Rule]:
    """Rules against fragments, tables of symbols, shouting, stutter, repeated lines and repeated passages."""
    n_words = F.regexp_count(text, F.lit(WORD_PATTERN))
    return [
        Rule("few words", n_words < 20),
        Rule("symbols", occurrences(text, SYMBOLS) * 10 > n_words),
        Rule("exclamations", occurrences(text, "!") * 2 > n_words),
        Rule("stutter", bind(words(text), lambda w: stuttered_words(w) * 5 > F.size(w))),
        Rule("repeated lines", duplicate_lines(text) * 2 > occurrences(text, "\n") + 1),
        Rule("repeated passages", bind(words(text), lambda w: window_words(w) * 100 > F.size(w) * 30)),
    ]


def cheapest_first(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by rejected texts per second on ``sample``, most first."""
    def worth(rule: Rule) -> float:
        timed = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
            timed.append(time.perf_counter() - began)
        return rejected / min(timed)

    return sorted(rules, key=worth, reverse=True)


def apply_rules(docs: DataFrame, text_col: str = "text", rules=text_rules, sample_rows: int = 2000,
                seed: int = 3) -> DataFrame:
    """``docs`` plus ``rejected_by``: the first rule that rejects a text, or null if all keep it.

    ``rules`` maps a text column to its rules.  About ``sample_rows`` texts set the
    rules' order; every text is judged.  Which of several rejecting rules is named may
    differ between runs; whether a text is rejected does not.  A null text counts as empty.
    An empty table gives an empty result.  Other columns pass through unchanged.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    text = F.coalesce(F.col(text_col), F.lit(""))
    sample = stored(docs.select(text.alias("text")).sample(share, seed), "quality-sample")
    order = [rule.name for rule in cheapest_first(sample, rules(F.col("text")))]
    by_name = {rule.name: rule for rule in rules(text)}
    verdict = F
    for name in order:
        verdict = verdict.when(by_name[name].rejects, F.lit(name))
    return docs.withColumn("rejected_by", verdict)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    docs = read_table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    judged = apply_rules(docs).withColumn("words", words(F.col("text")))
    measured = judged.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        occurrences(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        window_words(F.col("words")).cast("long").alias("n_repeat_words"), "rejected_by")
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return measured.withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()).drop("rejected_by")

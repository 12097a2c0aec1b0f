"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
from collections import Counter

from fareloom.llm.spelling import letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words: list[str], factor: int = 5) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= factor * counts[w] else None for w in counts}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_words(seed: int) -> list[str]:
    pick = random.Random(seed)
    stems = ["".join(pick.choices("abé", k=pick.randint(5, 9))) for _ in range(120)] + ["a" * n for n in range(5, 12)]
    stems += ["a" * 70 + x for x in ("", "b", "ab", "ba")]
    out = []
    for stem in stems:
        out += [stem] * pick.choice([4, 5, 6, 30, 160, 900])
        for _ in range(3):
            i = pick.randrange(len(stem))
            out += [stem[:i] + pick.choice(["", "b", stem[i] + "é"]) + stem[i + 1:]] * pick.choice([5, 5, 31])
    return out


def test_variants_equal_brute_force(spark):
    for seed in (1, 2):
        words = made_up_words(seed)
        got = spelling_variants(spark.createDataFrame([(w, None) for w in [*words, None]], "word string, n string"))
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == brute_force(words)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters_keep_accents_and_lower_only_latin_capitals(spark):
    docs = spark.createDataFrame([(1, "ÀB c3d\nE-F"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.run) for r in letter_runs(docs).collect()] == [(1, x) for x in ("Àb", "c", "d", "e", "f")]

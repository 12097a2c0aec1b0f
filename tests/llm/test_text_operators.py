"""Operators over texts, compared with brute force on small made-up documents."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareloom.llm import huffman
from fareloom.llm.language_model import log_probability, score_texts, with_whole_words
from fareloom.llm.near_duplicates import FIRST_BITS, central_members, near_duplicates, some_sketches
from fareloom.llm.packing import pack_sequences, packing_plan
from fareloom.llm.quality import apply_rules, window_words, words
from fareloom.llm.repeated_passages import remove_repeated_passages
from fareloom.llm.token_files import read_token_file, write_token_file
from fareloom.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, kept string"


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["é,", "Ünd", "x"]
    long = " ".join(rng.choices(vocabulary, k=3000))
    passage = " ".join(rng.choices(vocabulary, k=20))
    texts = {i: " ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for i in range(30)}
    texts |= {30: None, 31: "", 32: " \n\t ", 33: long, 34: long + " end", 35: texts[5], 36: texts[5], 37: texts[5].upper(),
              38: passage + " a " + passage, 39: "b " + passage + "\n", 40: "one", 41: "ONE", 42: "so " * 60}
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in TEXTS.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs, empty):
    split = {i: WORD.findall(t or "") for i, t in TEXTS.items()}
    found = Counter(tuple(w[k:k + 12]) for w in split.values() for k in range(len(w) - 11))
    result = {r.doc_id: r for r in remove_repeated_passages(docs, 12).collect()}
    assert len(result) == len(TEXTS)
    for i, w in split.items():
        gone = {j for k in range(len(w) - 11) if found[tuple(w[k:k + 12])] > 1 for j in range(k, k + 12)}
        assert (result[i].n_words, result[i].n_removed) == (len(w), len(gone))
        assert result[i].kept == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert remove_repeated_passages(empty, 12).count() == 0


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for i, t in TEXTS.items():
        w = WORD.findall((t or "").lower() if (t or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(len(w) - 2, min(len(w), 1)))}
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    result = {r.doc_id: r for r in near_duplicates(docs, 3, 85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in result.items()} == \
        {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert near_duplicates(empty).count() == 0


def edited_copies(n_copies: int, n_words: int, n_edits: int) -> dict[int, str]:
    """A made-up text, and copies in each of which other words were replaced."""
    rng = random.Random(9)
    original = [f"word{i}" for i in range(n_words)]
    texts = {0: " ".join(original)}
    for i in range(1, n_copies + 1):
        copy = list(original)
        for k in rng.sample(range(n_words), n_edits):
            copy[k] = f"edit{i}x{k}"
        texts[i] = " ".join(copy)
    return texts


def test_copies_edited_independently_form_one_group(spark):
    # Six of 300 words changed: copies are about 89% like the original and 79% like each other.
    copies = spark.createDataFrame([(500 if i == 0 else i + (i >= 500), t) for i, t in edited_copies(1000, 300, 6).items()],
                                   "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(copies, 3, 85).select("component_id").distinct().collect()} == {1}


def test_members_of_a_large_bucket_meet_its_random_members_in_one_row(spark):
    rng = random.Random(5)
    words = FIRST_BITS // 64
    rows = [(key, i, 200, [rng.getrandbits(63) for _ in range(words)]) for key in (1, 2) for i in range(200)]
    members = spark.createDataFrame(rows, "key long, id long, n long, sketch array<long>")
    some = {r.key: r.sketches for r in some_sketches(members).collect()}
    assert members.join(some_sketches(members), "key").count() == len(rows)

    def distance(row):
        return sum((a ^ b).bit_count() for other in some[row[0]] for a, b in zip(row[3], other, strict=True))

    want = {key: min((distance(r), r[1]) for r in rows if r[0] == key)[1] for key in (1, 2)}
    assert {r.key: r.other for r in central_members(members).collect()} == want


def test_token_file_and_packing_return_every_id(spark, docs, empty, tmp_dir):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    ids = {i: np.array([*model.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in TEXTS.items()}
    write_token_file(docs, f"{tmp_dir}/tokens", path, end_id=2)
    start = 0
    for row in read_token_file(spark, f"{tmp_dir}/tokens").orderBy("doc_id").collect():
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids[row.doc_id]), ids[row.doc_id].tobytes())
        start += row.n_tokens
    assert start == sum(map(len, ids.values()))
    write_token_file(empty, f"{tmp_dir}/none", path, end_id=2)
    assert read_token_file(spark, f"{tmp_dir}/none").count() == 0

    pieces = pack_sequences(docs, path, end_id=2, capacity=64).orderBy("sequence_id", "offset").collect()
    filled = Counter()
    for p in pieces:
        assert bytes(p.ids) == ids[p.doc_id][p.start:p.start + p.length].tobytes()
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 64 and sum(filled.values()) == start
    assert pack_sequences(empty, path, end_id=2, capacity=64).count() == 0


def test_packing_plan_uses_as_few_sequences_as_exhaustive_search():
    def best(items: tuple[int, ...], bins: tuple[int, ...]) -> int:
        if not items:
            return len(bins)
        options = {tuple(sorted((*bins[:i], b + items[0], *bins[i + 1:]))) for i, b in enumerate(bins) if b + items[0] <= 10}
        return min(best(items[1:], x) for x in options | {tuple(sorted((*bins, items[0])))})

    rng = random.Random(1)
    for _ in range(60):
        items = tuple(sorted(rng.choices(range(1, 11), k=rng.randint(1, 7)), reverse=True))
        plan = packing_plan(Counter(items), 10)
        assert sum(high - low for _, low, high, *_ in plan) == len(items)
        used = max(sequence + (high - low) // each for _, low, high, sequence, each, _ in plan)
        assert used <= best(items, ()) + 1


def test_huffman_codes_are_limited_and_round_trip():
    counts = np.array([2**min(i, 40) for i in range(60)])
    code = huffman.canonical(huffman.limited_lengths(counts))
    assert code.lengths.max() <= huffman.MAX_BITS
    ids = np.random.default_rng(2).integers(0, 60, 5000)
    for part in (ids, ids[:1], ids[:256], ids[:257]):
        bits, offsets = huffman.encode(part, code, 256)
        assert (huffman.decode(bits, len(part), offsets, code, 256) == part).all()


def test_quality_rules_reject_junk_and_keep_prose(spark, docs, empty):
    prose = " ".join(f"word{i}" for i in range(60))
    # Invented junk: symbols, shouting, stutter and a repeated line.
    rows = [(1, prose), (2, "## $$ " * 30), (3, "BUY!! NOW!! " * 20), (4, "a a a a b b b b " * 9), (5, "same line here\n" * 30), (6, None)]
    judged = apply_rules(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in judged.where("rejected_by is null").collect()} == {1}
    assert apply_rules(empty).count() == 0
    for row in docs.select("doc_id", window_words(words(F.coalesce("text", F.lit("")))).alias("n")).collect():
        w = WORD.findall(TEXTS[row.doc_id] or "")
        found = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        assert row.n == len({j for k in range(len(w) - 7) if found[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)})


def test_lattice_sums_over_all_segmentations(docs, empty):
    scores = {"▁": -1.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -1.5, "▁ab": -4.0}

    def total(text: str) -> float:
        return 1.0 if not text else sum(math.exp(s) * total(text[len(p):]) for p, s in scores.items() if text.startswith(p))

    assert log_probability("abab", scores, 3) == pytest.approx(math.log(total("▁abab")))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    result = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0, file).collect()}
    learned = Counter(w for i, t in TEXTS.items() if i % 3 for w in [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"])
    n, v = sum(learned.values()), len(learned)
    for i, t in TEXTS.items():
        w = [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
        assert (result[i].n_tokens, result[i].n_known, result[i].train_tokens) == (len(w), sum(learned[x] > 0 for x in w), n)
        assert result[i].base_score == pytest.approx(sum(math.log10((learned[x] + 1) / (n + v + 1)) for x in w))
        assert result[i].score < 0
    assert score_texts(empty, F.lit(True), file).count() == 0
    cuts = {"a": 0.2, "b": 0.3, "unseen": 0.5}
    seen = {"a": 1, "b": 9, "unseen": 0}
    both = {w: math.exp(with_whole_words(math.log(p), seen[w], 10, 2)) for w, p in cuts.items()}
    assert both == pytest.approx({"a": 0.05 + 0.1 * 0.2, "b": 0.85 + 0.1 * 0.3, "unseen": 0.1 * 0.5})
    assert with_whole_words(-3.0, 0, 0, 0) == -3.0


def test_words_of_the_training_texts_make_new_text_likelier(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(i, "zqxv kwpj zqxv vvbn") for i in range(20)] + [(20, "zqxv vvbn kwpj"), (21, "zvqx bvvn wkpj")]
    scores = {r.doc_id: r.score for r in score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 20, file).collect()}
    assert scores[20] > -3.0 > -12.0 > scores[21]

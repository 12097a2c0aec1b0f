"""Packing without padding: every token once, every sequence full."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np

from fareloom.llm.bin_slack import fullest_set, pack_without_padding, packing_plan
from fareloom.llm.tokens import tokenizer_file

CAPACITY = 64


def test_fullest_set_equals_trying_all():
    pick = random.Random(1)
    for _ in range(200):
        pieces = [pick.randint(1, 20) for _ in range(pick.randint(0, 8))]
        room = pick.randint(0, 40)
        sums = {sum(x) for n in range(len(pieces) + 1) for x in itertools.combinations(pieces, n)}
        chosen = fullest_set(Counter(pieces), room)
        assert chosen <= Counter(pieces)
        assert sum(chosen.elements()) == max(x for x in sums if x <= room)


def test_plan_stays_small_for_many_pieces():
    plan = packing_plan({x: 10**9 + x for x in range(1, 1024)}, 1024)
    assert len(plan.places) < 10_000
    assert sum(high - low for _, low, high, *_ in plan.places) == sum(10**9 + x for x in range(1, 1024))


def packed(spark, texts):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    return pack_without_padding(rows, tokenizer_file("byte_bpe_50k.json"), 0, CAPACITY).collect()


def check(spark, texts) -> None:
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found, sequences, cut = defaultdict(list), defaultdict(list), 0
    for r in packed(spark, texts):
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(found[i], key=lambda r: r.start)
        want = [*coder.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want
        assert {r.doc_tokens for r in pieces} == {len(want)}
        cut += len(want) < CAPACITY and len(pieces) > 1
    shorter = []
    for pieces in sequences.values():
        pieces.sort()
        assert [x for x, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist()
        size = sum(n for _, n in pieces)
        assert size.bit_count() == 1 and size <= CAPACITY
        shorter += [size] * (size < CAPACITY)
    assert len(shorter) == len(set(shorter))
    return cut


def test_every_token_once_and_no_padding(spark):
    pick = random.Random(2)
    texts = [" ".join("word" for _ in range(pick.choice([0, 1, 5, 9, 30, 62, 63, 64, 200]))) for _ in range(150)]
    assert check(spark, [None, "", *texts]) < 20


def test_equal_lengths_that_never_fit(spark):
    check(spark, ["word" + " word" * 40] * 100)
    check(spark, ["one"])
    assert packed(spark, []) == []

"""Each stage of the corpus pipeline on small made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline as pipeline
from tests.llm.test_text_operators import edited_copies

SCHEMA = "doc_id long, text string, source string, n_chars int, kept string, copies int, copy int, rejected_by string, row int"


def documents(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, "ab"[(i or 0) % 2], len(t or ""), f"k{i}", i, i, f"r{i}", i) for i, t in texts], SCHEMA)


def prose(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))


def same_columns(rows) -> bool:
    return all(tuple(r)[4:] == (f"k{r.doc_id}", r.doc_id, r.doc_id, f"r{r.doc_id}", r.doc_id) for r in rows)


def test_quality_keeps_prose_and_every_column(spark):
    docs = documents(spark, [(1, prose(1)), (1, prose(1)), (2, None), (3, ""), (4, "too short")])
    kept = pipeline.keep_good_texts(spark, docs, "")
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 1] and same_columns(kept.collect())
    assert pipeline.keep_good_texts(spark, docs.limit(0), "").isEmpty()


def test_an_original_with_many_edited_copies_ends_as_one_whole_text(spark):
    texts = edited_copies(1000, 300, 3)
    extra = [(5000, prose(5)), (5000, prose(5)), (None, prose(6)), (5001, None), (5002, None)]
    docs = documents(spark, [*texts.items(), *extra])
    single = pipeline.stored(pipeline.keep_one_of_each(spark, docs, ""), "one-of-each")
    assert sorted(r.doc_id for r in single.collect()) == [0, 5000, 5001, 5002]
    cut = pipeline.cut_repeated_passages(spark, single, "")
    assert {r.doc_id: r.text for r in cut.collect()} == {0: texts[0], 5000: prose(5), 5001: None, 5002: None}
    assert cut.columns == docs.columns and same_columns(cut.collect())


def test_shared_passages_go_and_other_texts_keep_their_spacing(spark):
    shared, spaced = prose(1, 60), prose(2).replace(" ", "  \n")
    docs = documents(spark, [(1, prose(3) + " " + shared), (2, shared + " " + prose(4)), (3, spaced), (4, shared)])
    got = {r.doc_id: r for r in pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert {i: r.text for i, r in got.items()} == {1: prose(3), 2: prose(4), 3: spaced}
    assert all(r.n_chars == len(r.text) for r in got.values()) and same_columns(got.values())
    assert pipeline.cut_repeated_passages(spark, docs.limit(0), "").isEmpty()


def test_mixing_repeats_whole_rows(spark):
    docs = documents(spark, [(i, prose(i)) for i in range(40)] + [(40, None), (41, "")])
    rows = pipeline.mix_sources(spark, docs, "").collect()
    assert same_columns(rows) and Counter(r.source for r in rows)["a"] > 20
    assert pipeline.mix_sources(spark, docs.limit(0), "").isEmpty()


def test_packing_returns_every_document(spark):
    docs = documents(spark, [(1, prose(1)), (2, None), (2, None)])
    assert Counter(r.doc_id for r in pipeline.pack_documents(spark, docs, "").collect()) == {1: 1, 2: 2}

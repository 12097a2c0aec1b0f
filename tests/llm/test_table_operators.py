"""Mixing, sharding, URL judging, components and vector search on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareloom.llm.components import connected_components
from fareloom.llm.mixing import alternating_weights, mixture
from fareloom.llm.sharding import interleaved_shards
from fareloom.llm.url_rules import judge_urls
from fareloom.llm.vector_search import nearest_vectors

SCHEMA = "doc_id long, source string, text string, size string"


def made_up_documents(spark, n: int = 600):
    rows = [(i, [None, "a", "b", "c", "a", "a"][i % 6], None if i % 50 == 0 else "word " * (i % 9), "clash") for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_mixture_meets_targets_and_caps(spark):
    docs = made_up_documents(spark)
    rows = mixture(docs, alternating_weights(docs)).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == 600
    total, targets = sum(r.size for r in rows), {}
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        targets[source] = own[0].target
        assert own[0].source_size == sum(r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 8
        assert max(r.copies for r in own) <= 3
    assert sum(targets.values()) == pytest.approx(total)
    none = spark.createDataFrame([], SCHEMA)
    assert mixture(none, alternating_weights(none)).count() == 0


def test_shards_are_even_and_hold_the_mixture(spark):
    docs = made_up_documents(spark)
    rows = interleaved_shards(docs, 7).join(docs, "doc_id").collect()
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own))) and len(own) in (85, 86)
        assert abs(sum(r.source == "a" for r in own) - 300 / 7) <= 2
    assert interleaved_shards(spark.createDataFrame([], SCHEMA), 7).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 450)] + [(7, 7), (9, 8), (8, 9)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 400 for i in [*range(400, 450), 500]} | {7: 7, 8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_urls_follow_listed_rules_then_mined_ones(spark):
    rules = [("org/", "allow"), ("shop.org/ads/", "block")]
    urls = [f"http://x{i}.org/news/{i}" for i in range(40)] + [f"http://SHOP.org/ads/{i}?q" for i in range(40)]
    urls += ["https://else.net/ads/1", "https://else.net/news/1", None, "no scheme", "http://org#x", "http://notorg/ads/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(rows, rules).collect()}
    assert len(got) == len(urls)
    assert (got[45].host, got[45].path, got[45].rule, got[45].verdict) == ("shop.org", "/ads/5", "shop.org/ads/", "block")
    assert [got[i].verdict for i in (3, 80, 81, 82, 83)] == ["allow", "block", "allow", "allow", "allow"]
    assert (got[82].host, got[82].path, got[84].host, got[84].rule, got[85].rule) == ("", "", "org", None, None)
    assert judge_urls(rows.limit(0), rules).count() == 0


def test_nearest_vectors_are_exact(spark):
    made = np.random.default_rng(3).normal(size=(400, 16))
    made[100:200] = made[0]
    rows = [(i, x.tolist()) for i, x in enumerate(made)]
    rows += [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    norms = np.sqrt((made**2).sum(1))
    for q in range(0, 400, 20):
        scores = (made * made[q]).sum(1) / norms / norms[q]
        scores[q] = -2
        want = np.lexsort((np.arange(400), -scores))[:5].tolist()
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert len(got) == 100
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0

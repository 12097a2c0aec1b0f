"""Quality, shards, mixture and URL verdicts of whole small tables against plain Python."""

from __future__ import annotations

import re
import tempfile
import zlib
from collections import Counter

import pytest

from fareloom.llm.mixing import document_mixture
from fareloom.llm.quality import document_quality
from fareloom.llm.sharding import document_shards
from fareloom.llm.url_rules import LISTED_RULES, page_url_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
SOURCES = ["web", "books", None, "Zeitung", "web", "\U0001F4DA", "web", "web"]

# Made-up texts: no words, repeated lines and windows, symbols, wide characters and odd white space.
TEXTS = [None, "", " \t\n", "one", "a\x0bb\x0cc d\r\n", "same line\nsame line\n\n\n  \nsame line\nother",
         "## <b> 100% & more | $5 * \U0001F600\U0001F600", " ".join(f"word{i}" for i in range(60)),
         "one two three four five six seven eight " * 3, "the cat sat on the mat and saw a dog " * 9,
         "größe élan ñandú " * 12, "x" * 5000]

HOSTS = ["example.org", "www.EXAMPLE.org", "example.com", "notexample.org", "org", "a.b.com", "com.net", "x.net:80", ""]
PATHS = ["", "/", "/es/1", "/en/1", "/en/12?q=/es/", "/fr/x", "/de/", "/de#/fr/", "?/de/", "/EN/1"]


@pytest.fixture(scope="module")
def tables(spark):
    root = tempfile.mkdtemp(prefix="fareloom-test-")
    docs = [(i, TEXTS[i % len(TEXTS)], SOURCES[i * 7 // 3 % len(SOURCES)]) for i in range(240)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{root}/documents.parquet")
    urls = [None, "no scheme", "://", *[f"http://{host}{path}" for host in HOSTS for path in PATHS]]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{root}/pages.parquet")
    return root, docs, urls


def repeated_window_words(words):
    found = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    return len({j for k in range(len(words) - 7) if found[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)})


def test_quality_measures(spark, tables):
    root, docs, _ = tables
    rows = {r.doc_id: r for r in document_quality(spark, root).collect()}
    assert len(rows) == len(docs)
    for i, text, _ in docs:
        text, row = text or "", rows[i]
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        repeated = repeated_window_words(words)
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated, failed), text[:40]
        assert not (failed and row.kept)


def test_shards_hold_every_document_once(spark, tables):
    root, docs, _ = tables
    rows = document_shards(spark, root).collect()
    texts = {i: (text or "").encode() for i, text, _ in docs}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    slots = {shard: sorted(r.slot for r in rows if r.shard == shard) for shard in range(8)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def filled(sizes, weights):
    """Targets by repeated resharing: cap what exceeds three times its size, share the rest by weight."""
    capped = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in capped}
        rest = sum(sizes.values()) - sum(capped.values())
        shares = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]}
        if not over:
            return capped | shares
        capped |= over


def test_mixture_follows_water_filling(spark, tables):
    root, docs, _ = tables
    words = {i: len(WORD.findall(text or "")) for i, text, _ in docs}
    source_of = {i: source for i, _, source in docs}
    ordered = sorted(set(source_of.values()), key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for i, n in words.items() if source_of[i] == s) for s in ordered}
    targets = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)})
    rows = document_mixture(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(words)
    taken = Counter()
    for r in rows:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size, r.target) == (words[r.doc_id], sizes[source], pytest.approx(targets[source]))
        assert r.taken <= 3 * r.size and (r.taken == 0 if r.size == 0 else r.taken % r.size == 0)
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= max(words.values()) / 2 + 1e-6 for s in ordered)
    assert sorted(rows) == sorted(document_mixture(spark, root).collect())


def test_urls_follow_the_longest_listed_rule(spark, tables):
    root, _, urls = tables
    rows = {r.page_id: r for r in page_url_verdicts(spark, root).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host = path = ""
        if url and "://" in url:
            host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1]).groups()
            host = host.lower()
        fitting = []
        for rule, verdict in LISTED_RULES:
            of, start = rule.split("/", 1)
            if (host == of or host.endswith("." + of)) and path.startswith("/" + start):
                fitting.append((len(rule), rule, verdict))
        row = rows[i]
        assert (row.host, row.path, row.rule) == (host, path, max(fitting)[1] if fitting else None), url
        assert row.verdict == max(fitting)[2] if fitting else row.verdict in ("allow", "block")

"""Ranked search against scoring every document by the formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from creditlake.llm import lexical_search
from creditlake.llm.lexical_search import Search, benchmark_documents, rank_documents, term_hashes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return [t.translate(lower) for t in TERM.findall(text or "")]


def ranked(items, docs, k):
    """Every document scored for every item, without any index."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        query = Counter(terms(text))
        scores = []
        for doc_id, c in counts:
            m = 75 + (25 * sum(c.values()) * n_docs) // max(n_terms, 1)
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in query if t in c}
            score = sum(query[t] * w * ((10**9 * c[t]) // (1000 * c[t] + 12 * m)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, r, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def told(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_odd_documents(spark, documents):
    rng = random.Random(4)
    words = ["the", "The", "of", "été", "Été", "x9", "漢字", "a-b", "rare", "zebra", "it's", "\x85", " "]
    weights = [30, 20, 20, 5, 5, 5, 5, 5, 1, 1, 3, 2, 3]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([0, 1, 3, 30, 400])))) for i in range(600)]
    docs += [(5, docs[5][1]), (None, "zebra rare"), (None, None), (7000, None), (7001, "\x00 -- "), (2**60 + 1, "zebra " * 5000)]
    docs += [(8000 + i, "zebra rare of") for i in range(60)]
    items = [(1, "The rare ZEBRA the"), (2, "of of of été"), (3, None), (4, "unheard"), (5, "a b it s 漢字"), (None, "x9 rare")]
    table = spark.createDataFrame([(*i, "x") for i in [*items, items[0]]], "item_id long, text string, doc_id string")
    assert told(rank_documents(table, documents(docs).repartition(3), k=20)) == ranked(items, docs, 20)
    assert rank_documents(table, documents([])).collect() == []
    assert rank_documents(table.limit(0), documents(docs)).collect() == []


def test_whole_tables(spark, sf0001, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 3000)  # several searches
    items, docs = (
        [tuple(r) for r in spark.read.parquet(f"{sf0001}/{t}.parquet").select(i, "text").collect()]
        for t, i in (("benchmark", "item_id"), ("documents", "doc_id"))
    )
    assert told(benchmark_documents(spark, sf0001)) == ranked(items, docs, 20)


def test_few_documents_are_scored_exactly(monkeypatch):
    """Bounds are close: in a table of random words, most documents are excluded unread."""
    rng = np.random.default_rng(5)
    texts = [b" ".join(b"w%d" % w for w in rng.zipf(1.3, 200) % 5000) for _ in range(3000)]
    scored = []
    exact = lexical_search.exact_score
    monkeypatch.setattr(lexical_search, "exact_score", lambda *a: scored.append(1) or exact(*a))
    search = Search([{b"w%d" % w: 1000 for w in (40, 300, 700, 1500)}], 3000, 600_000, 20)
    search.read(list(range(3000)), texts)
    assert 20 <= len(scored) < 300


def test_hashes_are_sorted_within_each_text():
    texts = [b"", b"b a b", b"   ", b" c "]
    hashes, counts = term_hashes(texts)
    assert counts.tolist() == [0, 3, 0, 1]
    assert hashes[:3].tolist() == sorted(hashes[:3].tolist()) and len(set(hashes.tolist())) == 3

"""Temperature mixing: limits on the exponent, and token counts that follow the weights."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import pytest

from tokenizers import Tokenizer

from creditlake.llm import mixing
from creditlake.llm.mixing import entropy, find_exponent, mix_sources, passes_at, weights_at
from creditlake.llm.tokens import default_tokenizer


@cache
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@cache
def tokens(text):
    return len(tokenizer().encode(text or "", add_special_tokens=False).ids)


SIZES = {"a": 700.0, "b": 200.0, "c": 100.0}


def test_exponent_meets_the_limit_that_binds():
    assert weights_at(SIZES, 1.0) == pytest.approx({"a": 0.7, "b": 0.2, "c": 0.1})
    assert find_exponent(SIZES, max_repeats=None) == 0.0
    assert max(passes_at(SIZES, find_exponent(SIZES, max_repeats=2), None).values()) == pytest.approx(2)
    assert min(passes_at(SIZES, find_exponent(SIZES, max_repeats=2), None).values()) == pytest.approx(1)
    assert entropy(weights_at(SIZES, find_exponent(SIZES, target_entropy=1.0, max_repeats=None))) == pytest.approx(1.0)
    assert entropy(weights_at(SIZES, find_exponent(SIZES, target_entropy=9.0, max_repeats=None))) == pytest.approx(math.log(3))
    assert find_exponent({}) == find_exponent({"a": 0.0}) == 0.0


def corpus(spark):
    rows = [(i, "w " * (1 + i % 7), "a" if i % 10 < 7 else "b" if i % 10 < 9 else None) for i in range(4000)]
    rows += [(9000, None, "a"), (None, "no id", "a"), (9001, "", "empty"), (9002, "same", "a"), (9002, "same", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'mine' weight", "1 block")


def test_every_document_occurs_and_weights_are_met(spark):
    rows = mix_sources(corpus(spark)).collect()
    times = Counter(r["doc"]["doc_id"] for r in rows)
    assert set(times) == {*range(4000), 9000, None, 9001, 9002}
    assert max(n for doc_id, n in times.items() if doc_id != 9002) <= 2
    assert {r["doc"]["weight"] for r in rows} == {"mine"}
    words, weight = Counter(), {}
    size = {text: tokens(text) for text in {r["doc"]["text"] for r in rows}}
    for r in rows:
        words[r["doc"]["source"]] += size[r["doc"]["text"]]
        weight[r["doc"]["source"]] = r["weight"]
    for source, share in weight.items():
        assert words[source] / sum(words.values()) == pytest.approx(share, abs=0.002)


def test_documents_without_words_survive_rounding(documents):
    size = 93  # passes times size is just below size
    assert passes_at({"s": float(size)}, 0.0, None)["s"] * size < size
    rows = mix_sources(documents([(i, "w" if i < size else "") for i in range(size + 500)])).collect()
    assert {r["doc"]["doc_id"] for r in rows} == set(range(size + 500))


def test_budget_below_the_corpus_and_empty_table(spark):
    docs = corpus(spark)
    rows = mix_sources(docs, budget=3000.0, max_repeats=1.0).collect()
    size = {text: tokens(text) for text in {r["doc"]["text"] for r in rows}}
    assert sum(size[r["doc"]["text"]] for r in rows) == pytest.approx(3000, rel=0.01)
    assert mix_sources(docs.limit(0)).collect() == []


def test_sources_of_equal_tokens_weigh_the_same_in_any_language(spark):
    chinese, english = "漢字仮名 " * 20, "plain English words " * 20
    n, m = tokens(english), tokens(chinese)
    rows = [(i, chinese, "zh") for i in range(10 * n)] + [(-1 - i, english, "en") for i in range(10 * m)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=None)
    assert {r["weight"] for r in mixed.select("weight").distinct().collect()} == {0.5}
    assert mixed.count() == len(rows)


def test_passes_equal_a_plain_walk_through_the_blocks(spark, monkeypatch):
    docs = corpus(spark).where("source = 'b' OR source IS NULL")
    shuffled = mix_sources(docs, budget=5000.0, max_repeats=3.0).selectExpr("doc.doc_id", "doc.source", "pass", "weight", "place")
    monkeypatch.setattr(mixing, "BROADCAST_PASSES", -1)
    rows = shuffled.collect()
    again = mix_sources(docs, budget=5000.0, max_repeats=3.0).selectExpr("doc.doc_id", "doc.source", "pass", "weight", "place")
    assert sorted(map(repr, rows)) == sorted(map(repr, again.collect()))
    total, read = {}, Counter()
    for r in docs.collect():
        total[r.doc_id] = tokens(r.text)
    for r in rows:
        read[r.source, r["pass"]] += total[r.doc_id]
    whole = {s: sum(total[r.doc_id] for r in docs.collect() if r.source == s) for s in ("b", None)}
    for (source, turn), size in read.items():
        weight = next(r.weight for r in rows if r.source == source)
        left = 5000 * weight - turn * whole[source]  # what earlier passes leave of the budget
        assert size == pytest.approx(min(whole[source], left), abs=max(total.values()) * 3)

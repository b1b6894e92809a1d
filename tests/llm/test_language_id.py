"""Language identification: the Bloom filter's answers, and accuracy on texts it never saw."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from conftest import data_root

from creditlake.llm.language_id import gram_hashes, identify, identify_languages, learn, document_languages
from creditlake.sources.tables import read_table


def test_grams_stay_within_their_text():
    hashes, counts = gram_hashes(["ab cd", "", "ab, --CD", "x"])
    assert counts.tolist() == [4, 0, 4, 0]
    assert hashes[:4].tolist() == hashes[4:].tolist()


def test_filter_holds_every_language_of_a_gram():
    rng = random.Random(8)
    words = {lang: ["".join(rng.choices(letters, k=5)) for _ in range(40)] for lang, letters in (("xx", "abcde"), ("yy", "fghij"), ("zz", "abfgk"))}
    model = learn({lang: [" ".join(rng.choices(w, k=60)) for _ in range(20)] for lang, w in words.items()})
    assert model.wrong.max() < 0.05
    texts = [" ".join(rng.choices(words[lang], k=30)) for lang in model.languages for _ in range(10)]
    assert identify(texts, model)[0] == [lang for lang in model.languages for _ in range(10)]
    names, shares = identify([None, "", "12 !?", "漢"], model)
    assert names[:3] == ["und"] * 3 and names[3] in model.languages and np.all((shares >= 0) & (shares <= 1))


def test_languages_match_plain_sets(spark):
    """Against counting n-grams in sets, without a filter."""
    sample = {}
    rows = read_table(spark, os.path.join(data_root(), "sf0.001"), "documents").where("text is not null and lang is not null")
    texts = {r.doc_id: (r.lang, r.text[:3000]) for r in rows.select("doc_id", "lang", "text").collect()}
    for doc_id, (lang, text) in texts.items():
        if doc_id % 2:
            sample.setdefault(lang, []).append(text)

    def grams(text):
        plain = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        plain = f" {' '.join(plain.split())} "
        return Counter(plain[i : i + 4] for i in range(len(plain) - 3)) if plain.strip() else Counter()

    counts = {lang: sum(map(grams, own), Counter()) for lang, own in sample.items()}
    shares = {lang: {g: n / own.total() for g, n in own.items()} for lang, own in counts.items()}
    most = {g: max(own.get(g, 0) for own in shares.values()) for own in shares.values() for g in own}
    known = {lang: {g for g, share in own.items() if share >= 0.5 * most[g]} for lang, own in shares.items()}
    asked = [text for doc_id, (_, text) in sorted(texts.items()) if doc_id % 2 == 0]
    names, scores = identify(asked, learn(sample))
    agree = []
    for text, name, score in zip(asked, names, scores):
        found = {lang: sum(n for g, n in grams(text).items() if g in own) for lang, own in known.items()}
        if sum(found.values()) > 200:
            assert name == max(sorted(found), key=found.get)
            assert abs(score - found[name] / sum(found.values())) < 0.05
            agree.append(name)
    assert len(agree) > 20 and len(set(agree)) > 2


def test_repeated_and_very_long_texts_and_ties():
    model = learn({"xx": ["abcd efgh"], "yy": ["ijkl mnop"]})
    names, shares = identify(["abcd", "abcd " * 300_000, "abcd", "abcd\n1 ijkl", "zzzz"], model)
    assert names[:3] == ["xx"] * 3 and shares[0] == shares[2] == shares[1] > 0.99
    assert abs(shares[3] - 0.5) < 0.05  # half of each language
    assert (names[4], shares[4]) == ("xx", 0)  # nothing of either: the first by name


def test_held_out_accuracy_and_odd_rows(spark):
    folder = os.path.join(data_root(), "sf0.01")
    truth = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").select("doc_id", "lang").collect()}
    rows = document_languages(spark, folder).collect()
    unseen = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and len(unseen) > 150
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in unseen]) > 0.97


def test_no_labels_and_no_rows(documents):
    docs = documents([(1, "some text"), (None, None)]).selectExpr("doc_id", "text", "cast(null as string) lang", "1 score")
    assert {(r.lang_pred, r.score) for r in identify_languages(docs).collect()} == {("und", 0.0)}
    assert identify_languages(documents([])).collect() == []

"""Quality classifier: features against plain slicing, and accuracy on texts it never saw."""

from __future__ import annotations

import os

import numpy as np
import xxhash
from conftest import data_root

from creditlake.llm.hashing import PRIMES
from creditlake.llm.quality import BUCKETS, QualityModel, document_quality, features, score, score_quality, train
from creditlake.sources.tables import read_table


def plain_feature_count(text):
    words = text.encode().split()
    grams = sum(max(0, len(w) + 2 - size + 1) for w in words for size in (3, 4))
    return len(words) + grams + sum(a == b for a, b in zip(words, words[1:]))


def test_features_match_plain_slicing():
    texts = ["a bb ccc", "", "x", "über straße", "go go go gone"]
    buckets, owners = features([t.encode() for t in texts])
    assert np.bincount(owners, minlength=5).tolist() == [plain_feature_count(t) for t in texts]
    for i, text in enumerate(texts):
        assert sorted(buckets[owners == i]) == sorted(features([text.encode()])[0])


def test_scores_match_plain_averages():
    """Against adding up the pull of every word and n-gram, one at a time."""
    rng = np.random.default_rng(3)
    model = QualityModel(rng.normal(size=BUCKETS), 0.25)
    texts = ["a bb ccc", "über  straße\tx", "go go go gone", "", None, "word " * 2000 + "end"]
    for text, got in zip(texts, score(texts, model)):
        pulls, words = [], (text or "").encode().split()
        for i, word in enumerate(words):
            pulls.append(model.pull[(xxhash.xxh64_intdigest(word, 0) >> 32) % BUCKETS])
            if i and word == words[i - 1]:
                pulls.append(model.pull[0])
            padded = b" " + word + b" "
            for size in (3, 4):
                for at in range(len(padded) - size + 1):
                    gram = int.from_bytes(padded[at : at + size], "little") + (size << 40)
                    pulls.append(model.pull[(gram * int(PRIMES[0]) % 2**64 >> 32) % BUCKETS])
        assert abs(got - 1 / (1 + np.exp(-(np.mean(pulls) if pulls else 0) - model.bias))) < 1e-9


def test_clashing_columns(documents, spark):
    docs = documents([(1, "some words"), (2, "other words")]).selectExpr("*", "'mine' label", "7 score", "8 predicted")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    assert [r.label for r in rows] == ["mine"] * 2 and all(r.score < 1.01 and r.predicted in (0, 1) for r in rows)


def test_held_out_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    rows = document_quality(spark, folder).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 10_000
    judged = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([p for label, p in judged if label == 1]) > 0.99
    assert np.mean([1 - p for label, p in judged if label == 0]) > 0.9


def test_scores_do_not_follow_the_share_of_a_label():
    for bad in (50, 500, 950):
        model = train(["the same words"] * 1000, (np.arange(1000) >= bad).astype(int))
        assert 0.35 < score(["the same words"], model)[0] < 0.65


def test_odd_rows_and_missing_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (None, "text"), (3, "a " * 50_000), (3, "a " * 50_000)])
    none = spark.createDataFrame([(1, None), (None, 1), (2, 0), (2, 1)], "doc_id long, quality int")
    rows = score_quality(docs, none).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(documents([]), none.limit(0)).collect() == []

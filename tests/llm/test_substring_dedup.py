"""Removing repeated passages against looking up every window in all earlier text."""

from __future__ import annotations

import random

import pytest

from creditlake.llm.substring_dedup import remove_repeated_passages


def plain_removal(rows, window):
    """``rows``: distinct (id, text) in order of id."""
    seen, out = set(), {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            sequence = tuple(words[i : i + window])
            if sequence in seen:
                gone.update(range(i, i + window))
            seen.add(sequence)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("a b c d e f g h".split()) if rng.random() < 0.3 else f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(rng.choice([19, 20, 21, 35, 80]))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = [word() for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 3)
            words += passage[cut:] + [word() for _ in range(rng.randrange(12))]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(200, None), (201, ""), (202, "x " * 3000), (203, "a b " * 30), (204, rows[5][1]), (205, "ä ß " + rows[7][1])]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_matches_looking_up_every_window(spark, documents, seed):
    rows = corpus(seed)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)  # many edges between stretches of runs
    try:
        got = remove_repeated_passages(documents(rows)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == plain_removal(rows, 20)


def test_repeated_rows_missing_ids_and_empty_table(documents):
    text = " ".join(f"w{i}" for i in range(30))
    got = remove_repeated_passages(documents([(None, text), (3, text), (3, text), (4, text + " end")])).collect()
    assert sorted((r.doc_id or 99, r.n_words, r.n_removed) for r in got) == [(3, 30, 0), (3, 30, 0), (4, 31, 30), (99, 30, 30)]
    assert remove_repeated_passages(documents([])).collect() == []

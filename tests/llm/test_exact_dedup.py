"""Exact deduplication against a plain grouping of the normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from creditlake.llm.exact_dedup import drop_exact_copies, mark_exact_copies

ROWS = [
    (1, "a b"),
    (2, "ab"),
    (3, "a\tb \n"),
    (4, "A b"),
    (5, None),
    (6, ""),
    (7, " \r\x0b\x0c"),
    (8, "long " * 5000),
    (9, "long" * 5000),
    (None, "no id"),
    (10, "noid"),
    (11, "repeated row"),
    (11, "repeated row"),
    (None, "alone"),
    (12, "a b"),
    *[(100 + i, "hot" + " " * (i % 3)) for i in range(200)],
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        text = text or ""
        sha = hashlib.sha256(re.sub("[\x20\x09-\x0d]", "", text).encode()).hexdigest()
        groups[sha].append((-len(text), doc_id is None, doc_id or 0, doc_id))
    return {sha: (min(g)[3], len(g)) for sha, g in groups.items()}


def test_groups_and_the_staying_copy(documents):
    rows = mark_exact_copies(documents(ROWS)).collect()
    want = expected(ROWS)
    assert len(rows) == len(ROWS)
    assert {r.text_sha256: (r.keep_id, r.group_size) for r in rows} == want
    kept = [r for r in rows if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(want)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_dropping_copies_keeps_whole_rows_and_clashing_columns(documents):
    docs = documents(ROWS).withColumn("kept", F.lit("mine")).withColumn("row", F.lit(1)).withColumn("sha", F.lit(None))
    out = drop_exact_copies(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert len(rows) == len(expected(ROWS))
    assert {r.kept for r in rows} == {"mine"}


def test_empty_table(documents):
    assert mark_exact_copies(documents([])).collect() == []

"""Exact search against scoring every pair, with ties, odd vectors and small blocks."""

from __future__ import annotations

import math
import random

import pytest

from creditlake.llm.topk_search import search_top_k


def plain_search(rows, every, k):
    whole = {
        i: [math.floor(1024 * x) for x in v]
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for q in whole:
        if q % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("blocks", [{}, {"candidate_block": 17, "query_block": 3}])
def test_search_matches_scoring_every_pair(spark, blocks):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5, 0.7071]) for _ in range(6)]) for i in range(120)]
    rows += [(200, None), (210, [None, 1.0]), (220, [float("nan")]), (230, [math.inf]), (240, []), (None, [1.0]), (250, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 score", "2 rank")
    got = search_top_k(table, query_every=10, k=7, **blocks)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    # floats are exact in these values except 0.7071, whose float form has the same floor
    assert {tuple(r) for r in got.collect()} == plain_search(rows, 10, 7)


def test_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert search_top_k(spark.createDataFrame([], schema)).collect() == []
    assert search_top_k(spark.createDataFrame([(100, [1.0])], schema)).collect() == []
    two = search_top_k(spark.createDataFrame([(100, [1.0]), (7, [2.0])], schema)).collect()
    assert [tuple(r) for r in two] == [(100, 1, 7, 2048 * 1024)]

"""The prefix trie against a dictionary of all openings, in one range and in many."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from creditlake.llm.prefix_trie import COLUMNS, prefix_trie, sorted_paths

TURNS = "conv_id long, turn long, role string, text string, node string, range int"


def trie_of(rows, silent=()):
    """All nodes by brute force, as a set of rows in the order of the result's columns."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id in {*turns, *silent}:
        path = tuple(t[2:] for t in sorted(turns[conv_id]))
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].add(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, found in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(found) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(
        (min(found), len(path), min(members[path[:-1]]) if path else -1, len(found), children[path], leaves[path], saved[path],
         hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
        for path, found in members.items()
    )


def told(frame):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in frame.collect())


def random_turns(rng, conversations):
    """Made-up chats with few different turns, so that many begin alike."""
    rows = []
    for conv_id in range(conversations):
        n = rng.choice([1, 2, 3, 5, 20, 40])
        same = rng.random() < 0.4
        for turn in range(n):
            text = "same" if same else rng.choice(["a", "é", "", None, "b" * 30])
            rows.append((conv_id * 3, turn, rng.choice(["user", "user", "user", None]) if not same else "user", text))
    return rows


@pytest.mark.parametrize("partitions", [1, 8, 61])
def test_nodes_equal_those_of_a_dictionary(spark, partitions):
    rows = random_turns(random.Random(1), 300)
    rows += [(5000, None, "user", "null turn"), (5000, 1, "user", "a"), (5000, 1, "user", "a"), (5000, 1, "bot", "tie")]
    rows += [(None, 1, "user", "no conversation"), (2**60 + 1, 0, "user", "same"), (-7, 0, "user", "same")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    silent = [1, 4, 5000]
    ids = spark.createDataFrame([(i,) for i in [*silent, 4, None]], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert told(prefix_trie(frame, ids)) == trie_of(rows, silent)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_empty_and_silent_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    ids = spark.createDataFrame([(9,), (10,)], "conv_id long")
    assert told(prefix_trie(none, ids)) == trie_of([], [9, 10])


def test_paths_longer_than_the_matrix_are_sorted_whole():
    rng = random.Random(2)
    paths = [[rng.choice([0, 0, 0, 0, 0, 1]) for _ in range(rng.choice([0, 1, COLUMNS, COLUMNS + 1, 90]))] for _ in range(400)]
    paths += [[0] * n for n in (0, 15, 16, 17, 32, 33, 64, 90, 90)]
    conv = np.array(rng.sample(range(10**6), len(paths)))
    order, shared = sorted_paths(np.array([x for p in paths for x in p], np.int64), np.array([len(p) for p in paths]), conv)
    assert order.tolist() == sorted(range(len(paths)), key=lambda i: (paths[i], conv[i]))
    for a, b, n in zip(order, order[1:], shared[1:]):
        same = [x == y for x, y in zip(paths[a], paths[b])] + [False]
        assert n == same.index(False)

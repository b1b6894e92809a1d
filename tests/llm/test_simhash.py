"""SimHash near-deduplication against the definition, bit by bit and pair by pair."""

from __future__ import annotations

import random

import pytest
import xxhash

from creditlake.llm import simhash
from creditlake.llm.components import connected
from creditlake.llm.simhash import close_links, drop_near_copies, fingerprints, group_near_copies


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, linked):
    roots = {}
    for start in sorted(nodes):
        if start in roots:
            continue
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack += [other for other in nodes if other not in roots and linked(node, other)]
    return roots


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprints_match_the_definition():
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["The", "cat", "ß", "über", "a"], k=n)) for n in (1, 3, 4, 5, 30, 600, 3000)]
    texts += [None, "", " \t\n", "x", "Ä É", "same " * 70000, "a b c", "w" * 5000]
    assert fingerprints(texts).tolist() == [plain_fingerprint(t) for t in texts]
    assert fingerprints([]).tolist() == []


@pytest.mark.parametrize("dense_key", [4096, 5])
def test_links_connect_exactly_the_close_fingerprints(spark, dense_key):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for centre in list(prints)[:6]:
        for _ in range(25):
            centre ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 4, 5])))
            prints.add(centre)
    links = close_links(spark.createDataFrame([(signed(p),) for p in prints], "p long"), dense_key=dense_key)
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 4 for r in links.collect())
    want = plain_roots({signed(p) for p in prints}, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    got = {r.node: r.root for r in connected(links).collect()}
    assert {n: got.get(n, n) for n in want} == want


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(500, i) for i in range(100, 160)] + [(7, 7), (None, 3), (200, 200)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in [*range(100, 160), 500]}


def test_documents_get_the_smallest_id_of_their_group(documents):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.replace("word399", "other")), (9, "something else"), (2, None), (8, " "), (9, "something else"), (None, text)]
    got = group_near_copies(documents(rows)).collect()
    by_print = {format(plain_fingerprint(t), "016x") for _, t in rows}
    assert {r.fingerprint for r in got} == by_print
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (2, 2), (3, 3), (5, 3), (8, 2), (9, 9), (9, 9)]
    assert group_near_copies(documents([])).collect() == []


def test_one_row_of_each_group_stays(documents):
    text, other = (" ".join(f"{w}{i}" for i in range(400)) for w in ("word", "else"))
    near = text.replace("word399", "changed")
    rows = [(1, text), (2, near), (2, "an unrelated text under the same id"), (None, near), (3, other), (3, other)]
    rows += [(None, "copies without an id, which is the smallest of none"), (None, "copies without an id, which is the smallest of none")]
    kept = drop_near_copies(documents(rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == sorted((i or 0, t) for i, t in (rows[0], rows[2], rows[4], rows[6]))
    assert drop_near_copies(documents([])).collect() == []


def test_no_join_of_links_sends_its_rows_through_the_driver(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(simhash, "written", lambda df, purpose: steps.append(df) or df)
    steps.append(close_links(spark.range(100)))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in steps]
    assert len(plans) == 2 and all("SortMergeJoin" in plan and "BroadcastExchange" not in plan for plan in plans)

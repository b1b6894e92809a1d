"""Cost-balanced packing: exact ids, full sequences, few cuts and like costs."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlake.llm.balanced_packing import ATTENTION_COST, balanced, balanced_sequences, pack_balanced
from creditlake.llm.packing import best_fit
from creditlake.llm.tokens import WordEncoder, word_tokenizer


def test_remembered_words_give_the_tokenizers_ids():
    with open(word_tokenizer(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    rng = random.Random(3)
    alphabet = "ab E'sßé漢字²Ⅷ٣½_-!<|>\n\t\r\x0b\x1c\x85  👍🏽́ΣσİÅ가'll"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(2000)]
    texts += ["", "we'll  see   WHAT's <|endoftext|> here  ", "x" * 30000, " " * 5000]
    tokenizer = Tokenizer.from_file(word_tokenizer())
    for text, encoding in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == encoding.ids, repr(text)


def check_layout(rows, texts, capacity):
    """Every id of every document lies in one piece, and no sequence has a gap or padding."""
    tokenizer = Tokenizer.from_file(word_tokenizer())
    want = defaultdict(list)
    for doc_id, text in texts:
        want[doc_id].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == want.keys()
    for doc_id, found in pieces.items():
        if len(want[doc_id]) == 1:
            (ids,) = want[doc_id]
            found.sort(key=lambda r: r.start)
            assert [r.start for r in found] == np.cumsum([0, *(r.length for r in found[:-1])]).tolist()
            assert sum(r.length for r in found) == len(ids) == found[0].doc_tokens
            for r in found:
                assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        else:
            assert sum(r.length for r in found) == sum(map(len, want[doc_id]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        used = sum(n for _, n in places)
        assert used <= capacity and used & (used - 1) == 0


def test_packs_of_odd_documents_are_full(documents):
    rng = random.Random(5)
    texts = [(i, "tok " * rng.randint(0, 150)) for i in range(300)]
    texts += [(None, "no id"), (1000, None), (1001, ""), (1002, "Long text " * 3000), (1003, "a b"), (1003, "a b")]
    texts += [(2**60 + 1, "one <|endoftext|>  two<|endoftext|>")]
    docs = documents(texts).withColumn("start", F.lit("clash")).withColumn("offset", F.lit(None).cast("string"))
    check_layout(pack_balanced(docs, capacity=128, pack_sequences=20).collect(), texts, 128)
    assert pack_balanced(documents([])).collect() == []


def test_whole_table(spark, sf0001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    check_layout(balanced_sequences(spark, sf0001).collect(), texts, 2048)


def test_each_piece_goes_to_the_cheapest_sequence_with_room():
    """The same rule step by step over all sequences."""
    rng = random.Random(6)
    for _ in range(50):
        lengths = [rng.randint(1, 64) for _ in range(rng.randint(1, 60))]
        placed = list(balanced(lengths, 64, 0.1))
        size = defaultdict(int)
        for _, _, length, sequence, _ in placed:
            size[sequence] += length
        room, cost = dict(size), dict.fromkeys(size, 0.0)
        for document, start, length, sequence, offset in placed:
            assert offset == size[sequence] - room[sequence]
            whole = min((cost[s], s) for s in room if room[s] >= length)
            assert whole[1] == sequence or room[sequence] == length
            room[sequence] -= length
            cost[sequence] += length + 0.1 * length * length
        assert not any(room.values())


def test_costs_are_closer_than_with_best_fit():
    rng = np.random.default_rng(7)
    lengths = np.minimum(rng.lognormal(5.5, 0.8, 6000).astype(int) + 1, 2048)
    cost, cuts = defaultdict(float), -len(lengths)
    for _, _, length, sequence, _ in balanced(lengths.tolist(), 2048, ATTENTION_COST):
        cost[sequence] += length + ATTENTION_COST * length**2
        cuts += 1
    bins, _, _ = best_fit(lengths, 2048)
    best_fit_cost = np.bincount(bins, lengths + ATTENTION_COST * lengths.astype(float) ** 2)
    full = int(lengths.sum()) // 2048
    assert np.std([cost[s] for s in range(full)]) < best_fit_cost[:full].std()
    assert cuts <= len(cost)  # every cut fills a sequence

"""Ranked lexical search with bit-sliced signatures.

The terms of some thousand documents become a bitmap with one row for each position of a
Bloom filter and one bit in it for each document. The rows of a query's term, cut with
each other, hold every document with that term, and a few others. Summed up with the
terms' weights they are upper bounds of all scores at once. Only documents whose bound
reaches the best scores so far are read again and scored exactly, so the result is the
same as after scoring all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.hashing import in_chunks, xxh64_spans
from creditlake.sources.tables import read_table

TOP_K = 20
#: Every byte of a term as itself, A-Z in lower case; all others separate terms. A character
#: beyond ASCII has only bytes from 128 on, which belong to terms.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Rows that a term sets in the bitmap, and rows of it for each of a document's terms, at least.
PROBES, ROWS_PER_TERM = 4, 8
#: Documents' bytes that share a bitmap, cells of a matrix in memory, and queries' bytes of one search.
BLOCK_BYTES, CELLS, QUERY_BYTES = 1 << 23, 1 << 24, 1 << 20
GOLDEN = 0x9E3779B97F4A7C15
LAST = -(1 << 64)  # orders a missing id behind all others


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of folded texts, sorted within each, and the number of terms of each."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in in_chunks(texts):
        data = b" ".join(part)
        letters = np.concatenate(([False], np.frombuffer(data, np.uint8) != 32, [False])) if data else np.zeros(2, bool)
        edges = np.flatnonzero(letters[1:] != letters[:-1])
        starts = np.cumsum([0, *(len(text) + 1 for text in part)])
        found = xxh64_spans(data, edges[::2], edges[1::2], 0)
        ends = np.searchsorted(edges[::2], starts)
        for first, end in zip(ends.tolist(), ends[1:].tolist()):
            found[first:end].sort()
        hashes.append(found)
        counts.append(np.diff(ends))
    return np.concatenate(hashes), np.concatenate(counts)


def bitmap_rows(hashes: np.ndarray, level: int, rows: int) -> np.ndarray:
    """The rows of a bitmap with ``rows`` rows, a power of two, for terms that occur 2**level times or more."""
    with np.errstate(over="ignore"):
        mixed = (hashes + np.uint64(level)) * np.uint64(GOLDEN)
        mixed ^= mixed >> np.uint64(32)
        step = (mixed >> np.uint64(20)) | np.uint64(1)
        probes = mixed[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]
    return (probes & np.uint64(rows - 1)).astype(np.int64)


class Search:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: list[dict[bytes, int]], documents: int, terms: int, k: int):
        self.queries, self.k = queries, k
        self.documents, self.terms = documents, terms
        names = sorted({term for query in queries for term in query})
        place = {term: n for n, term in enumerate(names)}
        ends = np.cumsum([len(term) for term in names], dtype=np.int64)
        self.hashes = xxh64_spans(b"".join(names), np.append(0, ends)[: len(names)], ends, 0)
        self.places = [np.array([place[t] for t in query], np.int64) for query in queries]
        self.weights = [np.array(list(query.values()), float) for query in queries]
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]

    def least(self, query: int) -> int:
        """The score that a document needs to be among the best."""
        return self.best[query][0][0] if len(self.best[query]) == self.k else 1

    def read(self, ids: list[int | None], texts: list[bytes]) -> None:
        """Search folded ``texts``; bounds are computed for documents of like length at once."""
        hashes, n = term_hashes(texts)
        owner = np.repeat(np.arange(len(texts)), n)
        new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)])
        often = np.diff(np.append(new, len(hashes)))
        hashes, owner = hashes[new], owner[new]
        distinct = np.bincount(owner, minlength=len(texts))
        size = np.ceil(np.log2(np.maximum(distinct, 1)) / 2).astype(int)
        for exponent in np.unique(size[n > 0]).tolist():
            rows = ROWS_PER_TERM << (2 * exponent + 1)
            alike = np.flatnonzero((size == exponent) & (n > 0))
            width = max(8, CELLS // max(rows, len(self.hashes)))
            for chosen in (alike[i : i + width] for i in range(0, len(alike), width)):
                column = np.full(len(texts), -1)
                column[chosen] = np.arange(len(chosen))
                some = column[owner] >= 0
                self.read_alike([ids[d] for d in chosen], [texts[d] for d in chosen], n[chosen], hashes[some], column[owner[some]], often[some], rows)

    def read_alike(self, ids, texts, n, hashes, column, often, rows) -> None:
        length = 75 + 25 * n * self.documents // self.terms
        bounds = np.zeros((len(self.queries), len(ids)))
        below = np.zeros(len(ids))
        for level in range(int(often.max()).bit_length()):
            some = often >= 1 << level
            bits = np.zeros((rows, len(ids)), bool)
            bits[bitmap_rows(hashes[some], level, rows), column[some][:, None]] = True
            slices = np.packbits(bits, axis=1)
            present = np.bitwise_and.reduce(slices[bitmap_rows(self.hashes, level, rows)], axis=1)
            present = np.unpackbits(present, axis=1, count=len(ids)).astype(np.float32)
            most = np.minimum((2 << level) - 1, n)  # occurrences, unless the next level has the term too
            worth = 10**9 * most // (1000 * most + 12 * length)
            for query, (places, weights) in enumerate(zip(self.places, self.weights)):
                bounds[query] += (weights @ present[places]) * (worth - below)
            below = worth
        bounds *= 1 + 1e-9  # sums of doubles may be rounded down
        counted: dict[int, Counter] = {}
        for query, terms in enumerate(self.queries):
            likely = np.flatnonzero(bounds[query] >= self.least(query))
            for d in likely[np.argsort(-bounds[query][likely], kind="stable")].tolist():
                if bounds[query][d] < self.least(query):
                    break
                if d not in counted:
                    counted[d] = Counter(texts[d].split())
                score = exact_score(terms, counted[d], int(length[d]))
                if score >= self.least(query):
                    entry = (score, LAST if ids[d] is None else -ids[d])
                    (heappushpop if len(self.best[query]) == self.k else heappush)(self.best[query], entry)


def exact_score(query: dict[bytes, int], counts: dict[bytes, int], length: int) -> int:
    """The weights of a query's terms times what their occurrences in a document of that length are worth."""
    found = ((weight, counts[term]) for term, weight in query.items() if term in counts)
    return sum(weight * (10**9 * tf // (1000 * tf + 12 * length)) for weight, tf in found)


def term_statistics(docs: DataFrame, names: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """The number of documents with a term, of all terms with repeats, and of documents with each of ``names``."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, terms, held = 0, 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                found = text.as_py().translate(FOLD).split()
                documents += bool(found)
                terms += len(found)
                held.update(vocabulary.value.intersection(found))
        rows = [(None, documents, terms), *((term, n, 0) for term, n in held.items())]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(("binary", "int64", "int64"))], ["term", "documents", "terms"])

    counted = docs.mapInArrow(count, "term binary, documents long, terms long").groupBy("term").sum("documents", "terms").collect()
    held = {None if r[0] is None else bytes(r[0]): (r[1], r[2]) for r in counted}
    documents, terms = held.pop(None, (0, 0))
    return documents, terms, {term: n for term, (n, _) in held.items()}


def _search_blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """The queries' ids and terms, about ``QUERY_BYTES`` of text at a time."""
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, Counter(bytes(text).translate(FOLD).split())))
        size += len(text)
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    item_col: str = "item_id",
    item_text_col: str = "text",
    id_col: str = "doc_id",
    text_col: str = "text",
    k: int = TOP_K,
) -> DataFrame:
    """item, rank (from 1), document and score of the ``k`` documents that fit each item's text best.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    A term weighs the more, the fewer documents have it; its worth in a document grows
    with its occurrences ever more slowly, and the slower, the longer the document is. A
    document without a term of the item isn't returned. Equal scores are ordered by
    document id, which must be a whole number or null (last). Null texts have no terms.
    Repeated documents are ranked one by one, equal items once, and different texts under
    one item id apart. The documents are read twice for every ``QUERY_BYTES`` of items;
    nothing but each task's best documents is shuffled.
    """
    spark = docs.sparkSession
    binary = lambda column: F.coalesce(F.col(f"`{column}`"), F.lit("")).cast("binary").alias("text")
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), binary(text_col))
    asked = items.select(F.col(f"`{item_col}`").alias("item"), binary(item_text_col)).distinct()
    kind = asked.schema["item"].dataType.simpleString()
    found = spark.createDataFrame([], f"item {kind}, query long, id long, score long")
    first = 0
    for block in _search_blocks(asked):
        documents, terms, held = term_statistics(source.select("text"), frozenset(t for _, query in block for t in query))
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held.items()}
        queries = [{t: weight[t] * n for t, n in query.items() if t in weight} for _, query in block]
        asked_for = spark.sparkContext.broadcast(([item for item, _ in block], queries))

        def search(batches: Iterator[pa.RecordBatch], asked_for=asked_for, documents=documents, terms=terms, first=first):
            names, queries = asked_for.value
            best = Search(queries, documents, terms, k)
            for batch in batches:
                ids, texts = batch["id"].to_pylist(), [text.as_py().translate(FOLD) for text in batch["text"]]
                at = 0
                for part in in_chunks(texts, BLOCK_BYTES):
                    best.read(ids[at : at + len(part)], part)
                    at += len(part)
            rows = [(n, None if i == LAST else -i, score) for n, top in enumerate(best.best) for score, i in top]
            columns = [pa.array([r[c] for r in rows], "int64") for c in range(3)]
            item = pa.array([names[r[0]] for r in rows], None if rows else pa.null())
            number = pa.array([first + r[0] for r in rows], "int64")
            if rows:
                yield pa.RecordBatch.from_arrays([item, number, *columns[1:]], ["item", "query", "id", "score"])

        found = found.union(source.mapInArrow(search, found.schema))
        first += len(block)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, to see where a benchmark has leaked."""
    return rank_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))

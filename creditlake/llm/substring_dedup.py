"""Removing passages that occur earlier in the corpus.

Winnowing picks anchors: short word sequences that any two equal windows of a text have
in common. The windows around an anchor form a run. Sorting all runs by anchor and
content joins documents that share a seed; runs that are equal from end to end extend
each other, which settles the inside of every repeat. Where runs with the same anchor
differ, the repeat ends between them, and their windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.hashing import PRIMES, in_chunks, word_spans, xxh64_spans
from creditlake.llm.tables import written
from creditlake.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 5


class Words:
    """Hashes of the words of texts, and of any sequence of them."""

    def __init__(self, texts: list[bytes]):
        data, starts, ends, self.counts = word_spans(texts)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.first = np.cumsum(self.counts) - self.counts
        hashes = xxh64_spans(data, starts, ends, 0)
        self.sums = []
        for base in PRIMES[:2]:
            inverse = np.uint64(pow(int(base), -1, 1 << 64))
            powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(hashes), base))), dtype=np.uint64)
            back = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(hashes), inverse))), dtype=np.uint64)
            total = np.concatenate(([np.uint64(0)], np.cumsum(hashes * powers[:-1], dtype=np.uint64)))
            self.sums.append((total, back))

    def hashed(self, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> np.ndarray:
        """A 64-bit hash of the words from ``starts`` up to ``ends``, one of two kinds."""
        total, back = self.sums[kind]
        out = (total[ends] - total[starts]) * back[starts]
        out = (out ^ (out >> np.uint64(31))) * PRIMES[2]
        return out ^ (out >> np.uint64(29))


def runs(words: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of every run.

    A window's anchor is the least of its anchor-length sequences, the last of equal ones.
    A run is the consecutive windows with the same anchor; its content is all their words.
    """
    starts = np.arange(max(0, len(words.text) - window + 1))
    starts = starts[words.text[starts] == words.text[starts + window - 1]]
    if not len(starts):
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), starts, starts)
    places = np.arange(len(words.text) - anchor + 1)
    grams = words.hashed(places, places + anchor)
    least = starts.copy()
    for step in range(1, window - anchor + 1):
        least = np.where(grams[starts + step] <= grams[least], starts + step, least)
    begins = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1))))
    lengths = np.diff(np.append(begins, len(starts)))
    first = starts[begins]
    return grams[least[begins]], words.hashed(first, first + lengths + window - 1), first, lengths


def _split(texts: pd.Series) -> list[bytes]:
    return [b" ".join((t or "").encode("utf-8", "replace").split()) for t in texts]


def _seeds(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Every run of every document; ``start`` counts the document's words from 0."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row = 0
            for texts in in_chunks(_split(batch["text"])):
                words = Words(texts)
                seed, content, first, windows = runs(words, window, anchor)
                text = words.text[first] if len(first) else first
                own = batch.iloc[row + text]
                row += len(texts)
                yield pd.DataFrame({
                    "anchor": seed.view(np.int64), "content": content.view(np.int64), "id": own["id"].to_numpy(),
                    "part": own["part"].to_numpy(), "start": first - words.first[text], "windows": windows,
                })

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(found, f"anchor long, content long, id {kind}, part int, start int, windows int")


def settle(batch: pd.DataFrame) -> pd.DataFrame:
    """Runs that repeat an earlier one, and runs whose windows must be compared (``open``).

    ``batch`` is any stretch of all runs sorted by anchor, content and place. A run that
    follows an equal one is a repeat. The first of equal runs is open if its anchor has
    other contents too, or may have them before or behind this stretch. A run whose anchor
    and content occur once is dropped: no other text has any of its windows.
    """
    if batch.empty:
        return batch.assign(open=False)
    anchor, content = batch["anchor"].to_numpy(), batch["content"].to_numpy()
    new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    new_run = new_anchor | np.concatenate(([True], content[1:] != content[:-1]))
    group = np.cumsum(new_anchor) - 1
    varied = np.bincount(group, new_run) > 1
    varied[[0, -1]] = True
    head = np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
    place = batch[["id", "part", "start"]]
    same = (place.to_numpy() == place.to_numpy()[head]) | (place.isna().to_numpy() & place.isna().to_numpy()[head])
    repeat = ~same.all(1)  # a repeated row of the table isn't a repeat of its own text
    opened = new_run & varied[group]
    return batch.assign(open=opened)[repeat | opened]


def _per_document(places: DataFrame) -> DataFrame:
    return places.groupBy("id", "part").agg(F.collect_list(F.struct("start", "windows")).alias("places"))


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    by = _per_document(places).withColumnsRenamed({"id": "of", "part": "of_part"})
    joined = docs.join(by, F.col("id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")), how)
    return joined.select(
        "id", "part", "text", F.col("places.start").alias("starts"), F.col("places.windows").alias("windows")
    )


def _open_windows(docs: DataFrame, window: int) -> DataFrame:
    """A hash of 96 bits, in two parts, and the place of every window in the open runs."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row = 0
            for texts in in_chunks(_split(batch["text"])):
                words, part = Words(texts), batch.iloc[row : row + len(texts)]
                row += len(texts)
                sizes = part["starts"].str.len().to_numpy()
                first = np.concatenate(part["starts"].tolist()) + np.repeat(words.first, sizes)
                count = np.concatenate(part["windows"].tolist())
                at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
                own = part.iloc[words.text[at]]
                yield pd.DataFrame({
                    "one": words.hashed(at, at + window).view(np.int64), "two": (words.hashed(at, at + window, 1) >> np.uint64(32)).astype(np.uint32).view(np.int32),
                    "id": own["id"].to_numpy(), "part": own["part"].to_numpy(), "start": at - words.first[words.text[at]],
                })

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(windows, f"one long, two int, id {kind}, part int, start int")


def without_repeats(text: str | None, starts: np.ndarray | None, windows: np.ndarray | None, window: int) -> tuple[int, list[bytes]]:
    """The number of words, and those that no repeated window covers."""
    words = (text or "").encode("utf-8", "replace").split()
    if starts is None or not len(starts):
        return len(words), words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.asarray(starts), 1)
    np.add.at(edges, np.asarray(starts) + np.asarray(windows) + window - 1, -1)
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS
) -> DataFrame:
    """One row per document: its id, n_words, n_removed and the text that is left.

    Words are what white space separates. A word goes if any ``window`` consecutive words
    around it also start earlier: in a document with a smaller id, or before it in the same
    one. All windows are judged on the input. The words left are joined by one space. Null
    texts have no words. Rows that repeat an id and its text are one document; a missing id
    comes last, and among different texts with one id the order is fixed but arbitrary.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.hash(text).alias("part"), text.alias("text"))
    order: list[str | Column] = ["anchor", "content", F.asc_nulls_last("id"), "part", "start"]
    sorted_runs = _seeds(docs, window, anchor).repartitionByRange(*order).sortWithinPartitions(*order)
    kinds = T.StructType([*sorted_runs.schema, T.StructField("open", T.BooleanType())])
    settled = sorted_runs.mapInPandas(lambda batches: map(settle, batches), kinds)
    settled = written(settled.drop("anchor", "content"), "repeated-runs")
    compared = _open_windows(_with_places(docs, settled.where("open"), "inner"), window)
    compared = written(compared, "compared-windows")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "part", "start")
    earliest = compared.groupBy("one", "two").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = compared.join(earliest, ["one", "two"]).where(F.col("first") < place).select("id", "part", "start", F.lit(1).alias("windows"))
    repeats = settled.where("not open").select("id", "part", "start", "windows").union(later)

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [without_repeats(*row, window) for row in zip(batch["text"], batch["starts"], batch["windows"])]
            yield pd.DataFrame({
                id_col: batch["id"], "n_words": [n for n, _ in out], "n_removed": [n - len(left) for n, left in out],
                "text": [b" ".join(left).decode() for _, left in out],
            })

    kind = docs.schema["id"].dataType.simpleString()
    return _with_places(docs, repeats, "left").mapInPandas(kept, f"`{id_col}` {kind}, n_words long, n_removed long, text string")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

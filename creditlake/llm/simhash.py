"""Near-duplicate documents by SimHash fingerprints.

Each text becomes 64 bits: a bit is set when more than half of the text's word
shingles have it set in their hash. Fingerprints that differ in few bits are cut into
blocks of which a close pair must share some (the pigeonhole principle), joined on
these, and verified by their Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.components import connected
from creditlake.llm.hashing import in_chunks, word_spans, xxh64_spans
from creditlake.llm.tables import send_small_batches, written
from creditlake.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Blocks that any close pair shares, beside the ``max_bits`` that may differ. With 3
#: the join keys have 27 bits, so unrelated fingerprints seldom meet below some
#: hundred million texts; a higher number gives longer and more keys.
SHARED_BLOCKS = 3
#: Fingerprints under one key that are compared pair by pair; fuller keys are linked
#: through the fingerprints that lie between theirs.
DENSE_KEY = 4096
HASH_SEED = 42


def fingerprints(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text; zero for a text without words.

    Words are what white space separates, with A-Z in lower case. A text with fewer
    words than a shingle is one shingle.
    """
    joined = [b" ".join((t or "").encode("utf-8", "replace").lower().split()) for t in texts]
    return np.concatenate([_fingerprints(part, shingle_words) for part in in_chunks(joined)] or [np.zeros(0, np.uint64)])


def _fingerprints(joined: list[bytes], shingle_words: int) -> np.ndarray:
    data, starts, ends, words = word_spans(joined)
    shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    out = np.zeros(len(joined), np.uint64)
    if not shingles.any():
        return out
    text = np.repeat(np.arange(len(joined)), shingles)
    place = np.arange(len(text)) - (np.cumsum(shingles) - shingles)[text]
    first = (np.cumsum(words) - words)[text] + place
    last = first + np.minimum(words, shingle_words)[text] - 1
    hashes = xxh64_spans(data, starts[first], ends[last], HASH_SEED)
    # eight counters in each 64-bit sum: a byte holds up to 255, so longer texts are summed in parts
    parts = np.flatnonzero(place % 255 == 0)
    set_bits = np.empty((len(parts), 8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        set_bits[:, :, bit] = np.add.reduceat(lanes, parts).view(np.uint8).reshape(-1, 8)
    set_bits = np.add.reduceat(set_bits, np.flatnonzero(place[parts] == 0), axis=0)
    full = np.flatnonzero(shingles)
    bits = set_bits.reshape(-1, 64) * 2 > shingles[full][:, None]
    out[full] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def with_fingerprint(docs: DataFrame, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``simhash``: the fingerprint's bits as a signed long."""
    send_small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(fingerprints(batch.tolist(), shingle_words).view(np.int64))

    return docs.withColumn("simhash", simhash(F.col(f"`{text_col}`")))


def close_links(
    prints: DataFrame, max_bits: int = MAX_BITS, shared_blocks: int = SHARED_BLOCKS, dense_key: int = DENSE_KEY
) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct longs in its only column. Keys with up to ``dense_key``
    fingerprints give every close pair. In fuller ones, two fingerprints are close
    exactly if flipping half of the bits in each can make them equal: both are linked
    to the smallest fingerprint that reaches the same point, which takes work in
    proportion to their number and not its square. ``max_bits`` must be even.

    All joins are merge joins: Spark's size estimate leaves out how many rows an explode
    makes of one, so it would send them all through the driver as a broadcast.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    prints = prints.toDF("p")
    edges = np.linspace(0, 64, max_bits + shared_blocks + 1).round().astype(int)
    blocks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    masks = [signed(sum(chosen)) for chosen in combinations(blocks, shared_blocks)]
    keys = prints.select(
        "p", F.posexplode(F.transform(F.lit(masks).cast("array<long>"), lambda m: m.bitwiseAND(F.col("p")))).alias("mask", "key")
    )
    met = keys.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = written(keys.hint("merge").join(met, ["mask", "key"]), "simhash-keys")
    sparse = met.where(F.col("members") <= dense_key)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (
        sparse.withColumnRenamed("p", "a")
        .hint("merge")
        .join(sparse.withColumnRenamed("p", "b"), ["mask", "key"])
        .where((F.col("a") < F.col("b")) & (apart <= max_bits))
        .select("a", "b")
    )

    flips = [signed(sum(1 << i for i in bits)) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    dense = met.where(F.col("members") > dense_key).select("p").distinct()
    between = dense.select("p", F.explode(F.lit(flips).cast("array<long>")).alias("flip")).select(
        F.col("p").alias("b"), F.col("p").bitwiseXOR(F.col("flip")).alias("point")
    )
    least = between.groupBy("point").agg(F.min("b").alias("a"))
    linked = between.hint("merge").join(least, "point").where("a < b").select("a", "b")
    return pairs.union(linked).distinct()


def group_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    shared_blocks: int = SHARED_BLOCKS,
    dense_key: int = DENSE_KEY,
) -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id that can be reached over links between fingerprints
    at most ``max_bits`` apart. Texts that are null or have no word share fingerprint
    zero and are linked like any other. A row without an id has the component of its
    fingerprint, null if no row there has an id. Repeated rows are all returned.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.lit(0).alias("row"))
    hashed = written(with_fingerprint(source, "text", shingle_words).drop("text"), "simhash")
    classes = _first_rows(hashed, max_bits, shared_blocks, dense_key).select("simhash", F.col("first.id").alias("component_id"))
    return hashed.join(classes, "simhash").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _first_rows(hashed: DataFrame, max_bits: int, shared_blocks: int, dense_key: int) -> DataFrame:
    """Every ``simhash`` of ``hashed`` (id, row, simhash) with ``first``, the first row of its
    component: the smallest id, rows without one last, then the smallest ``row``."""
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    prints = hashed.groupBy("simhash").agg(F.min(first).alias("first"))
    links = close_links(prints.select("simhash"), max_bits, shared_blocks, dense_key)
    rooted = prints.join(connected(links), F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first", F.coalesce("root", "simhash").alias("root")
    )
    rooted = written(rooted, "simhash-roots")
    # from a table of its own, so that Spark can split the rows of a large component in the join
    first_of = written(rooted.groupBy("root").agg(F.min("first").alias("first")), "simhash-components")
    return rooted.drop("first").join(first_of, "root").select("simhash", "first")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of near copies, the one with the smallest id.

    Rows are told apart by themselves and not by id: of rows that repeat, one stays, and
    different texts under one id are judged each for itself. Of near copies without an id,
    one stays if no row of their group has an id.
    """
    rows = written(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    source = rows.select(F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text"), "row")
    hashed = written(with_fingerprint(source, "text").drop("text"), "simhash")
    staying = _first_rows(hashed, MAX_BITS, SHARED_BLOCKS, DENSE_KEY).select("first.row").distinct()
    return rows.join(staying, "row", "left_semi").select("doc.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same: each one's fingerprint and group."""
    return group_near_copies(read_table(spark, data_dir, "documents"))

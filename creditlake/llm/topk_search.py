"""Exact top-k search by inner product, one term at a time.

Rows are stored as postings: for every dimension, the rows that have a weight there.
A query scatters each of its weights times the postings of that dimension into a dense
array of scores, so every candidate is scored in full; partition selection picks the
best of a block, and the blocks' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.tables import written
from creditlake.sources.tables import read_table

TOP_K = 10
SCALE = 1024
QUERY_EVERY = 100
#: Rows of a block of candidates and of a block of queries; each pair of blocks is one task's work.
CANDIDATE_BLOCK = 20_000
QUERY_BLOCK = 4_096


def _postings(rows: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and weight of every weight that isn't zero, in order of rows."""
    lengths = rows.str.len().to_numpy(np.int64)
    weights = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), lengths)
    dimension = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    some = weights != 0
    return row[some], dimension[some], weights[some]


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query: highest score, then smallest id."""
    candidates = candidates.sort_values("id", kind="stable")
    ids = candidates["id"].to_numpy()
    row, dimension, weight = _postings(candidates["weights"])
    order = np.argsort(dimension, kind="stable")
    row, weight = row[order], weight[order]
    ends = np.concatenate(([0], np.cumsum(np.bincount(dimension))))
    of_query, query_dimension, query_weight = _postings(queries["weights"])
    query_ends = np.searchsorted(of_query, np.arange(len(queries) + 1))
    found = []
    for q, query_id in enumerate(queries["id"]):
        scores = np.zeros(len(ids), np.int64)
        for at in range(query_ends[q], query_ends[q + 1]):
            if (term := query_dimension[at]) < len(ends) - 1:
                posted = slice(ends[term], ends[term + 1])
                scores[row[posted]] += query_weight[at] * weight[posted]
        others = np.flatnonzero(ids != query_id)
        scores = scores[others]
        if len(others) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            above = np.flatnonzero(scores > least)
            picked = np.concatenate((above, np.flatnonzero(scores == least)[: k - len(above)]))
        else:
            picked = np.arange(len(others))
        found.append(pd.DataFrame({"query_id": query_id, "id": ids[others[picked]], "score": scores[picked]}))
    return pd.concat(found)


def search_top_k(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_every: int = QUERY_EVERY,
    k: int = TOP_K,
    scale: int = SCALE,
    candidate_block: int = CANDIDATE_BLOCK,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """query_id, rank (from 1), id and score of the ``k`` nearest rows of every query.

    Queries are the rows whose id is divisible by ``query_every``; candidates are all
    rows with another id. A component x counts as floor(scale * x), and the score is the
    inner product of these whole numbers; dimensions that a shorter vector lacks count as
    zero. Rows without an id, and vectors that are null or hold a null or non-finite
    component, take no part. A repeated id is searched once but found as often as it
    occurs.
    """
    source = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = source.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite).select(
        "id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("weights")
    )
    whole = written(whole, "search-weights")
    queries = whole.where(F.col("id") % query_every == 0).dropDuplicates(["id"])
    candidate_blocks = max(1, -(-whole.count() // candidate_block))
    query_blocks = max(1, -(-queries.count() // query_block))

    def block(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        own_block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own)
        return df.select("id", "weights", own_block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return best_of_block(asked, held, k)

    best = (
        block(queries, "q", query_blocks, "c", candidate_blocks)
        .groupBy("q", "c")
        .cogroup(block(whole, "c", candidate_blocks, "q", query_blocks).groupBy("q", "c"))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched exactly."""
    return search_top_k(read_table(spark, data_dir, "embeddings"))

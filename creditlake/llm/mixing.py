"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to one exponent and normalised again: 1
keeps the shares, 0 makes the sources equal. Bisection finds the flattest mix within a
target entropy and a limit on repetition. Weights become whole documents by walking
through each source's blocks in a new permutation for every pass, until the source's
budget of tokens is used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.tables import written
from creditlake.llm.tokens import default_tokenizer, token_counter
from creditlake.sources.tables import read_table

MAX_REPEATS = 2.0
#: Blocks that a source's documents are dealt into. The last pass takes whole blocks,
#: so a source misses its budget by one block of tokens at most.
BLOCKS = 4096
#: Blocks' passes that are sent to every executor; more are joined with a shuffle.
BROADCAST_PASSES = 500_000


def weights_at(sizes: dict[str, float], exponent: float) -> dict[str, float]:
    """Shares of the sources' sizes after raising them to ``exponent``; an empty source has none."""
    whole = sum(sizes.values())
    raised = {name: (size / whole) ** exponent if size > 0 else 0.0 for name, size in sizes.items()}
    total = sum(raised.values())
    return {name: x / total if total else 0.0 for name, x in raised.items()}


def entropy(weights: dict[str, float]) -> float:
    """Entropy in nats."""
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def passes_at(sizes: dict[str, float], exponent: float, budget: float | None) -> dict[str, float]:
    """How often each source's tokens are read for a mix of ``budget`` tokens.

    Without a budget the mix is as small as it can be with every document in it.
    """
    weights = weights_at(sizes, exponent)
    each = {name: weights[name] / size for name, size in sizes.items() if size > 0}
    scale = budget if budget is not None else 1 / min(each.values(), default=1.0)
    return {name: each[name] * scale if name in each else 1.0 for name in sizes}


def _smallest(holds: Callable[[float], bool]) -> float:
    """The smallest exponent in 0 to 1 that ``holds``, if larger ones do; else 1."""
    if holds(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def find_exponent(
    sizes: dict[str, float],
    budget: float | None = None,
    target_entropy: float | None = None,
    max_repeats: float | None = MAX_REPEATS,
) -> float:
    """The exponent of the flattest mix whose entropy is at most ``target_entropy`` and
    that reads no source more than ``max_repeats`` times."""

    def holds(exponent: float) -> bool:
        if target_entropy is not None and entropy(weights_at(sizes, exponent)) > target_entropy:
            return False
        return max_repeats is None or max(passes_at(sizes, exponent, budget).values(), default=0) <= max_repeats

    return _smallest(holds)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    budget: float | None = None,
    target_entropy: float | None = None,
    max_repeats: float | None = MAX_REPEATS,
    seed: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """``doc`` (a row of ``docs``), ``pass`` (from 0), ``place`` and ``weight`` for every
    time that a document occurs in the mix.

    ``weight`` is its source's target share of the tokens. Reading the rows by pass and
    place gives the mix in permuted order with the sources interleaved. ``budget`` is in
    tokens; without one every document occurs at least once. A null source is a source of
    its own. Documents without tokens, and sources that have no other documents, are dealt
    like the rest and cost nothing. One row per source reaches the driver.
    ``tokenizer_path`` defaults to the byte-level file in TOKENIZER_DIR.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(f"doc.`{source_col}`").cast("string")), F.lit(""))
    dealt = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select(
        "doc",
        source.alias("source"),
        F.pmod(F.xxhash64(F.col(f"doc.`{id_col}`"), F.lit(seed)), F.lit(BLOCKS)).alias("block"),
    )
    count = token_counter(docs.sparkSession, tokenizer_path or default_tokenizer())
    counted = dealt.select("source", "block", count(F.col(f"doc.`{text_col}`")).alias("tokens"))
    blocks = written(counted.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "source-blocks")
    sizes = {r["source"]: float(r["tokens"]) for r in blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    exponent = find_exponent(sizes, budget, target_entropy, max_repeats)
    weights, passes = weights_at(sizes, exponent), passes_at(sizes, exponent, budget)
    plan = docs.sparkSession.createDataFrame(
        [(name, weights[name], passes[name] * sizes[name], math.ceil(passes[name] - 1e-9)) for name in sizes],
        "source string, weight double, budget double, passes int",
    )
    # whole blocks, as long as most of a block's tokens are within the source's budget; without
    # a given one the first pass is whole, whatever rounding does to the sum
    walked = Window.partitionBy("source").orderBy("pass", F.xxhash64("source", "pass", "block", F.lit(seed)), "block")
    taken = (
        blocks.join(F.broadcast(plan), "source")
        .where("passes > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
        .withColumn("read", F.sum("tokens").over(walked.rowsBetween(Window.unboundedPreceding, 0)))
        .where((F.lit(budget is None) & (F.col("pass") == 0)) | (F.col("read") - F.col("tokens") / 2 <= F.col("budget")))
        .select("source", "block", "pass", "weight")
    )
    taken = written(taken, "block-passes")
    if taken.count() <= BROADCAST_PASSES:
        taken = F.broadcast(taken)
    place = F.xxhash64(F.col("source"), F.col("pass"), F.col("block"), F.col(f"doc.`{id_col}`"), F.lit(seed))
    return dealt.join(taken, ["source", "block"]).select("doc", "pass", place.alias("place"), "weight")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix: each document's occurrences, with small sources read up to twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs)
    return mixed.select("doc.doc_id", "doc.source", "pass", "place", "weight")

"""Connected components of a distributed set of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.tables import written


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``u``, ``v`` and ``m``, the smallest of u and its neighbours v."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node with a link.

    ``links`` has two columns of one ordered type; direction, repeats and loops don't
    matter, rows with a null are ignored. Every round links each node's larger
    neighbours, then its smaller ones, to the smallest, so the number of rounds grows
    with the logarithm of the longest chain. Links stay on the executors; a node with
    very many links is one row per task in the minimum and is split by the skew join.
    """
    a, b = links.columns
    now = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    now = written(now.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                now.select("v", "v").distinct()
            )
        before = state
        both = now.union(now.select("v", "u"))
        large = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        small = _smallest_neighbour(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m"))
        now = written(small.where("u != v").distinct(), "links")

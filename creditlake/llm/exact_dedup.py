"""Exact deduplication by sorting documents on their content.

Texts are equal when they are identical after deleting white space. Sampled
splitters deal the documents into ranges of content, an external sort places equal
texts next to each other, and comparing each full text with its neighbour's finds
the groups. Everything runs on Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.tables import without_white_space, written
from creditlake.sources.tables import read_table

#: Characters of the text that lead the sort key. The digest behind them keeps the
#: splitters small and tells apart the many texts that begin alike.
HEAD_CHARS = 32


def _ranked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` (all columns of ``docs``), ``sha``, ``best`` (the staying row's place and
    id), ``group_size`` and ``kept``.

    A text with more copies than one range should hold is cut into several runs: its
    copies are counted before the sort, one row per task and text, and that small
    table (no more texts than there are ranges) joins the runs again.
    """
    spark = docs.sparkSession
    content = without_white_space(F.col(f"row.`{text_col}`"))
    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    row_id = F.col(f"row.`{id_col}`")
    keyed = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
        .select("row", content.alias("content"))
        .select(
            "row",
            F.sha2("content", 256).alias("sha"),
            F.substring("content", 1, HEAD_CHARS).alias("head"),
            # smallest first: most characters, then smallest id, a missing id last
            F.struct((-F.length(text)).alias("shorter"), row_id.isNull().alias("no_id"), row_id.alias("id")).alias("place"),
        )
    )
    keyed = written(keyed, "exact-dedup")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_range = max(1, keyed.count() // ranges)
    frequent = (
        keyed.groupBy("sha")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("place").alias("first_of_all"))
        .where(F.col("copies") > per_range)
    )
    dealt = keyed.join(F.broadcast(frequent), "sha", "left").withColumn(
        "run",
        F.when(
            F.col("copies").isNotNull(),
            F.pmod(F.xxhash64("place"), F.ceil(4 * F.col("copies") / per_range)),
        ).otherwise(F.lit(0)),
    )
    equal = Window.partitionBy("head", "sha", "run", "content")
    in_order = equal.orderBy("place")
    return (
        dealt.repartitionByRange("head", "sha", "run")
        .withColumn("content", content)
        .withColumn("nth", F.row_number().over(in_order))
        .withColumn("first_of_run", F.first("place").over(in_order))
        .withColumn("in_run", F.count(F.lit(1)).over(equal))
        .select(
            "row",
            "sha",
            F.coalesce("first_of_all", "first_of_run").alias("best"),
            F.coalesce("copies", "in_run").alias("group_size"),
            (
                (F.col("nth") == 1)
                & (F.col("first_of_all").isNull() | F.col("first_of_all").eqNullSafe(F.col("place")))
            ).alias("kept"),
        )
    )


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Of equal texts the one with the most characters as written stays, then the
    smallest id. A null text counts as empty, and empty texts equal each other. A row
    without an id stays only if none of its copies has one. When a row is repeated,
    id included, exactly one of its copies is kept. Other columns are ignored.
    """
    ranked = _ranked(docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), id_col, text_col)
    return ranked.select(
        F.col(f"row.`{id_col}`").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        "kept",
        F.col("sha").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; same rules as ``mark_exact_copies``."""
    return _ranked(docs, id_col, text_col).where("kept").select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text exactly, and which copy stays."""
    return mark_exact_copies(read_table(spark, data_dir, "documents"))

"""One spelling for each category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.sources.storage import write_parquet
from creditlake.sources.tables import new_output_path

#: Variants that are replaced within the projection; more are joined.
INLINE_VARIANTS = 500
OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trimmed(text: Column) -> Column:
    """``text`` without Unicode white space at either end; null if nothing is left."""
    return F.nullif(F.regexp_replace(text, OUTER_SPACE, ""), F.lit(""))


def learn_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, variant, standard) for every trimmed text that isn't its category's standard.

    Texts of a column are one category when they differ only in case. The standard is the
    one with the most rows, ties by code point. Each text is counted map-side, so the
    shuffle holds distinct texts and not rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), trimmed(F.col(c)).alias("variant")) for c in columns])
    counts = df.select(F.inline(pairs)).where("variant is not null").groupBy("column_name", "variant").count()
    lower = F.lower("variant").alias("category")
    first = F.min(F.struct((-F.col("count")).alias("rows"), F.col("variant").alias("standard")))["standard"]
    standards = counts.groupBy("column_name", lower).agg(first.alias("standard"))
    return (
        counts.select("column_name", "variant", lower)
        .join(standards, ["column_name", "category"])
        .where("variant != standard")
        .select("column_name", "variant", "standard")
    )


def conform_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with each category of ``columns`` in its standard spelling; empty text becomes null."""
    spark = df.sparkSession
    spellings = learn_spellings(df, columns)
    path = new_output_path(spark, "spellings")
    write_parquet(spellings, path)  # its size tells Spark whether it may be broadcast
    spellings = spark.read.schema(spellings.schema).parquet(path)
    few = spellings.limit(INLINE_VARIANTS + 1).collect()
    out = df.withColumns({c: trimmed(F.col(c)) for c in columns})
    if len(few) <= INLINE_VARIANTS:
        for c in columns:
            pairs = [F.lit(x) for r in few if r["column_name"] == c for x in (r["variant"], r["standard"])]
            if pairs:
                out = out.withColumn(c, F.coalesce(F.create_map(*pairs)[F.col(c)], c))
        return out
    for c in columns:
        known = spellings.where(F.col("column_name") == c).select(F.col("variant").alias(c), F.col("standard").alias("_standard"))
        out = out.join(known, c, "left").withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return out.select(df.columns)

"""Shared steps of the text operators: tables written once in the shared folder, and row helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.sources.tables import new_output_path

#: The white space that separates words: space and the characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Bytes of rows that a Python worker is sent at once, about.
BATCH_BYTES = 2 << 20


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps then start from files that every executor sees: several scans
    don't repeat the work before them, and a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = new_output_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def send_small_batches(spark: SparkSession) -> None:
    """From now on, the session sends rows to Python workers a few MB at a time.

    By count alone a batch holds ten thousand texts. Executor and worker each keep several
    times its size, and what a worker once took it keeps for later tasks.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def without_white_space(text: Column) -> Column:
    """``text`` without any character of ``[\\x20\\x09-\\x0D]``; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        out = F.replace(out, F.lit(character), F.lit(""))
    return out

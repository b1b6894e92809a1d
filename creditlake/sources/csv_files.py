"""Lines of text files of any size, numbered although many tasks read one file."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.sources.storage import write_parquet
from creditlake.sources.tables import new_output_path


def csv_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) of every line of the files under ``path``.

    Spark reads a large file in blocks, many at a time. A first pass counts the lines of
    each block; the second adds those of the blocks before to a line's place in its own.
    ``file_name`` is the file's path below ``path``. Lines end with a newline, so a
    carriage return before it stays in the text.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    counted = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    written = new_output_path(spark, "file_blocks")
    write_parquet(counted, written)  # its size tells Spark whether it may be broadcast
    blocks = spark.read.schema(counted.schema).parquet(written)

    within = F.col("place") - F.col("first")
    moved = F.raise_error(F.concat(F.lit("the file changed while it was read: "), F.col("file"))).cast("bigint")
    number = F.when((within >= 0) & (within < F.col("lines")), F.col("before") + within + 1).otherwise(moved)
    folder = re.sub(r"^[A-Za-z0-9+.-]+:/*", "/", path.rstrip("/")) + "/"
    below = F.instr("file", folder)
    name = F.when(below > 0, F.substring("file", below + len(folder), F.length("file")))
    return lines.join(blocks, ["file", "block"]).select(
        F.coalesce(name, F.element_at(F.split("file", "/"), -1)).alias("file_name"), number.alias("line_no"), "line"
    )

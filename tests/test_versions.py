"""Tables and models that are replaced while others read them, merging, and files of any size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from creditlake.schema import CSV_HEADER_NAMES
from creditlake.sources.csv_files import csv_lines_from_files

LINES = "file_name string, line_no long, line string"


def loan_lines(rows):
    """Made-up CSV lines of one file with only an id and an age."""
    header = ",".join(CSV_HEADER_NAMES)
    return [("a.csv", 1, header), *(("a.csv", n, ",".join([*row, *[""] * 16])) for n, row in enumerate(rows, 2))]


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    rng = random.Random(8)
    files = {"large.csv": 20_000, "sub/small one.csv": 3, "empty.csv": 0}
    (tmp_path / "sub").mkdir()
    want = []
    for name, size in files.items():
        lines = [f"{n}," + "é" * rng.randrange(60) + "\r" * (n % 3 == 0) for n in range(size)]
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
        want += [(name.replace(" ", "%20"), n, line) for n, line in enumerate(lines, 1)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        read = csv_lines_from_files(spark, str(tmp_path))
        tasks = read.where("file_name = 'large.csv'").select(F.spark_partition_id()).distinct().count()
        assert sorted(map(tuple, read.collect())) == sorted(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 5

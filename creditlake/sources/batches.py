"""Output tables of streams: every micro-batch once, and quick to read after any number of them.

A finished batch is a piece of level 0. ``merge_batches`` writes ten neighbouring pieces as one
piece of the next level, so that a reader opens some ten folders for each tenfold of batches.
Every piece has a mark, an empty file named for its number and folder; the marks of ten
neighbours share a folder, so that neither writer nor reader lists one that keeps growing.

Nothing is deleted: a reader that began before a merge still finds what it listed. Folders
that a merged one replaces are not read again and can expire.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TOGETHER = 10
#: Rows of one file, so that files follow the size of the output and not the cores.
ROWS_PER_FILE = 1_000_000


def _names(spark: SparkSession, path: str) -> list[str]:
    """What lies in the folder ``path``; nothing if there is none."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in store.listStatus(at)) if store.exists(at) else []


def _marks(path: str, level: int, group: int) -> str:
    return f"{path}/_pieces/level={level}/group={group}"


def _group(spark: SparkSession, path: str, level: int, group: int) -> dict[int, str]:
    """Number and folder of the finished pieces of one group. Two attempts at a piece hold the same rows; one counts."""
    named = (name.partition("-") for name in _names(spark, _marks(path, level, group)))
    return {int(number): folder for number, _, folder in named}


def _finish(spark: SparkSession, path: str, level: int, number: int, folder: str) -> None:
    """Make the complete ``folder`` visible as piece ``number`` of its level."""
    at = spark._jvm.org.apache.hadoop.fs.Path(f"{_marks(path, level, number // TOGETHER)}/{number}-{folder}")
    at.getFileSystem(spark._jsc.hadoopConfiguration()).create(at, False).close()


def _levels(spark: SparkSession, path: str) -> list[tuple[int, list[str]]]:
    """For each level, how many pieces it has had and the folders that no higher level holds.

    Higher levels are looked at first: a merge that ends meanwhile changes nothing then.
    """
    found, pieces = [], 0
    for level in reversed(range(len(_names(spark, f"{path}/_pieces")))):
        group, pieces, folders = pieces, pieces * TOGETHER, []
        while here := _group(spark, path, level, group):
            folders += here.values()
            pieces, group = max(here) + 1, group + 1
        found.append((pieces, folders))
    return found[::-1]


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that together hold every finished batch once."""
    return [f"{path}/{folder}" for _, folders in _levels(spark, path) for folder in folders]


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch of a stream exactly once.

    Every attempt has a folder of its own, and what a broken one left behind is never read.
    A stream's batch ids rise, so a batch not above the last finished one is a replay and is
    not written again. A stream that starts over with a new checkpoint needs a new path.
    """
    spark = df.sparkSession
    levels = _levels(spark, path)
    pieces = levels[0][0] if levels else 0
    if pieces:
        last = _group(spark, path, 0, (pieces - 1) // TOGETHER)[pieces - 1]
        if batch_id <= int(last.removeprefix("batch=").partition("-")[0]):
            return
    folder = f"batch={batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    _finish(spark, path, 0, pieces, folder)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all finished micro-batches under ``path``; none before the first."""
    folders = finished_folders(spark, path)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_batches(spark: SparkSession, path: str, schema: str) -> None:
    """Merge every ten neighbouring pieces that are finished, on all levels.

    Run it now and then, also while the stream writes and others read. A row is written again
    once for each tenfold of batches.
    """
    level = 0
    while level < len(levels := _levels(spark, path)):
        group = levels[level + 1][0] if level + 1 < len(levels) else 0
        while len(pieces := _group(spark, path, level, group)) == TOGETHER:
            rows = spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in pieces.values()])
            folder = f"merged={level + 1}-{uuid.uuid4().hex}"
            rows.coalesce(max(1, -(-rows.count() // ROWS_PER_FILE))).write.parquet(f"{path}/{folder}")
            _finish(spark, path, level + 1, group, folder)
            group += 1
        level += 1

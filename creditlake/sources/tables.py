"""Reading the input tables and choosing where jobs keep their own output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table, with its declared schema when the table is a known one.

    A declared schema keeps column types stable across landings; Parquet still
    prunes columns and pushes filters down to the scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def shared_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, saved models and written tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local session without either gets a temporary folder,
    registered as its checkpoint directory; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "jobs keep checkpoints, models and written tables there"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="creditlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def own_path(spark: SparkSession, purpose: str) -> str:
    """Where under the shared root a job keeps the table or model that its next run replaces."""
    return f"{shared_root(spark)}/creditlake/{purpose}"


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the shared root for one run's output."""
    return f"{shared_root(spark)}/creditlake/{purpose}/{uuid.uuid4().hex}"


def _uneven(df: DataFrame, partitions: int) -> bool:
    """Whether one partition holds more than twice its even share of the rows."""
    if partitions <= 2:
        return False
    sizes = df.select(F.spark_partition_id().alias("partition")).groupBy("partition").count()
    largest, rows = sizes.agg(F.max("count"), F.sum("count")).first()
    return bool(rows) and largest * partitions > 2 * rows


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over more tasks when few of them would get its rows.

    CPU-heavy per-row work (such as parsing messages) on a table stored in one
    or two large row groups would otherwise run on one or two cores. Spark cuts
    a file by its bytes, but a row group goes to one task as a whole and leaves
    the others empty, so the rows of the partitions count and not only their
    number; for Parquet files they are read from the footers. When the scan
    already has enough even partitions, as a large table on a cluster does,
    the input is returned unchanged and no shuffle is added.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    if partitions >= wanted and not _uneven(df, partitions):
        return df
    return df.repartition(max(wanted, partitions))

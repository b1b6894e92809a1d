"""Storage access and table writers: object-store settings, Parquet, text and records.

Credentials and endpoints come from arguments or the environment, never from
code. Writers keep the write parallel and fail where the path already exists, so they
never remove anything.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def object_store_settings(
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
    env_prefix: str = "CREDITLAKE_S3_",
) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible store, path-style by default.

    Unset arguments are read from ``<env_prefix>ENDPOINT``, ``ACCESS_KEY`` and
    ``SECRET_KEY``; missing values are simply left out so the cluster's own
    credential chain applies. Pass the result to ``SparkSession.builder.config``
    or ``apply_settings``.
    """
    endpoint = endpoint or os.environ.get(f"{env_prefix}ENDPOINT")
    access_key = access_key or os.environ.get(f"{env_prefix}ACCESS_KEY")
    secret_key = secret_key or os.environ.get(f"{env_prefix}SECRET_KEY")
    settings = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
    }
    if endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = endpoint
        settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] = (
            "true" if endpoint.startswith("https") else "false"
        )
    if access_key and secret_key:
        settings["spark.hadoop.fs.s3a.access.key"] = access_key
        settings["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return settings


def apply_settings(builder: SparkSession.Builder, settings: Mapping[str, str]) -> SparkSession.Builder:
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder


def path_status(spark: SparkSession, path: str) -> str | None:
    """``file`` or ``folder`` for what lies at ``path`` on any store that Spark reads; else None."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(at):
        return None
    return "file" if store.getFileStatus(at).isFile() else "folder"


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Write Parquet to a new path; one file per task, no single-file funnel."""
    writer = df.write
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text column as lines to a new path."""
    df.select(df[column].cast("string")).write.text(path)


def records_source(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: T.StructType
) -> DataFrame:
    """In-memory records (for example one form entry) as a DataFrame with a declared schema."""
    names = [f.name for f in schema.fields]
    rows = [tuple(r.get(n) for n in names) for r in records]
    return spark.createDataFrame(rows, schema)

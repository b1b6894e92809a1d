"""Structured Streaming scorer for application messages.

One streaming query reads the application topic from the earliest offset,
decodes every message with the strict JSON rules, scores valid ones with fixed
logistic weights or a saved pipeline and writes two outputs per micro-batch:
predictions and rejects (partition, offset, reason). Only complete batches are
read and none is written twice, so with the checkpoint every offset has exactly
one output row, also after a failure.
Decoding never raises, so one bad message cannot stop the query.

Kafka is the production source. Any directory of Parquet files with the
topic's record columns stands in for it, for tests and replays.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlake.functions.messages import decode_messages
from creditlake.functions.scoring import (
    LogisticWeights,
    outcome_label,
    percent_inputs,
    score_columns,
)
from creditlake.operators.models import score
from creditlake.schema import APPLICATION_EVENT_SCHEMA, APPLICATION_TOPIC
from creditlake.sources.batches import ROWS_PER_FILE, merge_batches, read_batches, write_batch
from creditlake.sources.storage import path_status
from creditlake.sources.tables import spread

PREDICTION_SCHEMA = (
    "partition int, offset bigint, loan_id string, p_default double, prediction int, "
    "outcome string"
)
REJECT_SCHEMA = "partition int, offset bigint, reason string"


def kafka_application_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = APPLICATION_TOPIC,
    max_offsets_per_trigger: int | None = 5_000_000,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """The application topic as a stream, from the earliest offset (needs the Kafka connector).

    ``max_offsets_per_trigger`` bounds each micro-batch, so a backlog (such as
    the first run from the earliest offset) is worked off in batches of a
    known size instead of one unbounded batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def file_application_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of topic records as a stream; ``path`` is a folder or one file."""
    reader = spark.readStream.schema(APPLICATION_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_status(spark, path) == "file":
        folder, name = os.path.split(path)
        # a one-file glob keeps the folder as the stream's base path
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def scored_messages(decoded: DataFrame, model: LogisticWeights | PipelineModel) -> DataFrame:
    """Valid messages with p_default, prediction and outcome; DTIRatio arrives in percent."""
    valid = decoded.where(F.col("valid"))
    keep = ["partition", "offset", "loan_id"]
    percent = percent_inputs(["dti_ratio"])
    if isinstance(model, PipelineModel):
        scored = score(model, valid.withColumns(percent), keep)
    else:
        scores = score_columns(model, percent)
        scored = valid.select(*keep, *[scores[c].alias(c) for c in ("p_default", "prediction")])
    return scored.withColumn("outcome", outcome_label(F.col("prediction")))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("valid")).select("partition", "offset", "reason")


def start_scoring(
    events: DataFrame,
    model: LogisticWeights | PipelineModel,
    predictions_path: str,
    rejects_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "10 seconds",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the scoring query; ``available_now`` processes what is there and stops."""

    def write_outputs(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(spread(batch)).drop("topic", "key", "value", "timestamp", "timestampType").persist()
        try:
            valid = {r["valid"]: r["count"] for r in decoded.groupBy("valid").count().collect()}
            for rows, output, path in (
                (valid.get(True, 0), scored_messages(decoded, model), predictions_path),
                (valid.get(False, 0), rejected_messages(decoded), rejects_path),
            ):
                # a shuffle of the narrow output; coalesce would have one task read all cached messages
                files = max(1, -(-rows // ROWS_PER_FILE))
                write_batch(output.repartition(files, "partition", "offset"), path, batch_id)
        finally:
            decoded.unpersist()

    writer = events.writeStream.foreachBatch(write_outputs).option(
        "checkpointLocation", checkpoint_path
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches written so far."""
    return read_batches(spark, path, schema)


def merge_outputs(spark: SparkSession, predictions_path: str, rejects_path: str) -> None:
    """Merge the small files that many batches left; the scorer may run meanwhile."""
    merge_batches(spark, predictions_path, PREDICTION_SCHEMA)
    merge_batches(spark, rejects_path, REJECT_SCHEMA)

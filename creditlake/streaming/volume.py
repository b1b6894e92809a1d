"""Hourly message volume on the application topic, counted by a stream.

Every micro-batch writes its own counts per hour of producer time under its batch id,
and reading adds them up. So a message counts however late it arrives, and the stream
keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlake.functions.messages import decode_messages
from creditlake.plans.messages import DECODED_MESSAGES_CTE
from creditlake.sources.batches import read_batches, write_batch
from creditlake.sources.tables import new_output_path, table_path
from creditlake.streaming.applications import file_application_stream

VOLUME_SCHEMA = "window_start timestamp, messages bigint, valid_messages bigint"


def hourly_volume(events: DataFrame) -> DataFrame:
    """Messages and valid messages per one-hour window of producer time."""
    decoded = decode_messages(events)
    return (
        decoded.groupBy(F.date_trunc("hour", "timestamp").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("valid")).alias("valid_messages"),
        )
    )


def start_volume(
    events: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    def write_counts(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_volume(batch).coalesce(1), output_path, batch_id)  # one row per hour

    writer = events.writeStream.foreachBatch(write_counts).option("checkpointLocation", checkpoint_path)
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime=processing_time)
    )
    return writer.start()


def current_volume(spark: SparkSession, output_path: str) -> DataFrame:
    """Each hour's counts over all batches written so far."""
    return (
        read_batches(spark, output_path, VOLUME_SCHEMA)
        .groupBy("window_start")
        .agg(F.sum("messages").alias("messages"), F.sum("valid_messages").alias("valid_messages"))
    )


def application_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly application volume of the topic's records, from the streaming aggregation."""
    base = new_output_path(spark, "application_volume")
    query = start_volume(
        file_application_stream(spark, table_path(data_dir, "application_events")),
        f"{base}/windows",
        f"{base}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return current_volume(spark, f"{base}/windows")


APPLICATION_VOLUME_SQL = (
    DECODED_MESSAGES_CTE
    + """SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS window_start,
       count(*) AS messages, count(*) FILTER (WHERE reason = 'ok') AS valid_messages
FROM d GROUP BY 1"""
)

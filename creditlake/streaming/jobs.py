"""The streaming scorer as a job over a folder of topic records."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.scoring import LogisticWeights, load_logistic_weights
from creditlake.plans.messages import DECODED_MESSAGES_CTE
from creditlake.plans.scoring import fixed_model_margin_sql
from creditlake.plans.training import saved_serving_model
from creditlake.sources.tables import new_output_path, read_table, table_path
from creditlake.streaming.applications import (
    PREDICTION_SCHEMA,
    REJECT_SCHEMA,
    file_application_stream,
    merge_outputs,
    read_output,
    start_scoring,
)


def score_stream_once(
    spark: SparkSession,
    events_path: str,
    model: LogisticWeights | PipelineModel,
    output_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every message available at ``events_path`` and return all predictions so far.

    Predictions, rejects and the checkpoint live under ``output_path``; running
    again over the same output path resumes from the checkpoint, so only new
    messages are scored.
    """
    query = start_scoring(
        file_application_stream(spark, events_path, files_per_batch),
        model,
        f"{output_path}/predictions",
        f"{output_path}/rejects",
        f"{output_path}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return read_output(spark, f"{output_path}/predictions", PREDICTION_SCHEMA)


def compact_stream_scores(
    spark: SparkSession,
    events_path: str,
    model: LogisticWeights | PipelineModel,
    output_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score what has arrived since the last run, merge small output files, and count for each
    topic partition what a reader finds: every message once, as a score or a reject."""
    score_stream_once(spark, events_path, model, output_path, files_per_batch)
    merge_outputs(spark, f"{output_path}/predictions", f"{output_path}/rejects")
    scores = read_output(spark, f"{output_path}/predictions", PREDICTION_SCHEMA)
    rejects = read_output(spark, f"{output_path}/rejects", REJECT_SCHEMA)
    records = scores.select("partition", "offset", "prediction", F.lit(True).alias("scored")).unionByName(
        rejects.select("partition", "offset", F.lit(None).cast("int").alias("prediction"), F.lit(False).alias("scored"))
    )
    each_offset = records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("scored").alias("scored"),
        F.count_if(F.col("prediction") == 1).alias("predicted_defaults"),
    )
    return each_offset.groupBy("partition").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("scored").alias("scored"),
        (F.sum("records") - F.sum("scored")).alias("rejected"),
        F.sum("predicted_defaults").alias("predicted_defaults"),
    )


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application messages scored by the streaming query, read back from its sink."""
    return score_stream_once(
        spark,
        table_path(data_dir, "application_events"),
        load_logistic_weights(read_table(spark, data_dir, "model_weights"), "serving_lr"),
        new_output_path(spark, "stream_scores"),
    )


def stream_score_saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Application messages scored by the stream with the model saved at ``model_path``.

    The model is loaded and never refitted. Without a path, one is trained on the
    loan records and saved first.
    """
    return score_stream_once(
        spark,
        table_path(data_dir, "application_events"),
        saved_serving_model(spark, data_dir, model_path),
        new_output_path(spark, "stream_scores"),
    )


def _stream_scores_sql() -> str:
    margin = fixed_model_margin_sql("serving_lr", "dti_ratio / 100.0")
    return (
        DECODED_MESSAGES_CTE
        + f""", z AS (SELECT "partition", "offset", loan_id, {margin} AS margin FROM d WHERE reason = 'ok'),
p AS (SELECT *, 1.0 / (1.0 + exp(-margin)) AS p_default FROM z)
SELECT "partition", "offset", loan_id, p_default,
       CAST(CASE WHEN p_default > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       CASE WHEN p_default > 0.5 THEN 'The borrower did not repay the loan as agreed.'
            ELSE 'The borrower successfully repaid the loan as per the terms of the agreement.' END
         AS outcome
FROM p"""
    )


STREAM_SCORE_APPLICATIONS_SQL = _stream_scores_sql()

"""Batch jobs over application messages: decoding, quality counts, latest message per
loan and bound checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.messages import DOUBLE_FIELDS, INT_FIELDS, decode_messages
from creditlake.schema import FORM_BOUNDS, MESSAGE_NUMBER_FIELDS, SERVING_NUMBERS
from creditlake.sources.tables import read_table, spread

DECODED_COLUMNS = ["partition", "offset", "loan_id", *SERVING_NUMBERS, "valid"]


def decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(spread(read_table(spark, data_dir, "application_events")))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into typed fields with a validity flag; bad ones are flagged."""
    return decoded_events(spark, data_dir).select(*DECODED_COLUMNS)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per decoding outcome (ok or the first reason a message fails)."""
    return (
        decoded_events(spark, data_dir)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def latest_application_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid message per LoanID (timestamp, then partition, then offset) and the
    number of valid messages for it.

    ``max`` of a struct is a partial aggregate, so a LoanID that carries a tenth
    of all messages is folded map-side rather than sorted in one task.
    """
    valid = decoded_events(spark, data_dir).where(F.col("valid"))
    latest = valid.groupBy("loan_id").agg(
        F.max(
            F.struct("timestamp", "partition", "offset", *SERVING_NUMBERS)
        ).alias("_m"),
        F.count(F.lit(1)).alias("messages"),
    )
    return latest.select(
        "loan_id",
        F.col("_m.partition").alias("partition"),
        F.col("_m.offset").alias("offset"),
        F.col("_m.timestamp").alias("timestamp"),
        *[F.col(f"_m.{c}").alias(c) for c in SERVING_NUMBERS],
        "messages",
    )


def message_failed_rules() -> F.Column:
    """Names of message fields outside the form's inclusive bounds, in field order."""
    checks = [
        F.when(~F.col(column).between(*FORM_BOUNDS[column]), F.lit(field))
        for field, column in MESSAGE_NUMBER_FIELDS.items()
    ]
    return F.array_compact(F.array(*checks))


def validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages with the bound rules each one breaks (DTIRatio in percent)."""
    valid = decoded_events(spark, data_dir).where(F.col("valid"))
    return valid.select(
        "partition", "offset", "loan_id", message_failed_rules().alias("failed_rules")
    ).withColumn("passed", F.size("failed_rules") == 0)


# ---------------------------------------------------------------- SQL statements of results

_INT_TYPES = "('UBIGINT', 'BIGINT')"
_NUM_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _decode_cte() -> str:
    checks_missing = " OR ".join(
        f"json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') = 'NULL'" for f in MESSAGE_NUMBER_FIELDS
    )
    wrong = " OR ".join(
        [
            f"NOT (json_type(j, '$.{f}') IN {_INT_TYPES} AND "
            f"json_extract(j, '$.{f}')::HUGEINT BETWEEN -2147483648 AND 2147483647)"
            for f in INT_FIELDS
        ]
        + [f"json_type(j, '$.{f}') NOT IN {_NUM_TYPES}" for f in DOUBLE_FIELDS]
    )
    values = ", ".join(
        f"CASE WHEN reason = 'ok' THEN json_extract(j, '$.{f}')::{'INTEGER' if f in INT_FIELDS else 'DOUBLE'} END AS {c}"
        for f, c in MESSAGE_NUMBER_FIELDS.items()
    )
    return f"""
WITH t AS (
  SELECT "partition", "offset", "timestamp", "value", try(decode("value")) AS txt
  FROM application_events
), j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS j FROM t
), r AS (
  SELECT *,
    CASE WHEN "value" IS NULL THEN 'null_value'
         WHEN txt IS NULL THEN 'not_utf8'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json_object'
         WHEN json_type(j, '$.LoanID') IS DISTINCT FROM 'VARCHAR' THEN 'missing_loan_id'
         WHEN {checks_missing} THEN 'missing_field'
         WHEN {wrong} THEN 'wrong_type'
         ELSE 'ok' END AS reason
  FROM j
), d AS (
  SELECT "partition", "offset", "timestamp", reason,
         CASE WHEN reason = 'ok' THEN json_extract_string(j, '$.LoanID') END AS loan_id,
         {values}
  FROM r
)
"""


_DECODED = _decode_cte()
# Every message with its reason and decoded fields, as a WITH clause ending in table d.
DECODED_MESSAGES_CTE = _DECODED

JSON_DECODE_SQL = (
    _DECODED
    + 'SELECT "partition", "offset", loan_id, '
    + ", ".join(SERVING_NUMBERS)
    + ", reason = 'ok' AS valid FROM d"
)

MESSAGE_QUALITY_REPORT_SQL = _DECODED + "SELECT reason, count(*) AS messages FROM d GROUP BY reason"

LATEST_APPLICATION_PER_LOAN_SQL = (
    _DECODED
    + """, v AS (SELECT * FROM d WHERE reason = 'ok'), k AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY "timestamp" DESC, "partition" DESC,
                                "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY loan_id) AS messages
  FROM v
)
SELECT loan_id, "partition", "offset", "timestamp", """
    + ", ".join(SERVING_NUMBERS)
    + ", messages FROM k WHERE rn = 1"
)

VALIDATE_APPLICATIONS_SQL = (
    _DECODED
    + ", v AS (SELECT *, list_filter(["
    + ", ".join(
        f"CASE WHEN {c} BETWEEN {FORM_BOUNDS[c][0]} AND {FORM_BOUNDS[c][1]} THEN NULL ELSE '{f}' END"
        for f, c in MESSAGE_NUMBER_FIELDS.items()
    )
    + "], lambda x: x IS NOT NULL) AS failed_rules FROM d WHERE reason = 'ok') "
    + 'SELECT "partition", "offset", loan_id, failed_rules, len(failed_rules) = 0 AS passed FROM v'
)

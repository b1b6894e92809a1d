"""Profiling jobs over the loan table, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import profiling as prof
from creditlake.schema import (
    DOUBLE_NUMBERS,
    KEY,
    LABEL,
    LOAN_COLUMNS,
    SERVING_NUMBERS,
    STUDY_NUMBERS,
)
from creditlake.sources.tables import read_table

DESCRIBED_COLUMNS = SERVING_NUMBERS + [LABEL]
RATIO_FEATURES = ["dti", "pti", "loan_term", "credit_utilization"]


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_records")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric loan column."""
    return prof.describe_columns(loans(spark, data_dir), DESCRIBED_COLUMNS)


def _present_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in DOUBLE_NUMBERS else c


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({_present_sql(c)}) AS non_missing, "
    f"avg({_present_sql(c)}) AS mean, stddev_samp({_present_sql(c)}) AS stddev, "
    f"CAST(min({_present_sql(c)}) AS DOUBLE) AS min, CAST(max({_present_sql(c)}) AS DOUBLE) AS max "
    f"FROM loan_records"
    for c in DESCRIBED_COLUMNS
)


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of null values in every loan column."""
    return prof.null_fractions(loans(spark, data_dir))


NULL_FRACTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS null_fraction FROM loan_records"
    for c in LOAN_COLUMNS
)


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many loan ids occur on more than one row."""
    return prof.duplicate_key_count(loans(spark, data_dir), KEY)


DUPLICATE_KEY_COUNT_SQL = """
SELECT count(*) AS duplicate_keys
FROM (SELECT loan_id FROM loan_records GROUP BY loan_id HAVING count(*) > 1)
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value, null included."""
    return prof.class_distribution(loans(spark, data_dir), LABEL)


CLASS_DISTRIBUTION_SQL = """
SELECT default_flag, count(*) AS rows FROM loan_records GROUP BY default_flag
"""

COUNTED_TABLES = ["loan_records", "loan_csv_lines", "application_events", "form_submissions"]


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input table."""
    return prof.row_counts({t: read_table(spark, data_dir, t) for t in COUNTED_TABLES})


ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in COUNTED_TABLES
)


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass sketch medians of the five study numbers (rank error 1e-4)."""
    return prof.approximate_medians(loans(spark, data_dir), STUDY_NUMBERS, accuracy=10000)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the study ratio features dti, pti, loan term, credit utilisation."""
    features = prof.ratio_features(loans(spark, data_dir))
    return prof.pearson_matrix(features, RATIO_FEATURES)


_RATIOS_CTE = """
WITH f AS (
  SELECT dti_ratio AS dti,
         CASE WHEN income IS NULL OR income = 0 THEN NULL
              ELSE CAST(loan_amount AS DOUBLE) / income END AS pti,
         CAST(loan_term AS DOUBLE) AS loan_term,
         credit_score / 850.0 AS credit_utilization
  FROM loan_records
), c AS (
  SELECT * FROM f
  WHERE dti IS NOT NULL AND NOT isnan(dti) AND pti IS NOT NULL AND NOT isnan(pti)
    AND loan_term IS NOT NULL AND credit_utilization IS NOT NULL
)
"""

CORRELATION_MATRIX_SQL = (
    _RATIOS_CTE
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
        + (
            f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 ELSE 'NaN'::DOUBLE END AS corr FROM c"
            if a == b
            else f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
            f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) "
            f"ELSE 'NaN'::DOUBLE END AS corr FROM c"
        )
        for a in RATIO_FEATURES
        for b in RATIO_FEATURES
    )
)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and Spark SQL type of every loan column."""
    return prof.schema_rows(spark, loans(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five loan rows in a stable order over all columns."""
    return prof.first_rows(loans(spark, data_dir), 5)


PREVIEW_ROWS_SQL = (
    "SELECT * FROM loan_records ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in LOAN_COLUMNS)
    + " LIMIT 5"
)


def profile_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls, null share, NaN count and distinct values of every loan column."""
    return prof.column_profile(loans(spark, data_dir))


def _sql_type(c: str) -> str:
    if c in DOUBLE_NUMBERS:
        return "double"
    if c in SERVING_NUMBERS or c == LABEL:
        return "int"
    return "string"


PROFILE_LOANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_sql_type(c)}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"(count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) AS null_fraction, "
    + (
        f"count(*) FILTER (WHERE isnan({c})) AS nan_values, "
        f"count(DISTINCT CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} + 0.0 AS VARCHAR) END)"
        if c in DOUBLE_NUMBERS
        else f"CAST(0 AS BIGINT) AS nan_values, count(DISTINCT {c})"
    )
    + " AS distinct_values FROM loan_records"
    for c in LOAN_COLUMNS
)


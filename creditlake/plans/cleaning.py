"""Cleaning jobs over the loan table: the study's fills, deduplication and outlier bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import cleaning as clean
from creditlake.operators.spelling import conform_spellings
from creditlake.schema import (
    CATEGORY_COLUMNS,
    DOUBLE_NUMBERS,
    KEY,
    LABEL,
    LOAN_COLUMNS,
    SILVER_MEAN_FILLED,
    STUDY_NUMBERS,
)
from creditlake.sources.tables import read_table


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_records")


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in the five study numbers become each column's exact lower median."""
    return clean.fill_median(loans(spark, data_dir), STUDY_NUMBERS)


def _median_cte(columns) -> str:
    return ", ".join(f"quantile_disc({c}, 0.5) AS m_{c}" for c in columns)


def _filled_select(columns, medians_alias: str = "m") -> str:
    out = []
    for c in LOAN_COLUMNS:
        if c in columns:
            out.append(f"coalesce({c}, {medians_alias}.m_{c}) AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


FILL_MEDIAN_SQL = f"""
WITH m AS (SELECT {_median_cte(STUDY_NUMBERS)} FROM loan_records)
SELECT {_filled_select(STUDY_NUMBERS)} FROM loan_records, m
"""


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null category values become the text 'Unknown'."""
    return clean.fill_text(loans(spark, data_dir), CATEGORY_COLUMNS, "Unknown")


FILL_UNKNOWN_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}" if c in CATEGORY_COLUMNS else c for c in LOAN_COLUMNS
) + " FROM loan_records"


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-filled *_filled copies of the six silver number columns."""
    return clean.impute_mean(loans(spark, data_dir), SILVER_MEAN_FILLED)


def _mean_sql(c: str) -> str:
    if c in DOUBLE_NUMBERS:
        return f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS a_{c}"
    return f"avg({c}) AS a_{c}"


def _filled_sql(c: str) -> str:
    if c in DOUBLE_NUMBERS:
        return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN a.a_{c} ELSE {c} END AS {c}_filled"
    return f"coalesce({c}, CAST(trunc(a.a_{c}) AS INTEGER)) AS {c}_filled"


IMPUTE_MEAN_SQL = f"""
WITH a AS (SELECT {", ".join(_mean_sql(c) for c in SILVER_MEAN_FILLED)} FROM loan_records)
SELECT {", ".join(LOAN_COLUMNS)}, {", ".join(_filled_sql(c) for c in SILVER_MEAN_FILLED)}
FROM loan_records, a
"""


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loan id, the first in a full-row order, independent of partitioning."""
    return clean.dedupe_by_key(loans(spark, data_dir), KEY)


_ROW_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in LOAN_COLUMNS)

DEDUPE_BY_KEY_SQL = f"""
SELECT {", ".join(LOAN_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY {_ROW_ORDER}) AS rn
  FROM loan_records
) WHERE rn = 1
"""


def median_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop loans outside 5%–200% of each study column's median, one column after another."""
    return clean.median_band_filter(loans(spark, data_dir), STUDY_NUMBERS)


def _band_sql() -> str:
    steps = ["s0 AS (SELECT * FROM loan_records)"]
    for i, c in enumerate(STUDY_NUMBERS):
        prev = f"s{i}"
        steps.append(
            f"m{i + 1} AS (SELECT quantile_disc({c}, 0.5) AS m FROM {prev})"
        )
        steps.append(
            f"s{i + 1} AS (SELECT {prev}.* FROM {prev}, m{i + 1} "
            f"WHERE {c} IS NOT NULL AND 20 * CAST({c} AS BIGINT) >= m{i + 1}.m "
            f"AND CAST({c} AS BIGINT) <= 2 * m{i + 1}.m)"
        )
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM s{len(STUDY_NUMBERS)}"


MEDIAN_BAND_FILTER_SQL = _band_sql()


def class_filter(spark: SparkSession, data_dir: str, label_value: int = 1) -> DataFrame:
    """Loans of one label class (defaulted ones by default)."""
    return loans(spark, data_dir).where(F.col(LABEL) == F.lit(label_value))


CLASS_FILTER_SQL = "SELECT * FROM loan_records WHERE default_flag = 1"


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's cleaning: median fill, 'Unknown' categories, one row per loan."""
    return clean_loan_rows(loans(spark, data_dir))


def clean_loan_rows(df: DataFrame) -> DataFrame:
    filled = clean.fill_text(clean.fill_median(df, STUDY_NUMBERS), CATEGORY_COLUMNS, "Unknown")
    return clean.dedupe_by_key(filled, KEY)


def _clean_sql() -> str:
    filled = ", ".join(
        f"coalesce({c}, m.m_{c}) AS {c}"
        if c in STUDY_NUMBERS
        else (f"coalesce({c}, 'Unknown') AS {c}" if c in CATEGORY_COLUMNS else c)
        for c in LOAN_COLUMNS
    )
    return f"""
WITH m AS (SELECT {_median_cte(STUDY_NUMBERS)} FROM loan_records),
f AS (SELECT {filled} FROM loan_records, m)
SELECT {", ".join(LOAN_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY {_ROW_ORDER}) AS rn FROM f
) WHERE rn = 1
"""


CLEAN_LOANS_SQL = _clean_sql()


def conform_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows with one spelling for each category, free of case and space variants."""
    return conform_spellings(loans(spark, data_dir), CATEGORY_COLUMNS)


# Unicode's white space, which DuckDB's patterns can't name.
_WHITE_SPACE = (
    "[\\x09-\\x0D\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)


def _conformed_sql() -> str:
    trimmed = lambda c: f"nullif(regexp_replace({c}, '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g'), '')"
    fields = " UNION ALL ".join(f"SELECT '{c}' AS c, {trimmed(c)} AS v FROM loan_records" for c in CATEGORY_COLUMNS)
    standard = lambda c: f"(SELECT v FROM s WHERE c = '{c}' AND k = lower({trimmed('l.' + c)})) AS {c}"
    columns = [standard(c) if c in CATEGORY_COLUMNS else f"l.{c}" for c in LOAN_COLUMNS]
    return f"""
WITH f AS ({fields}), n AS (SELECT c, v, lower(v) AS k, count(*) AS n FROM f WHERE v IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT ON (c, k) c, k, v FROM n ORDER BY c, k, n DESC, v)
SELECT {", ".join(columns)} FROM loan_records l
"""


CONFORM_CATEGORIES_SQL = _conformed_sql()

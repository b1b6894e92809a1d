"""Sampling jobs: shuffles, splits, per-class samples and minority oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.keys import unit_hash
from creditlake.operators import sampling as samp
from creditlake.schema import KEY, LABEL, LOAN_COLUMNS
from creditlake.sources.tables import read_table

SPLIT_SALT = "42:"
RANDOM_SPLIT_SALT = "70:"
SAMPLE_SALT = "sample:"
OVERSAMPLE_SALT = "over:"
TUNING_FRACTIONS = {0: 0.2, 1: 0.4}


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_records")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan rows in a random order drawn from seed 42; the rows do not change."""
    return samp.seeded_shuffle(loans(spark, data_dir), 42)


SHUFFLE_ROWS_SQL = "SELECT * FROM loan_records"


def _u_sql(salt: str) -> str:
    """u(salt + loan_id) in DuckDB: first 8 hex digits of the MD5, over 2^32."""
    return f"(CAST(('0x' || substr(md5('{salt}' || loan_id), 1, 8)) AS BIGINT) / 4294967296.0)"


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 70/30 train/test split of every loan row by a hash of its loan id."""
    return samp.random_split(loans(spark, data_dir), KEY, 0.7, RANDOM_SPLIT_SALT)


RANDOM_SPLIT_SQL = (
    f"SELECT *, CASE WHEN {_u_sql(RANDOM_SPLIT_SALT)} < 0.7 THEN 'train' ELSE 'test' END AS split "
    "FROM loan_records"
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80/20 split within each label class, recombined, as the trainer uses."""
    return samp.stratified_split(loans(spark, data_dir), KEY, LABEL, 0.8, SPLIT_SALT)


STRATIFIED_SPLIT_SQL = (
    f"SELECT *, CASE WHEN {_u_sql(SPLIT_SALT)} < 0.8 THEN 'train' ELSE 'test' END AS split "
    "FROM loan_records WHERE default_flag IN (0, 1)"
)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """20% of repaid and 40% of defaulted loans, by a hash of the loan id."""
    return samp.stratified_sample(loans(spark, data_dir), KEY, LABEL, TUNING_FRACTIONS, SAMPLE_SALT)


STRATIFIED_SAMPLE_SQL = f"""
SELECT * FROM loan_records
WHERE (default_flag = 0 AND {_u_sql(SAMPLE_SALT)} < 0.2)
   OR (default_flag = 1 AND {_u_sql(SAMPLE_SALT)} < 0.4)
"""


def training_rows(df: DataFrame) -> DataFrame:
    """Labelled rows on the training side of the 80/20 key split."""
    return df.where(F.col(LABEL).isin(0, 1) & (unit_hash(SPLIT_SALT, KEY) < F.lit(0.8)))


def test_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isin(0, 1) & (unit_hash(SPLIT_SALT, KEY) >= F.lit(0.8)))


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with minority-class loans repeated up to about the majority's count."""
    return samp.oversample_minority(training_rows(loans(spark, data_dir)), KEY, LABEL, OVERSAMPLE_SALT)


OVERSAMPLE_MINORITY_SQL = f"""
WITH t AS (
  SELECT * FROM loan_records WHERE default_flag IN (0, 1) AND {_u_sql(SPLIT_SALT)} < 0.8
), c AS (
  SELECT count(*) FILTER (WHERE default_flag = 0) AS n0,
         count(*) FILTER (WHERE default_flag = 1) AS n1 FROM t
), r AS (
  SELECT CASE WHEN n1 <= n0 THEN 1 ELSE 0 END AS minority,
         CASE WHEN n1 <= n0 THEN n0::DOUBLE / n1 ELSE n1::DOUBLE / n0 END AS ratio
  FROM c WHERE n0 > 0 AND n1 > 0
), k AS (
  SELECT t.*, CASE WHEN t.default_flag = r.minority
                   THEN CAST(floor(r.ratio) AS BIGINT)
                        + CASE WHEN {_u_sql(OVERSAMPLE_SALT)} < r.ratio - floor(r.ratio) THEN 1 ELSE 0 END
                   ELSE 1 END AS copies
  FROM t CROSS JOIN r
)
SELECT {", ".join(LOAN_COLUMNS)}, CAST(g.copy AS INTEGER) AS copy
FROM k, LATERAL (SELECT unnest(range(1, k.copies + 1)) AS copy) g
"""

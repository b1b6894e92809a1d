"""Profiles of a table: counts, nulls, quantiles, correlations and schema.

Each profile is one or two aggregation passes whose partial aggregates are
combined map-side, so a hot key or value never lands whole on one task; the
long-form result has one row per column or per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions.ratios import credit_utilization, payment_to_income
from creditlake.operators.selection import ACCURACY, values_at_shares

FLOATING = (T.DoubleType, T.FloatType)


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, FLOATING)


def _present(df: DataFrame, column: str) -> Column:
    """The value, or null when it is NaN."""
    c = F.col(column)
    if _is_floating(df, column):
        return F.when(~F.isnan(c), c)
    return c


def _stack(pairs: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> Column:
    """A generator of one row per (label, values...) pair, as SQL ``stack`` would."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias(names[0]),
                    *[v.alias(n) for v, n in zip(values, names[1:])],
                )
                for label, values in pairs
            ]
        )
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count of present values, mean, sample standard deviation, min and max per column.

    Null and NaN are missing. One aggregation pass.
    """
    aggs = []
    for c in columns:
        v = _present(df, c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    pairs = [
        (
            c,
            [
                F.col(f"{c}__n"),
                F.col(f"{c}__mean"),
                F.col(f"{c}__sd"),
                F.col(f"{c}__min"),
                F.col(f"{c}__max"),
            ],
        )
        for c in columns
    ]
    return wide.select(
        _stack(pairs, ["column_name", "non_missing", "mean", "stddev", "min", "max"])
    )


def null_fractions(df: DataFrame) -> DataFrame:
    """Share of rows where each column is null (NaN and empty strings are values)."""
    aggs = [F.avg(F.col(c).isNull().cast("double")).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    pairs = [(c, [F.coalesce(F.col(c), F.lit(0.0))]) for c in df.columns]
    return wide.select(_stack(pairs, ["column_name", "null_fraction"]))


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """Number of distinct keys held by two or more rows."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("duplicate_keys"))


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value, null included as its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows")
        )
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approximate_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Median of each column from one pass of a quantile sketch.

    The returned value is an observed value whose rank is within n/accuracy of
    the middle; sketches merge map-side, so memory does not grow with the rows.
    """
    aggs = [F.percentile_approx(F.col(c), 0.5, accuracy).alias(c) for c in columns]
    wide = df.agg(*aggs)
    pairs = [(c, [F.col(c).cast("double")]) for c in columns]
    return wide.select(_stack(pairs, ["column_name", "median"]))


def exact_lower_medians(df: DataFrame, columns: Sequence[str], accuracy: int = ACCURACY) -> dict[str, object]:
    """Exact lower median (the ⌈n/2⌉-th smallest non-null value) of each column; None without values."""
    if not columns:
        return {}
    medians = {c: value for c, (value,) in values_at_shares(df, columns, [(1, 2)], accuracy).items()}
    return {c: v if v is None or _is_floating(df, c) else int(v) for c, v in medians.items()}


def pearson_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of feature columns.

    Rows with any null or NaN feature are left out. One aggregation pass of
    sample covariances and deviations; a constant feature gives NaN instead of
    an error.
    """
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    rows = df.where(complete)
    aggs = [F.stddev_samp(F.col(f)).alias(f"sd__{f}") for f in features]
    for i, a in enumerate(features):
        for b in features[i + 1 :]:
            aggs.append(F.covar_samp(F.col(a), F.col(b)).alias(f"cov__{a}__{b}"))
    wide = rows.agg(*aggs)
    nan = F.lit(float("nan"))
    pairs = []
    for a in features:
        for b in features:
            sd_a, sd_b = F.col(f"sd__{a}"), F.col(f"sd__{b}")
            if a == b:
                value = F.when(sd_a.isNull(), F.lit(None)).when(sd_a > 0, F.lit(1.0)).otherwise(nan)
            else:
                cov = F.col(f"cov__{a}__{b}") if f"cov__{a}__{b}" in wide.columns else None
                if cov is None:
                    cov = F.col(f"cov__{b}__{a}")
                value = (
                    F.when(sd_a.isNull() | sd_b.isNull(), F.lit(None))
                    .when((sd_a > 0) & (sd_b > 0), cov / (sd_a * sd_b))
                    .otherwise(nan)
                )
            pairs.append((a, [F.lit(b), value.cast("double")]))
    return wide.select(_stack(pairs, ["feature_a", "feature_b", "corr"]))


def ratio_features(df: DataFrame) -> DataFrame:
    """The study's ratio features dti, pti, loan_term and credit_utilization."""
    return df.select(
        F.col("dti_ratio").cast("double").alias("dti"),
        payment_to_income().alias("pti"),
        F.col("loan_term").cast("double").alias("loan_term"),
        credit_utilization().alias("credit_utilization"),
    )


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Position from 1, name and Spark SQL type name of each column."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """The n rows that sort first over all columns (ascending, nulls first).

    Spark plans this as a per-partition top-n followed by one small merge.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def _value_text(df: DataFrame, column: str) -> Column:
    """A text form of a value that is equal exactly when the values are equal.

    NaN becomes one value; -0.0 and 0.0 are the same value.
    """
    c = F.col(column)
    if _is_floating(df, column):
        return F.when(F.isnan(c), F.lit("NaN")).otherwise((c + F.lit(0.0)).cast("string"))
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Type, null count and share, NaN count and distinct non-null values per column.

    Columns are unpivoted into (column, value) pairs and counted per value with
    map-side partial aggregation, so a frequent value costs one row per task;
    a second small aggregation folds the value counts into one row per column.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pairs = []
    for c in df.columns:
        nan_flag = F.isnan(F.col(c)) if _is_floating(df, c) else F.lit(False)
        pairs.append((c, [_value_text(df, c), nan_flag]))
    stacked = df.select(_stack(pairs, ["column_name", "value", "is_nan"]))
    per_value = stacked.groupBy("column_name", "value", "is_nan").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("is_nan"), F.col("n")).otherwise(0)).alias("nan_values"),
        F.count("value").alias("distinct_values"),
    )
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return per_column.select(
        "column_name",
        type_map[F.col("column_name")].alias("data_type"),
        F.col("nulls").cast("bigint").alias("nulls"),
        (F.col("nulls") / F.col("total")).alias("null_fraction"),
        F.col("nan_values").cast("bigint").alias("nan_values"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
    )

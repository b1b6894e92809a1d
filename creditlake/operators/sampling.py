"""Reproducible splits, samples, oversampling and shuffling keyed by the loan id.

All draws come from ``unit_hash(salt, key)``, so results do not depend on
partitioning or row order and every repeat of a loan lands on the same side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.keys import unit_hash
from creditlake.sources.tables import spread

# Above this many copies per minority row, copies are spread by a shuffle.
SPREAD_COPIES_ABOVE = 64


def split_column(key: str, salt: str, train_fraction: float) -> F.Column:
    """'train' when u(salt + key) < train_fraction, else 'test'."""
    return F.when(unit_hash(salt, key) < F.lit(train_fraction), F.lit("train")).otherwise(
        F.lit("test")
    )


def random_split(df: DataFrame, key: str, train_fraction: float, salt: str) -> DataFrame:
    """Add ``split``; a loan is on exactly one side."""
    return df.withColumn("split", split_column(key, salt, train_fraction))


def binary_labelled(df: DataFrame, label: str) -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.where(F.col(label).isin(0, 1))


def stratified_split(
    df: DataFrame, key: str, label: str, train_fraction: float, salt: str
) -> DataFrame:
    """Split each label class by the same key draw and recombine, in one pass.

    Per-row draws give each class about ``train_fraction`` of its rows without
    filtering and unioning the classes separately.
    """
    return random_split(binary_labelled(df, label), key, train_fraction, salt)


def stratified_sample(
    df: DataFrame, key: str, label: str, fractions: Mapping[int, float], salt: str
) -> DataFrame:
    """Keep a row when u(salt + key) is below its label's fraction; other labels drop."""
    fraction = None
    for value, f in fractions.items():
        cond = F.col(label) == F.lit(value)
        fraction = F.when(cond, F.lit(float(f))) if fraction is None else fraction.when(
            cond, F.lit(float(f))
        )
    return df.where(fraction.isNotNull() & (unit_hash(salt, key) < fraction))


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label, looked up by label (never by position in the result)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def oversample_minority(
    df: DataFrame, key: str, label: str, salt: str = "over:"
) -> DataFrame:
    """Repeat minority-class rows up to about the majority's count; add ``copy`` from 1.

    With r = majority/minority, each minority row appears ⌊r⌋ times plus once
    more when u(salt + key) < r − ⌊r⌋; majority rows appear once. The minority
    is the smaller class, label 1 on a tie. Copies come from ``explode`` of a
    per-row sequence, so no row moves between tasks.
    """
    counts = class_counts(df, label)
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n0 == 0 or n1 == 0:
        return df.withColumn("copy", F.lit(1))
    minority, majority = (1, n0) if n1 <= n0 else (0, n1)
    ratio = majority / (n1 if minority == 1 else n0)
    whole = int(ratio)
    extra = ratio - whole
    copies = F.when(
        F.col(label) == F.lit(minority),
        F.lit(whole) + F.when(unit_hash(salt, key) < F.lit(extra), 1).otherwise(0),
    ).otherwise(F.lit(1))
    out = df.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    if whole > SPREAD_COPIES_ABOVE:
        # A small minority repeated many times would leave all copies in the
        # few tasks that hold it; hash-spread them across the cluster instead.
        out = out.repartition(F.col(key), F.col("copy"))
    return out


# Rows of one partition in a fixed layout, and the fewest partitions.
FIXED_PARTITION_ROWS, FEWEST_PARTITIONS = 100_000, 8
# Rows of one partition that a model is fitted on, at most.
FITTED_PARTITION_ROWS = 250_000


def in_fixed_partitions(df: DataFrame, key: str) -> DataFrame:
    """The same rows in the same partitions and order on any number of cores.

    MLlib draws each tree's rows by partition, so a forest only gives the same result
    everywhere if the partitions depend on nothing but the rows. ``key`` is unique.
    """
    partitions = max(FEWEST_PARTITIONS, df.count() // FIXED_PARTITION_ROWS)
    return df.repartition(partitions, key).sortWithinPartitions(key)


def in_bounded_partitions(df: DataFrame, rows: int = FITTED_PARTITION_ROWS) -> DataFrame:
    """``df`` in partitions of about ``rows`` rows at most, unchanged if it has enough of them.

    A fit keeps several times the size of its rows and reads it partition by partition, so
    a task's share must not grow with the table.
    """
    return spread(df, max(1, -(-df.count() // rows)))


def seeded_shuffle(df: DataFrame, seed: int) -> DataFrame:
    """Rows in a random order drawn from ``seed``; the rows themselves do not change.

    The sort key is a seeded hash of the whole row, so the order is the same
    however the input is partitioned. Spark range-partitions the sort.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))

"""Edge cases of the operators on small tables built here, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from creditlake.functions import vectors as vec
from creditlake.functions.keys import unit_hash
from creditlake.functions.scoring import above_threshold, at_least_threshold
from creditlake.operators import  profiling, sampling


def test_lower_median_of_even_count(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (8,), (None,)], "x int")
    assert profiling.exact_lower_medians(df, ["x"]) == {"x": 2}


def test_lower_median_matches_brute_force_with_repeats(spark):
    values = [7, 7, 7, 3, 3, 9, 1, 1, 1, 1, 5, 100000, -4]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 3, "x int").repartition(5)
    ordered = sorted(values)
    expected = ordered[math.ceil(len(values) / 2) - 1]
    assert profiling.exact_lower_medians(df, ["x"], accuracy=10) == {"x": expected}


def test_duplicate_keys_count_keys_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "loan_id string")
    assert profiling.duplicate_key_count(df, "loan_id").collect()[0][0] == 1


def test_thresholds(spark):
    df = spark.createDataFrame([(0.5,), (0.49,), (None,)], "p double")
    single = [r[0] for r in df.select(above_threshold(F.col("p"))).collect()]
    ensemble = [r[0] for r in df.select(at_least_threshold(F.col("p"))).collect()]
    assert single == [0, 0, None] and ensemble == [1, 0, None]


def test_distances_of_literal_vectors(spark):
    df = spark.range(1).select(
        vec.literal_array([29, 50, 35]).alias("a"), vec.literal_array([4, 5, 6]).alias("b")
    )
    r = df.select(
        vec.cosine_similarity(F.col("a"), F.col("b")),
        vec.euclidean_distance(F.col("a"), F.col("b")),
        vec.manhattan_distance(F.col("a"), F.col("b")),
        vec.minkowski_distance(F.col("a"), F.col("b"), 3),
    ).collect()[0]
    assert [round(x, 6) for x in r] == [0.971425, 59.084685, 99.0, 50.805487]


def test_zero_norm_cosine_is_null(spark):
    df = spark.range(1).select(
        vec.literal_array([0, 0]).alias("a"), vec.literal_array([1, 2]).alias("b")
    )
    assert df.select(vec.cosine_similarity(F.col("a"), F.col("b"))).collect()[0][0] is None


def test_unit_hash_matches_md5_definition(spark):
    import hashlib

    keys = ["ABC123", "", "Ünïcode-ключ", "x" * 300]
    got = [
        r[0]
        for r in spark.createDataFrame([(k,) for k in keys], "k string")
        .select(unit_hash("42:", "k"))
        .collect()
    ]
    want = [int(hashlib.md5(("42:" + k).encode()).hexdigest()[:8], 16) / 2**32 for k in keys]
    assert got == want


def test_oversample_counts_and_copies(spark):
    rows = [(f"n{i}", 0) for i in range(30)] + [(f"d{i}", 1) for i in range(7)]
    df = spark.createDataFrame(rows, "loan_id string, default_flag int")
    out = sampling.oversample_minority(df, "loan_id", "default_flag").collect()
    ratio = 30 / 7
    extra = {
        r[0]: r[1]
        for r in df.select("loan_id", unit_hash("over:", "loan_id")).collect()
    }
    want_minority = sum(int(ratio) + (extra[f"d{i}"] < ratio - int(ratio)) for i in range(7))
    assert sum(1 for r in out if r["default_flag"] == 1) == want_minority
    assert sum(1 for r in out if r["default_flag"] == 0) == 30
    copies = sorted(r["copy"] for r in out if r["loan_id"] == "d0")
    assert copies == list(range(1, len(copies) + 1))


def test_stratified_sample_drops_unlisted_labels(spark):
    df = spark.createDataFrame([("a", 0), ("b", None), ("c", 2)], "loan_id string, y int")
    got = sampling.stratified_sample(df, "loan_id", "y", {0: 1.0}, "s:").collect()
    assert [r["loan_id"] for r in got] == ["a"]


def test_heavily_repeated_minority_is_spread(spark):
    rows = [(f"n{i}", 0) for i in range(700)] + [("d0", 1), ("d1", 1)]
    df = spark.createDataFrame(rows, "loan_id string, default_flag int").coalesce(1)
    out = sampling.oversample_minority(df, "loan_id", "default_flag")
    assert out.where(F.col("default_flag") == 1).count() >= 700
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(loan_id" in plan


def test_repeat_flags_match_brute_force_across_buckets(spark):
    import datetime as dt

    from creditlake.plans.reports import flag_repeats

    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    # Submissions made up for the test: one hot session with many identical inputs across
    # bucket edges, ties in time, and a second key that never repeats within the gap.
    offsets = [0, 5, 59, 60, 61, 121, 179, 179, 400, 459, 460, 1000]
    rows = [(i, "hot", 1, base + dt.timedelta(seconds=s)) for i, s in enumerate(offsets)]
    rows += [(100 + i, "cold", 1, base + dt.timedelta(seconds=s)) for i, s in enumerate([0, 61, 200])]
    rows += [(200, "hot", 2, base + dt.timedelta(seconds=5))]
    df = spark.createDataFrame(rows, "id long, session string, amount int, t timestamp").repartition(3)
    got = {
        r["id"]: (r["previous_at"], r["is_repeat"])
        for r in flag_repeats(df, ["session", "amount"], "t", "id", 60).collect()
    }
    want = {}
    for i, session, amount, t in rows:
        earlier = [
            (t2, i2) for i2, s2, a2, t2 in rows if (s2, a2) == (session, amount) and (t2, i2) < (t, i)
        ]
        prev = max(earlier)[0] if earlier else None
        want[i] = (prev, prev is not None and (t - prev).total_seconds() <= 60)
    assert got == want

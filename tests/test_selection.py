"""Exact ranks without a sort, and what is built on them."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from creditlake.operators import profiling
from creditlake.operators.spelling import conform_spellings
from creditlake.plans.monitoring import banded_outcomes, drift
from creditlake.schema import STUDY_NUMBERS
from creditlake.sources.tables import read_table

TENTHS = [(k, 10) for k in range(11)]


def test_medians_equal_sparks_own(spark, sf001):
    df = read_table(spark, sf001, "loan_records")
    own = df.agg(*[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").alias(c) for c in STUDY_NUMBERS]).first()
    assert profiling.exact_lower_medians(df, STUDY_NUMBERS) == own.asDict()


def test_bands_with_many_ties(spark):
    rng = random.Random(2)
    for size, values in ((1, [0.5]), (3, [0.1, 0.2, 0.3]), (997, [0.1, 0.1, 0.1, 0.2, 0.5, 0.9])):
        rows = [(rng.choice(values), rng.randrange(2)) for _ in range(size)]
        found = banded_outcomes(spark.createDataFrame(rows, "p double, y int").repartition(3), "p", "y")
        bands = {r["band"]: r for r in found.collect()}
        want = {}
        for p, y in rows:
            higher = sum(q > p for q, _ in rows)
            want.setdefault(1 + 10 * higher // size, []).append(y)
        assert {b: (r["loans"], r["defaults"]) for b, r in bands.items()} == {b: (len(y), sum(y)) for b, y in want.items()}
        last = bands[max(bands)]
        assert last["captured"] == (1.0 if any(y for _, y in rows) else None)
    assert banded_outcomes(spark.createDataFrame([], "p double, y int"), "p", "y").collect() == []


def test_drift_of_equal_shifted_and_missing_values(spark):
    loans = spark.createDataFrame([(float(i), i % 2) for i in range(100)], "x double, y int")
    same = drift(loans, loans, ["x", "y"]).collect()
    assert [r["psi"] for r in same] == [0.0] * 13 and sum(r["loans"] for r in same) == 200
    moved = drift(loans, loans.select(F.col("x") + 95, F.lit(None).alias("y")).toDF("x", "y"), ["x", "y"]).collect()
    assert moved[0]["psi"] > 3 and moved[9]["applications"] == 100 and moved[-1]["psi"] is None
    nothing = drift(loans.limit(0), loans, ["x"]).collect()
    assert [tuple(r) for r in nothing] == [("x", 1, None, 0, 100, None)]


def test_one_spelling_for_each_category(spark):
    texts = ["PhD", "phd", "PhD ", "　PHD\x85", "été", "ÉTÉ", " ", "", None, "a  b", "A b", "b", "B"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, c string, other string")
    first = conform_spellings(df, ["c"])
    got = [r["c"] for r in first.orderBy("id").collect()]
    assert got == ["PhD"] * 4 + ["ÉTÉ"] * 2 + [None] * 3 + ["a  b", "A b", "B", "B"]
    assert [r["c"] for r in conform_spellings(first, ["c"]).orderBy("id").collect()] == got
    assert first.columns == df.columns

"""Queries without a SQL statement, checked by brute force, round trips and laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from creditlake.plans import features, messages, profiling, reports
from creditlake.schema import LOAN_COLUMNS, STUDY_NUMBERS
from creditlake.sources.tables import read_table


def test_sketch_medians_are_within_rank_error(spark, sf001):
    loans = read_table(spark, sf001, "loan_records").toPandas()
    got = {r["column_name"]: r["median"] for r in profiling.column_quantiles(spark, sf001).collect()}
    for c in STUDY_NUMBERS:
        values = np.sort(loans[c].dropna().to_numpy())
        n = len(values)
        m = got[c]
        assert m in set(values.tolist())
        assert (values < m).sum() <= math.ceil(0.55 * n)
        assert (values <= m).sum() >= math.floor(0.45 * n)


def test_schema_report_lists_every_column(spark, sf001):
    rows = profiling.schema_report(spark, sf001).collect()
    assert [r["column_name"] for r in rows] == LOAN_COLUMNS
    assert [r["position"] for r in rows] == list(range(1, 19))
    types = {r["column_name"]: r["data_type"] for r in rows}
    assert types["loan_id"] == "string" and types["age"] == "int" and types["dti_ratio"] == "double"


def test_prune_correlated_matches_brute_force(spark, sf001):
    loans = read_table(spark, sf001, "loan_records").toPandas()
    frame = {
        "dti": loans["dti_ratio"].astype(float),
        "pti": loans["loan_amount"] / loans["income"].where(loans["income"] != 0),
        "credit_utilization": loans["credit_score"] / 850.0,
        "loan_term": loans["loan_term"].astype(float),
    }
    names = ["dti", "pti", "credit_utilization", "loan_term"]
    data = np.column_stack([frame[n].to_numpy(dtype=float) for n in names])
    data = data[~np.isnan(data).any(axis=1)]
    corr = np.corrcoef(data, rowvar=False)
    kept, want = [], {}
    for j, name in enumerate(names):
        cause = next((k for k in kept if abs(corr[names.index(k), j]) > 0.85), None)
        if cause is None:
            kept.append(name)
        want[name] = (cause is None, cause)
    got = {r["feature"]: (r["kept"], r["dropped_for"]) for r in features.prune_correlated(spark, sf001).collect()}
    assert got == want


def test_study_features_laws(spark, sf001):
    frame, layout = features.study_frame(read_table(spark, sf001, "loan_records"))
    rows = frame.collect()
    ids = [r["loan_id"] for r in rows]
    assert len(ids) == len(set(ids))
    width = sum(w for _, w in layout.widths)
    for r in rows:
        if r["raw_features"] is not None:
            assert len(r["raw_features"]) == width
            assert r["raw_features"][0] == pytest.approx(r["dti"])
            assert r["raw_features"][2] == pytest.approx(r["credit_utilization"])
    distinct = read_table(spark, sf001, "loan_records").select("loan_id").distinct().count()
    assert 0 < len(ids) <= distinct


def test_stream_rejects_are_the_invalid_messages(spark, sf001):
    rejects = reports.stream_rejects(spark, sf001)
    invalid = messages.decoded_events(spark, sf001).where(~F.col("valid"))
    got = sorted((r["partition"], r["offset"], r["reason"]) for r in rejects.collect())
    want = sorted((r["partition"], r["offset"], r["reason"]) for r in invalid.collect())
    assert got == want

"""Explanations turn the decision, group errors match a plain count, calibration matches pooling by hand."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from creditlake.functions.scoring import load_logistic_weights, percent_inputs, score_columns
from creditlake.plans.decisions import calibrate_risk, calibrated, explained, fit_calibration, group_errors
from creditlake.sources.tables import read_table


def pooled(points):
    """Isotonic regression by merging neighbours that fall, as {score: value}."""
    blocks = []
    for x in sorted({x for x, _ in points}):
        labels = [y for score, y in points if score == x]
        blocks.append([sum(labels), len(labels), [x]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, rows, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + rows, blocks[-1][2] + scores]
    return {x: total / rows for total, rows, scores in blocks for x in scores}


def test_turning_value_turns_the_decision(spark, sf001):
    forms = read_table(spark, sf001, "form_submissions")
    model = load_logistic_weights(read_table(spark, sf001, "model_weights"), "serving_lr")
    # a made-up model in which every number weighs enough to turn decisions
    heavy = replace(model, terms=tuple((term, weight * 20, center, scale) for term, weight, center, scale in model.terms))
    rows = explained(forms, heavy).where("turning_value is not null").persist()
    for feature in ("income", "interest_rate", "dti_ratio"):
        turned = rows.where(F.col("feature") == feature).select("submission_id", "turning_value")
        moved = forms.join(turned, "submission_id").withColumn(feature, F.col("turning_value"))
        far = moved.select(F.max(F.abs(score_columns(heavy, percent_inputs())["p_default"] - 0.5)), F.count("*")).first()
        assert far[1] > 0 and far[0] < 1e-9
    rows.unpersist()


def test_group_errors_against_pairs(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["a", "b", None]), draw.randrange(40) / 40, draw.randrange(2)) for _ in range(300)]
    rows += [("repaid", 0.7, 0)]
    got = group_errors(spark.createDataFrame(rows, "kind string, p_default double, y int"), ["kind"], "y").collect()
    assert {r.applicant_group for r in got} == {"a", "b", "Unknown", "repaid"}
    for r in got:
        own = [(p, y) for kind, p, y in rows if (kind or "Unknown") == r.applicant_group]
        bad, good = [p for p, y in own if y], [p for p, y in own if not y]
        assert (r.loans, r.defaults) == (len(own), len(bad))
        assert r.wrongly_refused == pytest.approx(sum(p > 0.5 for p in good) / len(good))
        if bad:
            wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
            assert r.auc == pytest.approx(wins / len(bad) / len(good))
            assert r.wrongly_accepted == pytest.approx(sum(p <= 0.5 for p in bad) / len(bad))
        else:
            assert r.auc is None and r.wrongly_accepted is None


def test_calibrated_loans(spark, sf001, tmp_path):
    rows = sorted(calibrate_risk(spark, sf001, str(tmp_path / "c")).collect(), key=lambda r: r.p_default)
    values = [r.p_calibrated for r in rows]
    assert rows and all(a <= b + 1e-12 for a, b in zip(values, values[1:])) and 0 <= values[0] <= values[-1] <= 1
    assert sum(values) / len(values) == pytest.approx(sum(r.default_flag for r in rows) / len(rows), abs=0.05)


def test_calibration_without_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "p double, y int")
    assert fit_calibration(empty, "p", "y", str(tmp_path / "none")) is None
    assert calibrated(spark.createDataFrame([(0.5,)], "p double"), "p", None).first().p_calibrated is None

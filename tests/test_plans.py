"""Physical plans: filters and projections reach the scan, no Python runs per row,
and no job funnels rows through a single-partition window or a cross join."""

from __future__ import annotations

import pytest

from creditlake.plans import cleaning, features, messages, profiling, reports, sampling, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [
    profiling.describe_columns,
    profiling.null_fractions,
    profiling.duplicate_key_count,
    profiling.profile_loans,
    profiling.preview_rows,
    cleaning.dedupe_by_key,
    cleaning.class_filter,
    cleaning.fill_unknown,
    features.index_categories,
    features.one_hot_encode,
    features.cosine_similarity,
    sampling.random_split,
    sampling.shuffle_rows,
    sampling.oversample_minority,
    scoring.score_batch,
    scoring.confusion_counts,
    scoring.score_applications,
    scoring.join_predictions,
    scoring.ensemble_average,
    messages.json_decode,
    messages.latest_application_per_loan,
    messages.message_quality_report,
    reports.default_rate_by_category,
    reports.category_drift,
    reports.form_double_submissions,
    reports.daily_form_scores,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cross_join(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_label_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(cleaning.class_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(default_flag), EqualTo(default_flag,1)]" in plan


def test_projection_reads_only_needed_columns(spark, sf001):
    plan = _plan(features.payment_to_income(spark, sf001))
    assert "ReadSchema: struct<loan_id:string,income:int,loan_amount:int>" in plan


def test_band_filter_bounds_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(cleaning.median_band_filter(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(age," in plan and "LessThanOrEqual(months_employed," in plan


def test_dedupe_aggregates_partially_before_the_shuffle(spark, sf001):
    plan = _plan(cleaning.dedupe_by_key(spark, sf001))
    assert "partial_min" in plan


def test_double_submission_windows_are_bucketed(spark, sf001):
    plan = _plan(reports.form_double_submissions(spark, sf001))
    assert "_bucket" in plan and "Window [lag(submitted_at" in plan

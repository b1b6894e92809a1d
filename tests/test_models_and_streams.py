"""Learned jobs checked by held-out accuracy and laws, and the stream checked against batch."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from creditlake.functions.scoring import load_logistic_weights
from creditlake.plans import features, messages, sampling, training
from creditlake.schema import SERVING_NUMBERS
from creditlake.sources.batches import finished_folders, merge_batches, read_batches, write_batch
from creditlake.sources.tables import read_table, spread, table_path
from creditlake.streaming import applications
from creditlake.streaming import jobs as stream_jobs
from creditlake.streaming.applications import (
    PREDICTION_SCHEMA,
    REJECT_SCHEMA,
    file_application_stream,
    read_output,
    start_scoring,
)


def _expected_test_rows(spark, data_dir):
    return sampling.test_rows(read_table(spark, data_dir, "loan_records")).count()


def test_balanced_logistic_predicts_both_classes(spark, sf001):
    out = training.train_balanced_logistic(spark, sf001)
    assert {r[0] for r in out.select("prediction").distinct().collect()} == {0, 1}


def test_splits_are_disjoint_and_complete(spark, sf001):
    split = sampling.stratified_split(spark, sf001)
    sides = split.groupBy("loan_id").agg(F.countDistinct("split").alias("n"))
    assert sides.where(F.col("n") > 1).count() == 0
    labelled = read_table(spark, sf001, "loan_records").where(F.col("default_flag").isin(0, 1))
    assert split.count() == labelled.count()
    again = sampling.stratified_split(spark, sf001).repartition(3)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, split.collect()))


def test_compare_models_laws(spark, sf001):
    rows = {r["model"]: r for r in training.compare_models(spark, sf001).collect()}
    assert set(rows) == {"logistic", "decision_tree", "random_forest", "gbt"}
    for r in rows.values():
        for m in ("auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"):
            assert 0 <= r[m] <= 1
        assert r["weighted_recall"] == pytest.approx(r["accuracy"])
    ranked = sorted(rows.values(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4]
    assert all(a["auc"] >= b["auc"] for a, b in zip(ranked, ranked[1:]))
    assert rows["logistic"]["auc"] >= 0.65


def test_cross_validate_laws(spark, sf001):
    rows = {r["model"]: r for r in training.cross_validate(spark, sf001).collect()}
    assert set(rows) == {"logistic", "random_forest", "gbt"}
    for r in rows.values():
        assert len(r["fold_aucs"]) == 5
        assert r["mean_auc"] == pytest.approx(sum(r["fold_aucs"]) / 5)
    assert rows["logistic"]["mean_auc"] >= 0.65


def test_tune_holdout_chooses_one(spark, sf001):
    rows = training.tune_holdout(spark, sf001).collect()
    assert len(rows) == 4 and sum(r["chosen"] for r in rows) == 1
    best = max(rows, key=lambda r: (r["validation_auc"], -r["num_trees"], -r["max_depth"]))
    assert best["chosen"]


def test_train_and_save_reports_metrics(spark, sf001):
    metrics = {r["metric"]: r["value"] for r in training.train_and_save(spark, sf001).collect()}
    assert metrics["auc"] >= 0.65
    assert metrics["weighted_recall"] == pytest.approx(metrics["accuracy"])
    assert metrics["n_test"] == _expected_test_rows(spark, sf001)


def test_model_roundtrip_scores_identically(spark, sf001):
    out = training.model_roundtrip(spark, sf001)
    assert out.count() == _expected_test_rows(spark, sf001)
    assert out.where(F.col("p_before") != F.col("p_after")).count() == 0


def test_score_new_loans_covers_every_accepted_line(spark, sf001):
    out = training.score_new_loans(spark, sf001)
    assert out.where(F.col("p_default").isNull()).count() == 0
    labelled = out.join(
        read_table(spark, sf001, "loan_csv_lines").select("file_name", "line_no"),
        ["file_name", "line_no"],
    )
    assert labelled.count() == out.count()


def test_importances_sum_to_one(spark, sf001):
    rows = features.feature_importances(spark, sf001).collect()
    assert len(rows) == 11 and all(r["importance"] >= 0 for r in rows)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-9)


def test_selected_features_match_kept(spark, sf001):
    frame = features.study_features(spark, sf001)
    selected = features.select_by_importance(spark, sf001)
    assert selected.count() == frame.count()
    row = selected.where(F.col("features").isNotNull()).first()
    assert len(row["kept"]) >= 1 and len(row["features"]) >= len(row["kept"])


def test_stream_equals_batch_and_restarts_cleanly(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    shutil.copy(table_path(sf0001, "application_events"), os.path.join(source, "part-0.parquet"))
    out = os.path.join(scratch, "out")
    weights = load_logistic_weights(read_table(spark, sf0001, "model_weights"), "serving_lr")

    first = stream_jobs.score_stream_once(spark, source, weights, out)
    valid = messages.json_decode(spark, sf0001).where(F.col("valid"))
    assert first.count() == valid.count()
    keys = sorted((r["partition"], r["offset"]) for r in first.select("partition", "offset").collect())
    assert keys == sorted((r["partition"], r["offset"]) for r in valid.collect())

    again = stream_jobs.score_stream_once(spark, source, weights, out)
    assert again.count() == first.count()

    events = read_table(spark, sf0001, "application_events")
    later = events.withColumn("offset", F.col("offset") + F.lit(10_000_000))
    later.write.parquet(os.path.join(scratch, "later"))
    for name in os.listdir(os.path.join(scratch, "later")):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(scratch, "later", name), os.path.join(source, f"next-{name}"))
    grown = stream_jobs.score_stream_once(spark, source, weights, out)
    assert grown.count() == 2 * first.count()
    assert grown.select("partition", "offset").distinct().count() == grown.count()
    rejects = read_output(spark, os.path.join(out, "rejects"), REJECT_SCHEMA)
    assert rejects.count() == 2 * (events.count() - valid.count())


def test_stream_uses_serving_scores(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="stream-score-")
    model = load_logistic_weights(read_table(spark, sf0001, "model_weights"), "serving_lr")
    query = start_scoring(
        file_application_stream(spark, table_path(sf0001, "application_events")),
        model,
        f"{scratch}/p",
        f"{scratch}/r",
        f"{scratch}/c",
        available_now=True,
    )
    query.awaitTermination()
    scored = read_output(spark, f"{scratch}/p", PREDICTION_SCHEMA)
    assert scored.where(F.col("p_default").isNull()).count() == 0
    bad = scored.where(
        ((F.col("p_default") > 0.5) & (F.col("prediction") != 1))
        | ((F.col("p_default") <= 0.5) & (F.col("prediction") != 0))
    )
    assert bad.count() == 0


def test_volume_counts_every_message_however_late(spark, sf0001, tmp_path):
    from creditlake.streaming.volume import current_volume, start_volume

    events = read_table(spark, sf0001, "application_events")
    # newest first, so that most rows of the later deliveries are far behind
    days = F.dayofmonth("timestamp")
    for part in (days > 20, (days > 10) & (days <= 20), days <= 10):
        events.where(part).write.mode("append").parquet(str(tmp_path / "source"))
        start_volume(
            file_application_stream(spark, str(tmp_path / "source")), str(tmp_path / "windows"), str(tmp_path / "checkpoint"), available_now=True
        ).awaitTermination()
    got = {r["window_start"]: r["messages"] for r in current_volume(spark, str(tmp_path / "windows")).collect()}
    want = {r["h"]: r["count"] for r in events.groupBy(F.date_trunc("hour", "timestamp").alias("h")).count().collect()}
    assert got == want


def test_output_files_follow_the_data_and_not_the_cores(spark, sf0001, tmp_path):
    from creditlake.functions.scoring import load_logistic_weights
    from creditlake.streaming.applications import start_scoring

    paths = [str(tmp_path / name) for name in ("predictions", "rejects", "checkpoint")]
    source = table_path(sf0001, "application_events")
    start_scoring(file_application_stream(spark, source), load_logistic_weights(read_table(spark, sf0001, "model_weights"), "serving_lr"), *paths, available_now=True).awaitTermination()
    for path in paths[:2]:
        (batch,) = [d for d in os.listdir(path) if d.startswith("batch=")]
        assert len([f for f in os.listdir(os.path.join(path, batch)) if f.endswith(".parquet")]) == 1


def test_saved_model_scores_loans_and_stream_without_a_fit(spark, sf0001, tmp_path, monkeypatch):
    from pyspark.ml import Pipeline

    from creditlake.operators import models

    path = str(tmp_path / "model")
    training.train_and_save(spark, sf0001, path)

    def refuse(*args):
        raise AssertionError("a saved model must not be fitted again")

    monkeypatch.setattr(Pipeline, "fit", refuse)
    assert training.score_new_loans(spark, sf0001, path).where("p_default IS NULL").count() == 0
    streamed = stream_jobs.stream_score_saved_model(spark, sf0001, path)
    valid = messages.json_decode(spark, sf0001).where("valid")
    batch = models.score(
        training.load_model(spark, path), valid.withColumn("dti_ratio", F.col("dti_ratio") / 100), ["partition", "offset"]
    )
    got = {(r["partition"], r["offset"]): (r["p_default"], r["prediction"]) for r in streamed.collect()}
    want = {(r["partition"], r["offset"]): (r["p_default"], r["prediction"]) for r in batch.collect()}
    assert got == want and len(got) == valid.count()


def test_batches_are_written_once_and_broken_attempts_ignored(spark, tmp_path):
    path = str(tmp_path / "out")
    assert read_batches(spark, path, "id long").count() == 0
    spark.range(5).write.parquet(f"{path}/batch=0-broken")
    os.remove(f"{path}/batch=0-broken/_SUCCESS")
    for batch, rows in ((0, 7), (0, 7), (1, 2), (10, 3)):
        write_batch(spark.range(rows), path, batch)
    assert read_batches(spark, path, "id long").count() == 12


def test_merged_batches_are_read_once(spark, tmp_path):
    path = str(tmp_path / "out")
    numbers = lambda: sorted(r.id for r in read_batches(spark, path, "id long").collect())
    for batch in range(112):
        write_batch(spark.range(batch, batch + 1, 1, 1), path, batch)
        if batch in (25, 104):
            before = read_batches(spark, path, "id long")
            merge_batches(spark, path, "id long")
            write_batch(spark.range(1), path, batch)  # a replay after the merge
            assert numbers() == sorted(r.id for r in before.collect()) == list(range(batch + 1))
    merge_batches(spark, path, "id long")
    merge_batches(spark, path, "id long")
    assert numbers() == list(range(112))
    assert len(finished_folders(spark, path)) == 1 + 1 + 2  # a hundred, ten and two batches


def test_no_task_writes_from_the_whole_batch(spark, sf0001, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(applications, "write_batch", lambda df, path, batch_id: plans.append(df._jdf.queryExecution().toString()))
    events, weights = table_path(sf0001, "application_events"), load_logistic_weights(read_table(spark, sf0001, "model_weights"), "serving_lr")
    paths = [str(tmp_path / name) for name in ("predictions", "rejects", "checkpoint")]
    start_scoring(file_application_stream(spark, events), weights, *paths, available_now=True).awaitTermination()
    assert len(plans) == 2 and all("Exchange" in plan and "Coalesce " not in plan for plan in plans)


def test_a_large_row_group_is_spread_over_the_tasks(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 20_000, 1, 1).write.parquet(path)  # one file with one row group
    sizes = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        scan = spark.read.parquet(path)
        assert scan.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        rows = spread(scan).rdd.glom().map(len).collect()
    finally:
        for name in sizes:
            spark.conf.unset(name)
    assert sum(rows) == 20_000 and max(rows) * len(rows) < 2 * 20_000


def test_partitions_of_a_fit_do_not_grow_with_the_table(spark):
    class Partitions:
        def fit(self, data):
            return data.rdd.getNumPartitions()

    numbers = [F.lit(1).alias(c) for c in SERVING_NUMBERS]
    rows = spark.range(0, 600_000, 1, 1).select(F.col("id").cast("string").alias("loan_id"), F.lit(1).alias("default_flag"), *numbers)
    assert training.fit_on(rows, Partitions()) >= 3


def test_study_loans_are_read_by_column(spark, sf0001):
    plan = features.study_frame(read_table(spark, sf0001, "loan_records"))[0]._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan


def test_study_features_are_computed_once(spark, sf0001):
    plan = features.select_by_importance(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "raw_features:array<double>" in plan.partition("ReadSchema")[2]

"""Training, evaluation and tuning jobs for default classifiers.

Splits, folds and samples come from key hashes, so every job is reproducible
and independent of partitioning. Pipelines start from raw loan columns and
fit their fill means and scaling on training rows only; test rows are never
resampled or seen by a fit. Narrow training inputs are persisted while they
are fitted repeatedly and released afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.keys import unit_hash
from creditlake.functions.scoring import LogisticWeights, load_logistic_weights, score_columns
from creditlake.operators import evaluation as ev
from creditlake.operators import models as mdl
from creditlake.operators import sampling as samp
from creditlake.plans.ingest import merge_loan_files, scan_typed
from creditlake.schema import KEY, LABEL, SERVING_NUMBERS
from creditlake.sources.tables import own_path, read_table
from creditlake.sources.versions import current_version, new_version, publish

SPLIT_SALT = "42:"
FOLD_SALT = "fold:"
HOLDOUT_SALT = "holdout:"
SAMPLE_SALT = "sample:"
OVERSAMPLE_SALT = "over:"
TRAIN_FRACTION = 0.8


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_records")


def split(df: DataFrame, salt: str = SPLIT_SALT, fraction: float = TRAIN_FRACTION):
    """(train, test): labelled rows on each side of u(salt + loan_id) < fraction."""
    labelled = df.where(F.col(LABEL).isin(0, 1))
    u = unit_hash(salt, KEY)
    return labelled.where(u < F.lit(fraction)), labelled.where(u >= F.lit(fraction))


def _inputs(df: DataFrame) -> DataFrame:
    return df.select(KEY, LABEL, *SERVING_NUMBERS)


def fit_on(train: DataFrame, pipeline: Pipeline, persist: bool = True) -> PipelineModel:
    """Fit with the narrow training input persisted for the passes of the fit."""
    data = mdl.with_label(_inputs(train), LABEL)
    if not persist:
        return pipeline.fit(data)
    data = samp.in_bounded_partitions(data).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def train_and_score(
    df: DataFrame,
    classifier_factory: Callable[[], object],
    balance: bool = False,
    persist: bool = True,
) -> DataFrame:
    """Fit a pipeline on the 80% training side and score the untouched 20% test side."""
    train, test = split(df)
    if balance:
        train = samp.oversample_minority(train, KEY, LABEL, OVERSAMPLE_SALT).drop("copy")
    model = fit_on(train, mdl.classifier_pipeline(SERVING_NUMBERS, classifier_factory()), persist)
    return mdl.score(model, test, [KEY, LABEL])


def held_out_default_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each held-out loan is to default: a standardised logistic model with
    10 iterations fitted on 80% of loans scores the other 20%."""
    return train_and_score(loans(spark, data_dir), lambda: mdl.logistic_regression(10))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's logistic regression (up to 100 iterations) scored on held-out loans."""
    return train_and_score(loans(spark, data_dir), mdl.MODEL_KINDS["logistic"])


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-10 decision tree scored on held-out loans."""
    return train_and_score(loans(spark, data_dir), mdl.MODEL_KINDS["decision_tree"])


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 50-tree, depth-5 random forest (seed 42) scored on held-out loans."""
    return train_and_score(loans(spark, data_dir), mdl.MODEL_KINDS["random_forest"])


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 rounds of depth-5 gradient-boosted trees (seed 42) scored on held-out loans."""
    return train_and_score(loans(spark, data_dir), mdl.MODEL_KINDS["gbt"])


def train_balanced_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on training rows balanced by oversampling defaults after the
    split, scored on untouched held-out loans."""
    return train_and_score(loans(spark, data_dir), mdl.MODEL_KINDS["logistic"], balance=True)


def in_parallel(tasks: list[Callable[[], object]], parallelism: int) -> list:
    """Run independent Spark jobs from driver threads so their tasks share the cluster."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def compare_models(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Four default classifiers on the same split with five held-out metrics each, ranked by AUC."""
    df = samp.in_bounded_partitions(_inputs(loans(spark, data_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    names = ["logistic", "decision_tree", "random_forest", "gbt"]

    def run(name: str) -> tuple:
        scored = train_and_score(df, mdl.MODEL_KINDS[name], persist=False)
        m = ev.evaluate_predictions(scored, LABEL, "prediction", "p_default")
        return (
            name,
            m["auc"],
            m["accuracy"],
            m["weighted_precision"],
            m["weighted_recall"],
            m["weighted_f1"],
        )

    try:
        rows = in_parallel([lambda n=n: run(n) for n in names], parallelism)
    finally:
        df.unpersist()
    order = sorted(rows, key=lambda r: (-(r[1] if r[1] is not None else -1.0), r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(order)}
    return spark.createDataFrame(
        [r + (ranks[r[0]],) for r in rows],
        "model string, auc double, accuracy double, weighted_precision double, "
        "weighted_recall double, weighted_f1 double, rank int",
    )


def cross_validate(
    spark: SparkSession, data_dir: str, folds: int = 5, parallelism: int = 8
) -> DataFrame:
    """Five-fold AUC of the logistic, forest and boosted-tree models on the training rows.

    Folds come from u('fold:' + loan_id), so repeats of a loan share a fold;
    each fit refits fill means and scaling on its four training folds.
    """
    train, _ = split(loans(spark, data_dir))
    data = (
        samp.in_bounded_partitions(_inputs(train))
        .withColumn("_fold", F.floor(F.lit(float(folds)) * unit_hash(FOLD_SALT, KEY)).cast("int"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    names = ["logistic", "random_forest", "gbt"]
    try:

        def run(name: str, k: int) -> float | None:
            model = fit_on(
                data.where(F.col("_fold") != k),
                mdl.classifier_pipeline(SERVING_NUMBERS, mdl.MODEL_KINDS[name]()),
                persist=False,
            )
            scored = mdl.score(model, data.where(F.col("_fold") == k), [KEY, LABEL])
            return ev.roc_auc_value(scored, "p_default", LABEL)

        jobs = [(n, k) for n in names for k in range(folds)]
        aucs = in_parallel([lambda n=n, k=k: run(n, k) for n, k in jobs], parallelism)
    finally:
        data.unpersist()
    by_model: dict[str, list] = {n: [] for n in names}
    for (n, _), a in zip(jobs, aucs):
        by_model[n].append(a)
    rows = []
    for n in names:
        values = by_model[n]
        present = [v for v in values if v is not None]
        mean = sum(present) / len(present) if len(present) == len(values) and present else None
        rows.append((n, values, mean))
    return spark.createDataFrame(rows, "model string, fold_aucs array<double>, mean_auc double")


FOREST_GRID = {"num_trees": [50, 100], "max_depth": [5, 10]}


def tune_holdout(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Random-forest candidates over trees × depth, scored by AUC on a holdout inside the
    per-class tuning sample; the best one is marked chosen."""
    sample = samp.stratified_sample(loans(spark, data_dir), KEY, LABEL, {0: 0.2, 1: 0.4}, SAMPLE_SALT)
    sample = sample.select(KEY, LABEL, *SERVING_NUMBERS)
    filled_cols = [f"_{c}_f" for c in SERVING_NUMBERS]
    prep = Pipeline(
        stages=[
            Imputer(strategy="mean", inputCols=SERVING_NUMBERS, outputCols=filled_cols),
            VectorAssembler(inputCols=filled_cols, outputCol=mdl.FEATURES_COL),
        ]
    ).fit(sample)
    prepared = (
        mdl.with_label(prep.transform(sample), LABEL)
        .withColumn("_fit", unit_hash(HOLDOUT_SALT, KEY) < F.lit(0.8))
        .select(KEY, LABEL, mdl.LABEL_COL, mdl.FEATURES_COL, "_fit")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    forest = mdl.random_forest()
    grid = (
        ParamGridBuilder()
        .addGrid(forest.numTrees, FOREST_GRID["num_trees"])
        .addGrid(forest.maxDepth, FOREST_GRID["max_depth"])
        .build()
    )
    try:
        fit_rows = prepared.where(F.col("_fit"))
        validation = prepared.where(~F.col("_fit"))

        def run(params) -> tuple:
            model = forest.copy(params).fit(fit_rows)
            scored = model.transform(validation).select(
                LABEL, vector_to_array(F.col(mdl.PROBABILITY_COL))[1].alias("p")
            )
            return (
                int(params[forest.numTrees]),
                int(params[forest.maxDepth]),
                ev.roc_auc_value(scored, "p", LABEL),
            )

        results = in_parallel([lambda p=p: run(p) for p in grid], parallelism)
    finally:
        prepared.unpersist()
    best = min(
        results, key=lambda r: (-(r[2] if r[2] is not None else -1.0), r[0], r[1])
    )
    rows = [(t, d, a, (t, d) == (best[0], best[1])) for t, d, a in results]
    return spark.createDataFrame(
        rows, "num_trees int, max_depth int, validation_auc double, chosen boolean"
    )


def metrics_rows(train: DataFrame, test: DataFrame, scored: DataFrame) -> list[tuple[str, float]]:
    m = ev.evaluate_predictions(scored, LABEL, "prediction", "p_default")
    return [
        ("n_train", float(train.count())),
        ("n_test", float(test.count())),
        ("auc", m["auc"]),
        ("accuracy", m["accuracy"]),
        ("weighted_precision", m["weighted_precision"]),
        ("weighted_recall", m["weighted_recall"]),
        ("weighted_f1", m["weighted_f1"]),
    ]


def fit_serving_model(train: DataFrame) -> PipelineModel:
    """The serving pipeline (fill, scale, logistic with 10 iterations) fitted on ``train``."""
    return fit_on(train, mdl.classifier_pipeline(SERVING_NUMBERS, mdl.logistic_regression(10)))


def save_model(model: PipelineModel, model_path: str, spark: SparkSession) -> None:
    """Save ``model`` as the current one at ``model_path``, replacing an earlier one."""
    version = new_version(model_path)
    model.save(version)
    publish(spark, model_path, version)


def load_model(spark: SparkSession, model_path: str) -> PipelineModel:
    """The current model at ``model_path``, or the model that lies there without versions."""
    return PipelineModel.load(current_version(spark, model_path) or model_path)


def train_and_save_at(df: DataFrame, model_path: str) -> list[tuple[str, float]]:
    """Fit the serving model on the 80% side, save it as one model from raw columns at
    ``model_path``, where it replaces an earlier one, and return held-out metrics."""
    train, test = split(df)
    model = fit_serving_model(train)
    save_model(model, model_path, df.sparkSession)
    scored = mdl.score(model, test, [KEY, LABEL]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return metrics_rows(train, test, scored)
    finally:
        scored.unpersist()


def train_and_save(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the serving model, save it at ``model_path`` and report its held-out metrics."""
    rows = train_and_save_at(loans(spark, data_dir), model_path or own_path(spark, "serving_model"))
    return spark.createDataFrame(rows, "metric string, value double")


def model_roundtrip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the held-out risk model, load it back and score the test rows with both."""
    train, test = split(loans(spark, data_dir))
    fitted = fit_serving_model(train)
    path = model_path or own_path(spark, "roundtrip_model")
    save_model(fitted, path, spark)
    loaded = load_model(spark, path)
    raw = _inputs(test)
    before = mdl.score(fitted, raw, [KEY, *SERVING_NUMBERS]).withColumnRenamed(
        "p_default", "p_before"
    ).drop("prediction")
    after = loaded.transform(before).select(
        KEY, "p_before", vector_to_array(F.col(mdl.PROBABILITY_COL))[1].alias("p_after")
    )
    return after


def saved_serving_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> PipelineModel:
    """The serving model saved at ``model_path``; without a path, one is trained and saved first."""
    if model_path is None:
        model_path = own_path(spark, "scoring_model")
        train, _ = split(loans(spark, data_dir))
        save_model(fit_serving_model(train), model_path, spark)
    return load_model(spark, model_path)


def score_new_loans(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score newly landed CSV loan rows with the model saved at ``model_path``, without refitting."""
    model = saved_serving_model(spark, data_dir, model_path)
    landed = scan_typed(read_table(spark, data_dir, "loan_csv_lines"))
    return mdl.score(model, landed, ["file_name", "line_no", KEY])


def refresh_serving_model_at(loans: DataFrame, current: LogisticWeights, model_path: str) -> DataFrame:
    """Fit a candidate on the training side of ``loans`` and let it replace the serving model at
    ``model_path`` if it ranks the test loans better than ``current``.

    One row per model: its AUC on the test loans whose nine numbers are all there, and which
    of the two serves from now on. A candidate that isn't promoted is saved, but no reader
    of ``model_path`` sees it.
    """
    spark = loans.sparkSession
    train, test = split(loans)
    whole = reduce(and_, [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).isNotNull() for c in SERVING_NUMBERS])
    test = _inputs(test.where(whole))
    candidate = fit_serving_model(train)
    version = new_version(model_path)
    candidate.save(version)
    test_rows = test.count()
    auc = ev.roc_auc_value(mdl.score(PipelineModel.load(version), test, [LABEL]), "p_default", LABEL)
    current_auc = ev.roc_auc_value(test.select(LABEL, score_columns(current)["p_default"].alias("p_default")), "p_default", LABEL)
    promoted = auc is not None and auc > current_auc
    if promoted:
        publish(spark, model_path, version)
    rows = [("candidate", test_rows, auc, promoted), ("current", test_rows, current_auc, not promoted)]
    return spark.createDataFrame(rows, "model string, test_rows bigint, auc double, promoted boolean")


def refresh_serving_model(
    spark: SparkSession,
    data_dir: str,
    merged_path: str | None = None,
    landed_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Merge newly landed files, retrain on the result and promote the better of the new and the serving model."""
    merged = merge_loan_files(spark, data_dir, merged_path, landed_path)
    current = load_logistic_weights(read_table(spark, data_dir, "model_weights"), "serving_lr")
    return refresh_serving_model_at(merged, current, model_path or own_path(spark, "serving_model"))

"""Default classifiers as MLlib pipelines that start from raw loan columns.

Each pipeline fills nulls and NaN with training means, assembles the numbers
and, for logistic regression, standardises them before the classifier, so one
saved PipelineModel scores raw rows with exactly the statistics it was fitted
with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.scoring import above_threshold

LABEL_COL = "_label"
FEATURES_COL = "_features"
SCALED_COL = "_scaled"
PROBABILITY_COL = "_probability"
RAW_COL = "_raw"
PREDICTION_COL = "_prediction"
SEED = 42


def _filled(c: str) -> str:
    return f"_{c}_filled"


def preparation_stages(columns: Sequence[str], scale: bool) -> list:
    """Mean filling, assembly and optional standardisation of number columns."""
    stages = [
        Imputer(strategy="mean", inputCols=list(columns), outputCols=[_filled(c) for c in columns]),
        VectorAssembler(
            inputCols=[_filled(c) for c in columns], outputCol=FEATURES_COL, handleInvalid="error"
        ),
    ]
    if scale:
        stages.append(
            StandardScaler(inputCol=FEATURES_COL, outputCol=SCALED_COL, withMean=True, withStd=True)
        )
    return stages


def with_io(classifier, features_col: str = FEATURES_COL):
    """Point a classifier at the pipeline's feature, label and output columns."""
    return (
        classifier.setFeaturesCol(features_col)
        .setLabelCol(LABEL_COL)
        .setProbabilityCol(PROBABILITY_COL)
        .setRawPredictionCol(RAW_COL)
        .setPredictionCol(PREDICTION_COL)
    )


def logistic_regression(max_iter: int, scale: bool = True) -> LogisticRegression:
    """Unregularised logistic regression with intercept and threshold 0.5."""
    return with_io(
        LogisticRegression(
            maxIter=max_iter, regParam=0.0, elasticNetParam=0.0, fitIntercept=True, threshold=0.5
        ),
        SCALED_COL if scale else FEATURES_COL,
    )


def decision_tree(max_depth: int = 10) -> DecisionTreeClassifier:
    return with_io(DecisionTreeClassifier(maxDepth=max_depth, seed=SEED, cacheNodeIds=True))


def random_forest(num_trees: int = 50, max_depth: int = 5) -> RandomForestClassifier:
    """A seeded forest; node ids are cached between the levels of deep trees, whose rows take
    long to route. For shallow ones they only add data to read (a speed setting only)."""
    return with_io(
        RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=SEED, cacheNodeIds=max_depth > 5
        )
    )


def gradient_boosted_trees(max_iter: int = 10, max_depth: int = 5) -> GBTClassifier:
    return with_io(GBTClassifier(maxIter=max_iter, maxDepth=max_depth, seed=SEED))


MODEL_KINDS = {
    "logistic": lambda: logistic_regression(100),
    "decision_tree": lambda: decision_tree(10),
    "random_forest": lambda: random_forest(50, 5),
    "gbt": lambda: gradient_boosted_trees(10, 5),
}


def classifier_pipeline(columns: Sequence[str], classifier) -> Pipeline:
    """Raw number columns → fill → assemble (→ scale for logistic) → classifier."""
    scale = isinstance(classifier, LogisticRegression)
    return Pipeline(stages=preparation_stages(columns, scale) + [classifier])


def with_label(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn(LABEL_COL, F.col(label).cast("double"))


def fit(pipeline: Pipeline, train: DataFrame, label: str) -> PipelineModel:
    return pipeline.fit(with_label(train, label))


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus p_default (probability of class 1) and prediction (p > 0.5)."""
    scored = model.transform(df)
    p = vector_to_array(F.col(PROBABILITY_COL))[1]
    return scored.select(*[F.col(c) for c in keep], p.alias("p_default")).withColumn(
        "prediction", above_threshold(F.col("p_default"))
    )

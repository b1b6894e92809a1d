"""Scoring with the fixed logistic models of the weights table, and the metrics of the
serving model against observed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.scoring import (
    at_least_threshold,
    load_logistic_weights,
    outcome_label,
    percent_inputs,
    score_columns,
)
from creditlake.operators import evaluation as ev
from creditlake.schema import FORM_BOUNDS, FORM_CHOICES, KEY, LABEL, SERVING_NUMBERS
from creditlake.sources.tables import read_table

SERVING = "serving_lr"
CHALLENGER = "challenger_lr"
LEGACY = "legacy_lr"


def _model(spark: SparkSession, data_dir: str, name: str):
    return load_logistic_weights(read_table(spark, data_dir, "model_weights"), name)


def score_loans(spark: SparkSession, data_dir: str, model_name: str = SERVING) -> DataFrame:
    """Every loan row with margin, p_default and prediction of a fixed model (dti as a fraction)."""
    model = _model(spark, data_dir, model_name)
    cols = score_columns(model)
    return read_table(spark, data_dir, "loan_records").select(
        KEY, LABEL, *[c.alias(n) for n, c in cols.items()]
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability of default and predicted class of every loan row."""
    return score_loans(spark, data_dir).select(KEY, "margin", "p_default", "prediction")


def fixed_model_margin_sql(model: str, dti_expr: str = "dti_ratio") -> str:
    """SQL for a fixed model's margin over the nine number columns (null if any is missing)."""
    return _weights_cte(model, dti_expr)


def _weights_cte(model: str, dti_expr: str = "dti_ratio", table: str = "loan_records") -> str:
    terms = " + ".join(
        f"(SELECT weight FROM model_weights WHERE model_name = '{model}' AND slot = {i + 1}) * "
        f"((CAST({dti_expr if c == 'dti_ratio' else c} AS DOUBLE) - "
        f"(SELECT center FROM model_weights WHERE model_name = '{model}' AND slot = {i + 1})) / "
        f"(SELECT scale FROM model_weights WHERE model_name = '{model}' AND slot = {i + 1}))"
        for i, c in enumerate(SERVING_NUMBERS)
    )
    intercept = f"(SELECT weight FROM model_weights WHERE model_name = '{model}' AND slot = 0)"
    missing = " OR ".join(
        f"{c} IS NULL" + (f" OR isnan({c})" if c in ("interest_rate", "dti_ratio") else "")
        for c in SERVING_NUMBERS
    )
    return f"CASE WHEN {missing} THEN NULL ELSE {intercept} + {terms} END"


_SCORED_CTE = f"""
WITH z AS (
  SELECT loan_id, default_flag, {_weights_cte(SERVING)} AS margin FROM loan_records
), s AS (
  SELECT loan_id, default_flag, margin, 1.0 / (1.0 + exp(-margin)) AS p_default,
         CASE WHEN margin IS NULL THEN NULL WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1 ELSE 0 END
           AS prediction
  FROM z
)
"""

SCORE_BATCH_SQL = _SCORED_CTE + "SELECT loan_id, margin, p_default, CAST(prediction AS INTEGER) AS prediction FROM s"


def predicted_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans the serving model predicts to default (numeric comparison, not text)."""
    return score_loans(spark, data_dir).where(F.col("prediction") == 1).select(KEY, "p_default")


PREDICTED_DEFAULTS_SQL = _SCORED_CTE + "SELECT loan_id, p_default FROM s WHERE prediction = 1"


def scored_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-model scores of rows with a 0/1 label and a score."""
    return score_loans(spark, data_dir).where(
        F.col(LABEL).isin(0, 1) & F.col("p_default").isNotNull()
    )


_LABELLED = "SELECT * FROM s WHERE default_flag IN (0, 1) AND p_default IS NOT NULL"
# Scored rows with a 0/1 label as a WITH clause ending in table l.
SCORED_LABELLED_CTE = _SCORED_CTE + f", l AS ({_LABELLED})"


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored loans per observed label and predicted class."""
    return ev.confusion_counts(scored_labelled(spark, data_dir), LABEL, "prediction")


CONFUSION_COUNTS_SQL = (
    _SCORED_CTE
    + f", l AS ({_LABELLED}) SELECT default_flag, CAST(prediction AS INTEGER) AS prediction, "
    "count(*) AS rows FROM l GROUP BY 1, 2"
)


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = ev.confusion_counts(scored_labelled(spark, data_dir), LABEL, "prediction")
    return ev.metrics_from_counts(counts, LABEL, "prediction")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored loans whose predicted class equals the label."""
    return _metrics(spark, data_dir).select("accuracy")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision weighted by class size."""
    return _metrics(spark, data_dir).select("weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class recall weighted by class size (equals accuracy)."""
    return _metrics(spark, data_dir).select("weighted_recall")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class F1 weighted by class size."""
    return _metrics(spark, data_dir).select("weighted_f1")


_METRIC_CTE = (
    _SCORED_CTE
    + f""", l AS ({_LABELLED}), c AS (
  SELECT count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE default_flag = prediction)::DOUBLE AS correct,
         count(*) FILTER (WHERE default_flag = 0)::DOUBLE AS n0,
         count(*) FILTER (WHERE default_flag = 1)::DOUBLE AS n1,
         count(*) FILTER (WHERE default_flag = 0 AND prediction = 0)::DOUBLE AS tp0,
         count(*) FILTER (WHERE default_flag = 1 AND prediction = 1)::DOUBLE AS tp1,
         count(*) FILTER (WHERE prediction = 0)::DOUBLE AS p0,
         count(*) FILTER (WHERE prediction = 1)::DOUBLE AS p1
  FROM l
), pr AS (
  SELECT *,
    CASE WHEN p0 = 0 THEN 0 ELSE tp0 / p0 END AS prec0,
    CASE WHEN p1 = 0 THEN 0 ELSE tp1 / p1 END AS prec1,
    CASE WHEN n0 = 0 THEN 0 ELSE tp0 / n0 END AS rec0,
    CASE WHEN n1 = 0 THEN 0 ELSE tp1 / n1 END AS rec1
  FROM c
), f AS (
  SELECT *,
    CASE WHEN prec0 + rec0 = 0 THEN 0 ELSE 2 * prec0 * rec0 / (prec0 + rec0) END AS f0,
    CASE WHEN prec1 + rec1 = 0 THEN 0 ELSE 2 * prec1 * rec1 / (prec1 + rec1) END AS f1
  FROM pr
)
"""
)

ACCURACY_SQL = _METRIC_CTE + "SELECT correct / n AS accuracy FROM f"
WEIGHTED_PRECISION_SQL = (
    _METRIC_CTE + "SELECT (n0 / n) * prec0 + (n1 / n) * prec1 AS weighted_precision FROM f"
)
WEIGHTED_RECALL_SQL = _METRIC_CTE + "SELECT (n0 / n) * rec0 + (n1 / n) * rec1 AS weighted_recall FROM f"
WEIGHTED_F1_SQL = _METRIC_CTE + "SELECT (n0 / n) * f0 + (n1 / n) * f1 AS weighted_f1 FROM f"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the serving model's default probability against observed labels."""
    value = ev.roc_auc_value(scored_labelled(spark, data_dir), "p_default", LABEL)
    return ev.auc_frame(spark, value)


ROC_AUC_SQL = (
    _SCORED_CTE
    + f""", l AS ({_LABELLED}), g AS (
  SELECT p_default, count(*) FILTER (WHERE default_flag = 1) AS pos,
         count(*) FILTER (WHERE default_flag = 0) AS neg FROM l GROUP BY p_default
), w AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p_default ROWS BETWEEN UNBOUNDED PRECEDING
                                            AND 1 PRECEDING), 0) AS neg_below FROM g
)
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM w
"""
)


# ---------------------------------------------------------------- web-form applications


def form_failed_rules() -> F.Column:
    """Names of form columns outside their bounds or choice lists, in column order."""
    checks = []
    for c, (lo, hi) in FORM_BOUNDS.items():
        checks.append(F.when(~F.col(c).between(lo, hi) | F.col(c).isNull(), F.lit(c)))
    for c, choices in FORM_CHOICES.items():
        checks.append(F.when(~F.col(c).isin(*choices) | F.col(c).isNull(), F.lit(c)))
    return F.array_compact(F.array(*checks))


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate web-form applications and score the valid ones with the serving model."""
    model = _model(spark, data_dir, SERVING)
    forms = read_table(spark, data_dir, "form_submissions")
    checked = forms.withColumn("failed_rules", form_failed_rules()).withColumn(
        "valid", F.size("failed_rules") == 0
    )
    cols = score_columns(model, percent_inputs(["dti_ratio"]))
    scored = checked.select(
        "submission_id",
        "valid",
        "failed_rules",
        F.when(F.col("valid"), cols["p_default"]).alias("p_default"),
        F.when(F.col("valid"), cols["prediction"]).alias("prediction"),
    )
    return scored.withColumn("outcome", outcome_label(F.col("prediction")))


def form_rules_sql() -> str:
    checks = [
        f"CASE WHEN {c} BETWEEN {lo} AND {hi} THEN NULL ELSE '{c}' END"
        for c, (lo, hi) in FORM_BOUNDS.items()
    ] + [
        f"CASE WHEN {c} IN ({', '.join(repr(v) for v in choices)}) THEN NULL ELSE '{c}' END"
        for c, choices in FORM_CHOICES.items()
    ]
    return "list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL)"


SCORE_APPLICATIONS_SQL = f"""
WITH r AS (
  SELECT *, {form_rules_sql()} AS failed_rules FROM form_submissions
), z AS (
  SELECT submission_id, len(failed_rules) = 0 AS valid, failed_rules,
         CASE WHEN len(failed_rules) = 0 THEN {_weights_cte(SERVING, "dti_ratio / 100.0")} END AS margin
  FROM r
), p AS (
  SELECT submission_id, valid, failed_rules, 1.0 / (1.0 + exp(-margin)) AS p_default FROM z
)
SELECT submission_id, valid, failed_rules, p_default,
       CAST(CASE WHEN p_default IS NULL THEN NULL WHEN p_default > 0.5 THEN 1 ELSE 0 END AS INTEGER)
         AS prediction,
       CASE WHEN p_default IS NULL THEN NULL WHEN p_default > 0.5
            THEN 'The borrower did not repay the loan as agreed.'
            ELSE 'The borrower successfully repaid the loan as per the terms of the agreement.' END
         AS outcome
FROM p
"""


def _form_scores(spark: SparkSession, data_dir: str, model_name: str, out: str) -> DataFrame:
    model = _model(spark, data_dir, model_name)
    cols = score_columns(model, percent_inputs(["dti_ratio"]))
    return read_table(spark, data_dir, "form_submissions").select(
        "submission_id", cols["p_default"].alias(out)
    )


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving, challenger and legacy probabilities per form submission, joined on the submission.

    Each side is a projection of the same scan; the inner joins are on the
    unique submission id, so the row count equals the submissions'.
    """
    serving = _form_scores(spark, data_dir, SERVING, "p_serving")
    challenger = _form_scores(spark, data_dir, CHALLENGER, "p_challenger")
    legacy = _form_scores(spark, data_dir, LEGACY, "p_legacy")
    return serving.join(challenger, "submission_id", "inner").join(legacy, "submission_id", "inner")


def _form_models_sql() -> str:
    parts = []
    for model, out in ((SERVING, "p_serving"), (CHALLENGER, "p_challenger"), (LEGACY, "p_legacy")):
        parts.append(f"1.0 / (1.0 + exp(-({_weights_cte(model, 'dti_ratio / 100.0')}))) AS {out}")
    return "SELECT submission_id, " + ", ".join(parts) + " FROM form_submissions"


JOIN_PREDICTIONS_SQL = _form_models_sql()


def ensemble_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the three fixed models' probabilities per submission, decided at ≥ 0.5.

    All three scores are column expressions over one scan, so no join is needed.
    """
    forms = read_table(spark, data_dir, "form_submissions")
    probs = []
    for name in (SERVING, CHALLENGER, LEGACY):
        probs.append(score_columns(_model(spark, data_dir, name), percent_inputs(["dti_ratio"]))["p_default"])
    p_mean = (probs[0] + probs[1] + probs[2]) / F.lit(3.0)
    return forms.select("submission_id", p_mean.alias("p_mean")).withColumn(
        "prediction", at_least_threshold(F.col("p_mean"))
    )


ENSEMBLE_AVERAGE_SQL = f"""
WITH p AS ({_form_models_sql()})
SELECT submission_id, (p_serving + p_challenger + p_legacy) / 3.0 AS p_mean,
       CAST(CASE WHEN (p_serving + p_challenger + p_legacy) / 3.0 >= 0.5 THEN 1 ELSE 0 END AS INTEGER)
         AS prediction
FROM p
"""

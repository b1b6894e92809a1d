"""Using the serving model's scores responsibly: reasons for applicants, fairness between
groups, and probabilities that match what happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.functions.scoring import LogisticWeights, above_threshold, load_logistic_weights, logistic_margin, percent_inputs, score_columns
from creditlake.operators.sampling import random_split
from creditlake.operators.spelling import conform_spellings
from creditlake.plans.cleaning import CONFORM_CATEGORIES_SQL
from creditlake.plans.sampling import SPLIT_SALT
from creditlake.plans.scoring import SERVING, fixed_model_margin_sql, form_failed_rules, form_rules_sql, scored_labelled
from creditlake.schema import FORM_BOUNDS, KEY, LABEL, SERVING_NUMBERS
from creditlake.sources.tables import own_path, read_table
from creditlake.sources.versions import new_version, publish

# ---------------------------------------------------------------- reasons for one applicant


def explained(forms: DataFrame, model: LogisticWeights) -> DataFrame:
    """One row per submission and number: its part in the margin, the part's rank, and the value
    at which the decision would turn if the other numbers stayed.

    ``forms`` give dti_ratio in percent. There is no turning value where it would lie outside
    the form's bounds.
    """
    percent = percent_inputs(["dti_ratio"])
    rows = forms.withColumn("margin", logistic_margin(model, percent))
    parts = []
    for place, (term, weight, center, scale) in enumerate(model.terms):
        part = F.lit(weight) * ((percent.get(term, F.col(term).cast("double")) - center) / scale)
        turning = F.lit(None).cast("double")
        if weight:
            turning = F.lit(center) - (F.col("margin") - part) * scale / weight
            turning = turning * 100.0 if term in percent else turning
        parts.append(
            F.struct(
                (-part).alias("falling"),
                F.lit(place).alias("place"),
                F.lit(term).alias("feature"),
                F.col(term).cast("double").alias("value"),
                part.alias("contribution"),
                F.when(turning.between(*FORM_BOUNDS[term]), turning).alias("turning_value"),
            )
        )
    ranked = rows.select("submission_id", F.posexplode(F.array_sort(F.array(*parts))).alias("place", "part"))
    return ranked.select(
        "submission_id", "part.feature", "part.value", "part.contribution", (F.col("place") + 1).alias("rank"), "part.turning_value"
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which numbers raised each valid web-form application's risk most, and where the decision turns."""
    model = load_logistic_weights(read_table(spark, data_dir, "model_weights"), SERVING)
    valid = read_table(spark, data_dir, "form_submissions").where(F.size(form_failed_rules()) == 0)
    return explained(valid, model)


def _explain_sql() -> str:
    numbers = " UNION ALL ".join(
        f"SELECT submission_id, z, {slot} AS slot, '{c}' AS feature, CAST({c} AS DOUBLE) AS value, "
        f"{100.0 if c == 'dti_ratio' else 1.0} AS unit, {FORM_BOUNDS[c][0]} AS lowest, {FORM_BOUNDS[c][1]} AS highest FROM v"
        for slot, c in enumerate(SERVING_NUMBERS, 1)
    )
    return f"""
WITH v AS (
  SELECT *, {fixed_model_margin_sql(SERVING, "dti_ratio / 100.0")} AS z FROM form_submissions WHERE len({form_rules_sql()}) = 0
), n AS ({numbers}), c AS (
  SELECT n.*, weight, center, scale, weight * ((value / CAST(unit AS DOUBLE) - center) / scale) AS contribution
  FROM n JOIN model_weights w ON w.model_name = '{SERVING}' AND w.slot = n.slot
), t AS (
  SELECT *, CASE WHEN weight != 0 THEN (center - (z - contribution) * scale / weight) * CAST(unit AS DOUBLE) END AS turning FROM c
)
SELECT submission_id, feature, value, contribution,
       CAST(row_number() OVER (PARTITION BY submission_id ORDER BY contribution DESC, slot) AS INTEGER) AS rank,
       CASE WHEN turning BETWEEN lowest AND highest THEN turning END AS turning_value
FROM t
"""


EXPLAIN_SCORES_SQL = _explain_sql()

# ---------------------------------------------------------------- errors by applicant group

#: Scores are ranked within this many equal steps first, so that no group is ranked in one task.
STEPS = 65_536


def group_errors(scored: DataFrame, attributes: Sequence[str], label: str) -> DataFrame:
    """Errors of the scores in ``p_default`` for every value of each attribute; null is a group 'Unknown'.

    Loans with equal scores are counted first. The area under the ROC curve is exact: a loan's
    rank is the count of the steps below its own plus its rank within the step.
    """
    group = ["attribute", "applicant_group"]
    values = [F.struct(F.lit(a).alias(group[0]), F.coalesce(F.col(a).cast("string"), F.lit("Unknown")).alias(group[1])) for a in attributes]
    counts = (
        scored.select(F.inline(F.array(*values)), "p_default", F.col(label).alias("label"))
        .groupBy(*group, "p_default")
        .agg(F.count_if(F.col("label") == 1).alias("defaults"), F.count_if(F.col("label") == 0).alias("repaid"))
        .withColumn("step", F.floor(F.col("p_default") * STEPS))
    )
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    lower = lambda window: F.coalesce(F.sum("repaid").over(window), F.lit(0))
    steps = counts.groupBy(*group, "step").agg(F.sum("repaid").alias("repaid"))
    steps = steps.select(*group, "step", lower(before(group, "step")).alias("lower_steps"))
    ranked = counts.withColumn("lower", lower(before([*group, "step"], "p_default"))).join(steps, [*group, "step"])
    refused = above_threshold(F.col("p_default")) == 1
    total = lambda n: F.sum(n).cast("double")
    loans = F.col("defaults") + F.col("repaid")
    beaten = F.col("defaults") * (F.col("lower_steps") + F.col("lower") + F.col("repaid") / 2)
    return ranked.groupBy(*group).agg(
        F.sum(loans).alias("loans"),
        F.sum("defaults").alias("defaults"),
        (total("defaults") / total(loans)).alias("default_rate"),
        (F.sum(F.col("p_default") * loans) / total(loans)).alias("mean_p_default"),
        F.try_divide(total(F.when(refused, F.col("repaid")).otherwise(0)), total("repaid")).alias("wrongly_refused"),
        F.try_divide(total(F.when(refused, 0).otherwise(F.col("defaults"))), total("defaults")).alias("wrongly_accepted"),
        F.try_divide(F.sum(beaten), total("defaults") * total("repaid")).alias("auc"),
    )


def compare_applicant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the serving model err more for some marital states, ages or parents than for others?"""
    model = load_logistic_weights(read_table(spark, data_dir, "model_weights"), SERVING)
    categories = ["marital_status", "has_dependents"]
    loans = conform_spellings(read_table(spark, data_dir, "loan_records").select(*SERVING_NUMBERS, *categories, LABEL), categories)
    scored = loans.withColumn("p_default", score_columns(model)["p_default"]).where(F.col(LABEL).isin(0, 1) & F.col("p_default").isNotNull())
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    return group_errors(scored.withColumn("age", decade), [*categories, "age"], LABEL)


COMPARE_APPLICANT_GROUPS_SQL = f"""
WITH k AS ({CONFORM_CATEGORIES_SQL}), z AS (
  SELECT *, 1.0 / (1.0 + exp(-({fixed_model_margin_sql(SERVING)}))) AS p FROM k WHERE default_flag IN (0, 1)
), g AS (
  SELECT 'marital_status' AS attribute, coalesce(marital_status, 'Unknown') AS applicant_group, default_flag AS y, p FROM z WHERE p IS NOT NULL
  UNION ALL SELECT 'has_dependents', coalesce(has_dependents, 'Unknown'), default_flag, p FROM z WHERE p IS NOT NULL
  UNION ALL SELECT 'age', CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR), default_flag, p FROM z WHERE p IS NOT NULL
), r AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY attribute, applicant_group, p) - 1) / 2 AS r
  FROM g WINDOW w AS (PARTITION BY attribute, applicant_group ORDER BY p)
), a AS (
  SELECT attribute, applicant_group, count(*) AS loans, CAST(sum(y) AS BIGINT) AS defaults, avg(p) AS mean_p,
         count(*) FILTER (WHERE y = 0 AND p > 0.5) AS refused, count(*) FILTER (WHERE y = 1 AND p <= 0.5) AS accepted,
         sum(r) FILTER (WHERE y = 1) AS ranks
  FROM r GROUP BY ALL
)
SELECT attribute, applicant_group, loans, defaults, defaults / loans, mean_p, refused / nullif(loans - defaults, 0),
       accepted / nullif(defaults, 0), (ranks - defaults * (defaults + 1) / 2) / nullif(defaults * (loans - defaults), 0)
FROM a
"""

# ---------------------------------------------------------------- calibrated probabilities


def fit_calibration(scored: DataFrame, score: str, label: str, path: str) -> str | None:
    """Fit the non-decreasing function of ``score`` nearest to ``label``, save it as the current
    one at ``path`` and return where; None if there are no rows.

    Equal scores are averaged first, so a frequent score is one weighted row.
    """
    points = scored.groupBy(score).agg(F.avg(label).alias("observed"), F.count(F.lit(1)).cast("double").alias("rows"))
    if points.isEmpty():
        return None
    model = IsotonicRegression(featuresCol=score, labelCol="observed", weightCol="rows").fit(points)
    version = new_version(path)
    model.save(version)
    publish(scored.sparkSession, path, version)
    return version


def calibrated(df: DataFrame, score: str, function: str | None) -> DataFrame:
    """``df`` with ``p_calibrated`` by the function saved at ``function``; null without one."""
    if function is None:
        return df.withColumn("p_calibrated", F.lit(None).cast("double"))
    return IsotonicRegressionModel.load(function).setFeaturesCol(score).setPredictionCol("p_calibrated").transform(df)


def calibrate_risk(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Test loans with a default probability that matches the defaults observed among other loans."""
    rows = random_split(scored_labelled(spark, data_dir), KEY, 0.8, SPLIT_SALT)
    function = fit_calibration(rows.where("split = 'train'"), "p_default", LABEL, path or own_path(spark, "calibration"))
    return calibrated(rows.where("split = 'test'").select(KEY, LABEL, "p_default"), "p_default", function)

"""Fixed logistic scoring models and the decisions made from their probabilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.schema import OUTCOME_DEFAULT, OUTCOME_REPAID, SERVING_NUMBERS


@dataclass(frozen=True)
class LogisticWeights:
    """Intercept and per-slot (term, weight, center, scale) of one fixed model."""

    name: str
    intercept: float
    terms: tuple[tuple[str, float, float, float], ...]


def load_logistic_weights(weights: DataFrame, model_name: str) -> LogisticWeights:
    """Read one model's coefficients from a weights table.

    A model is a handful of rows (an intercept plus one row per input), so only
    those parameters reach the driver; the scoring itself stays a column
    expression that runs inside whole-stage code generation.
    """
    model_rows = (
        weights.where(F.col("model_name") == model_name)
        .select("term", "slot", "weight", "center", "scale")
        .dropDuplicates(["term", "slot"])
    )
    most = len(SERVING_NUMBERS) + 1
    rows = model_rows.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"model {model_name!r} has more than {most} weight rows; expected one per slot")
    by_slot = {}
    for r in rows:
        if r["slot"] in by_slot:
            raise ValueError(f"model {model_name!r} has slot {r['slot']} twice")
        by_slot[r["slot"]] = r
    if 0 not in by_slot:
        raise ValueError(f"model {model_name!r} has no intercept row")
    expected = list(range(1, len(SERVING_NUMBERS) + 1))
    if sorted(s for s in by_slot if s != 0) != expected:
        raise ValueError(f"model {model_name!r} must have slots 1..{len(SERVING_NUMBERS)}")
    terms = []
    for slot in expected:
        r = by_slot[slot]
        if r["scale"] in (None, 0.0) or r["center"] is None:
            raise ValueError(f"model {model_name!r} slot {slot} lacks center or scale")
        terms.append((r["term"], float(r["weight"]), float(r["center"]), float(r["scale"])))
    return LogisticWeights(model_name, float(by_slot[0]["weight"]), tuple(terms))


def logistic_margin(
    model: LogisticWeights,
    inputs: Mapping[str, Column] | None = None,
) -> Column:
    """z = w0 + Σ w_i·(x_i − center_i)/scale_i; null when any input is null or NaN.

    ``inputs`` overrides the column read for a term, for example dti_ratio/100
    when the source gives percent.
    """
    inputs = dict(inputs or {})
    z = F.lit(model.intercept)
    missing = F.lit(False)
    for term, weight, center, scale in model.terms:
        x = inputs.get(term, F.col(term)).cast("double")
        missing = missing | x.isNull() | F.isnan(x)
        z = z + F.lit(weight) * ((x - F.lit(center)) / F.lit(scale))
    return F.when(~missing, z)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def above_threshold(p: Column, threshold: float = 0.5) -> Column:
    """Single-model decision: 1 when p > threshold (exactly the threshold gives 0)."""
    return F.when(p.isNotNull(), F.when(p > F.lit(threshold), 1).otherwise(0)).cast("int")


def at_least_threshold(p: Column, threshold: float = 0.5) -> Column:
    """Ensemble decision: 1 when p >= threshold (exactly the threshold gives 1)."""
    return F.when(p.isNotNull(), F.when(p >= F.lit(threshold), 1).otherwise(0)).cast("int")


def outcome_label(prediction: Column) -> Column:
    """Message shown to the user for a predicted class; null for an unscored row."""
    return F.when(prediction == 1, F.lit(OUTCOME_DEFAULT)).when(
        prediction.isNotNull(), F.lit(OUTCOME_REPAID)
    )


def score_columns(
    model: LogisticWeights,
    inputs: Mapping[str, Column] | None = None,
    prefix: str = "",
) -> dict[str, Column]:
    """margin, p_default and prediction of one fixed model, as named columns."""
    z = logistic_margin(model, inputs)
    p = sigmoid(z)
    return {
        f"{prefix}margin": z,
        f"{prefix}p_default": p,
        f"{prefix}prediction": above_threshold(p),
    }


def percent_inputs(columns: Sequence[str] = ("dti_ratio",)) -> dict[str, Column]:
    """Inputs for sources that give these columns in percent: value / 100."""
    return {c: F.col(c).cast("double") / F.lit(100.0) for c in columns}

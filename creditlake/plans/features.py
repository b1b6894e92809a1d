"""Feature jobs: category dictionaries, one-hot arrays, scaling, ratios and distances,
and the study's cleaning-and-feature chain with forest-based feature selection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import vectors as vec
from creditlake.functions.keys import unit_hash
from creditlake.functions.ratios import credit_utilization as credit_utilization_col
from creditlake.functions.ratios import log_scale, payment_to_income as pti_col
from creditlake.llm.tables import written
from creditlake.operators import cleaning as clean
from creditlake.operators import features as feat
from creditlake.operators import profiling as prof
from creditlake.operators.sampling import in_fixed_partitions
from creditlake.schema import (
    CATEGORY_COLUMNS,
    DOUBLE_NUMBERS,
    FORM_DEFAULT_APPLICATION,
    KEY,
    LABEL,
    SERVING_NUMBERS,
    STUDY_NUMBERS,
)
from creditlake.sources.tables import read_table

RATIO_FEATURES = ["dti", "pti", "credit_utilization", "loan_term"]
STUDY_SOURCES = RATIO_FEATURES + CATEGORY_COLUMNS
IMPORTANCE_SALT = "importance:"
MIN_IMPORTANCE = 0.001


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_records")


# ---------------------------------------------------------------- categories


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category value's index by descending frequency, for the seven category columns."""
    return feat.category_dictionaries(loans(spark, data_dir), CATEGORY_COLUMNS)


INDEX_CATEGORIES_SQL = f"""
WITH v AS (
{chr(10).join(("UNION ALL " if i else "") + f"SELECT '{c}' AS column_name, {c} AS value FROM loan_records" for i, c in enumerate(CATEGORY_COLUMNS))}
), n AS (
  SELECT column_name, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS INTEGER)
         AS category_index,
       rows
FROM n
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven category values of each loan as one-hot arrays (last category all zeros)."""
    df = loans(spark, data_dir)
    dictionaries, encoding = feat.fit_category_encoding(df, CATEGORY_COLUMNS)
    encoded = feat.apply_category_encoding(df, dictionaries, encoding, index_suffix=None)
    return encoded.select(KEY, *[f"{c}_vec" for c in CATEGORY_COLUMNS])


def _one_hot_sql() -> str:
    dictionaries = INDEX_CATEGORIES_SQL.strip()
    sizes = (
        "k AS (SELECT "
        + ", ".join(f"count(*) FILTER (WHERE column_name = '{c}') AS k_{c}" for c in CATEGORY_COLUMNS)
        + " FROM d), h AS (SELECT "
        + ", ".join(f"bool_or({c} IS NULL) AS null_{c}" for c in CATEGORY_COLUMNS)
        + " FROM loan_records)"
    )
    joins = []
    idx_cols = []
    cols = []
    for c in CATEGORY_COLUMNS:
        joins.append(
            f"LEFT JOIN (SELECT value, category_index FROM d WHERE column_name = '{c}') d_{c} "
            f"ON r.{c} = d_{c}.value"
        )
        idx_cols.append(f"coalesce(d_{c}.category_index, k.k_{c}) AS i_{c}")
        idx_cols.append(f"k.k_{c} - 1 + CASE WHEN h.null_{c} THEN 1 ELSE 0 END AS w_{c}")
        cols.append(
            f"CAST(list_transform(range(w_{c}), lambda x: CASE WHEN x = i_{c} THEN 1.0 ELSE 0.0 END) "
            f"AS DOUBLE[]) AS {c}_vec"
        )
    return (
        f"WITH d AS ({dictionaries}), {sizes}, e AS (SELECT r.loan_id, "
        + ", ".join(idx_cols)
        + " FROM loan_records r CROSS JOIN k CROSS JOIN h "
        + " ".join(joins)
        + ")\nSELECT loan_id, "
        + ", ".join(cols)
        + " FROM e"
    )


ONE_HOT_ENCODE_SQL = _one_hot_sql()


# ---------------------------------------------------------------- numbers


def _array_sql(columns, alias: str = "") -> str:
    prefix = f"{alias}." if alias else ""
    missing = " OR ".join(
        f"{prefix}{c} IS NULL" + (f" OR isnan({prefix}{c})" if c in DOUBLE_NUMBERS else "")
        for c in columns
    )
    items = ", ".join(f"CAST({prefix}{c} AS DOUBLE)" for c in columns)
    return f"CASE WHEN {missing} THEN NULL ELSE [{items}] END"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine serving numbers of each loan as one array in serving order; null if incomplete."""
    return loans(spark, data_dir).select(KEY, feat.assemble(SERVING_NUMBERS).alias("features"))


ASSEMBLE_FEATURES_SQL = (
    f"SELECT loan_id, {_array_sql(SERVING_NUMBERS)} AS features FROM loan_records"
)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine serving numbers standardised with complete-row means and sample deviations."""
    df = loans(spark, data_dir).select(KEY, feat.assemble(SERVING_NUMBERS).alias("_x"))
    scaler = feat.fit_standardizer(df, "_x", len(SERVING_NUMBERS))
    return df.select(KEY, scaler.transform(F.col("_x")).alias("scaled_features"))


def _scale_sql(columns, out: str, kind: str) -> str:
    complete = " AND ".join(
        f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in DOUBLE_NUMBERS else "")
        for c in columns
    )
    if kind == "standard":
        stats = ", ".join(f"avg({c}) AS a_{c}, stddev_samp({c}) AS s_{c}" for c in columns)
        items = ", ".join(
            f"CASE WHEN coalesce(s.s_{c}, 0) = 0 THEN 0.0 ELSE (r.{c} - s.a_{c}) / s.s_{c} END"
            for c in columns
        )
    else:
        stats = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in columns)
        items = ", ".join(
            f"CASE WHEN s.hi_{c} = s.lo_{c} THEN 0.5 "
            f"ELSE (r.{c} - s.lo_{c})::DOUBLE / (s.hi_{c} - s.lo_{c}) END"
            for c in columns
        )
    incomplete = " OR ".join(
        f"r.{c} IS NULL" + (f" OR isnan(r.{c})" if c in DOUBLE_NUMBERS else "") for c in columns
    )
    return f"""
WITH s AS (SELECT {stats} FROM loan_records WHERE {complete})
SELECT r.loan_id, CASE WHEN {incomplete} THEN NULL ELSE [{items}] END AS {out}
FROM loan_records r CROSS JOIN s
"""


STANDARD_SCALE_SQL = _scale_sql(SERVING_NUMBERS, "scaled_features", "standard")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five study numbers rescaled to [0, 1] with complete-row minimum and maximum."""
    df = loans(spark, data_dir).select(KEY, feat.assemble(STUDY_NUMBERS).alias("_x"))
    ranges = feat.fit_min_max(df, "_x", len(STUDY_NUMBERS))
    return df.select(KEY, ranges.transform(F.col("_x")).alias("scaled"))


MIN_MAX_SCALE_SQL = _scale_sql(STUDY_NUMBERS, "scaled", "minmax")


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of income and loan amount."""
    return loans(spark, data_dir).select(
        KEY,
        log_scale("income").alias("log_income"),
        log_scale("loan_amount").alias("log_loan_amount"),
    )


LOG_TRANSFORM_SQL = """
SELECT loan_id,
       CASE WHEN income > -1 THEN ln(1 + CAST(income AS DOUBLE)) END AS log_income,
       CASE WHEN loan_amount > -1 THEN ln(1 + CAST(loan_amount AS DOUBLE)) END AS log_loan_amount
FROM loan_records
"""


def payment_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """PTI: loan principal divided by yearly income; null for zero income."""
    return loans(spark, data_dir).select(KEY, pti_col().alias("pti"))


PAYMENT_TO_INCOME_SQL = """
SELECT loan_id, CASE WHEN income = 0 THEN NULL ELSE CAST(loan_amount AS DOUBLE) / income END AS pti
FROM loan_records
"""


def credit_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit score rescaled by 850."""
    return loans(spark, data_dir).select(KEY, credit_utilization_col().alias("credit_utilization"))


CREDIT_UTILIZATION_SQL = (
    "SELECT loan_id, CAST(credit_score AS DOUBLE) / 850.0 AS credit_utilization FROM loan_records"
)


# ---------------------------------------------------------------- distances


def _distance(spark: SparkSession, data_dir: str, kind: str, name: str) -> DataFrame:
    a = vec.number_array(SERVING_NUMBERS)
    b = vec.literal_array(FORM_DEFAULT_APPLICATION)
    fn = {
        "cosine": lambda: vec.cosine_similarity(a, b),
        "euclidean": lambda: vec.euclidean_distance(a, b),
        "manhattan": lambda: vec.manhattan_distance(a, b),
        "minkowski": lambda: vec.minkowski_distance(a, b, 3),
    }[kind]
    return loans(spark, data_dir).select(KEY, fn().alias(name))


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of each loan's nine numbers with the form's default application."""
    return _distance(spark, data_dir, "cosine", "cosine")


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of each loan's nine numbers from the form's default application."""
    return _distance(spark, data_dir, "euclidean", "distance")


def manhattan_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manhattan distance of each loan's nine numbers from the form's default application."""
    return _distance(spark, data_dir, "manhattan", "distance")


def minkowski_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minkowski distance of order 3 from the form's default application."""
    return _distance(spark, data_dir, "minkowski", "distance")


def _distance_sql(kind: str, out: str) -> str:
    diffs = [
        (f"CAST({c} AS DOUBLE)", repr(float(v))) for c, v in zip(SERVING_NUMBERS, FORM_DEFAULT_APPLICATION)
    ]
    if kind == "cosine":
        dot = " + ".join(f"{x} * {y}" for x, y in diffs)
        na = " + ".join(f"{x} * {x}" for x, _ in diffs)
        nb = sum(v * v for v in FORM_DEFAULT_APPLICATION)
        expr = f"CASE WHEN sqrt({na}) * sqrt({nb!r}) = 0 THEN NULL ELSE ({dot}) / (sqrt({na}) * sqrt({nb!r})) END"
    elif kind == "euclidean":
        expr = "sqrt(" + " + ".join(f"({x} - {y}) * ({x} - {y})" for x, y in diffs) + ")"
    elif kind == "manhattan":
        expr = " + ".join(f"abs({x} - {y})" for x, y in diffs)
    else:
        expr = "pow(" + " + ".join(f"pow(abs({x} - {y}), 3.0)" for x, y in diffs) + ", 1.0 / 3.0)"
    missing = " OR ".join(
        f"{c} IS NULL" + (f" OR isnan({c})" if c in DOUBLE_NUMBERS else "") for c in SERVING_NUMBERS
    )
    return f"SELECT loan_id, CASE WHEN {missing} THEN NULL ELSE {expr} END AS {out} FROM loan_records"


COSINE_SIMILARITY_SQL = _distance_sql("cosine", "cosine")
EUCLIDEAN_DISTANCE_SQL = _distance_sql("euclidean", "distance")
MANHATTAN_DISTANCE_SQL = _distance_sql("manhattan", "distance")
MINKOWSKI_DISTANCE_SQL = _distance_sql("minkowski", "distance")


# ---------------------------------------------------------------- correlation pruning


def prune_correlated(spark: SparkSession, data_dir: str, threshold: float = 0.85) -> DataFrame:
    """Walk dti, pti, credit_utilization, loan_term; drop a feature whose |correlation| with an
    earlier kept feature exceeds the threshold, naming the first such feature."""
    ratios = prof.ratio_features(loans(spark, data_dir))
    matrix = prof.pearson_matrix(ratios, RATIO_FEATURES)
    corr = {(r["feature_a"], r["feature_b"]): r["corr"] for r in matrix.collect()}
    rows = []
    kept: list[str] = []
    for f in RATIO_FEATURES:
        cause = None
        for k in kept:
            c = corr.get((k, f))
            if c is not None and c == c and abs(c) > threshold:
                cause = k
                break
        if cause is None:
            kept.append(f)
        rows.append((f, cause is None, cause))
    return spark.createDataFrame(rows, "feature string, kept boolean, dropped_for string")


# ---------------------------------------------------------------- study chain


@dataclass
class StudyLayout:
    """Which source feature each slot of ``raw_features`` belongs to."""

    widths: list[tuple[str, int]]

    def slot_owners(self) -> list[str]:
        return [name for name, w in self.widths for _ in range(w)]

    def offsets(self) -> dict[str, tuple[int, int]]:
        out, start = {}, 0
        for name, w in self.widths:
            out[name] = (start, w)
            start += w
        return out


def study_frame(df: DataFrame) -> tuple[DataFrame, StudyLayout]:
    """The study's chain over loan rows, with the layout of its feature array.

    Median fill → 'Unknown' categories → one row per loan → category encoding
    fitted on those rows → sequential median band filter → ratios, logs and
    the assembled ``raw_features``. The deduplicated rows are written to the
    shared folder as Parquet, so the encoding fit and the band filter's repeated
    median passes read only their columns and recompute nothing.
    """
    cleaned = clean.dedupe_by_key(
        clean.fill_text(clean.fill_median(df, STUDY_NUMBERS), CATEGORY_COLUMNS, "Unknown"), KEY
    )
    cleaned = written(cleaned, "study-loans")
    dictionaries, encoding = feat.fit_category_encoding(cleaned, CATEGORY_COLUMNS)
    encoded = feat.apply_category_encoding(cleaned, dictionaries, encoding, index_suffix=None)
    banded = clean.median_band_filter(encoded, STUDY_NUMBERS)
    ratios = banded.select(
        KEY,
        LABEL,
        F.col("dti_ratio").cast("double").alias("dti"),
        pti_col().alias("pti"),
        credit_utilization_col().alias("credit_utilization"),
        log_scale("income").alias("log_income"),
        log_scale("loan_amount").alias("log_loan_amount"),
        F.col("loan_term").cast("double").alias("_loan_term"),
        *[f"{c}_vec" for c in CATEGORY_COLUMNS],
    )
    raw = feat.concat_arrays(
        [F.array("dti", "pti", "credit_utilization", "_loan_term")]
        + [F.col(f"{c}_vec") for c in CATEGORY_COLUMNS]
    )
    out = ratios.select(
        KEY,
        LABEL,
        "dti",
        "pti",
        "credit_utilization",
        "log_income",
        "log_loan_amount",
        raw.alias("raw_features"),
    )
    layout = StudyLayout([(f, 1) for f in RATIO_FEATURES] + [(c, encoding.slots(c)) for c in CATEGORY_COLUMNS])
    return out, layout


def written_study_frame(df: DataFrame) -> tuple[DataFrame, StudyLayout]:
    """``study_frame`` written to the shared folder, for jobs that read it several times.

    A filter on ``raw_features`` would compute the whole array again for every pass.
    """
    frame, layout = study_frame(df)
    return written(frame, "study-features"), layout


def study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio features and the assembled study feature array per surviving loan."""
    return study_frame(loans(spark, data_dir))[0]


def source_importances(rows: DataFrame, layout: StudyLayout) -> dict[str, float]:
    """Importances of a random forest fitted on ``rows``, summed per source feature.

    Slots are attributed by the array's layout, never by position in a name list.
    """
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=50, maxDepth=5, seed=42)
    inputs = rows.select(array_to_vector("raw_features").alias("_features"), F.col(LABEL).cast("double").alias("_label"))
    inputs = inputs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = forest.fit(inputs)
    finally:
        inputs.unpersist()
    totals = {name: 0.0 for name, _ in layout.widths}
    for owner, value in zip(layout.slot_owners(), fitted.featureImportances.toArray()):
        totals[owner] += float(value)
    return totals


def forest_importances(frame: DataFrame, layout: StudyLayout, salt: str = IMPORTANCE_SALT) -> dict[str, float]:
    """``source_importances`` on a 20% per-class sample, the same on any number of cores."""
    sample = frame.where(
        F.col(LABEL).isin(0, 1) & F.col("raw_features").isNotNull() & (unit_hash(salt, KEY) < F.lit(0.2))
    )
    return source_importances(in_fixed_partitions(sample.select(KEY, LABEL, "raw_features"), KEY), layout)


def important_sources(importances: dict[str, float]) -> list[str]:
    """The source features above the least importance, in study order."""
    return [name for name in STUDY_SOURCES if importances[name] > MIN_IMPORTANCE]


def slots_of(layout: StudyLayout, names: list[str]) -> Column:
    """The values and one-hot slots of the source features ``names`` from ``raw_features``."""
    offsets = layout.offsets()
    parts = [F.slice("raw_features", offsets[n][0] + 1, offsets[n][1]) for n in names if offsets[n][1] > 0]
    return F.concat(*parts) if parts else F.array().cast("array<double>")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest importance per study source feature (11 rows, summing to 1)."""
    frame, layout = written_study_frame(loans(spark, data_dir))
    totals = forest_importances(frame, layout)
    return spark.createDataFrame(
        [(name, totals[name]) for name in STUDY_SOURCES], "feature string, importance double"
    )


def select_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the study features whose importance exceeds 0.001 and reassemble their slots."""
    frame, layout = written_study_frame(loans(spark, data_dir))
    kept = important_sources(forest_importances(frame, layout))
    features = slots_of(layout, kept)
    return frame.select(
        KEY,
        F.array(*[F.lit(n) for n in kept]).cast("array<string>").alias("kept"),
        F.when(F.col("raw_features").isNotNull(), features).alias("features"),
    )

"""Monitoring reports over loans, landed files, the stream's rejects and form traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.functions.scoring import load_logistic_weights, percent_inputs, score_columns
from creditlake.plans import ingest as ingest_sql
from creditlake.plans.messages import DECODED_MESSAGES_CTE
from creditlake.plans.scoring import fixed_model_margin_sql
from creditlake.schema import CATEGORY_COLUMNS, LABEL
from creditlake.sources import csv_lines
from creditlake.sources.tables import new_output_path, read_table, table_path
from creditlake.streaming.applications import REJECT_SCHEMA, read_output
from creditlake.streaming.jobs import score_stream_once


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, defaults and default rate per value of each category column (nulls as a value).

    Only labelled rows (0 or 1) count. One partial aggregation over the
    unpivoted columns, so a frequent value costs one row per task.
    """
    loans = read_table(spark, data_dir, "loan_records").where(F.col(LABEL).isin(0, 1))
    pairs = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).alias("value"),
                    F.col(LABEL).alias("label"),
                )
                for c in CATEGORY_COLUMNS
            ]
        )
    )
    return (
        loans.select(pairs)
        .groupBy("column_name", "value")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("label").cast("bigint").alias("defaults"),
        )
        .withColumn("default_rate", F.col("defaults") / F.col("rows"))
    )


DEFAULT_RATE_BY_CATEGORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, "
    f"CAST(sum(default_flag) AS BIGINT) AS defaults, sum(default_flag)::DOUBLE / count(*) AS default_rate "
    f"FROM loan_records WHERE default_flag IN (0, 1) GROUP BY {c}"
    for c in CATEGORY_COLUMNS
)


def _category_counts(df: DataFrame, rows_name: str) -> DataFrame:
    pairs = F.inline(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS]
        )
    )
    counts = df.select(pairs).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(rows_name))
    return counts


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category value (null included) among existing loan rows and among the
    newly landed CSV rows, and the change between them, to catch spelling and case drift in
    a new batch before it is encoded.

    Both sides are aggregated first; the full outer join then runs over the
    small per-value counts, and shares divide by per-column totals taken with a
    window over those counts.
    """
    records = _category_counts(read_table(spark, data_dir, "loan_records"), "records_rows")
    landed_rows, _ = csv_lines.parse_typed(read_table(spark, data_dir, "loan_csv_lines"))
    landed = _category_counts(landed_rows, "landed_rows")
    joined = records.join(
        landed,
        (records["column_name"] == landed["column_name"])
        & records["value"].eqNullSafe(landed["value"]),
        "full_outer",
    ).select(
        F.coalesce(records["column_name"], landed["column_name"]).alias("column_name"),
        F.when(records["column_name"].isNotNull(), records["value"])
        .otherwise(landed["value"])
        .alias("value"),
        F.coalesce(F.col("records_rows"), F.lit(0)).alias("records_rows"),
        F.coalesce(F.col("landed_rows"), F.lit(0)).alias("landed_rows"),
    )
    per_column = Window.partitionBy("column_name")
    records_share = F.col("records_rows") / F.sum("records_rows").over(per_column)
    landed_share = F.col("landed_rows") / F.sum("landed_rows").over(per_column)
    return joined.select(
        "column_name",
        "value",
        "records_rows",
        "landed_rows",
        records_share.alias("records_share"),
        landed_share.alias("landed_share"),
        (landed_share - records_share).alias("share_change"),
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines the typed parse rejects, with the reason for each."""
    _, rejected = csv_lines.parse_typed(read_table(spark, data_dir, "loan_csv_lines"))
    return rejected


CSV_QUARANTINE_SQL = ingest_sql.CSV_QUARANTINE_SQL


def _category_drift_sql() -> str:
    def counts(table: str, name: str) -> str:
        return "\nUNION ALL\n".join(
            f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS {name} FROM {table} GROUP BY {c}"
            for c in CATEGORY_COLUMNS
        )

    return (
        ingest_sql.TYPED_CSV_CTE
        + f""", r AS ({counts('loan_records', 'records_rows')}),
l AS ({counts('t', 'landed_rows')}),
j AS (
  SELECT coalesce(r.column_name, l.column_name) AS column_name,
         CASE WHEN r.column_name IS NOT NULL THEN r.value ELSE l.value END AS value,
         coalesce(records_rows, 0) AS records_rows, coalesce(landed_rows, 0) AS landed_rows
  FROM r FULL OUTER JOIN l ON r.column_name = l.column_name AND r.value IS NOT DISTINCT FROM l.value
)
SELECT column_name, value, records_rows, landed_rows,
       records_rows::DOUBLE / sum(records_rows) OVER (PARTITION BY column_name) AS records_share,
       landed_rows::DOUBLE / sum(landed_rows) OVER (PARTITION BY column_name) AS landed_share,
       landed_rows::DOUBLE / sum(landed_rows) OVER (PARTITION BY column_name)
         - records_rows::DOUBLE / sum(records_rows) OVER (PARTITION BY column_name) AS share_change
FROM j"""
    )


CATEGORY_DRIFT_SQL = _category_drift_sql()


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the streaming scorer sent to its reject output, with partition, offset, reason."""
    out = new_output_path(spark, "stream_rejects")
    score_stream_once(
        spark,
        table_path(data_dir, "application_events"),
        load_logistic_weights(read_table(spark, data_dir, "model_weights"), "serving_lr"),
        out,
    )
    return read_output(spark, f"{out}/rejects", REJECT_SCHEMA)


def _stream_rejects_sql() -> str:
    return DECODED_MESSAGES_CTE + 'SELECT "partition", "offset", reason FROM d WHERE reason <> \'ok\''


STREAM_REJECTS_SQL = _stream_rejects_sql()


def daily_form_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of form traffic: submissions, mean probability of each fixed model and
    the serving model's share of predicted defaults, for watching score drift.

    A tumbling one-day window over ``submitted_at``, aggregated partially per task.
    """
    forms = read_table(spark, data_dir, "form_submissions")
    weights = read_table(spark, data_dir, "model_weights")
    scores = {}
    for name in ("serving_lr", "challenger_lr", "legacy_lr"):
        scores[name] = score_columns(
            load_logistic_weights(weights, name), percent_inputs(["dti_ratio"])
        )
    day = F.window("submitted_at", "1 day")
    return (
        forms.groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.avg(scores["serving_lr"]["p_default"]).alias("mean_p_serving"),
            F.avg(scores["challenger_lr"]["p_default"]).alias("mean_p_challenger"),
            F.avg(scores["legacy_lr"]["p_default"]).alias("mean_p_legacy"),
            F.avg(scores["serving_lr"]["prediction"].cast("double")).alias("serving_default_share"),
        )
        .select(
            F.col("day.start").alias("day_start"),
            "submissions",
            "mean_p_serving",
            "mean_p_challenger",
            "mean_p_legacy",
            "serving_default_share",
        )
    )


def _form_p_sql(model: str) -> str:
    return f"1.0 / (1.0 + exp(-({fixed_model_margin_sql(model, 'dti_ratio / 100.0')})))"


DAILY_FORM_SCORES_SQL = f"""
WITH p AS (
  SELECT date_trunc('day', submitted_at AT TIME ZONE 'UTC') AS day_start,
         {_form_p_sql('serving_lr')} AS ps,
         {_form_p_sql('challenger_lr')} AS pc,
         {_form_p_sql('legacy_lr')} AS pl
  FROM form_submissions
)
SELECT day_start, count(*) AS submissions, avg(ps) AS mean_p_serving, avg(pc) AS mean_p_challenger,
       avg(pl) AS mean_p_legacy, avg(CASE WHEN ps > 0.5 THEN 1.0 ELSE 0.0 END) AS serving_default_share
FROM p GROUP BY day_start
"""


FORM_INPUTS = [
    "age",
    "income",
    "loan_amount",
    "credit_score",
    "months_employed",
    "num_credit_lines",
    "interest_rate",
    "loan_term",
    "dti_ratio",
    "education",
    "marital_status",
    "loan_purpose",
    "has_mortgage",
    "has_cosigner",
]


def flag_repeats(
    df: DataFrame, key: list[str], time_col: str, id_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``previous_at`` (the latest earlier row of the same key) and ``is_repeat``
    (that row is at most ``gap_seconds`` earlier).

    Rows are ordered by time, then id. A window over the whole key would put a
    key with a third of all rows into one task, so windows run per key and
    time bucket of ``gap_seconds``; the first row of each bucket takes the
    latest time of the key's previous non-empty bucket, found by a window over
    the per-bucket maxima (one row per key and bucket) and joined back.
    """
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(gap_seconds * 1_000_000)).cast("bigint")
    rows = df.withColumn("_bucket", bucket)
    group = [*key, "_bucket"]
    in_bucket = Window.partitionBy(*group).orderBy(time_col, id_col)
    rows = rows.withColumn("_prev_in_bucket", F.lag(time_col).over(in_bucket))
    maxima = rows.groupBy(*group).agg(F.max(time_col).alias("_bucket_max"))
    by_bucket = Window.partitionBy(*key).orderBy("_bucket")
    carried = maxima.select(*group, F.lag("_bucket_max").over(by_bucket).alias("_carried"))
    rows = rows.alias("r").join(
        carried.alias("c"),
        [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in group],
        "inner",
    ).select("r.*", F.col("c._carried"))
    previous = F.coalesce(F.col("_prev_in_bucket"), F.col("_carried"))
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(previous)
    return rows.select(
        *df.columns,
        previous.alias("previous_at"),
        F.coalesce(gap <= F.lit(gap_seconds * 1_000_000), F.lit(False)).alias("is_repeat"),
    )


def form_double_submissions(spark: SparkSession, data_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Every form submission flagged when the same session sent identical inputs at most
    ``gap_seconds`` earlier; keeping the unflagged rows collapses double submissions."""
    forms = read_table(spark, data_dir, "form_submissions")
    flagged = flag_repeats(forms, ["session_id", *FORM_INPUTS], "submitted_at", "submission_id", gap_seconds)
    return flagged.select("submission_id", "session_id", "submitted_at", "previous_at", "is_repeat")


FORM_DOUBLE_SUBMISSIONS_SQL = f"""
WITH p AS (
  SELECT submission_id, session_id, submitted_at,
         lag(submitted_at) OVER (PARTITION BY session_id, {", ".join(FORM_INPUTS)}
                                 ORDER BY submitted_at, submission_id) AS previous_at
  FROM form_submissions
)
SELECT submission_id, session_id, submitted_at, previous_at,
       coalesce(epoch_us(submitted_at) - epoch_us(previous_at) <= 60000000, false) AS is_repeat
FROM p
"""

"""Is the serving model still right? Drift of its inputs, and its risk bands against outcomes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.operators.selection import values_at_shares
from creditlake.plans.messages import LATEST_APPLICATION_PER_LOAN_SQL, latest_application_per_loan
from creditlake.plans.scoring import SCORED_LABELLED_CTE, scored_labelled
from creditlake.schema import DOUBLE_NUMBERS, LABEL, SERVING_NUMBERS
from creditlake.sources.tables import read_table

TENTHS = [(k, 10) for k in range(1, 10)]
SMALLEST_SHARE = 0.0001


def band(x: Column, cuts: list[float]) -> Column:
    """1 for values up to the first of the ascending ``cuts``, one more beyond each."""
    return sum(((x > cut).cast("int") for cut in cuts), F.lit(1))


def stability_index(counts: list[tuple[int, int]]) -> float | None:
    """Population stability index of two distributions given as their counts in each band."""
    totals = [sum(side) for side in zip(*counts)]
    if not all(totals):
        return None
    shares = [[max(n / total, SMALLEST_SHARE) for n, total in zip(pair, totals)] for pair in counts]
    return sum((new - old) * math.log(new / old) for old, new in shares)


def drift(learned: DataFrame, live: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of both tables in tenths of ``learned``, and how far ``live`` has moved, for each number.

    The cut points are exact. Nulls and NaN don't count. Only counts reach the driver.
    """
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
    learned, live = (df.select(*[number(c) for c in columns]) for df in (learned, live))
    cuts = {c: sorted({x for x in values if x is not None}) for c, values in values_at_shares(learned, columns, TENTHS).items()}
    banded = F.array(*[F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), band(F.col(c), cuts[c])).alias("band")) for c in columns])
    counts = {}
    for side, df in enumerate((learned, live)):
        for r in df.select(F.inline(banded)).where("band is not null").groupBy("feature", "band").count().collect():
            counts[side, r["feature"], r["band"]] = r["count"]
    rows = []
    for c in columns:
        both = [(counts.get((0, c, b), 0), counts.get((1, c, b), 0)) for b in range(1, len(cuts[c]) + 2)]
        index = stability_index(both)
        rows += [(c, b, upper, *pair, index) for b, (upper, pair) in enumerate(zip([*cuts[c], None], both), 1)]
    schema = "feature string, band int, upper double, loans bigint, applications bigint, psi double"
    return learned.sparkSession.createDataFrame(rows, schema)


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far live applications have moved from the loans that the model learned from."""
    live = latest_application_per_loan(spark, data_dir).withColumn("dti_ratio", F.col("dti_ratio") / 100)
    return drift(read_table(spark, data_dir, "loan_records"), live, SERVING_NUMBERS)


def banded_outcomes(scored: DataFrame, score: str, label: str) -> DataFrame:
    """One row per tenth of ``scored`` by falling score: its size, mean score and defaults, and
    how much of all defaults lies there or higher.

    Equal scores share a band. The bands' borders are selected exactly, without a sort, so
    no task has to hold more than its own rows.
    """
    falling = scored.select((-F.col(score)).alias("falling"), F.col(label).cast("bigint").alias("label"))
    (cuts,) = values_at_shares(falling, ["falling"], TENTHS).values()
    bands = falling.groupBy(band(F.col("falling"), [x for x in cuts if x is not None]).alias("band")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("label").alias("defaults"), (-F.avg("falling")).alias("mean_p_default")
    )
    all_bands = Window.partitionBy()  # ten rows at most
    so_far = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    repaid = F.col("loans") - F.col("defaults")
    share = lambda n: F.try_divide(F.sum(n).over(so_far).cast("double"), F.sum(n).over(all_bands).cast("double"))
    return bands.select(
        "band",
        "loans",
        "defaults",
        "mean_p_default",
        (F.col("defaults") / F.col("loans")).alias("default_rate"),
        share(F.col("defaults")).alias("captured"),
        (share(F.col("defaults")) - share(repaid)).alias("ks"),
    )


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed default rate by risk tenth, to set a cut-off."""
    return banded_outcomes(scored_labelled(spark, data_dir), "p_default", LABEL)


RISK_BANDS_SQL = (
    SCORED_LABELLED_CTE
    + """, h AS (
  SELECT *, CAST(1 + (10 * (rank() OVER (ORDER BY p_default DESC) - 1)) // (count(*) OVER ()) AS INTEGER) AS band FROM l
), b AS (
  SELECT band, count(*) AS loans, CAST(sum(default_flag) AS BIGINT) AS defaults, avg(p_default) AS mean_p_default
  FROM h GROUP BY band
), c AS (
  SELECT *, sum(defaults) OVER w / nullif(sum(defaults) OVER (), 0) AS captured,
         sum(loans - defaults) OVER w / nullif(sum(loans - defaults) OVER (), 0) AS repaid
  FROM b WINDOW w AS (ORDER BY band)
)
SELECT band, loans, defaults, mean_p_default, defaults / loans AS default_rate, captured, captured - repaid AS ks FROM c
"""
)


def _drift_sql() -> str:
    values = lambda table, c, scale="": (
        f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE){scale} AS v FROM {table} WHERE {c} IS NOT NULL"
        + (f" AND NOT isnan({c})" if c in DOUBLE_NUMBERS else "")
    )
    learned = " UNION ALL ".join(values("loan_records", c) for c in SERVING_NUMBERS)
    live = " UNION ALL ".join(values("a", c, " / 100" if c == "dti_ratio" else "") for c in SERVING_NUMBERS)
    features = ", ".join(f"('{c}')" for c in SERVING_NUMBERS)
    return f"""
WITH a AS MATERIALIZED ({LATEST_APPLICATION_PER_LOAN_SQL}), l AS ({learned}), p AS ({live}),
n AS (SELECT feature, v, count(*) AS n FROM l GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY feature ORDER BY v) AS upto, sum(n) OVER (PARTITION BY feature) AS total FROM n),
c AS (SELECT DISTINCT feature, min(v) AS upper FROM s, range(1, 10) t(k) WHERE 10 * upto >= k * total GROUP BY feature, k),
b AS (
  SELECT feature, upper, lag(upper) OVER w AS lower, CAST(row_number() OVER w AS INTEGER) AS band
  FROM (FROM c UNION ALL SELECT f, NULL FROM (VALUES {features}) t(f)) WINDOW w AS (PARTITION BY feature ORDER BY upper NULLS LAST)
), r AS (
  SELECT feature, band, upper,
         (SELECT count(*) FROM l WHERE l.feature = b.feature AND (lower IS NULL OR v > lower) AND (upper IS NULL OR v <= upper)) AS loans,
         (SELECT count(*) FROM p WHERE p.feature = b.feature AND (lower IS NULL OR v > lower) AND (upper IS NULL OR v <= upper)) AS applications
  FROM b
), q AS (
  SELECT *, greatest(loans / sum(loans) OVER w, {SMALLEST_SHARE}) AS x, greatest(applications / sum(applications) OVER w, {SMALLEST_SHARE}) AS y
  FROM r WINDOW w AS (PARTITION BY feature)
)
SELECT feature, band, upper, loans, applications, sum((y - x) * ln(y / x)) OVER (PARTITION BY feature) AS psi FROM q
"""


APPLICATION_DRIFT_SQL = _drift_sql()

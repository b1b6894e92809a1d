"""Number arrays and distances between them, as JVM-side higher-order functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_array(columns: Sequence[str]) -> Column:
    """The columns as one array of doubles; null when any value is null or NaN."""
    doubles = [F.col(c).cast("double") for c in columns]
    missing = F.lit(False)
    for d in doubles:
        missing = missing | d.isNull() | F.isnan(d)
    return F.when(~missing, F.array(*doubles))


def literal_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _sum_pairs(a: Column, b: Column, fn) -> Column:
    return F.aggregate(F.zip_with(a, b, fn), F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    return _sum_pairs(a, b, lambda x, y: x * y)


def cosine_similarity(a: Column, b: Column) -> Column:
    """a·b / (‖a‖·‖b‖); null when a norm is zero."""
    norms = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    return F.when(norms != 0, dot(a, b) / norms)


def euclidean_distance(a: Column, b: Column) -> Column:
    return F.sqrt(_sum_pairs(a, b, lambda x, y: (x - y) * (x - y)))


def manhattan_distance(a: Column, b: Column) -> Column:
    return _sum_pairs(a, b, lambda x, y: F.abs(x - y))


def minkowski_distance(a: Column, b: Column, p: float) -> Column:
    """(Σ |a_i − b_i|^p)^(1/p)."""
    total = _sum_pairs(a, b, lambda x, y: F.pow(F.abs(x - y), F.lit(float(p))))
    return F.pow(total, F.lit(1.0 / float(p)))

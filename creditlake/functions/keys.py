"""Reproducible per-key random draws.

A seeded ``rand()`` changes with partitioning, so splits, samples and folds
draw from a hash of the loan key instead: the same key always lands on the
same side, whatever the partitioning or row order, and repeats of a loan move
together. Each purpose uses its own salt so the draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(salt: str, key: Column | str) -> Column:
    """u(salt + key): the first 8 hex digits of MD5(salt + key) divided by 2^32, in [0, 1)."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key_col))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)

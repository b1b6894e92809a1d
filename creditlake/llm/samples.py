"""Which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A quarter of all ids never takes part in learning, so that models can be judged on it.
FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning; a document without an id isn't used either."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(True))

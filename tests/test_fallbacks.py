"""The paths taken beyond each size bound give the same results as the bounded paths."""

from __future__ import annotations

from creditlake.operators import spelling
from creditlake.schema import CATEGORY_COLUMNS
from creditlake.sources.tables import read_table


def test_joined_spellings_conform_like_inlined_ones(spark, odd, monkeypatch):
    df = read_table(spark, odd, "loan_records")
    inlined = sorted(map(repr, spelling.conform_spellings(df, CATEGORY_COLUMNS).collect()))
    monkeypatch.setattr(spelling, "INLINE_VARIANTS", 0)
    assert sorted(map(repr, spelling.conform_spellings(df, CATEGORY_COLUMNS).collect())) == inlined

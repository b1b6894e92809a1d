"""Property checks against brute force on generated small tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from creditlake.operators import profiling

values = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, parts=st.integers(1, 5))
def test_exact_median_matches_brute_force(spark, xs, parts):
    df = spark.createDataFrame([(x,) for x in xs], "x int").repartition(parts)
    present = sorted(x for x in xs if x is not None)
    want = present[math.ceil(len(present) / 2) - 1] if present else None
    assert profiling.exact_lower_medians(df, ["x"], accuracy=50) == {"x": want}

"""Nested selection and tuning, equal results on any cluster, and the refresh of the serving model."""

from __future__ import annotations

import hashlib

import pytest
from creditlake.plans import features
from creditlake.schema import KEY
from creditlake.sources.tables import read_table


def u(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def test_importances_do_not_depend_on_the_partitions(spark, sf0001):
    frame, layout = features.study_frame(read_table(spark, sf0001, "loan_records"))
    one = features.forest_importances(frame.coalesce(1), layout)
    assert one == features.forest_importances(frame.repartition(13), layout)


def test_selected_slots_are_those_of_the_raw_array(spark, sf001):
    frame = features.study_features(spark, sf001).select(KEY, "raw_features")
    layout = features.study_frame(read_table(spark, sf001, "loan_records"))[1]
    rows = features.select_by_importance(spark, sf001).join(frame, KEY).where("raw_features IS NOT NULL").collect()
    offsets = layout.offsets()
    assert rows and len({tuple(r.kept) for r in rows}) == 1
    for r in rows:
        want = [x for name in r.kept for x in r.raw_features[offsets[name][0] :][: offsets[name][1]]]
        assert r.features == want

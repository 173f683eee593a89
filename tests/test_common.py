"""Whole-row digests and the removal of exact repeats."""

from __future__ import annotations

from clickpath.plans.common import drop_exact_repeats


def test_rows_that_differ_only_in_nulls_are_kept(spark):
    schema = "id LONG, geo STRUCT<country: STRING, city: STRING>, hits ARRAY<LONG>"
    rows = [(1, ("x", None), None), (1, (None, "x"), None), (1, (None, "x"), []), (1, (None, "x"), [])]
    assert drop_exact_repeats(spark.createDataFrame(rows, schema), ["id"]).count() == 3

"""The session table holds the valid rows of the export once, unchanged, by date."""

from __future__ import annotations

from clickpath.plans import quality
from clickpath.sources import tables


def test_loading_twice_leaves_the_same_rows_with_the_same_types(spark, small_dir):
    export = tables.web_sessions(spark, small_dir)
    valid = export.filter(quality.invalid_reason().isNull())
    for _ in range(2):
        quality.load_session_table(spark, small_dir)
        loaded = quality.session_table(spark)
        assert loaded.dtypes == export.dtypes
        assert loaded.count() == valid.distinct().count()
        assert loaded.exceptAll(valid.distinct()).isEmpty()
    day = loaded.filter("date = '20170701'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in day

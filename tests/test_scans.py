"""Reports read no more of the session log than they use."""

from __future__ import annotations

from clickpath.plans import products


def test_product_reports_read_only_the_fields_they_use(spark, small_dir):
    lines = products.product_lines(spark, small_dir, ("v2ProductName",))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "v2ProductName" in plan and "productSKU" not in plan and "productPrice" not in plan

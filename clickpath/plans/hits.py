"""Hit-level reports: the flattened hit table, the checkout funnel and a check of
transaction totals against purchase hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.expressions import FUNNEL_STEPS, PURCHASE_CODE, action_code, safe_ratio
from clickpath.sources import tables

CODE_SQL = r"TRY_CAST(regexp_extract({}, '^\s*([0-9]+)\s*$', 1) AS BIGINT)"


def flatten_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hit with the visit key, the raw action_type and its integer code."""
    s = tables.web_sessions(spark, base_dir)
    h = s.select("fullVisitorId", "visitId", "date", F.explode("hits").alias("h"))
    products = F.when(F.col("h.product").isNull(), F.lit(0)).otherwise(F.size("h.product"))
    return h.select(
        "fullVisitorId", "visitId", "date",
        F.col("h.hitNumber").alias("hitNumber"),
        F.col("h.type").alias("type"),
        F.col("h.page.pagePath").alias("pagePath"),
        F.col("h.eCommerceAction.action_type").alias("action_type"),
        action_code("h.eCommerceAction.action_type").alias("action_code"),
        products.cast("int").alias("products"),
    )


FLATTEN_HITS_SQL = f"""
WITH h AS (SELECT fullVisitorId, visitId, date, UNNEST(hits) AS h FROM web_sessions)
SELECT fullVisitorId, visitId, date, h.hitNumber AS hitNumber, h.type AS type, h.page.pagePath AS pagePath,
       h.eCommerceAction.action_type AS action_type,
       {CODE_SQL.format('h.eCommerceAction.action_type')} AS action_code,
       CAST(COALESCE(len(h.product), 0) AS INTEGER) AS products
FROM h
"""


def furthest_step(action_types) -> F.Column:
    """Largest funnel code among a session's hits, 0 when none.

    Works on the path ``hits.eCommerceAction.action_type`` so the scan reads
    only that leaf of the nested hits.
    """
    codes = F.transform(action_types, lambda a: action_code(a))
    steps = F.filter(codes, lambda c: c.isin(*FUNNEL_STEPS))
    return F.coalesce(F.array_max(steps), F.lit(0))


def checkout_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits reaching each ecommerce step and the share moving on from the previous one."""
    s = tables.web_sessions(spark, base_dir)
    best = s.select(furthest_step(F.col("hits.eCommerceAction.action_type")).alias("best"))
    # One global aggregate with a conditional count per step; the result is
    # then turned into one row per step.
    counts = best.agg(
        F.count(F.lit(1)).alias("s0"),
        *[F.count_if(F.col("best") >= step).alias(f"s{step}") for step in FUNNEL_STEPS],
    )
    prev = ["s0", *[f"s{step}" for step in FUNNEL_STEPS[:-1]]]
    rows = [
        F.struct(F.lit(step).cast("int").alias("step"), F.col(f"s{step}").alias("visits"),
                 safe_ratio(f"s{step}", p).alias("share_of_previous"))
        for step, p in zip(FUNNEL_STEPS, prev)
    ]
    return counts.select(F.inline(F.array(*rows)))


CHECKOUT_FUNNEL_SQL = f"""
WITH b AS (
  SELECT COALESCE(list_max(list_filter(list_transform(hits, lambda h: {CODE_SQL.format('h.eCommerceAction.action_type')}),
                                        lambda c: c IN (1, 2, 3, 5, 6))), 0) AS best
  FROM web_sessions),
c AS (SELECT COUNT(*) AS s0, COUNT(*) FILTER (WHERE best >= 1) AS s1, COUNT(*) FILTER (WHERE best >= 2) AS s2,
             COUNT(*) FILTER (WHERE best >= 3) AS s3, COUNT(*) FILTER (WHERE best >= 5) AS s5,
             COUNT(*) FILTER (WHERE best >= 6) AS s6 FROM b)
SELECT 1 AS step, s1::BIGINT AS visits, s1::DOUBLE / NULLIF(s0, 0) AS share_of_previous FROM c
UNION ALL SELECT 2, s2, s2::DOUBLE / NULLIF(s1, 0) FROM c
UNION ALL SELECT 3, s3, s3::DOUBLE / NULLIF(s2, 0) FROM c
UNION ALL SELECT 5, s5, s5::DOUBLE / NULLIF(s3, 0) FROM c
UNION ALL SELECT 6, s6, s6::DOUBLE / NULLIF(s5, 0) FROM c
"""


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions whose transaction totals disagree with their purchase hits."""
    s = tables.web_sessions(spark, base_dir)
    buys = F.filter(F.coalesce(F.col("hits"), F.array()),
                    lambda h: action_code(h["eCommerceAction"]["action_type"]) == PURCHASE_CODE)
    revenues = F.filter(
        F.flatten(F.transform(buys, lambda h: F.coalesce(h["product"]["productRevenue"], F.array()))),
        lambda r: r.isNotNull(),
    )
    line_revenue = F.when(F.size(revenues) > 0,
                          F.aggregate(revenues, F.lit(0).cast("bigint"), lambda acc, r: acc + r))
    rows = s.select(
        "fullVisitorId", "visitId", "date",
        F.col("totals.transactions").alias("transactions"),
        F.size(buys).cast("bigint").alias("purchase_hits"),
        F.col("totals.transactionRevenue").alias("transactionRevenue"),
        line_revenue.alias("line_revenue"),
    )
    mismatch = (F.coalesce("transactions", F.lit(0)) != F.col("purchase_hits")) | ~F.col(
        "transactionRevenue").eqNullSafe(F.col("line_revenue"))
    return rows.filter(mismatch)


REVENUE_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT fullVisitorId, visitId, date, totals.transactions AS transactions, totals.transactionRevenue AS tr,
         list_filter(COALESCE(hits, []), lambda h: {CODE_SQL.format('h.eCommerceAction.action_type')} = 6) AS buys
  FROM web_sessions),
s AS (
  SELECT fullVisitorId, visitId, date, transactions, len(buys)::BIGINT AS purchase_hits, tr AS transactionRevenue,
         (SELECT SUM(x) FROM (SELECT UNNEST(flatten(list_transform(buys, lambda h: list_transform(COALESCE(h.product, []),
              lambda p: p.productRevenue)))) AS x))::BIGINT AS line_revenue
  FROM r)
SELECT * FROM s
WHERE COALESCE(transactions, 0) <> purchase_hits OR transactionRevenue IS DISTINCT FROM line_revenue
"""

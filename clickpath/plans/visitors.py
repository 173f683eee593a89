"""Visitor-level reports: profiles, first visits, return purchases and cohorts.

Per-visitor facts (first visit, first return purchase, label) come from a
single aggregation keyed by visitor, using ``min`` over structs to pick the
earliest row.  Partial aggregation keeps a visitor with a huge share of the
rows from becoming one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.expressions import (
    is_return_purchase,
    micros_sum_to_units,
    safe_ratio,
    sum_micros,
    yyyymmdd_to_date,
)
from clickpath.operators.ranking import row_numbers
from clickpath.plans.common import drop_exact_repeats
from clickpath.plans.labels import LABEL, return_purchase_flag
from clickpath.sources import tables

VISIT_FIELDS = ("visitStartTime", "visitId", "date", "channelGrouping")


def _visit_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in VISIT_FIELDS])


def visitor_milestones(sessions: DataFrame) -> DataFrame:
    """Per visitor: earliest first visit, earliest return purchase and the label.

    The first visit is the row with newVisits = 1 and the smallest
    (visitStartTime, visitId, date); the return purchase is the earliest row
    with transactions > 0 and NULL newVisits.
    """
    first = F.min(F.when(F.col("totals.newVisits") == 1, _visit_struct()))
    buy = F.min(F.when(is_return_purchase(), _visit_struct()))
    return (
        sessions.filter(F.col("fullVisitorId").isNotNull())
        .groupBy("fullVisitorId")
        .agg(first.alias("first"), buy.alias("buy"),
             F.max(return_purchase_flag()).cast("bigint").alias(LABEL))
    )


# DuckDB form of the milestones, shared by the equivalent SQL statements below.
MILESTONES_SQL = """
WITH f AS (
  SELECT fullVisitorId, date AS first_date, channelGrouping AS first_channel,
         ROW_NUMBER() OVER (PARTITION BY fullVisitorId
                            ORDER BY visitStartTime, visitId NULLS FIRST, date NULLS FIRST) AS rn
  FROM web_sessions WHERE fullVisitorId IS NOT NULL AND totals.newVisits = 1),
b AS (
  SELECT fullVisitorId, date AS purchase_date, channelGrouping AS purchase_channel,
         ROW_NUMBER() OVER (PARTITION BY fullVisitorId
                            ORDER BY visitStartTime, visitId NULLS FIRST, date NULLS FIRST) AS rn
  FROM web_sessions WHERE fullVisitorId IS NOT NULL AND totals.transactions > 0 AND totals.newVisits IS NULL),
l AS (
  SELECT fullVisitorId,
         MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS label
  FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1),
firsts AS (SELECT * FROM f WHERE rn = 1),
buys AS (SELECT * FROM b WHERE rn = 1)
"""


def return_rate_by_first_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of new visitors who later buy on a return visit, by first-visit channel."""
    m = visitor_milestones(tables.web_sessions(spark, base_dir)).filter(F.col("first").isNotNull())
    agg = m.groupBy(F.col("first.channelGrouping").alias("channelGrouping")).agg(
        F.count(F.lit(1)).alias("new_visitors"),
        F.sum(LABEL).cast("bigint").alias("return_buyers"),
    )
    return agg.withColumn("rate", safe_ratio("return_buyers", "new_visitors"))


RETURN_RATE_BY_FIRST_CHANNEL_SQL = MILESTONES_SQL + """
SELECT f.first_channel AS channelGrouping, COUNT(*)::BIGINT AS new_visitors, SUM(l.label)::BIGINT AS return_buyers,
       SUM(l.label)::DOUBLE / COUNT(*) AS rate
FROM firsts f JOIN l USING (fullVisitorId) GROUP BY 1
"""


def cohort_return_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return-purchase rate of new visitors per month of their first visit."""
    m = visitor_milestones(tables.web_sessions(spark, base_dir)).filter(F.col("first").isNotNull())
    agg = m.groupBy(F.substring("first.date", 1, 6).alias("cohort")).agg(
        F.count(F.lit(1)).alias("new_visitors"),
        F.sum(LABEL).cast("bigint").alias("return_buyers"),
    )
    return agg.withColumn("rate", safe_ratio("return_buyers", "new_visitors"))


COHORT_RETURN_RATES_SQL = MILESTONES_SQL + """
SELECT substr(f.first_date, 1, 6) AS cohort, COUNT(*)::BIGINT AS new_visitors, SUM(l.label)::BIGINT AS return_buyers,
       SUM(l.label)::DOUBLE / COUNT(*) AS rate
FROM firsts f JOIN l USING (fullVisitorId) GROUP BY 1
"""


def days_to_return_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each new visitor's first visit to their first return purchase."""
    m = visitor_milestones(tables.web_sessions(spark, base_dir))
    m = m.filter(F.col("first").isNotNull() & F.col("buy").isNotNull())
    days = F.datediff(yyyymmdd_to_date("buy.date"), yyyymmdd_to_date("first.date"))
    return m.select(
        "fullVisitorId",
        F.col("first.date").alias("first_date"),
        F.col("buy.date").alias("purchase_date"),
        days.cast("int").alias("days"),
    )


DAYS_TO_RETURN_PURCHASE_SQL = MILESTONES_SQL + """
SELECT f.fullVisitorId, f.first_date, b.purchase_date,
       CAST(date_diff('day', try_strptime(f.first_date, '%Y%m%d'), try_strptime(b.purchase_date, '%Y%m%d'))
            AS INTEGER) AS days
FROM firsts f JOIN buys b USING (fullVisitorId)
"""


def channel_switch_for_return_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors per (first-visit channel, first-return-purchase channel) pair."""
    m = visitor_milestones(tables.web_sessions(spark, base_dir))
    m = m.filter(F.col("first").isNotNull() & F.col("buy").isNotNull())
    return m.groupBy(
        F.col("first.channelGrouping").alias("first_channel"),
        F.col("buy.channelGrouping").alias("purchase_channel"),
    ).agg(F.count(F.lit(1)).alias("visitors"))


CHANNEL_SWITCH_FOR_RETURN_BUYERS_SQL = MILESTONES_SQL + """
SELECT f.first_channel, b.purchase_channel, COUNT(*)::BIGINT AS visitors
FROM firsts f JOIN buys b USING (fullVisitorId) GROUP BY 1, 2
"""


def visitor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per visitor after removing exact repeated rows."""
    s = tables.web_sessions(spark, base_dir).filter(F.col("fullVisitorId").isNotNull())
    rows = drop_exact_repeats(s, [
        "fullVisitorId", "visitId", "date",
        F.col("totals.transactions").alias("transactions"),
        F.col("totals.totalTransactionRevenue").alias("revenue_micros"),
        return_purchase_flag().alias("flag"),
    ])
    agg = rows.groupBy("fullVisitorId").agg(
        F.count_distinct("visitId").alias("visits"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        sum_micros("revenue_micros").alias("__rev"),
        F.max("flag").cast("bigint").alias(LABEL),
    )
    return agg.select("fullVisitorId", "visits", "first_date", "last_date", "transactions",
                      micros_sum_to_units(F.coalesce("__rev", F.lit(0))).alias("revenue"), LABEL)


VISITOR_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_sessions WHERE fullVisitorId IS NOT NULL)
SELECT fullVisitorId, COUNT(DISTINCT visitId)::BIGINT AS visits, MIN(date) AS first_date, MAX(date) AS last_date,
       COALESCE(SUM(totals.transactions), 0)::BIGINT AS transactions,
       CAST(CAST(COALESCE(SUM(totals.totalTransactionRevenue), 0) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6)
            AS DECIMAL(38,6)) AS revenue,
       MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END)::BIGINT
         AS will_buy_on_return_visit
FROM d GROUP BY fullVisitorId
"""


def visit_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number each visitor's visits in time and measure the gap since the previous one.

    Numbering uses the distributed row-number operator, so a visitor with a
    third of all rows is spread over many range partitions; the previous
    visit is then found by an equi-join on (visitor, seq - 1).
    """
    s = tables.web_sessions(spark, base_dir).filter(
        F.col("fullVisitorId").isNotNull() & F.col("visitId").isNotNull())
    rows = drop_exact_repeats(s, ["fullVisitorId", "visitId", "date", "visitStartTime",
                                  (F.col("totals.newVisits") == 1).alias("is_new")])
    numbered = row_numbers(
        rows,
        order_by=[F.col("visitStartTime").asc(), F.col("visitId").asc(), F.col("date").asc_nulls_first()],
        partition_by=["fullVisitorId"],
        name="seq",
    )
    prev = numbered.select(
        F.col("fullVisitorId").alias("__v"),
        (F.col("seq") + 1).alias("__next"),
        F.col("visitStartTime").alias("__prev_start"),
    )
    joined = numbered.join(
        prev, (numbered["fullVisitorId"] == prev["__v"]) & (numbered["seq"] == prev["__next"]), "left")
    return joined.select(
        "fullVisitorId", "visitId", "date",
        F.col("seq").cast("bigint").alias("seq"),
        (F.col("visitStartTime") - F.col("__prev_start")).alias("gap_seconds"),
        F.coalesce("is_new", F.lit(False)).alias("is_new"),
    )


VISIT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_sessions WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL)
SELECT fullVisitorId, visitId, date,
       ROW_NUMBER() OVER w::BIGINT AS seq,
       visitStartTime - LAG(visitStartTime) OVER w AS gap_seconds,
       COALESCE(totals.newVisits = 1, false) AS is_new
FROM d WINDOW w AS (PARTITION BY fullVisitorId ORDER BY visitStartTime, visitId, date NULLS FIRST)
"""

"""Return-visit purchase labels.

A visitor's label is 1 when any of their sessions, at any date, is a purchase
on a return visit: ``totals.transactions > 0`` and ``totals.newVisits`` NULL.
A purchase on a first visit neither sets nor clears it.  Labels aggregate all
sessions of a visitor with map-side partial aggregation, so a visitor holding a
large share of the rows (a monitor) costs one row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.expressions import is_return_purchase, safe_ratio
from clickpath.sources import tables

LABEL = "will_buy_on_return_visit"


def return_purchase_flag(cutoff: str | None = None):
    flag = is_return_purchase()
    if cutoff is not None:
        flag = flag & (F.col("date") <= F.lit(cutoff))
    return F.when(flag, 1).otherwise(0)


def labels_of(sessions: DataFrame, cutoff: str | None = None) -> DataFrame:
    """One row per non-NULL fullVisitorId with its 0/1 label.

    With ``cutoff`` (yyyyMMdd text) only purchases dated on or before it count;
    visitors with only later rows still appear, labelled 0.
    """
    return (
        sessions.filter(F.col("fullVisitorId").isNotNull())
        .groupBy("fullVisitorId")
        .agg(F.max(return_purchase_flag(cutoff)).cast("bigint").alias(LABEL))
    )


def return_visit_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label each visitor 1 if they ever bought on a return visit, else 0."""
    return labels_of(tables.web_sessions(spark, base_dir))


RETURN_VISIT_LABELS_SQL = """
SELECT fullVisitorId,
       CAST(MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS will_buy_on_return_visit
FROM web_sessions
WHERE fullVisitorId IS NOT NULL
GROUP BY fullVisitorId
"""


def return_visit_labels_cutoff(spark: SparkSession, base_dir: str, cutoff: str = "20170430") -> DataFrame:
    """Labels that only count purchases dated on or before ``cutoff``."""
    return labels_of(tables.web_sessions(spark, base_dir), cutoff=cutoff)


RETURN_VISIT_LABELS_CUTOFF_SQL = """
SELECT fullVisitorId,
       CAST(MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL AND date <= '20170430'
                     THEN 1 ELSE 0 END) AS BIGINT) AS will_buy_on_return_visit
FROM web_sessions
WHERE fullVisitorId IS NOT NULL
GROUP BY fullVisitorId
"""


def buyer_counts_of(labels: DataFrame) -> DataFrame:
    return labels.groupBy(LABEL).agg(F.count(F.lit(1)).alias("total_visitors"))


def return_buyer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of visitors with each value of the return-visit label."""
    return buyer_counts_of(labels_of(tables.web_sessions(spark, base_dir)))


RETURN_BUYER_COUNTS_SQL = f"""
SELECT will_buy_on_return_visit, COUNT(*) AS total_visitors
FROM ({RETURN_VISIT_LABELS_SQL}) l
GROUP BY will_buy_on_return_visit
"""


def base_rate_of(df: DataFrame, population: str, label: str = LABEL) -> DataFrame:
    """Rows, positives and their share in one labelled relation."""
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.col(label)), F.lit(0)).cast("bigint").alias("positives"),
    )
    return agg.select(F.lit(population).alias("population"), "n", "positives",
                      safe_ratio("positives", "n").alias("rate"))

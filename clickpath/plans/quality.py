"""Validation of raw session rows and per-day data-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpath.functions.expressions import is_bad_action, yyyymmdd_to_date
from clickpath.plans.common import row_fingerprint
from clickpath.sources import store, tables
from clickpath.sources.schemas import SCHEMAS


def invalid_reason() -> F.Column:
    """Why a session row fails validation, NULL when it is valid; the first failing check wins."""
    bad_date = yyyymmdd_to_date("date").isNull()
    return (
        F.when(F.col("fullVisitorId").isNull(), "null_visitor")
        .when(F.col("visitId").isNull(), "null_visit")
        .when(bad_date, "bad_date")
    )


def quarantine_invalid_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw session rows that fail validation, with the reason (repeats stay repeated)."""
    s = tables.session_export(spark, base_dir)
    return (s.select("fullVisitorId", "visitId", "date", invalid_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


QUARANTINE_INVALID_SESSIONS_SQL = """
SELECT fullVisitorId, visitId, date,
       CASE WHEN fullVisitorId IS NULL THEN 'null_visitor'
            WHEN visitId IS NULL THEN 'null_visit'
            ELSE 'bad_date' END AS reason
FROM web_sessions
WHERE fullVisitorId IS NULL OR visitId IS NULL OR date IS NULL
   OR NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL
"""


def load_session_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session rows that pass validation: the complement of the quarantine."""
    s = tables.session_export(spark, base_dir)
    return s.filter(invalid_reason().isNull())


def session_table(spark: SparkSession) -> DataFrame | None:
    """The session table as ``load_session_table`` last wrote it; a filter on ``date`` reads only those days."""
    return store.read_table_snapshot(spark, tables.SESSION_TABLE, schema=StructType.fromDDL(SCHEMAS["web_sessions"]))


def load_session_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the valid rows of the export, each distinct one once, as the session table, by date.

    Returns the rows read, invalid, repeated and loaded for each date.  A rerun
    replaces the table.
    """
    export = tables.session_export(spark, base_dir)
    valid = export.filter(invalid_reason().isNull())
    once = valid.withColumn("__row", row_fingerprint(valid)).dropDuplicates(["date", "__row"]).drop("__row")
    # Rebalancing gives each date few files, and splits a date that holds too much for one.
    store.write_table(once.hint("rebalance", "date"), tables.SESSION_TABLE, lineage=base_dir, partition_by=["date"])
    loaded = session_table(spark).groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    read = export.groupBy("date").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(invalid_reason().isNotNull()).alias("invalid_rows"))
    loaded_rows = F.coalesce("n", F.lit(0)).cast("bigint")
    return read.join(loaded, F.col("date") == F.col("day"), "left").select(
        "date", "input_rows", "invalid_rows",
        (F.col("input_rows") - F.col("invalid_rows") - loaded_rows).alias("repeated_rows"),
        loaded_rows.alias("loaded_rows"))


LOAD_SESSION_TABLE_SQL = """
WITH r AS (
  SELECT date, md5(CAST(to_json(s) AS VARCHAR)) AS fp,
         fullVisitorId IS NOT NULL AND visitId IS NOT NULL AND COALESCE(regexp_full_match(date, '[0-9]{8}'), false)
           AND try_strptime(date, '%Y%m%d') IS NOT NULL AS valid
  FROM web_sessions s)
SELECT date, COUNT(*)::BIGINT AS input_rows, COUNT(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_rows,
       (COUNT(*) FILTER (WHERE valid) - COUNT(DISTINCT fp) FILTER (WHERE valid))::BIGINT AS repeated_rows,
       COUNT(DISTINCT fp) FILTER (WHERE valid)::BIGINT AS loaded_rows
FROM r GROUP BY 1
"""


def session_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of data-quality problems per reporting day (NULL date its own row)."""
    s = tables.session_export(spark, base_dir)
    bad_codes = F.size(F.filter(F.coalesce(F.col("hits.eCommerceAction.action_type"), F.array()),
                                lambda a: is_bad_action(a)))
    per_row = s.select(
        "date",
        row_fingerprint(s).alias("fp"),
        F.col("fullVisitorId").isNull().cast("int").alias("nv"),
        F.col("visitId").isNull().cast("int").alias("nvi"),
        F.col("totals.pageviews").isNull().cast("int").alias("npv"),
        (F.col("hits").isNull() | (F.size("hits") == 0)).cast("int").alias("nh"),
        bad_codes.alias("bad"),
        (F.col("totals.transactions") == 0).cast("int").alias("zt"),
    )
    # Identical rows share date and fingerprint; count each group once.
    groups = per_row.groupBy("date", "fp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("nv").alias("nv"), F.sum("nvi").alias("nvi"), F.sum("npv").alias("npv"),
        F.sum("nh").alias("nh"), F.sum("bad").alias("bad"), F.sum("zt").alias("zt"),
    )
    return groups.groupBy("date").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
        F.sum("nv").cast("bigint").alias("null_visitor"),
        F.sum("nvi").cast("bigint").alias("null_visit"),
        F.sum("npv").cast("bigint").alias("null_pageviews"),
        F.sum("nh").cast("bigint").alias("no_hits"),
        F.sum("bad").cast("bigint").alias("bad_action_codes"),
        F.coalesce(F.sum("zt"), F.lit(0)).cast("bigint").alias("zero_transactions"),
    )


SESSION_QUALITY_REPORT_SQL = r"""
WITH r AS (
  SELECT date, md5(CAST(to_json(s) AS VARCHAR)) AS fp,
         (fullVisitorId IS NULL)::INT AS nv, (visitId IS NULL)::INT AS nvi,
         (totals.pageviews IS NULL)::INT AS npv, (hits IS NULL OR len(hits) = 0)::INT AS nh,
         len(list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type IS NOT NULL
                AND NOT regexp_full_match(h.eCommerceAction.action_type, '\s*[0-9]+\s*'))) AS bad,
         COALESCE(totals.transactions = 0, false)::INT AS zt
  FROM web_sessions s)
SELECT date, COUNT(*)::BIGINT AS rows, (COUNT(*) - COUNT(DISTINCT fp))::BIGINT AS repeated_rows,
       SUM(nv)::BIGINT AS null_visitor, SUM(nvi)::BIGINT AS null_visit, SUM(npv)::BIGINT AS null_pageviews,
       SUM(nh)::BIGINT AS no_hits, SUM(bad)::BIGINT AS bad_action_codes, SUM(zt)::BIGINT AS zero_transactions
FROM r GROUP BY date
"""

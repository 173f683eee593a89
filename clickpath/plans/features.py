"""First-visit feature sets for the propensity models.

Two feature sets exist.  The two-feature set keeps every first visit in the
date range, with or without hits.  The nine-feature set keeps first visits that
have at least one hit, one row per distinct (visitor, visit, features).  Its
``latest_ecommerce_progress`` is the largest well-formed action code over the
hits, taken with ``array_max`` on the path ``hits.eCommerceAction.action_type``:
hits are never exploded and regrouped, and the scan reads only that leaf.

Labels always come from all sessions of the visitor, whatever the date range
of the features (unless a label cut-off is given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.expressions import action_code
from clickpath.plans.labels import LABEL, base_rate_of, labels_of
from clickpath.sources import tables

TRAIN_RANGE = ("20160801", "20170430")
EVAL_RANGE = ("20170501", "20170630")
SCORE_RANGE = ("20170701", "20170801")
SPLITS = {"train": TRAIN_RANGE, "evaluate": EVAL_RANGE, "score": SCORE_RANGE}

NUMERIC_FEATURES = ["latest_ecommerce_progress", "bounces", "time_on_site", "pageviews"]
CATEGORICAL_FEATURES = ["source", "medium", "channelGrouping", "deviceCategory", "country"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
BASIC_FEATURES = ["bounces", "time_on_site"]
SESSION_ID = "unique_session_id"


def in_range(date_range: tuple[str, str] | None) -> F.Column:
    if date_range is None:
        return F.lit(True)
    return F.col("date").between(*date_range)


def first_visits(sessions: DataFrame, date_range: tuple[str, str] | None) -> DataFrame:
    """First-visit rows (newVisits = 1) of known visitors, optionally in a date range."""
    return sessions.filter(
        (F.col("totals.newVisits") == 1) & F.col("fullVisitorId").isNotNull() & in_range(date_range)
    )


def basic_features_of(sessions: DataFrame, date_range=TRAIN_RANGE, labels: DataFrame | None = None) -> DataFrame:
    """Two-feature rows: bounces and time on site (NULL as 0) with the label, repeats kept."""
    labels = labels if labels is not None else labels_of(sessions)
    fv = first_visits(sessions, date_range).select(
        "fullVisitorId",
        F.coalesce(F.col("totals.bounces"), F.lit(0)).alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).alias("time_on_site"),
    )
    return fv.join(labels, "fullVisitorId").select(*BASIC_FEATURES, LABEL)


def _nine_features() -> list[F.Column]:
    codes = F.transform(F.col("hits.eCommerceAction.action_type"), lambda a: action_code(a))
    return [
        F.array_max(codes).alias("latest_ecommerce_progress"),
        F.coalesce(F.col("totals.bounces"), F.lit(0)).alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).alias("time_on_site"),
        F.col("totals.pageviews").alias("pageviews"),
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"),
        F.col("channelGrouping"),
        F.col("device.deviceCategory").alias("deviceCategory"),
        F.coalesce(F.col("geoNetwork.country"), F.lit("")).alias("country"),
    ]


def session_rows(sessions: DataFrame, date_range=TRAIN_RANGE, labels: DataFrame | None = None,
                 with_split: bool = False) -> DataFrame:
    """Nine-feature first-visit rows with the visit key and label.

    One row per distinct (fullVisitorId, visitId, nine features) over first
    visits with at least one hit.  The rows are repartitioned once by visitor:
    that exchange serves both the distinct and the join with the labels,
    which are aggregated by visitor too.
    """
    labels = labels if labels is not None else labels_of(sessions)
    has_hits = F.size(F.col("hits.eCommerceAction.action_type")) > 0
    fv = first_visits(sessions, date_range).filter(has_hits)
    cols = ["fullVisitorId", "visitId", *_nine_features()]
    if with_split:
        split = None
        for name, (lo, hi) in SPLITS.items():
            cond = F.col("date").between(lo, hi)
            split = F.when(cond, name) if split is None else split.when(cond, name)
        cols = [split.alias("split"), *cols]
    rows = fv.select(*cols)
    if with_split:
        rows = rows.filter(F.col("split").isNotNull())
    rows = rows.repartition("fullVisitorId").distinct()
    return rows.join(labels, "fullVisitorId")


def with_session_id(rows: DataFrame) -> DataFrame:
    sid = F.concat(F.col("fullVisitorId"), F.lit("-"), F.col("visitId").cast("string"))
    return rows.withColumn(SESSION_ID, sid)


def session_features_of(sessions: DataFrame, date_range=TRAIN_RANGE, labels: DataFrame | None = None) -> DataFrame:
    """Nine-feature training rows: the label and the features, no id."""
    return session_rows(sessions, date_range, labels).select(LABEL, *FEATURES)


def scoring_features_of(sessions: DataFrame, date_range=SCORE_RANGE, labels: DataFrame | None = None) -> DataFrame:
    """Nine-feature rows with ``unique_session_id`` (visitor '-' visit), the input of scoring."""
    rows = with_session_id(session_rows(sessions, date_range, labels))
    return rows.select(SESSION_ID, LABEL, *FEATURES)


def basic_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-feature training rows of first visits in the training months."""
    return basic_features_of(tables.web_sessions(spark, base_dir))


def session_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine-feature training rows of first visits with hits in the training months."""
    return session_features_of(tables.web_sessions(spark, base_dir))


def scoring_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine-feature rows with a visit id for first visits of the scoring month."""
    return scoring_features_of(tables.web_sessions(spark, base_dir))


def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine-feature first-visit rows assigned to the train, evaluate and score date ranges."""
    sessions = tables.web_sessions(spark, base_dir)
    rows = with_session_id(session_rows(sessions, (min(lo for lo, _ in SPLITS.values()), max(hi for _, hi in SPLITS.values())),
                                        with_split=True))
    return rows.select("split", SESSION_ID, LABEL, *FEATURES)


def feature_preview(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` training first visits with the longest time on site, with labels."""
    rows = basic_features_of(tables.web_sessions(spark, base_dir))
    order = [F.desc("time_on_site"), F.asc("bounces"), F.asc(LABEL)]
    best = rows.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *BASIC_FEATURES, LABEL)


def base_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of positives among visitors, training first visits and scoring-month visits."""
    sessions = tables.web_sessions(spark, base_dir)
    labels = labels_of(sessions)
    return (
        base_rate_of(labels, "visitors")
        .unionByName(base_rate_of(basic_features_of(sessions, TRAIN_RANGE, labels), "first_visits"))
        .unionByName(base_rate_of(scoring_features_of(sessions, SCORE_RANGE, labels), "scoring_visits"))
    )


def encoding_stats_of(rows: DataFrame) -> DataFrame:
    """Training means of the numeric features and row counts of every category value."""
    means = rows.agg(*[F.avg(c).alias(c) for c in NUMERIC_FEATURES])
    mean_rows = means.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit("mean").alias("kind"),
                 F.lit(None).cast("string").alias("value"), F.col(c).cast("double").alias("stat"))
        for c in NUMERIC_FEATURES
    ])).alias("r")).select("r.*")
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in CATEGORICAL_FEATURES
    ])).alias("r")).select("r.*")
    cat_rows = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).cast("double").alias("stat"))
    cat_rows = cat_rows.select("feature", F.lit("category").alias("kind"), "value", "stat")
    return mean_rows.unionByName(cat_rows)


def encode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the feature encoding on the nine-feature training rows, returned as rows."""
    return encoding_stats_of(session_features(spark, base_dir))


# DuckDB form of the feature sets, shared by the equivalent SQL statements below.
CODE_SQL = r"TRY_CAST(regexp_extract({}, '^\s*([0-9]+)\s*$', 1) AS BIGINT)"
LABELS_SQL = """
lab AS (SELECT fullVisitorId,
               MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END)::BIGINT
                 AS will_buy_on_return_visit
        FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1)"""


def _rows_sql(where: str, extra: str = "") -> str:
    return f"""
WITH {LABELS_SQL},
fv AS (
  SELECT DISTINCT {extra} fullVisitorId, visitId,
         list_max(list_transform(hits, lambda h: {CODE_SQL.format('h.eCommerceAction.action_type')}))
           AS latest_ecommerce_progress,
         COALESCE(totals.bounces, 0) AS bounces, COALESCE(totals.timeOnSite, 0) AS time_on_site,
         totals.pageviews AS pageviews, trafficSource.source AS source, trafficSource.medium AS medium,
         channelGrouping, device.deviceCategory AS deviceCategory, COALESCE(geoNetwork.country, '') AS country
  FROM web_sessions
  WHERE totals.newVisits = 1 AND fullVisitorId IS NOT NULL AND len(hits) > 0 AND {where}),
rows AS (SELECT * FROM fv JOIN lab USING (fullVisitorId))
"""


_FEATURE_LIST = ", ".join(FEATURES)

BASIC_FEATURES_SQL = f"""
WITH {LABELS_SQL}
SELECT COALESCE(totals.bounces, 0) AS bounces, COALESCE(totals.timeOnSite, 0) AS time_on_site,
       l.will_buy_on_return_visit
FROM web_sessions s JOIN lab l USING (fullVisitorId)
WHERE s.totals.newVisits = 1 AND s.date BETWEEN '20160801' AND '20170430'
"""

SESSION_FEATURES_SQL = _rows_sql("date BETWEEN '20160801' AND '20170430'") + f"""
SELECT will_buy_on_return_visit, {_FEATURE_LIST} FROM rows
"""

SCORING_FEATURES_SQL = _rows_sql("date BETWEEN '20170701' AND '20170801'") + f"""
SELECT fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS unique_session_id, will_buy_on_return_visit,
       {_FEATURE_LIST} FROM rows
"""

TIME_SPLIT_SQL = _rows_sql(
    "date BETWEEN '20160801' AND '20170801'",
    extra="CASE WHEN date <= '20170430' THEN 'train' WHEN date <= '20170630' THEN 'evaluate' ELSE 'score' END AS split,",
) + f"""
SELECT split, fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS unique_session_id, will_buy_on_return_visit,
       {_FEATURE_LIST} FROM rows
"""

FEATURE_PREVIEW_SQL = f"""
WITH b AS ({BASIC_FEATURES_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY time_on_site DESC, bounces, will_buy_on_return_visit) AS INTEGER) AS rank,
       bounces, time_on_site, will_buy_on_return_visit
FROM b ORDER BY rank LIMIT 10
"""

BASE_RATE_SQL = f"""
WITH {LABELS_SQL},
b AS ({BASIC_FEATURES_SQL.replace(f"WITH {LABELS_SQL}", "")}),
s AS ({SCORING_FEATURES_SQL.replace(f"WITH {LABELS_SQL},", "WITH")})
SELECT 'visitors' AS population, COUNT(*)::BIGINT AS n, SUM(will_buy_on_return_visit)::BIGINT AS positives,
       SUM(will_buy_on_return_visit)::DOUBLE / NULLIF(COUNT(*), 0) AS rate FROM lab
UNION ALL
SELECT 'first_visits', COUNT(*), COALESCE(SUM(will_buy_on_return_visit), 0),
       SUM(will_buy_on_return_visit)::DOUBLE / NULLIF(COUNT(*), 0) FROM b
UNION ALL
SELECT 'scoring_visits', COUNT(*), COALESCE(SUM(will_buy_on_return_visit), 0),
       SUM(will_buy_on_return_visit)::DOUBLE / NULLIF(COUNT(*), 0) FROM s
"""

ENCODE_FEATURES_SQL = f"""
WITH r AS ({SESSION_FEATURES_SQL})
SELECT 'latest_ecommerce_progress' AS feature, 'mean' AS kind, NULL::VARCHAR AS value,
       AVG(latest_ecommerce_progress)::DOUBLE AS stat FROM r
UNION ALL SELECT 'bounces', 'mean', NULL, AVG(bounces) FROM r
UNION ALL SELECT 'time_on_site', 'mean', NULL, AVG(time_on_site) FROM r
UNION ALL SELECT 'pageviews', 'mean', NULL, AVG(pageviews) FROM r
UNION ALL SELECT 'source', 'category', source, COUNT(*) FROM r GROUP BY source
UNION ALL SELECT 'medium', 'category', medium, COUNT(*) FROM r GROUP BY medium
UNION ALL SELECT 'channelGrouping', 'category', channelGrouping, COUNT(*) FROM r GROUP BY channelGrouping
UNION ALL SELECT 'deviceCategory', 'category', deviceCategory, COUNT(*) FROM r GROUP BY deviceCategory
UNION ALL SELECT 'country', 'category', country, COUNT(*) FROM r GROUP BY country
"""

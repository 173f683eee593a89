"""Quality and monitoring reports over the log of batch prediction scores.

Scored rows are prediction-log rows with probabilities, one per (run, session)
since repeated rows are identical copies, with ``p`` the probability of label
1.  Each takes its visitor's return-visit label; a model is a
(model_name, model_version) pair.  Rankings inside a model (top fraction,
deciles, gains) use the distributed row-number operator, never a window over
all rows of a model.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.expressions import model_quality, prob_of_label, safe_ratio
from clickpath.operators.evaluation import auc_from_counts, exact_auc, roc_points
from clickpath.operators.ranking import join_groups, row_numbers, top_fraction
from clickpath.plans.common import drop_exact_repeats, with_global
from clickpath.plans.labels import LABEL, labels_of
from clickpath.sources import store, tables

MODEL = ["model_name", "model_version"]
PROBS = "predicted_will_buy_on_return_visit_probs"
PREDICTED = "predicted_will_buy_on_return_visit"


def scores_of(log: DataFrame) -> DataFrame:
    """Prediction-log rows with probabilities, one per (run, session), with ``p``."""
    rows = log.filter(F.col(PROBS).isNotNull()).withColumn("p", prob_of_label(PROBS, 1))
    rows = rows.filter(F.col("p").isNotNull())
    # Copies share run, session and visitor: adding the visitor to the key
    # lets one exchange by visitor serve both this and the label join.
    return rows.repartition("fullVisitorId").dropDuplicates(["fullVisitorId", "run_id", "unique_session_id"])


def labelled_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rows joined to their visitor's label ``y``; unmatched rows drop."""
    scores = scores_of(tables.prediction_log(spark, base_dir))
    labels = labels_of(tables.web_sessions(spark, base_dir)).withColumnRenamed(LABEL, "y")
    return scores.join(labels, "fullVisitorId").select(
        *MODEL, "run_id", "unique_session_id", "fullVisitorId", "visitId", "scored_at", PREDICTED, "p", "y"
    )


def logged_model_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC and quality grade of each logged model against the labels."""
    auc = exact_auc(labelled_scores(spark, base_dir), MODEL, "p", "y")
    return auc.select(*MODEL, "rows", "positives", "roc_auc", model_quality("roc_auc").alias("model_quality"))


# Bins per model for the approximate AUC.  Bins are model-specific quantiles,
# so a bin holds about 1/1024 of the rows and pairs sharing a bin (counted as
# half) move the AUC by well under 0.002.
AUC_BINS = 1024


def approx_logged_model_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of each logged model from per-model quantile bins of the scores."""
    scored = labelled_scores(spark, base_dir)
    probs = [i / AUC_BINS for i in range(1, AUC_BINS)]
    edges = scored.groupBy(*MODEL).agg(F.percentile_approx("p", probs, 20_000).alias("__edges"))
    binned = scored.join(F.broadcast(edges), MODEL)
    bin_id = F.size(F.filter("__edges", lambda e: e < F.col("p")))
    counts = binned.groupBy(*MODEL, bin_id.alias("score")).agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    auc = auc_from_counts(counts, MODEL)
    return auc.select(*MODEL, "rows", F.col("roc_auc").alias("roc_auc_estimate"))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """True- and false-positive rates at every distinct score of each logged model."""
    return roc_points(labelled_scores(spark, base_dir), MODEL, "p", "y")


def _ranked_by_score(scored: DataFrame) -> DataFrame:
    """Row number ``r`` per model by p descending, ties by session id ascending."""
    return row_numbers(scored, [F.col("p").desc(), F.col("unique_session_id").asc()],
                       partition_by=MODEL, name="r")


def targeting_of(scored: DataFrame, fraction: float, group: list[str]) -> DataFrame:
    """Precision, capture and lift of the top ``fraction`` of rows by p, per group."""
    scored = store.checkpointed(scored.select(*group, "unique_session_id", "p", "y"))
    totals = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").cast("bigint").alias("positives"))
    top = top_fraction(scored, fraction, "p", "unique_session_id", group).groupBy(*group).agg(
        F.count(F.lit(1)).alias("targeted"), F.coalesce(F.sum("y"), F.lit(0)).cast("bigint").alias("__hits"))
    out = join_groups(totals, top, group)
    precision = safe_ratio("__hits", "targeted")
    base = safe_ratio("positives", "n")
    return out.select(
        *group, "n", "positives", "targeted",
        precision.alias("precision"),
        safe_ratio("__hits", "positives").alias("capture"),
        base.alias("base_rate"),
        F.try_divide(precision, base).alias("lift"),
    )


def targeting_lift(spark: SparkSession, base_dir: str, fraction: float = 0.06) -> DataFrame:
    """Purchase rate, buyers captured and lift when targeting the top 6% by score."""
    out = targeting_of(labelled_scores(spark, base_dir), fraction, MODEL)
    return out.select(*MODEL, "n", "targeted", "precision", "capture", "base_rate", "lift")


GAIN_STEPS = 20


def cumulative_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of buyers captured in the top 5%, 10%, ..., 100% of rows by score, per model.

    The k-th cut holds ceil(k n / 20) rows, so row r (from 1) first falls in
    cut floor(20 (r - 1) / n) + 1; positives are counted per first cut and
    summed over k, a 20-row window per model.
    """
    scored = labelled_scores(spark, base_dir)
    ranked = _ranked_by_score(scored)
    totals = ranked.groupBy(*MODEL).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("positives"))
    joined = join_groups(ranked.select(*MODEL, "r", "y"), totals.select(*MODEL, "n"), MODEL)
    first_cut = (F.floor(F.lit(GAIN_STEPS) * (F.col("r") - 1) / F.col("n")) + 1).cast("int")
    per_cut = joined.groupBy(*MODEL, first_cut.alias("k")).agg(F.sum("y").alias("__pos"))
    cuts = totals.select(*MODEL, "n", "positives",
                         F.explode(F.sequence(F.lit(1), F.lit(GAIN_STEPS))).alias("k"))
    grid = cuts.join(per_cut, [*MODEL, "k"], "left")
    upto = Window.partitionBy(*MODEL).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("__cum", F.sum(F.coalesce("__pos", F.lit(0))).over(upto))
    targeted = F.ceil(F.col("k") * F.col("n") / F.lit(GAIN_STEPS)).cast("bigint")
    capture = safe_ratio("__cum", "positives")
    return grid.select(
        *MODEL, "k", targeted.alias("targeted"), capture.alias("capture"),
        F.try_divide(capture, targeted / F.col("n")).alias("lift"),
    )


def calibration_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted probability against observed rate in ten score buckets per model."""
    scored = labelled_scores(spark, base_dir)
    ranked = row_numbers(scored, [F.col("p").asc(), F.col("unique_session_id").asc()],
                         partition_by=MODEL, name="i")
    totals = ranked.groupBy(*MODEL).agg(F.count(F.lit(1)).alias("n"))
    joined = join_groups(ranked.select(*MODEL, "i", "p", "y"), totals, MODEL)
    bucket = (F.floor(F.lit(10) * (F.col("i") - 1) / F.col("n")) + 1).cast("int")
    return joined.groupBy(*MODEL, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p").alias("mean_p"),
        F.avg(F.col("y").cast("double")).alias("observed_rate"),
        F.min("p").alias("min_p"),
        F.max("p").alias("max_p"),
    )


def confusion_at_threshold(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and accuracy of each model at ``threshold``."""
    scored = labelled_scores(spark, base_dir)
    pos = F.col("p") > threshold
    agg = scored.groupBy(*MODEL).agg(
        F.count_if(pos & (F.col("y") == 1)).alias("tp"),
        F.count_if(pos & (F.col("y") == 0)).alias("fp"),
        F.count_if(~pos & (F.col("y") == 0)).alias("tn"),
        F.count_if(~pos & (F.col("y") == 1)).alias("fn"),
    )
    return agg.select(
        *MODEL, "tp", "fp", "tn", "fn",
        safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
        safe_ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("accuracy"),
    )


BASELINE_MODEL = "basic_logistic"


def compare_models(spark: SparkSession, base_dir: str, version: str = "v1") -> DataFrame:
    """ROC AUC of the logged models of one version on exactly the same sessions."""
    scored = labelled_scores(spark, base_dir).filter(F.col("model_version") == version)
    n_models = scored.agg(F.count_distinct("model_name").alias("__models"))
    per_session = scored.groupBy("unique_session_id").agg(F.count_distinct("model_name").alias("__m"))
    common = with_global(per_session, n_models).filter(F.col("__m") == F.col("__models"))
    rows = scored.join(common.select("unique_session_id"), "unique_session_id", "left_semi")
    auc = exact_auc(rows, ["model_name"], "p", "y")
    base = auc.filter(F.col("model_name") == BASELINE_MODEL).select(
        F.lit(1).alias("__all"), F.col("roc_auc").alias("__base"))
    out = auc.withColumn("__all", F.lit(1)).join(F.broadcast(base), "__all", "left")
    return out.select(
        "model_name", "rows", "roc_auc", model_quality("roc_auc").alias("model_quality"),
        (F.col("roc_auc") - F.col("__base")).alias("delta"),
    )


LOG_LOSS_EPS = 1e-15


def _log_loss(p: F.Column, y: F.Column) -> F.Column:
    q = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def compare_predictions(spark: SparkSession, base_dir: str, version: str = "v1") -> DataFrame:
    """Agreement, mean score difference and log loss of each pair of logged models."""
    scored = labelled_scores(spark, base_dir).filter(F.col("model_version") == version)
    side = scored.select("unique_session_id", "model_name", "p", "y")
    a = side.select("unique_session_id", F.col("model_name").alias("model_a"),
                    F.col("p").alias("pa"), F.col("y"))
    b = side.select("unique_session_id", F.col("model_name").alias("model_b"), F.col("p").alias("pb"))
    # A session is scored once per model of a version, so this join yields
    # one row per session and pair of models.
    pairs = a.join(b, "unique_session_id").filter(F.col("model_a") < F.col("model_b"))
    y = F.col("y").cast("double")
    return pairs.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(((F.col("pa") > 0.5) == (F.col("pb") > 0.5)).cast("double")).alias("agreement"),
        F.avg(F.abs(F.col("pa") - F.col("pb"))).alias("mean_abs_diff"),
        F.avg(_log_loss(F.col("pa"), y)).alias("log_loss_a"),
        F.avg(_log_loss(F.col("pb"), y)).alias("log_loss_b"),
    )


def _visit_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    s = tables.web_sessions(spark, base_dir).filter(
        F.col("fullVisitorId").isNotNull() & F.col("visitId").isNotNull())
    return s.groupBy("fullVisitorId", "visitId").agg(
        F.min("date").alias("visit_date"),
        F.min(F.when(F.col("totals.newVisits") == 1, F.struct(F.col("device.deviceCategory").alias("d"))))
        .alias("__first"),
    )


def auc_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of each logged model per device category of the scored first visit."""
    scored = labelled_scores(spark, base_dir)
    visits = _visit_attributes(spark, base_dir).select(
        "fullVisitorId", "visitId", F.col("__first.d").alias("deviceCategory"))
    rows = scored.join(visits, ["fullVisitorId", "visitId"], "left")
    return exact_auc(rows, [*MODEL, "deviceCategory"], "p", "y")


def score_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and visit day: rows, mean score, share above 0.5 and largest score."""
    scores = scores_of(tables.prediction_log(spark, base_dir))
    visits = _visit_attributes(spark, base_dir).filter(F.col("visit_date").isNotNull())
    rows = scores.join(visits.select("fullVisitorId", "visitId", F.col("visit_date").alias("date")),
                       ["fullVisitorId", "visitId"])
    return rows.groupBy(*MODEL, "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p").alias("mean_p"),
        F.avg((F.col("p") > 0.5).cast("double")).alias("share_positive"),
        F.max("p").alias("max_p"),
    )


def latest_scores_of(log: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key by scored_at, ties to the larger run_id."""
    order = F.struct(F.col("scored_at"), F.col("run_id"))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in log.columns]), order).alias("r"))
    return latest.select("r.*")


def _latest_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "model_name", "unique_session_id", "fullVisitorId", "visitId", "model_version", "run_id",
        "scored_at", prob_of_label(PROBS, 1).alias("probability"), F.col(PREDICTED).alias("predicted"),
    )


def latest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest logged score per model and session, stored as an upsert of prediction runs.

    The previous version of the table (when it was built from the same log)
    is merged with the log, the newest row per (model, session) wins, and the
    result is committed as the new version of ``latest_predictions``.
    """
    log = tables.prediction_log(spark, base_dir)
    fresh = _latest_columns(latest_scores_of(log, ["model_name", "unique_session_id"]))
    lineage = tables.table_path(base_dir, "prediction_log")
    prior_commit = store.latest_commit(spark, "latest_predictions", "table")
    if prior_commit is not None and prior_commit["lineage"] == lineage:
        prior = spark.read.parquet(prior_commit["path"])
        fresh = latest_scores_of(prior.unionByName(fresh), ["model_name", "unique_session_id"])
    path = store.write_table(fresh, "latest_predictions", lineage=lineage)
    return spark.read.parquet(path)


def rank_predictions(spark: SparkSession, base_dir: str, model_name: str = "session_logistic") -> DataFrame:
    """Rank first-time visitors by one logged model's newest predicted purchase."""
    log = tables.prediction_log(spark, base_dir).filter(F.col("model_name") == model_name)
    latest = latest_scores_of(log, ["unique_session_id"]).withColumn("p", prob_of_label(PROBS, 1))
    ranked = row_numbers(
        latest,
        [F.col(PREDICTED).desc_nulls_last(), F.col("p").desc_nulls_last(), F.col("unique_session_id").asc()],
        name="rank",
    )
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "unique_session_id", "model_version",
                         PREDICTED, "p")


# DuckDB form of the labelled scores, shared by the equivalent SQL statements below.
SCORED_SQL = """
WITH lab AS (
  SELECT fullVisitorId,
         MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END)::BIGINT AS y
  FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1),
pl AS (SELECT DISTINCT ON (run_id, unique_session_id) * FROM prediction_log
       WHERE predicted_will_buy_on_return_visit_probs IS NOT NULL),
s AS (SELECT model_name, model_version, run_id, unique_session_id, fullVisitorId, visitId, scored_at,
             predicted_will_buy_on_return_visit,
             (list_filter(predicted_will_buy_on_return_visit_probs, lambda x: x.label = 1))[1].prob AS p FROM pl),
sc AS (SELECT s.*, lab.y FROM s JOIN lab USING (fullVisitorId) WHERE p IS NOT NULL)
"""

_AUC_SQL = """
cnt AS (SELECT {g}, p, COUNT(*) FILTER (WHERE y = 1) AS pos, COUNT(*) FILTER (WHERE y = 0) AS neg
        FROM {src} GROUP BY ALL),
cum AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY {g} ORDER BY p
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM cnt),
auc AS (SELECT {g}, SUM(pos + neg)::BIGINT AS rows, SUM(pos)::BIGINT AS positives,
               CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
                    THEN SUM(pos * (neg_below + 0.5 * neg))::DOUBLE / (SUM(pos)::DOUBLE * SUM(neg)::DOUBLE) END
                 AS roc_auc
        FROM cum GROUP BY ALL)
"""

_QUALITY_SQL = """CASE WHEN roc_auc > 0.9 THEN 'good' WHEN roc_auc > 0.8 THEN 'fair'
                       WHEN roc_auc > 0.7 THEN 'not great' ELSE 'poor' END"""

LOGGED_MODEL_AUC_SQL = SCORED_SQL + "," + _AUC_SQL.format(g="model_name, model_version", src="sc") + f"""
SELECT model_name, model_version, rows, positives, roc_auc, {_QUALITY_SQL} AS model_quality FROM auc
"""

ROC_CURVE_SQL = SCORED_SQL + """,
cnt AS (SELECT model_name, model_version, p, COUNT(*) FILTER (WHERE y = 1) AS pos,
               COUNT(*) FILTER (WHERE y = 0) AS neg FROM sc GROUP BY ALL),
cum AS (SELECT *, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
               SUM(pos) OVER (PARTITION BY model_name, model_version) AS tot_pos,
               SUM(neg) OVER (PARTITION BY model_name, model_version) AS tot_neg
        FROM cnt WINDOW w AS (PARTITION BY model_name, model_version ORDER BY p DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_name, model_version, p AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       (tot_neg - fp)::BIGINT AS tn, (tot_pos - tp)::BIGINT AS fn,
       tp::DOUBLE / NULLIF(tot_pos, 0) AS tpr, fp::DOUBLE / NULLIF(tot_neg, 0) AS fpr
FROM cum
"""

TARGETING_LIFT_SQL = SCORED_SQL + """,
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, model_version ORDER BY p DESC, unique_session_id) AS r,
             COUNT(*) OVER (PARTITION BY model_name, model_version) AS n,
             SUM(y) OVER (PARTITION BY model_name, model_version) AS positives FROM sc),
t AS (SELECT *, CAST(CEIL(0.06::DECIMAL(20,10) * n) AS BIGINT) AS targeted FROM r),
a AS (SELECT model_name, model_version, MAX(n)::BIGINT AS n, MAX(targeted)::BIGINT AS targeted,
             MAX(positives) AS positives, SUM(y) FILTER (WHERE r <= targeted) AS hits FROM t GROUP BY ALL)
SELECT model_name, model_version, n, targeted, COALESCE(hits, 0)::DOUBLE / NULLIF(targeted, 0) AS precision,
       COALESCE(hits, 0)::DOUBLE / NULLIF(positives, 0) AS capture, positives::DOUBLE / NULLIF(n, 0) AS base_rate,
       (COALESCE(hits, 0)::DOUBLE / NULLIF(targeted, 0)) / NULLIF(positives::DOUBLE / NULLIF(n, 0), 0) AS lift
FROM a
"""

CUMULATIVE_GAINS_SQL = SCORED_SQL + """,
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, model_version ORDER BY p DESC, unique_session_id) AS r,
             COUNT(*) OVER (PARTITION BY model_name, model_version) AS n,
             SUM(y) OVER (PARTITION BY model_name, model_version) AS positives FROM sc),
k AS (SELECT DISTINCT model_name, model_version, n, positives, UNNEST(range(1, 21)) AS k FROM r),
g AS (SELECT k.model_name, k.model_version, k.k, k.n, k.positives,
             CAST(CEIL(k.k * k.n / 20.0) AS BIGINT) AS targeted,
             (SELECT SUM(y) FROM r WHERE r.model_name = k.model_name AND r.model_version = k.model_version
                AND r.r <= CEIL(k.k * k.n / 20.0)) AS hits
      FROM k)
SELECT model_name, model_version, k::INTEGER AS k, targeted, hits::DOUBLE / NULLIF(positives, 0) AS capture,
       (hits::DOUBLE / NULLIF(positives, 0)) / (targeted::DOUBLE / n) AS lift
FROM g
"""

CALIBRATION_BY_DECILE_SQL = SCORED_SQL + """,
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, model_version ORDER BY p, unique_session_id) AS i,
             COUNT(*) OVER (PARTITION BY model_name, model_version) AS n FROM sc)
SELECT model_name, model_version, CAST(FLOOR(10 * (i - 1) / n) + 1 AS INTEGER) AS bucket, COUNT(*)::BIGINT AS rows,
       AVG(p) AS mean_p, AVG(y::DOUBLE) AS observed_rate, MIN(p) AS min_p, MAX(p) AS max_p
FROM r GROUP BY ALL
"""

CONFUSION_AT_THRESHOLD_SQL = SCORED_SQL + """,
c AS (SELECT model_name, model_version,
             COUNT(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp, COUNT(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
             COUNT(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn, COUNT(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn
      FROM sc GROUP BY ALL)
SELECT model_name, model_version, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       tp::DOUBLE / NULLIF(tp + fp, 0) AS precision, tp::DOUBLE / NULLIF(tp + fn, 0) AS recall,
       (tp + tn)::DOUBLE / NULLIF(tp + fp + tn + fn, 0) AS accuracy
FROM c
"""

COMPARE_MODELS_SQL = SCORED_SQL + """,
v AS (SELECT * FROM sc WHERE model_version = 'v1'),
common AS (SELECT unique_session_id FROM v GROUP BY 1
           HAVING COUNT(DISTINCT model_name) = (SELECT COUNT(DISTINCT model_name) FROM v)),
rows_ AS (SELECT * FROM v WHERE unique_session_id IN (SELECT unique_session_id FROM common)),
""" + _AUC_SQL.format(g="model_name", src="rows_") + f"""
SELECT model_name, rows, roc_auc, {_QUALITY_SQL} AS model_quality,
       roc_auc - (SELECT roc_auc FROM auc WHERE model_name = 'basic_logistic') AS delta
FROM auc
"""

COMPARE_PREDICTIONS_SQL = SCORED_SQL + """,
v AS (SELECT * FROM sc WHERE model_version = 'v1')
SELECT a.model_name AS model_a, b.model_name AS model_b, COUNT(*)::BIGINT AS rows,
       AVG(((a.p > 0.5) = (b.p > 0.5))::DOUBLE) AS agreement, AVG(ABS(a.p - b.p)) AS mean_abs_diff,
       AVG(-(a.y * LN(LEAST(GREATEST(a.p, 1e-15), 1 - 1e-15)) + (1 - a.y) * LN(1 - LEAST(GREATEST(a.p, 1e-15), 1 - 1e-15))))
         AS log_loss_a,
       AVG(-(a.y * LN(LEAST(GREATEST(b.p, 1e-15), 1 - 1e-15)) + (1 - a.y) * LN(1 - LEAST(GREATEST(b.p, 1e-15), 1 - 1e-15))))
         AS log_loss_b
FROM v a JOIN v b ON a.unique_session_id = b.unique_session_id AND a.model_name < b.model_name
GROUP BY 1, 2
"""

AUC_BY_DEVICE_SQL = SCORED_SQL + """,
dev AS (SELECT fullVisitorId, visitId, MIN(device.deviceCategory) FILTER (WHERE totals.newVisits = 1) AS deviceCategory,
               COUNT(*) FILTER (WHERE totals.newVisits = 1) AS nfirst
        FROM web_sessions WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL GROUP BY 1, 2),
d AS (SELECT sc.*, dev.deviceCategory FROM sc LEFT JOIN dev USING (fullVisitorId, visitId)),
""" + _AUC_SQL.format(g="model_name, model_version, deviceCategory", src="d") + """
SELECT model_name, model_version, deviceCategory, rows, positives, roc_auc FROM auc
"""

SCORE_DRIFT_BY_DAY_SQL = SCORED_SQL.split("sc AS")[0].rstrip().rstrip(",") + """,
vd AS (SELECT fullVisitorId, visitId, MIN(date) AS date FROM web_sessions
       WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT model_name, model_version, vd.date, COUNT(*)::BIGINT AS rows, AVG(p) AS mean_p,
       AVG((p > 0.5)::DOUBLE) AS share_positive, MAX(p) AS max_p
FROM s JOIN vd USING (fullVisitorId, visitId) WHERE p IS NOT NULL GROUP BY ALL
"""

RANK_PREDICTIONS_SQL = """
WITH l AS (SELECT * FROM prediction_log WHERE model_name = 'session_logistic'
           QUALIFY ROW_NUMBER() OVER (PARTITION BY unique_session_id ORDER BY scored_at DESC, run_id DESC) = 1),
p AS (SELECT *, (list_filter(predicted_will_buy_on_return_visit_probs, lambda x: x.label = 1))[1].prob AS p FROM l)
SELECT ROW_NUMBER() OVER (ORDER BY predicted_will_buy_on_return_visit DESC NULLS LAST, p DESC NULLS LAST,
                          unique_session_id)::BIGINT AS rank,
       unique_session_id, model_version, predicted_will_buy_on_return_visit, p
FROM p
"""

LATEST_PREDICTIONS_SQL = """
WITH l AS (SELECT * FROM prediction_log
           QUALIFY ROW_NUMBER() OVER (PARTITION BY model_name, unique_session_id ORDER BY scored_at DESC, run_id DESC) = 1)
SELECT model_name, unique_session_id, fullVisitorId, visitId, model_version, run_id, scored_at,
       (list_filter(predicted_will_buy_on_return_visit_probs, lambda x: x.label = 1))[1].prob AS probability,
       predicted_will_buy_on_return_visit AS predicted
FROM l
"""


ROI_FRACTIONS = (0.01, 0.02, 0.05, 0.06, 0.10, 0.20)


def targeting_roi(spark: SparkSession, base_dir: str, cost_per_contact: float = 1.0,
                  fractions: tuple[float, ...] = ROI_FRACTIONS) -> DataFrame:
    """Return on marketing spend when contacting the top-scored first visits of each model.

    For each model and fraction f, the ceil(f n) highest-scored rows are
    contacted at ``cost_per_contact`` each (currency units).  The return is
    the revenue of the contacted visitors' later return visits (sum of
    totalTransactionRevenue over their sessions with NULL newVisits, counted
    once per contacted row); roi = (revenue - cost) / cost.
    """
    scored = labelled_scores(spark, base_dir)
    sessions = tables.web_sessions(spark, base_dir)
    buying = F.col("fullVisitorId").isNotNull() & F.col("totals.newVisits").isNull() & (F.col("totals.totalTransactionRevenue") > 0)
    revenue = F.col("totals.totalTransactionRevenue").cast("decimal(38,0)").alias("__rev")
    once = drop_exact_repeats(sessions.filter(buying), ["fullVisitorId", revenue])
    returns = once.groupBy("fullVisitorId").agg(F.sum("__rev").alias("__rev"))
    rows = scored.join(returns, "fullVisitorId", "left").withColumn("__rev", F.coalesce("__rev", F.lit(0)))
    ranked = _ranked_by_score(rows)
    totals = ranked.groupBy(*MODEL).agg(F.count(F.lit(1)).alias("n"))
    joined = join_groups(ranked.select(*MODEL, "r", "y", "__rev"), totals, MODEL)
    fr = sorted(fractions)
    cut = None
    for i, f in enumerate(fr):
        limit = F.ceil(F.lit(Decimal(str(f))).cast("decimal(20,10)") * F.col("n"))
        cut = F.when(F.col("r") <= limit, i) if cut is None else cut.when(F.col("r") <= limit, i)
    per_cut = (joined.withColumn("cut", cut).filter(F.col("cut").isNotNull())
               .groupBy(*MODEL, "cut").agg(F.sum("y").alias("__buyers"), F.sum("__rev").alias("__micros")))
    grid = totals.select(*MODEL, "n", F.posexplode(F.array(*[F.lit(f) for f in fr])).alias("cut", "fraction"))
    grid = grid.join(per_cut, [*MODEL, "cut"], "left")
    upto = Window.partitionBy(*MODEL).orderBy("cut").rowsBetween(Window.unboundedPreceding, 0)
    grid = (grid.withColumn("buyers", F.sum(F.coalesce("__buyers", F.lit(0))).over(upto))
            .withColumn("__m", F.sum(F.coalesce("__micros", F.lit(0))).over(upto)))
    targeted = F.ceil(F.col("fraction").cast("decimal(20,10)") * F.col("n")).cast("bigint")
    revenue = (F.col("__m") / F.lit(1_000_000)).cast("decimal(38,6)")
    cost = targeted.cast("double") * F.lit(float(cost_per_contact))
    return grid.select(
        *MODEL, "fraction", targeted.alias("targeted"), F.col("buyers").cast("bigint").alias("buyers"),
        revenue.alias("revenue"), cost.alias("cost"),
        F.try_divide(revenue.cast("double") - cost, cost).alias("roi"),
    )

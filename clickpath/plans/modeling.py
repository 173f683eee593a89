"""Training, evaluation and batch prediction jobs for the propensity models.

Models are trained on first visits of the training months, evaluated on May
and June 2017 and used to score first visits of July 2017 (to 1 August
inclusive).  Labels use every date unless a job says otherwise.  Models are
stored by name (see ``clickpath.sources.store``); evaluation and prediction
jobs load the stored model and train it first only when none built from the
same session table is stored.
"""

from __future__ import annotations

import itertools
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.expressions import model_quality
from clickpath.models import classifiers as clf
from clickpath.models.boosting import BoostOptions, BoostSettings, fit_many
from clickpath.operators.evaluation import exact_auc
from clickpath.operators.ranking import row_numbers
from clickpath.plans.common import with_global
from clickpath.plans.features import (
    BASIC_FEATURES,
    CATEGORICAL_FEATURES,
    EVAL_RANGE,
    FEATURES,
    NUMERIC_FEATURES,
    SCORE_RANGE,
    SESSION_ID,
    TRAIN_RANGE,
    basic_features_of,
    session_rows,
    with_session_id,
)
from clickpath.plans.labels import LABEL, labels_of
from clickpath.plans.scores import targeting_of
from clickpath.sources import store, tables

BASIC_MODEL, SESSION_MODEL, BOOSTED_MODEL = "basic_logistic", "session_logistic", "boosted_trees"
NEURAL_MODEL, BEST_MODEL = "neural_net", "best_model"
PREDICTED = f"predicted_{LABEL}"
PROBS = f"predicted_{LABEL}_probs"
ID_COLS = ["fullVisitorId", "visitId"]


def _lineage(base_dir: str) -> str:
    return tables.table_path(base_dir, "web_sessions")


def _counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.agg(
        F.lit(name).alias("model_name"),
        F.count(F.lit(1)).alias("training_rows"),
        F.coalesce(F.sum(LABEL), F.lit(0)).cast("bigint").alias("positive_rows"),
    )


# ------------------------------------------------------------ training

def fit_basic(sessions: DataFrame, labels: DataFrame | None = None):
    rows = store.checkpointed(basic_features_of(sessions, TRAIN_RANGE, labels))
    return clf.fit_logistic(rows, LABEL, BASIC_FEATURES, []), rows


def fit_session(sessions: DataFrame, labels: DataFrame | None = None, date_range=TRAIN_RANGE):
    rows = store.checkpointed(session_rows(sessions, date_range, labels))
    return clf.fit_logistic(rows, LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES), rows


def fit_boosted(sessions: DataFrame, labels: DataFrame | None = None, options: BoostOptions | None = None,
                settings: BoostSettings | None = None):
    rows = store.checkpointed(session_rows(sessions, TRAIN_RANGE, labels))
    model = clf.fit_boosted(rows, LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES, ID_COLS, options, settings)
    return model, rows


def fit_neural(sessions: DataFrame, labels: DataFrame | None = None):
    rows = store.checkpointed(session_rows(sessions, TRAIN_RANGE, labels))
    return clf.fit_neural(rows, LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES), rows


_FITTERS = {
    BASIC_MODEL: (fit_basic, clf.LOGISTIC),
    SESSION_MODEL: (fit_session, clf.LOGISTIC),
    BOOSTED_MODEL: (fit_boosted, clf.BOOSTED),
    NEURAL_MODEL: (fit_neural, clf.NEURAL),
}


def _train_and_store(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    fitter, kind = _FITTERS[name]
    model, rows = fitter(tables.web_sessions(spark, base_dir))
    store.save_model(spark, model, name, kind, lineage=_lineage(base_dir))
    return _counts(rows, name)


def train_basic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and store the two-feature logistic model as ``basic_logistic``."""
    return _train_and_store(spark, base_dir, BASIC_MODEL)


def train_session_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and store the nine-feature logistic model as ``session_logistic``."""
    return _train_and_store(spark, base_dir, SESSION_MODEL)


def train_boosted_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and store boosted trees (L2 0.1, 8 parallel trees, depth 10) as ``boosted_trees``."""
    return _train_and_store(spark, base_dir, BOOSTED_MODEL)


def stored_model(spark: SparkSession, base_dir: str, name: str):
    """Load the stored model ``name``, whatever data it was built from; train and store one only if there is none."""
    model, _ = clf.load(spark, name)
    if model is None:
        _train_and_store(spark, base_dir, name)
        model, _ = clf.load(spark, name)
    return model


# ------------------------------------------------------------ evaluation

def _evaluation(scored: DataFrame, name: str) -> DataFrame:
    auc = exact_auc(scored, [], "p", LABEL)
    return auc.select(
        F.lit(name).alias("model_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("evaluated_rows"),
        "roc_auc",
        model_quality("roc_auc").alias("model_quality"),
    )


def _eval_rows(sessions: DataFrame, name: str, labels=None) -> DataFrame:
    if name == BASIC_MODEL:
        return basic_features_of(sessions, EVAL_RANGE, labels)
    return session_rows(sessions, EVAL_RANGE, labels)


def _evaluate(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    model = stored_model(spark, base_dir, name)
    rows = _eval_rows(tables.web_sessions(spark, base_dir), name)
    return _evaluation(clf.score(model, rows), name)


def evaluate_basic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the stored two-feature model on first visits of May and June 2017."""
    return _evaluate(spark, base_dir, BASIC_MODEL)


def evaluate_session_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the stored nine-feature logistic model on May and June 2017."""
    return _evaluate(spark, base_dir, SESSION_MODEL)


def evaluate_boosted_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the stored boosted-tree model on May and June 2017."""
    return _evaluate(spark, base_dir, BOOSTED_MODEL)


PERIODS = {"evaluate": EVAL_RANGE, "score": SCORE_RANGE}


def compare_stored_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC and log loss of the three stored models on the same first visits, for two periods."""
    names = [BASIC_MODEL, SESSION_MODEL, BOOSTED_MODEL]
    models = [stored_model(spark, base_dir, name) for name in names]
    sessions = tables.web_sessions(spark, base_dir)
    labels = store.checkpointed(labels_of(sessions))
    scored = store.checkpointed(reduce(DataFrame.unionAll, [
        session_rows(sessions, dates, labels).withColumn("period", F.lit(period)) for period, dates in PERIODS.items()]))
    for k, model in enumerate(models):
        scored = clf.score(model, scored, f"p{k}")
    each = F.array(*[F.struct(F.lit(k).alias("place"), F.lit(name).alias("model_name"), F.col(f"p{k}").alias("p"))
                     for k, name in enumerate(names)])
    keys = ["period", "place", "model_name"]
    long = store.checkpointed(scored.select("period", LABEL, F.inline(each)))
    p = F.greatest(F.least("p", F.lit(1 - 1e-15)), F.lit(1e-15))
    loss = -F.avg(F.when(F.col(LABEL) == 1, F.log(p)).otherwise(F.log(1 - p)))
    before = Window.partitionBy("period").orderBy("place")  # three rows for each period
    return exact_auc(long, keys, "p", LABEL).join(long.groupBy(*keys).agg(loss.alias("log_loss")), keys).select(
        "period", "model_name", "rows", "positives", "roc_auc", model_quality("roc_auc").alias("model_quality"),
        (F.col("roc_auc") - F.lag("roc_auc").over(before)).alias("gain"), "log_loss")


FEATURE_GROUPS = {
    "none": [],
    "progress": ["latest_ecommerce_progress"],
    "behaviour": ["bounces", "time_on_site", "pageviews"],
    "source": ["source", "medium", "channelGrouping"],
    "device": ["deviceCategory"],
    "country": ["country"],
}


def feature_group_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much ROC AUC the nine-feature logistic model loses without each group of features.

    All models are fitted on the same training rows and score the same
    evaluation rows; none is stored.
    """
    sessions = tables.web_sessions(spark, base_dir)
    labels = store.checkpointed(labels_of(sessions))
    training = store.checkpointed(session_rows(sessions, TRAIN_RANGE, labels))
    scored = store.checkpointed(session_rows(sessions, EVAL_RANGE, labels))
    for group, left_out in FEATURE_GROUPS.items():
        numeric, categorical = ([c for c in kind if c not in left_out] for kind in (NUMERIC_FEATURES, CATEGORICAL_FEATURES))
        scored = clf.score(clf.fit_logistic(training, LABEL, numeric, categorical), scored, f"p_{group}")
    each = F.array(*[F.struct(F.lit(group).alias("left_out"), F.col(f"p_{group}").alias("p")) for group in FEATURE_GROUPS])
    aucs = store.checkpointed(exact_auc(scored.select(LABEL, F.inline(each)), ["left_out"], "p", LABEL))
    full = aucs.filter("left_out = 'none'").select(F.col("roc_auc").alias("full_auc"))
    return with_global(aucs, full).select(
        "left_out", F.lit(training.count()).cast("bigint").alias("training_rows"), F.col("rows").alias("evaluated_rows"),
        "roc_auc", (F.col("full_auc") - F.col("roc_auc")).alias("auc_loss"))


# ------------------------------------------------------------ prediction

def predictions_of(model, rows: DataFrame) -> DataFrame:
    """Score rows, add the predicted class and both class probabilities, and rank them.

    The rank orders by predicted class, then probability of 1 (both
    descending), then session id; it is a global row number computed without
    a single-task window.
    """
    scored = clf.score(model, rows)
    probs = F.array(
        F.struct(F.lit(1).cast("bigint").alias("label"), F.col("p").alias("prob")),
        F.struct(F.lit(0).cast("bigint").alias("label"), (F.lit(1.0) - F.col("p")).alias("prob")),
    )
    scored = scored.withColumn(PREDICTED, (F.col("p") > 0.5).cast("bigint")).withColumn(PROBS, probs)
    ranked = row_numbers(
        scored,
        [F.col(PREDICTED).desc(), F.col("p").desc(), F.col(SESSION_ID).asc_nulls_last()],
        name="rank",
    )
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), *rows.columns, PREDICTED, PROBS)


def scoring_rows(sessions: DataFrame, labels=None) -> DataFrame:
    return with_session_id(session_rows(sessions, SCORE_RANGE, labels)).select(SESSION_ID, LABEL, *FEATURES)


def _predict(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    model = stored_model(spark, base_dir, name)
    return predictions_of(model, scoring_rows(tables.web_sessions(spark, base_dir)))


def predict_session_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and rank July 2017 first visits with the stored nine-feature logistic model."""
    return _predict(spark, base_dir, SESSION_MODEL)


def predict_boosted_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and rank July 2017 first visits with the stored boosted-tree model."""
    return _predict(spark, base_dir, BOOSTED_MODEL)


def session_model_targeting_lift(spark: SparkSession, base_dir: str, fraction: float = 0.06) -> DataFrame:
    """Precision, capture and lift of the top 6% of July first visits by the stored logistic model."""
    model = stored_model(spark, base_dir, SESSION_MODEL)
    scored = clf.score(model, scoring_rows(tables.web_sessions(spark, base_dir))).withColumn("y", F.col(LABEL))
    out = targeting_of(scored, fraction, [])
    return out.select("n", "positives", "targeted", "precision", "capture", "base_rate", "lift")


# ------------------------------------------------------------ end to end

def propensity_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild labels, train the three models, evaluate them and write ranked July scores.

    Models, evaluation rows and both prediction tables are published together
    at the end: a rerun replaces all of them, and after a run that stops the
    previous outputs stay in place.
    """
    sessions = tables.web_sessions(spark, base_dir)
    labels = store.checkpointed(labels_of(sessions))
    with store.Release(spark, lineage=_lineage(base_dir)) as release:
        summaries = [_refresh(release, sessions, labels, name) for name in (BASIC_MODEL, SESSION_MODEL, BOOSTED_MODEL)]
    schema = ("model_name STRING, training_rows BIGINT, positive_rows BIGINT, evaluated_rows BIGINT, "
              "roc_auc DOUBLE, model_quality STRING, scored_rows BIGINT")
    return spark.createDataFrame(summaries, schema)


def _refresh(release: store.Release, sessions: DataFrame, labels: DataFrame, name: str) -> tuple:
    """Train one model and write it, its evaluation rows and its predictions; returns its summary."""
    fitter, kind = _FITTERS[name]
    model, rows = fitter(sessions, labels)
    release.save_model(model, name, kind)
    counts = _counts(rows, name).first()
    evaluated = store.checkpointed(clf.score(model, _eval_rows(sessions, name, labels)))
    release.write_table(evaluated.withColumn("model_name", F.lit(name)), f"evaluation_rows_{name}")
    metrics = _evaluation(evaluated, name).first()
    scored_rows = 0
    if name != BASIC_MODEL:
        path = release.write_table(predictions_of(model, scoring_rows(sessions, labels)), f"predictions_{name}")
        scored_rows = release.spark.read.parquet(path).count()
    return (*counts, metrics["evaluated_rows"], metrics["roc_auc"], metrics["model_quality"], scored_rows)


# ------------------------------------------------------------ model search

TUNE_GRID = {"l2_reg": (0.0, 0.1, 1.0), "max_tree_depth": (3, 6, 10), "num_parallel_tree": (1, 8)}


def tune_boosted_options(spark: SparkSession, base_dir: str, grid: dict | None = None) -> DataFrame:
    """Grow every option set of the grid together; pick the best evaluation ROC AUC.

    Ties go to the smaller depth, then the smaller l2_reg, then fewer trees.
    Evaluation rows affect only the choice, never the training.
    """
    grid = grid or TUNE_GRID
    sets = [BoostOptions(l2_reg=float(l2), max_tree_depth=int(d), num_parallel_tree=int(t))
            for l2, d, t in itertools.product(grid["l2_reg"], grid["max_tree_depth"], grid["num_parallel_tree"])]
    sessions = tables.web_sessions(spark, base_dir)
    labels = store.checkpointed(labels_of(sessions))
    train = session_rows(sessions, TRAIN_RANGE, labels)
    settings = BoostSettings(numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES)
    models = fit_many(train.filter(F.col(LABEL).isNotNull()), LABEL, ID_COLS, sets, settings)
    scored = store.checkpointed(session_rows(sessions, EVAL_RANGE, labels))
    for i, model in enumerate(models):
        scored = clf.score(model, scored, f"p{i}")
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("set"), F.col(f"p{i}").alias("p")) for i in range(len(sets))]))
    by_set = exact_auc(scored.select(LABEL, each.alias("s")).select(LABEL, "s.*"), ["set"], "p", LABEL)
    aucs = {r["set"]: r["roc_auc"] for r in by_set.collect()}
    rows = [{**asdict(options), "roc_auc": aucs.get(i)} for i, options in enumerate(sets)]
    best = max(rows, key=lambda r: (r["roc_auc"] if r["roc_auc"] is not None else float("-inf"),
                                    -r["max_tree_depth"], -r["l2_reg"], -r["num_parallel_tree"]))
    out = [(r["l2_reg"], r["max_tree_depth"], r["num_parallel_tree"], r["roc_auc"], r is best) for r in rows]
    return spark.createDataFrame(out, "l2_reg DOUBLE, max_tree_depth INT, num_parallel_tree INT, roc_auc DOUBLE, "
                                      "chosen BOOLEAN")


def train_neural_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and store a [32, 16] feed-forward network; report its evaluation ROC AUC."""
    sessions = tables.web_sessions(spark, base_dir)
    labels = labels_of(sessions)
    model, rows = fit_neural(sessions, labels)
    store.save_model(spark, model, NEURAL_MODEL, clf.NEURAL, lineage=_lineage(base_dir))
    n = rows.count()
    metrics = _evaluation(clf.score(model, session_rows(sessions, EVAL_RANGE, labels)), NEURAL_MODEL)
    return metrics.select("model_name", F.lit(n).cast("bigint").alias("training_rows"), "evaluated_rows",
                          "roc_auc", "model_quality")


def select_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train logistic, boosted-tree and neural candidates and store the best as ``best_model``."""
    sessions = tables.web_sessions(spark, base_dir)
    labels = store.checkpointed(labels_of(sessions))
    evaluation = store.checkpointed(session_rows(sessions, EVAL_RANGE, labels))
    candidates = {}
    for name in (SESSION_MODEL, BOOSTED_MODEL, NEURAL_MODEL):
        fitter, kind = _FITTERS[name]
        model, _ = fitter(sessions, labels)
        auc = exact_auc(clf.score(model, evaluation), [], "p", LABEL).collect()[0]["roc_auc"]
        candidates[name] = (model, kind, auc)
    ranked = sorted(candidates, key=lambda n: (-(candidates[n][2] if candidates[n][2] is not None else -1), n))
    chosen = ranked[0]
    model, kind, _ = candidates[chosen]
    store.save_model(spark, model, BEST_MODEL, kind, lineage=_lineage(base_dir))
    rows = [(n, candidates[n][2], n == chosen) for n in candidates]
    return spark.createDataFrame(rows, "model_name STRING, roc_auc DOUBLE, chosen BOOLEAN")


# ------------------------------------------------------------ label cut-off and backtest

def train_session_model_cutoff(spark: SparkSession, base_dir: str, cutoff: str = TRAIN_RANGE[1]) -> DataFrame:
    """Nine-feature logistic model whose training labels only see purchases up to ``cutoff``."""
    sessions = tables.web_sessions(spark, base_dir)
    train_labels = labels_of(sessions, cutoff=cutoff)
    model, rows = fit_session(sessions, train_labels)
    stats = _counts(rows, SESSION_MODEL).collect()[0]
    metrics = _evaluation(clf.score(model, session_rows(sessions, EVAL_RANGE)), SESSION_MODEL)
    return metrics.select(
        F.lit(stats["training_rows"]).cast("bigint").alias("training_rows"),
        F.lit(stats["positive_rows"]).cast("bigint").alias("training_positives"),
        "evaluated_rows", "roc_auc", "model_quality",
    )


def _month_add(month: str, k: int) -> str:
    y, m = int(month[:4]), int(month[4:])
    idx = y * 12 + (m - 1) + k
    return f"{idx // 12:04d}{idx % 12 + 1:02d}"


BACKTEST_MONTHS = ("201702", "201707")


def rolling_retrain_backtest(spark: SparkSession, base_dir: str, months: tuple[str, str] = BACKTEST_MONTHS,
                             window: int = 9) -> DataFrame:
    """Retrain the nine-feature model each month on the nine months before it; AUC on that month."""
    sessions = tables.web_sessions(spark, base_dir)
    all_labels = store.checkpointed(labels_of(sessions))
    first, last = months
    results = []
    month = first
    while month <= last:
        start, end = _month_add(month, -window), _month_add(month, -1)
        train_labels = labels_of(sessions, cutoff=f"{end}31")
        model, rows = fit_session(sessions, train_labels, (f"{start}01", f"{end}31"))
        n_train = rows.count()
        ev = _evaluation(clf.score(model, session_rows(sessions, (f"{month}01", f"{month}31"), all_labels)
                                   .withColumn("__y", F.col(LABEL))), month).collect()[0]
        positives = session_rows(sessions, (f"{month}01", f"{month}31"), all_labels).agg(
            F.coalesce(F.sum(LABEL), F.lit(0))).collect()[0][0]
        results.append((month, n_train, int(ev["evaluated_rows"] or 0), int(positives), ev["roc_auc"]))
        month = _month_add(month, 1)
    return spark.createDataFrame(
        results, "month STRING, training_rows BIGINT, evaluated_rows BIGINT, positives BIGINT, roc_auc DOUBLE")

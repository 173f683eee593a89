"""Exact classifier metrics computed as distributed aggregates.

Scores are first reduced to one row per distinct (group, score) with counts of
positives and negatives; the ROC AUC then needs, for each distinct score, the
number of negatives scored strictly lower, a running total taken with
``operators.ranking.running_sums``.  Ties count half, as in the Mann-Whitney
statistic, and the AUC is NULL when a class is absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.expressions import col, safe_ratio
from clickpath.operators.ranking import join_groups, running_sums


def score_counts(scored: DataFrame, group_cols: list[str], score: str | Column, label: str | Column) -> DataFrame:
    """One row per group and distinct score: positives ``pos`` and negatives ``neg``."""
    y = col(label)
    return scored.groupBy(*group_cols, col(score).alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def exact_auc(scored: DataFrame, group_cols: list[str], score: str | Column = "p",
              label: str | Column = "y") -> DataFrame:
    """Per group: ``rows``, ``positives`` and the exact ``roc_auc`` (ties half)."""
    counts = score_counts(scored, group_cols, score, label)
    return auc_from_counts(counts, group_cols)


def auc_from_counts(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """AUC from a (group, score, pos, neg) table of distinct scores."""
    cum = running_sums(
        counts,
        order_by=[F.col("score").asc()],
        sums={"neg_below": F.col("neg")},
        partition_by=group_cols,
        inclusive=False,
    )
    pairs = F.col("pos").cast("double") * (F.col("neg_below").cast("double") + 0.5 * F.col("neg"))
    agg = cum.groupBy(*group_cols).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(pairs).alias("__pairs"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("__pairs") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select(*group_cols, "rows", "positives", auc.alias("roc_auc"))


def roc_points(scored: DataFrame, group_cols: list[str], score: str | Column = "p",
               label: str | Column = "y") -> DataFrame:
    """One row per group and distinct score t with tp, fp, tn, fn for ``score >= t``."""
    counts = score_counts(scored, group_cols, score, label)
    cum = running_sums(
        counts,
        order_by=[F.col("score").desc()],
        sums={"tp": F.col("pos"), "fp": F.col("neg")},
        partition_by=group_cols,
        inclusive=True,
    )
    # Running totals end at the totals, so the scored rows are not built a second time.
    totals = cum.groupBy(*group_cols).agg(F.max("tp").alias("__P"), F.max("fp").alias("__N"))
    out = join_groups(cum, totals, group_cols)
    return out.select(
        *group_cols,
        F.col("score").alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        (F.col("__N") - F.col("fp")).cast("bigint").alias("tn"),
        (F.col("__P") - F.col("tp")).cast("bigint").alias("fn"),
        safe_ratio("tp", "__P").alias("tpr"),
        safe_ratio("fp", "__N").alias("fpr"),
    )

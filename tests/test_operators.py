"""Distributed operators against brute-force versions on small rows built here."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from clickpath.operators.evaluation import exact_auc, roc_points
from clickpath.operators.ranking import row_numbers, running_sums, top_fraction
from clickpath.plans import scores


def _brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_fixed_scores_auc_and_roc(spark):
    # Ten scored rows with ties at 0.8 and 0.2.
    scores = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.2, 0.1]
    labels = [1, 0, 1, 0, 1, 0, 0, 0, 0, 0]
    df = spark.createDataFrame(list(zip(scores, labels)), "p DOUBLE, y BIGINT")
    auc = exact_auc(df, [], "p", "y").collect()[0]
    assert abs(auc["roc_auc"] - 18.5 / 21) < 1e-12
    roc = {r["threshold"]: r for r in roc_points(df, [], "p", "y").collect()}
    assert len(roc) == 8
    assert roc[0.8]["tp"] == 2 and roc[0.8]["fp"] == 1


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.7, 1)], "p DOUBLE, y BIGINT")
    assert exact_auc(df, [], "p", "y").collect()[0]["roc_auc"] is None


def test_grouped_auc_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(g, round(rng.random(), 2), int(rng.random() < 0.3)) for g in ("a", "b", None) for _ in range(300)]
    df = spark.createDataFrame(rows, "g STRING, p DOUBLE, y BIGINT").repartition(7)
    got = {r["g"]: r["roc_auc"] for r in exact_auc(df, ["g"], "p", "y").collect()}
    for g in ("a", "b", None):
        want = _brute_auc([(p, y) for gg, p, y in rows if gg == g])
        assert abs(got[g] - want) < 1e-12


def test_row_numbers_match_sorted_order(spark):
    rng = random.Random(3)
    # A hot group holding most rows, plus small groups and a NULL group.
    rows = [("hot", rng.randint(0, 50), i) for i in range(2000)]
    rows += [(f"g{i % 7}", rng.randint(0, 50), 10_000 + i) for i in range(300)]
    rows += [(None, rng.randint(0, 5), 20_000 + i) for i in range(30)]
    df = spark.createDataFrame(rows, "g STRING, v INT, id INT").repartition(9)
    out = row_numbers(df, [F.col("v").desc(), F.col("id").asc()], partition_by=["g"]).collect()
    got = {r["id"]: r["row_number"] for r in out}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        assert [got[r[2]] for r in members] == list(range(1, len(members) + 1))


def test_running_sums_exclusive_and_inclusive(spark):
    rows = [(i % 3, i, i * 2) for i in range(200)]
    df = spark.createDataFrame(rows, "g INT, k INT, v INT").repartition(5)
    inc = running_sums(df, [F.col("k").asc()], {"s": F.col("v")}, partition_by=["g"]).collect()
    exc = running_sums(df, [F.col("k").asc()], {"s": F.col("v")}, partition_by=["g"], inclusive=False).collect()
    for out, inclusive in ((inc, True), (exc, False)):
        for r in out:
            want = sum(v for g, k, v in rows if g == r["g"] and (k <= r["k"] if inclusive else k < r["k"]))
            assert r["s"] == want


def test_top_fraction_takes_the_rows_that_a_full_sort_takes(spark):
    rng = random.Random(3)
    for digits, fraction in ((1, 0.06), (4, 0.06), (15, 0.5), (2, 1.0), (3, 0.0001)):
        rows = [(rng.choice("ab"), round(rng.random() ** 3, digits) if rng.random() > 0.01 else None, f"id {k:05d}") for k in range(9_000)]
        rows += [("one", 0.5, "x"), (None, 0.1, "y"), (None, 0.1, "a")]
        want = set()
        for group in {row[0] for row in rows}:
            ranked = sorted((row for row in rows if row[0] == group), key=lambda row: (1 if row[1] is None else -row[1], row[2]))
            want |= set(ranked[: math.ceil(Decimal(str(fraction)) * len(ranked))])
        df = spark.createDataFrame(rows, "g STRING, p DOUBLE, id STRING").cache()
        found = top_fraction(df, fraction, "p", "id", ["g"])
        assert set(map(tuple, found.collect())) == want
        assert top_fraction(df, fraction, "p", "id").count() == math.ceil(Decimal(str(fraction)) * len(rows))


def test_reports_on_logged_scores_build_the_scored_rows_once(spark, small_dir):
    curve = scores.roc_curve(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in curve  # only what was checkpointed is read again

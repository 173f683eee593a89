"""Model training, storage and the boosted-tree options."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickpath.models import classifiers as clf
from clickpath.models.boosting import BoostOptions, BoostSettings
from clickpath.plans import modeling
from clickpath.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TRAIN_RANGE, session_rows
from clickpath.sources import store, tables


@pytest.fixture(scope="module")
def train_rows(spark, mid_dir):
    return session_rows(tables.web_sessions(spark, mid_dir), TRAIN_RANGE).cache()


def _boosted(rows, **opts):
    settings = BoostSettings(rounds=2, max_bins=16)
    return clf.fit_boosted(rows, "will_buy_on_return_visit", NUMERIC_FEATURES, CATEGORICAL_FEATURES,
                           ["fullVisitorId", "visitId"], BoostOptions(**opts), settings)


def _probs(model, rows):
    scored = clf.score(model, rows.select("fullVisitorId", "visitId", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES))
    return [r["p"] for r in scored.orderBy("fullVisitorId", "visitId").collect()]


def test_each_boosted_option_changes_the_model(train_rows):
    base = dict(l2_reg=0.1, num_parallel_tree=2, max_tree_depth=3)
    ref = _probs(_boosted(train_rows, **base), train_rows)
    for change in ({"l2_reg": 5.0}, {"num_parallel_tree": 1}, {"max_tree_depth": 2}):
        other = _probs(_boosted(train_rows, **{**base, **change}), train_rows)
        assert other != ref, change


def test_boosted_rejects_options_it_cannot_honour(train_rows):
    with pytest.raises(ValueError):
        _boosted(train_rows, l2_reg=-1.0, num_parallel_tree=1, max_tree_depth=2)
    with pytest.raises(ValueError):
        clf.fit_boosted(train_rows, "will_buy_on_return_visit", NUMERIC_FEATURES, CATEGORICAL_FEATURES,
                        ["fullVisitorId"], colsample_bytree=0.5)


def test_stored_model_round_trip_and_replacement(spark, mid_dir, train_rows):
    model = clf.fit_logistic(train_rows, "will_buy_on_return_visit", NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    store.save_model(spark, model, "round_trip_model", clf.LOGISTIC, lineage="a")
    loaded, commit = clf.load(spark, "round_trip_model")
    assert _probs(model, train_rows) == _probs(loaded, train_rows)
    boosted = _boosted(train_rows, l2_reg=0.1, num_parallel_tree=1, max_tree_depth=2)
    store.save_model(spark, boosted, "round_trip_model", clf.BOOSTED, lineage="b")
    again, commit = clf.load(spark, "round_trip_model")
    assert commit["lineage"] == "b"
    assert _probs(again, train_rows) == pytest.approx(_probs(boosted, train_rows))


def test_train_then_evaluate_logistic(spark, mid_dir):
    trained = modeling.train_session_model(spark, mid_dir).collect()[0]
    assert trained["training_rows"] > 0 and trained["positive_rows"] > 0
    evaluated = modeling.evaluate_session_model(spark, mid_dir).collect()[0]
    assert evaluated["evaluated_rows"] > 0
    assert 0.0 <= evaluated["roc_auc"] <= 1.0


def test_predictions_are_ranked_without_gaps(spark, mid_dir):
    out = modeling.predict_session_model(spark, mid_dir)
    ranks = [r["rank"] for r in out.orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    probs = out.select(F.aggregate(F.transform("predicted_will_buy_on_return_visit_probs", lambda x: x["prob"]),
                                   F.lit(0.0), lambda a, b: a + b).alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in probs)


def test_boosted_trees_see_every_text_value(spark):
    # Forty-five common countries tell nothing; the rarest one always buys.
    rows = [(i * 100 + k, f"country {i:02d}", k % 2) for i in range(45) for k in range(40)]
    rows += [(9000 + k, "rare", 1) for k in range(20)]
    df = spark.createDataFrame(rows, "id BIGINT, country STRING, y BIGINT")
    model = clf.fit_boosted(df, "y", [], ["country"], ["id"], BoostOptions(num_parallel_tree=1, max_tree_depth=3),
                            BoostSettings(rounds=3, subsample=1.0))
    asked = spark.createDataFrame([("rare",), ("country 03",), ("never seen",), (None,)], "country STRING")
    p = {r["country"]: r["p"] for r in clf.score(model, asked).collect()}
    assert p["rare"] > 0.65 and all(abs(p[c] - 0.5) < 0.1 for c in ("country 03", "never seen", None))


def test_stored_models_are_compared_on_the_same_visits_and_left_alone(spark, mid_dir, train_rows):
    store.save_model(spark, _boosted(train_rows, l2_reg=0.1, num_parallel_tree=1, max_tree_depth=3), modeling.BOOSTED_MODEL, clf.BOOSTED)
    for name in (modeling.BASIC_MODEL, modeling.SESSION_MODEL):
        modeling.stored_model(spark, mid_dir, name)
    names = [modeling.BASIC_MODEL, modeling.SESSION_MODEL, modeling.BOOSTED_MODEL]
    versions = [clf.load(spark, name)[1]["version"] for name in names]
    compared = {(r["period"], r["model_name"]): r for r in modeling.compare_stored_models(spark, mid_dir).collect()}
    assert set(compared) == {(period, name) for period in ("evaluate", "score") for name in names}
    assert [clf.load(spark, name)[1]["version"] for name in names] == versions
    for job, name in ((modeling.evaluate_session_model, names[1]), (modeling.evaluate_boosted_model, names[2])):
        alone, row = job(spark, mid_dir).collect()[0], compared["evaluate", name]
        assert row["rows"] == alone["evaluated_rows"] and row["roc_auc"] == pytest.approx(alone["roc_auc"])
    for period in ("evaluate", "score"):
        rows = [compared[period, name] for name in names]
        assert len({(r["rows"], r["positives"]) for r in rows}) == 1 and all(r["log_loss"] > 0 for r in rows)
        assert rows[0]["gain"] is None
        assert rows[2]["gain"] == pytest.approx(rows[2]["roc_auc"] - rows[1]["roc_auc"])


def test_feature_groups_are_left_out_on_unchanged_rows(spark, mid_dir, train_rows):
    rows = {r["left_out"]: r for r in modeling.feature_group_importance(spark, mid_dir).collect()}
    assert set(rows) == {"none", "progress", "behaviour", "source", "device", "country"}
    assert {r["training_rows"] for r in rows.values()} == {train_rows.count()}
    assert len({r["evaluated_rows"] for r in rows.values()}) == 1
    assert rows["none"]["auc_loss"] == 0
    for r in rows.values():
        assert r["auc_loss"] == pytest.approx(rows["none"]["roc_auc"] - r["roc_auc"])


def _plain_splits(rows, is_cat, l2, depth, node=0):
    """Every split of one tree, found by trying all of them; rows are (bins, g, h)."""
    best = None
    for feature, bins in enumerate(zip(*[row[0] for row in rows])):
        for value in sorted(set(bins)):
            sides = [[0.0, 0.0], [0.0, 0.0]]
            for x, (_, g, h) in zip(bins, rows):
                side = sides[0] if (x == value if is_cat[feature] else x <= value) else sides[1]
                side[0] += g
                side[1] += h
            if min(h for _, h in sides) >= 1.0:
                gain = sum(g * g / (h + l2) for g, h in sides) - sum(r[1] for r in rows) ** 2 / (sum(r[2] for r in rows) + l2)
                if best is None or gain > best[0] + 1e-9:
                    best = gain, feature, value
    if not depth or best is None or best[0] <= 1e-9:
        return {}
    _, feature, value = best
    left = [row for row in rows if (row[0][feature] == value if is_cat[feature] else row[0][feature] <= value)]
    right = [row for row in rows if row not in left]
    return {node: (feature, value)} | _plain_splits(left, is_cat, l2, depth - 1, 2 * node + 1) | _plain_splits(right, is_cat, l2, depth - 1, 2 * node + 2)


def test_boosted_trees_split_like_a_plain_version(spark):
    rng = random.Random(8)
    rows = [(k, rng.choice([None, *map(float, range(40))]), rng.random(), rng.choice("abcdef"), k % 50) for k in range(400)]
    rows = [(*row[:4], int(rng.random() < (0.7 if (row[1] or 0) > 20 or row[3] == "c" else 0.2))) for row in rows]
    df = spark.createDataFrame(rows, "id BIGINT, x DOUBLE, z DOUBLE, t STRING, y BIGINT")
    model = clf.fit_boosted(df, "y", ["x", "z"], ["t"], ["id"], BoostOptions(num_parallel_tree=1, max_tree_depth=4),
                            BoostSettings(rounds=1, subsample=1.0))
    rate = sum(row[4] for row in rows) / len(rows)
    # The id tells equal rows apart; one row alone is too light to be split off by it.
    binned = df.select("id", *model.binning.columns(), "y").collect()
    want = _plain_splits([((*row[1:4], row["id"]), rate - row["y"], rate * (1 - rate)) for row in binned], [False, False, True, True], 0.1, 4)
    [[tree]] = model.rounds
    found = {node: (tree["feature"][node], tree["threshold"][node]) for node in range(len(tree["leaf"])) if not tree["leaf"][node]}
    assert found == want and len(found) > 5

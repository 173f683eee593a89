"""Second-order histogram gradient boosting with parallel trees, as Spark jobs.

After Chen and Guestrin, *XGBoost: A Scalable Tree Boosting System* (KDD 2016):
each round computes g = p - y and h = p (1 - p) per row, grows
``num_parallel_tree`` trees level by level on their own row samples, and adds
the trees' average (times the learning rate) to the margin.  A split's gain is
G_L^2/(H_L+l2) + G_R^2/(H_R+l2) - G^2/(H+l2) and a leaf's value is
-G / (H + l2).

Work split:
  * features are binned once (quantile edges for numbers; every text value is
    a bin of its own, named by its 64-bit hash, so no vocabulary is kept) and
    the binned rows are checkpointed;
  * per level, each task sums g and h of the rows that every possible split would
    send left, with numpy; Spark adds these sums up and takes the best split of each
    node with ``max_by``, which starts before the shuffle, so no task holds a whole
    node; only one row per open node reaches the driver;
  * a split gives the totals of both children, so the next level needs only the left
    sides, and children too light to be split again are not looked at;
  * per round, margins are updated by a pass over the rows and checkpointed,
    which also cuts the lineage.

Several option sets can be grown in the same passes (``fit_many``), which is
how option search trains a whole grid at the cost of one model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickpath.sources.store import checkpointed

NULL_TOKEN = "\u0000null"
MAX_DEPTH_LIMIT = 16
_MIX1, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class BoostOptions:
    """Options of one boosted ensemble; every option changes the model."""

    l2_reg: float = 0.1
    num_parallel_tree: int = 8
    max_tree_depth: int = 10

    def validate(self) -> None:
        if not (isinstance(self.l2_reg, (int, float)) and self.l2_reg >= 0 and math.isfinite(self.l2_reg)):
            raise ValueError(f"l2_reg must be a finite number >= 0, got {self.l2_reg!r}")
        if not (isinstance(self.num_parallel_tree, int) and self.num_parallel_tree >= 1):
            raise ValueError(f"num_parallel_tree must be an integer >= 1, got {self.num_parallel_tree!r}")
        if not (isinstance(self.max_tree_depth, int) and 1 <= self.max_tree_depth <= MAX_DEPTH_LIMIT):
            raise ValueError(f"max_tree_depth must be an integer in 1..{MAX_DEPTH_LIMIT}")


@dataclass
class BoostSettings:
    """Training settings shared by all option sets grown together."""

    rounds: int = 10
    learning_rate: float = 0.3
    subsample: float = 0.8
    max_bins: int = 32
    min_child_weight: float = 1.0
    seed: int = 7
    numeric: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)


# ---------------------------------------------------------------- binning

@dataclass
class Binning:
    """How feature values become the integers that trees compare."""

    numeric: list[str]
    categorical: list[str]
    edges: list[list[float]]

    @property
    def features(self) -> list[str]:
        return self.numeric + self.categorical

    @property
    def is_cat(self) -> np.ndarray:
        return np.array([False] * len(self.numeric) + [True] * len(self.categorical))

    def columns(self) -> list[Column]:
        """One bin column per feature: the rank among the edges (0 if missing), or the text's hash."""
        out = []
        for name, edges in zip(self.numeric, self.edges):
            x = F.col(name).cast("double")
            above = reduce(lambda n, e: n + (x >= e).cast("bigint"), edges, F.lit(1).cast("bigint"))
            out.append(F.when(x.isNull() | F.isnan(x), F.lit(0).cast("bigint")).otherwise(above))
        for name in self.categorical:
            out.append(F.xxhash64(F.coalesce(F.col(name).cast("string"), F.lit(NULL_TOKEN))))
        return [c.alias(f"b{j}") for j, c in enumerate(out)]


def fit_binning(df: DataFrame, numeric: list[str], categorical: list[str], max_bins: int) -> Binning:
    """Quantile edges for numbers; text needs no fitting."""
    probs = [i / max_bins for i in range(1, max_bins)]
    edges = []
    if numeric:
        qs = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]).approxQuantile(numeric, probs, 1e-3)
        edges = [sorted(set(q)) for q in qs]
    return Binning(list(numeric), list(categorical), edges)


# ---------------------------------------------------------------- trees

def _uniform(h: np.ndarray, round_: int, tree: int) -> np.ndarray:
    """Seeded per-row uniform in [0, 1) for the row sample of one tree and round."""
    z = h.astype(np.uint64) + np.array([round_ * 1_000_003 + tree * 7919 + 1], np.uint64) * _MIX1
    z = (z ^ (z >> np.uint64(30))) * _MIX2
    z = z ^ (z >> np.uint64(31))
    return (z >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def _empty_tree(depth: int) -> dict:
    n = 2 ** (depth + 1) - 1
    return {"feature": np.full(n, -1, np.int32), "threshold": np.zeros(n, np.int64),
            "leaf": np.ones(n, bool), "value": np.zeros(n, np.float64)}


def _route(tree: dict, bins: np.ndarray, is_cat: np.ndarray, steps: int) -> np.ndarray:
    """Heap index reached by each row after at most ``steps`` splits."""
    node = np.zeros(len(bins), np.int64)
    rows = np.arange(len(bins))
    for _ in range(steps):
        leaf = tree["leaf"][node]
        f = np.maximum(tree["feature"][node], 0)
        x = bins[rows, f]
        thr = tree["threshold"][node]
        left = np.where(is_cat[f], x == thr, x <= thr)
        node = np.where(leaf, node, 2 * node + 1 + (~left).astype(np.int64))
    return node


def ensemble_margin(bins: np.ndarray, is_cat: np.ndarray, base: float, lr: float,
                    rounds: list[list[dict]], depth: int) -> np.ndarray:
    m = np.full(len(bins), base, np.float64)
    for trees in rounds:
        if not trees:
            continue
        acc = np.zeros(len(bins), np.float64)
        for t in trees:
            acc += t["value"][_route(t, bins, is_cat, depth)]
        m += lr * acc / len(trees)
    return m


# ---------------------------------------------------------------- training

HIST_SCHEMA = "slot INT, node INT, feature INT, bin BIGINT, g DOUBLE, h DOUBLE"
HIST_KEYS = ["slot", "node", "feature", "bin"]
# Sums a task holds before it hands them on; Spark adds up what a task yields in parts.
HELD_SUMS = 2_000_000


def _binned_rows(df: DataFrame, binning: Binning, label: str, id_cols: list[str], seed: int) -> DataFrame:
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    return df.select(*binning.columns(), F.col(label).cast("double").alias("y"), row_hash.alias("hash"))


def _bin_matrix(pdf: pd.DataFrame, n_feat: int) -> np.ndarray:
    return pdf[[f"b{j}" for j in range(n_feat)]].to_numpy(np.int64)


def _merged(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts, ignore_index=True).groupby(HIST_KEYS, as_index=False, sort=False).sum()


def _summed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up a task's partial sums, so that it yields each key once unless they outgrow ``HELD_SUMS``."""
    held: list[pd.DataFrame] = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) > HELD_SUMS:
            held = [_merged(held)]
            if len(held[0]) > HELD_SUMS // 2:
                yield held.pop()
    if held:
        yield _merged(held)


class _Grower:
    """Level-wise growth of the trees of all option sets in one round."""

    def __init__(self, options: list[BoostOptions], settings: BoostSettings, binning: Binning):
        self.options = options
        self.settings = settings
        self.binning = binning
        self.slots = [(c, t) for c, o in enumerate(options) for t in range(o.num_parallel_tree)]
        self.depth = max(o.max_tree_depth for o in options)

    def sampled(self, pdf: pd.DataFrame, slot: int, round_: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which rows a tree learns from, and g and h of all rows."""
        config, tree = self.slots[slot]
        p = 1.0 / (1.0 + np.exp(-pdf[f"m{config}"].to_numpy()))
        row_hash = pdf["hash"].to_numpy().astype(np.int64).view(np.uint64)
        return _uniform(row_hash, round_, tree) < self.settings.subsample, p - pdf["y"].to_numpy(), p * (1 - p)

    def root_totals(self, state: DataFrame, round_: int) -> dict[tuple[int, int], tuple[float, float]]:
        """Sums of g and h over each tree's rows, by (slot, node)."""

        def totals(batches):
            found = np.zeros((len(self.slots), 2))
            for pdf in batches:
                for slot in range(len(self.slots)):
                    keep, g, h = self.sampled(pdf, slot, round_)
                    found[slot] += g[keep].sum(), h[keep].sum()
            yield pd.DataFrame({"slot": range(len(found)), "g": found[:, 0], "h": found[:, 1]})

        rows = state.mapInPandas(totals, "slot INT, g DOUBLE, h DOUBLE").groupBy("slot").agg(F.sum("g"), F.sum("h"))
        return {(slot, 0): (g, h) for slot, g, h in rows.collect()}

    def grow_round(self, state: DataFrame, round_: int) -> list[dict]:
        """Grow one tree for each slot on the current margins."""
        spark = state.sparkSession
        trees = [_empty_tree(self.options[c].max_tree_depth) for c, _ in self.slots]
        heaviest = 2 * self.settings.min_child_weight  # a lighter node has no valid split
        open_nodes = self.root_totals(state, round_)
        for (slot, node), (g, h) in open_nodes.items():
            trees[slot]["value"][node] = -g / (h + self.options[self.slots[slot][0]].l2_reg) if h else 0.0
        for level in range(self.depth):
            open_nodes = {key: total for key, total in open_nodes.items()
                          if total[1] >= heaviest and level < self.options[self.slots[key[0]][0]].max_tree_depth}
            if not open_nodes:
                break
            sent = spark.sparkContext.broadcast((trees, open_nodes))
            left_sides = state.mapInPandas(
                lambda batches, level=level, sent=sent: _summed(self.left_sides(batches, round_, level, *sent.value)), HIST_SCHEMA)
            splits = self._best_splits(left_sides, open_nodes).collect()
            sent.unpersist()
            parents, open_nodes = open_nodes, {}
            for slot, node, best in splits:
                if best is None or best["gain"] <= 1e-12:
                    continue
                tree, l2_reg = trees[slot], self.options[self.slots[slot][0]].l2_reg
                tree["leaf"][node] = False
                tree["feature"][node] = best["feature"]
                tree["threshold"][node] = best["bin"]
                g, h = parents[slot, node]
                sides = (best["g"], best["h"]), (g - best["g"], h - best["h"])
                for child, total in enumerate(sides, 2 * node + 1):
                    tree["value"][child] = -total[0] / (total[1] + l2_reg)
                    open_nodes[slot, child] = total
        return trees

    def left_sides(self, batches: Iterator[pd.DataFrame], round_: int, level: int, trees: list[dict],
                   open_nodes: dict) -> Iterator[pd.DataFrame]:
        """Sums of g and h of the rows left of each possible split of the open nodes.

        For a number these are the rows up to a bin, for every bin; for a text, the rows of
        one value.
        """
        n_numeric, n_feat = len(self.binning.numeric), len(self.binning.features)
        sizes = np.array([len(edges) + 2 for edges in self.binning.edges], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        nodes_of = {slot: np.array(sorted(node for s, node in open_nodes if s == slot)) for slot in {s for s, _ in open_nodes}}
        is_cat = self.binning.is_cat
        for pdf in batches:
            bins = _bin_matrix(pdf, n_feat)
            # Number the texts of the batch across all features, for one bincount per tree.
            coded = [np.unique(bins[:, j], return_inverse=True) for j in range(n_numeric, n_feat)]
            texts = np.concatenate([np.zeros(0, np.int64), *(values for values, _ in coded)])
            owner = np.repeat(np.arange(n_numeric, n_feat), [len(values) for values, _ in coded])
            starts = np.searchsorted(owner, np.arange(n_numeric, n_feat))
            codes = np.column_stack([code + start for (_, code), start in zip(coded, starts)]) if coded else None
            for slot, nodes in nodes_of.items():
                keep, g, h = self.sampled(pdf, slot, round_)
                node = _route(trees[slot], bins, is_cat, level)
                place = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
                keep &= nodes[place] == node
                if not keep.any():
                    continue
                place, g, h = place[keep], g[keep], h[keep]
                found = []
                if n_numeric:
                    key = (place[:, None] * offsets[-1] + bins[keep, :n_numeric] + offsets[:-1]).ravel()
                    sums = [np.bincount(key, np.repeat(x, n_numeric), len(nodes) * offsets[-1]).reshape(len(nodes), -1) for x in (g, h)]
                    for j, (first, end) in enumerate(zip(offsets, offsets[1:])):
                        left = [x[:, first:end].cumsum(axis=1) for x in sums]
                        at, code = np.nonzero(left[1])
                        found.append((nodes[at], np.full(len(at), j), code, left[0][at, code], left[1][at, code]))
                if codes is not None:
                    key, inverse = np.unique((place[:, None] * len(texts) + codes[keep]).ravel(), return_inverse=True)
                    at, code = np.divmod(key, len(texts))
                    found.append((nodes[at], owner[code], texts[code], *(np.bincount(inverse, np.repeat(x, len(coded))) for x in (g, h))))
                columns = [np.concatenate(column) for column in zip(*found)]
                yield pd.DataFrame(dict(zip(HIST_KEYS[1:] + ["g", "h"], columns))).assign(slot=slot)[HIST_KEYS + ["g", "h"]]

    def _best_splits(self, left_sides: DataFrame, open_nodes: dict) -> DataFrame:
        """The split of the highest gain of each open node; of equal ones, the first feature and bin."""
        totals = left_sides.sparkSession.createDataFrame(
            [(slot, node, float(g), float(h), float(self.options[self.slots[slot][0]].l2_reg)) for (slot, node), (g, h) in open_nodes.items()],
            "slot INT, node INT, all_g DOUBLE, all_h DOUBLE, l2 DOUBLE")
        sides = left_sides.groupBy(*HIST_KEYS).agg(F.sum("g").alias("g"), F.sum("h").alias("h")).join(F.broadcast(totals), ["slot", "node"])
        g, h, all_g, all_h, l2 = map(F.col, ("g", "h", "all_g", "all_h", "l2"))
        gain = g**2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g**2 / (all_h + l2)
        least = self.settings.min_child_weight
        valid = sides.filter((h >= least) & (all_h - h >= least)).withColumn("gain", gain)
        return valid.groupBy("slot", "node").agg(
            F.max_by(F.struct("gain", "feature", "bin", "g", "h"), F.struct("gain", -F.col("feature"), F.bitwise_not("bin"))))


def fit_many(df: DataFrame, label: str, id_cols: list[str], options: list[BoostOptions],
             settings: BoostSettings) -> list["BoostedTreesModel"]:
    """Train one ensemble per option set, growing all of them in the same passes."""
    for o in options:
        o.validate()
    if not (0 < settings.subsample <= 1) or settings.rounds < 1 or settings.max_bins < 2:
        raise ValueError("subsample must be in (0, 1], rounds >= 1 and max_bins >= 2")
    df = checkpointed(df.select(*dict.fromkeys([*settings.numeric, *settings.categorical, *id_cols, label])))
    binning = fit_binning(df, settings.numeric, settings.categorical, settings.max_bins)
    rows = _binned_rows(df, binning, label, id_cols, settings.seed)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos")).collect()[0]
    n, pos = int(stats["n"]), float(stats["pos"] or 0.0)
    rate = min(max(pos / n if n else 0.5, 1e-6), 1 - 1e-6)
    base = math.log(rate / (1 - rate))
    n_feat = len(binning.features)
    is_cat = binning.is_cat
    lr = settings.learning_rate
    state = checkpointed(rows.select("*", *[F.lit(base).alias(f"m{c}") for c in range(len(options))]))
    grower = _Grower(options, settings, binning)
    history: list[list[list[dict]]] = [[] for _ in options]
    schema = state.schema

    for round_ in range(settings.rounds):
        trees = grower.grow_round(state, round_)
        per_cfg = [[trees[s] for s, (c, _) in enumerate(grower.slots) if c == ci] for ci in range(len(options))]
        for ci, ts in enumerate(per_cfg):
            history[ci].append(ts)
        bc = state.sparkSession.sparkContext.broadcast(per_cfg)
        depths = [o.max_tree_depth for o in options]

        def update(batches, bc=bc):
            for pdf in batches:
                bins = _bin_matrix(pdf, n_feat)
                for ci, ts in enumerate(bc.value):
                    acc = np.zeros(len(pdf))
                    for t in ts:
                        acc += t["value"][_route(t, bins, is_cat, depths[ci])]
                    pdf[f"m{ci}"] = pdf[f"m{ci}"].to_numpy() + lr * acc / len(ts)
                yield pdf

        state = checkpointed(state.mapInPandas(update, schema))
        bc.unpersist()

    return [BoostedTreesModel(o, settings, binning, base, history[ci]) for ci, o in enumerate(options)]


# ---------------------------------------------------------------- model

class BoostedTreesModel:
    """A fitted ensemble: binning, base margin and the trees of every round."""

    def __init__(self, options: BoostOptions, settings: BoostSettings, binning: Binning, base: float,
                 rounds: list[list[dict]]):
        self.options, self.settings, self.binning = options, settings, binning
        self.base, self.rounds = base, rounds

    def transform(self, df: DataFrame, output: str = "p") -> DataFrame:
        """Append the probability of label 1 as ``output``; only the bins go through Python."""
        bc = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf(DoubleType())
        def probability(*bins: pd.Series) -> pd.Series:
            model = bc.value
            margin = ensemble_margin(np.column_stack([b.to_numpy(np.int64) for b in bins]), model.binning.is_cat,
                                     model.base, model.settings.learning_rate, model.rounds,
                                     model.options.max_tree_depth)
            return pd.Series(1.0 / (1.0 + np.exp(-margin)))

        return df.withColumn(output, probability(*self.binning.columns()))

    # persistence: the trees are data, written as rows with array columns
    def write(self):
        return _Writer(self)

    @staticmethod
    def load(path: str) -> "BoostedTreesModel":
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.parquet(f"{path}/meta").collect()[0]["json"])
        rows = spark.read.parquet(f"{path}/trees").collect()
        n_rounds = meta["n_rounds"]
        rounds: list[list[dict]] = [[] for _ in range(n_rounds)]
        for r in sorted(rows, key=lambda r: (r["round"], r["tree"])):
            rounds[r["round"]].append({
                "feature": np.array(r["feature"], np.int32), "threshold": np.array(r["threshold"], np.int64),
                "leaf": np.array(r["leaf"], bool), "value": np.array(r["value"], np.float64),
            })
        b = meta["binning"]
        return BoostedTreesModel(BoostOptions(**meta["options"]), BoostSettings(**meta["settings"]),
                                 Binning(**b),
                                 meta["base"], rounds)


class _Writer:
    def __init__(self, model: BoostedTreesModel):
        self.model = model

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        m = self.model
        meta = {"options": asdict(m.options), "settings": asdict(m.settings), "base": m.base,
                "n_rounds": len(m.rounds),
                "binning": asdict(m.binning)}
        spark.createDataFrame([(json.dumps(meta),)], "json STRING").write.parquet(f"{path}/meta")
        rows = [(ri, ti, t["feature"].tolist(), t["threshold"].tolist(), t["leaf"].tolist(), t["value"].tolist())
                for ri, trees in enumerate(m.rounds) for ti, t in enumerate(trees)]
        schema = ("round INT, tree INT, feature ARRAY<INT>, threshold ARRAY<BIGINT>, leaf ARRAY<BOOLEAN>, "
                  "value ARRAY<DOUBLE>")
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/trees")

"""Quality scores by co-training a text classifier and a metadata classifier.

One logistic regression sees the words of a document, the other only what can
be said without reading it: source, language, length and layout counts.  In
each round both label every document that nobody has labelled, and each one's
confident labels become training rows of the other.  Labelled documents kept
apart then calibrate how the two views combine into one probability.

Features are cheap to work out, so each pass over the documents does it anew and
nothing but odds is stored.  Both views learn in the same few Spark jobs: every task
improves the weights on its own rows, and their averages start the next job.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.llm.tables import table
from clickpath.llm.words import BETWEEN_SPACES, LOWER, blocks, distinct, hashed_words, mix, texts_of
from clickpath.sources.store import checkpointed

#: Bytes whose shares in a text describe its layout.
LAYOUT = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>@{}=_~^",
          "stops": b".,;:!?", "line_ends": b"\n"}

#: Number of features of each view; the last one is the intercept.
VIEWS = {"text": (1 << 16) + 1, "metadata": (1 << 10) + 1}

#: Partitions of the learning rows, jobs that average their weights, and passes of a task over its rows in each.
SAMPLE_PARTITIONS, AVERAGES, PASSES = 4, 3, 5

#: Documents between two steps of the weights, and the length of a view's first step: a text has hundreds of features.
BATCH, STEPS = 64, {"text": 0.15, "metadata": 0.3}

_KINDS = np.zeros(256, np.int64)
for _number, _members in enumerate(LAYOUT.values(), 1):
    _KINDS[list(_members)] = _number


class Features(NamedTuple):
    """One view of ``n`` documents: which document has which feature, in order of documents, and its value."""

    n: int
    owner: np.ndarray
    place: np.ndarray
    value: np.ndarray

    def odds(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.place] * self.value, self.n) + weights[-1]

    def only(self, wanted: np.ndarray) -> Features:
        """The wanted documents, with short numbers: a task holds all that it learns from."""
        use, number = wanted[self.owner], np.cumsum(wanted, dtype=np.int32) - 1
        return Features(int(wanted.sum()), number[self.owner[use]], self.place[use].astype(np.int32), self.value[use])


def _beginnings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the first four bytes of each word; they stand in for its many forms."""
    code, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(4):
        at = starts + k
        byte = data[np.minimum(at, len(data) - 1)]
        inside &= BETWEEN_SPACES[byte] & (at < len(data))
        code = code * np.uint64(256) + byte * inside
    return mix(code + np.uint64(1))


def _block_features(texts: list[bytes], origins: list[tuple[str, str]]) -> tuple[Features, Features]:
    data, n = np.frombuffer(b"\n".join(texts), np.uint8), len(texts)
    lengths = np.array([len(text) for text in texts])
    begins = np.cumsum([0, *lengths + 1])
    starts, hashes = hashed_words(LOWER[data], BETWEEN_SPACES)
    words = np.diff(np.searchsorted(starts, begins))
    tokens = np.concatenate([hashes, _beginnings(LOWER[data], starts)]).astype(np.int64) & 0xFFFF
    owner, place = np.divmod(distinct(np.tile(np.repeat(np.arange(n), words), 2) << 16 | tokens), 1 << 16)
    different = np.bincount(owner, minlength=n)
    text = Features(n, owner, place, np.ones(len(owner), np.int8))
    of_byte = np.repeat(np.arange(n), lengths + 1)[: len(data)]
    kinds = np.bincount(of_byte * (len(LAYOUT) + 1) + _KINDS[data], minlength=n * (len(LAYOUT) + 1)).reshape(n, -1)
    sizes, some = np.maximum(lengths, 1), np.maximum(words, 1)
    measures = np.column_stack([np.log1p(lengths) / 10, different / some / 2, np.minimum(sizes / some, 50) / 10, 3 * kinds[:, 1:] / sizes[:, None]])
    fixed = measures.shape[1]
    hashed = np.array([[fixed + crc32(f"{k}{value}".encode()) % (VIEWS["metadata"] - 1 - fixed) for k, value in enumerate(origin)] for origin in origins])
    place = np.column_stack([np.tile(np.arange(fixed), (n, 1)), hashed])
    value = np.column_stack([measures, np.ones(hashed.shape)])
    return text, Features(n, np.repeat(np.arange(n), place.shape[1]), place.ravel(), value.ravel())


def _features(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> Iterator[tuple[Features, Features]]:
    """Both views of the documents, a block at a time; nulls count as empty."""
    whole = texts_of(texts)
    origins = [(source or "", lang or "") for source, lang in zip(sources.to_pylist(), langs.to_pylist())]
    for first, end in blocks(whole):
        yield _block_features(whole[first:end], origins[first:end])


def _examples(batches: Iterator[pa.RecordBatch]) -> dict[str, tuple[Features, np.ndarray]]:
    """Features and labels of the rows that each view learns from; of a text, only its features are held."""
    found: dict[str, list[tuple[Features, np.ndarray]]] = {view: [] for view in VIEWS}
    for batch in batches:
        first = 0
        for both in _features(*(batch.column(c) for c in ("text", "source", "lang"))):
            for view, seen in zip(VIEWS, both):
                good = batch.column(f"good_{view}").slice(first, seen.n).to_numpy(zero_copy_only=False)
                known = ~np.isnan(good)
                found[view].append((seen.only(known), good[known]))
            first += both[0].n
    examples = {}
    for view, parts in found.items():
        if parts:
            starts = np.cumsum([0, *(seen.n for seen, _ in parts)]).tolist()
            columns = zip(*((seen.owner + start, seen.place, seen.value) for (seen, _), start in zip(parts, starts)))
            examples[view] = Features(starts[-1], *map(np.concatenate, columns)), np.concatenate([good for _, good in parts])
    return examples


def _improved(seen: Features, good: np.ndarray, weights: np.ndarray, step: float) -> np.ndarray:
    """Weights after some passes of adaptive gradient steps over rows with the labels ``good``."""
    weights, squares = weights.copy(), np.full(len(weights), 1e-2)  # damps words seen in few rows
    _, owner, place, value = seen
    cuts = np.searchsorted(owner, np.arange(0, len(good) + BATCH, BATCH, dtype=owner.dtype))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for k in order.permutation(len(cuts) - 1):
            rows, part = slice(cuts[k], cuts[k + 1]), good[k * BATCH : (k + 1) * BATCH]
            if not len(part):
                continue
            batch = Features(len(part), owner[rows] - k * BATCH, place[rows], value[rows])
            error = 1 / (1 + np.exp(-batch.odds(weights))) - part
            slope = np.bincount(batch.place, error[batch.owner] * batch.value, len(weights)) / len(part)
            slope[-1] = error.mean()
            squares += slope**2
            weights -= step * slope / np.sqrt(squares)
    return weights


def _fit(rows: DataFrame, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Improve both views on rows (text, source, lang, good_text, good_metadata); a null label is no example."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for view, (seen, good) in _examples(batches).items():  # a bounded sample
            if len(good):
                found = _improved(seen, good, weights[view], STEPS[view])
                yield pa.RecordBatch.from_arrays([pa.array([view]), pa.array([len(good)]), pa.array([found.tobytes()])], ["view", "n", "weights"])

    columns = ["text", "source", "lang", *[f"good_{view}" for view in VIEWS]]
    for _ in range(AVERAGES):
        found = rows.select(columns).mapInArrow(learn, "view string, n long, weights binary").collect()
        for view in VIEWS:
            mine = [(n, np.frombuffer(part)) for name, n, part in found if name == view and n]
            if mine:
                weights = weights | {view: np.average([part for _, part in mine], axis=0, weights=[n for n, _ in mine])}
    return weights


def _odds(weights: dict[str, np.ndarray]) -> Column:
    """The log-odds of both views, as a struct."""
    sent = SparkSession.getActiveSession().sparkContext.broadcast(weights)

    @F.arrow_udf(T.StructType([T.StructField(view, T.DoubleType()) for view in VIEWS]))
    def odds(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        found = [[view.odds(sent.value[name]) for name, view in zip(VIEWS, both)] for both in _features(texts, sources, langs)]
        columns = [np.concatenate([np.zeros(0), *column]) for column in zip(*found)] or [np.zeros(0)] * len(VIEWS)
        return pa.StructArray.from_arrays([pa.array(column) for column in columns], list(VIEWS))

    return odds(*(F.col(c).cast("string") for c in ("text", "source", "lang")))


def _calibrated(odds: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of both views' odds and an intercept, by Newton steps on the rows kept apart."""
    x, weights = np.column_stack([odds, np.ones(len(odds))]), np.array([0.5, 0.5, 0.0])
    start = weights.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - good) + weights - start  # held near the plain mean, which settles rows that are easily told apart
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3), slope)
    return weights


def _share(rows: DataFrame, wanted: int, id_col: Column) -> DataFrame:
    """About ``wanted`` of the rows, chosen by the hash of their id."""
    there = rows.count()
    if there <= wanted:
        return rows
    return rows.filter(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * wanted / there))


def _confident(told: DataFrame, sure: float, wanted: int) -> DataFrame:
    """About ``wanted`` ids at most with a label that one view is sure of, for the other view to learn from.

    They are drawn evenly over the verdicts and over groups of sources.
    """
    groups = 64
    taught = F.explode(F.array(*[
        F.struct(F.lit(view).alias("view"), F.col(f"odds.{other}").alias("odds")) for view, other in zip(VIEWS, [*VIEWS][::-1])]))
    sure_of = told.select("id", F.pmod(F.xxhash64("source"), F.lit(groups)).alias("origin"), taught.alias("taught")).filter(F.abs("taught.odds") >= sure)
    rows = sure_of.select("id", "origin", "taught.view", (F.col("taught.odds") > 0).cast("double").alias("good"))
    found = rows.groupBy("view", "good", "origin").count()
    each = max(1, wanted // max(1, found.count()))
    drawn = Window.partitionBy("view", "good", "origin").orderBy(F.xxhash64("id", F.lit("drawn")), "id")
    chosen = rows.withColumn("number", F.row_number().over(drawn)).filter(F.col("number") <= each)
    return chosen.groupBy("id").agg(*[F.max(F.when(F.col("view") == view, F.col("good"))).alias(f"good_{view}") for view in VIEWS])


def classify_quality(
    docs: DataFrame, labels: DataFrame, rounds: int = 2, confidence: float = 0.98, border: float = 0.5,
    labelled_rows: int = 20_000, taught_rows: int = 20_000, id_col: str = "doc_id",
) -> DataFrame:
    """Return ``docs`` with ``quality_score``, the probability of a good document, and ``quality_kept``.

    ``labels`` has the id, ``quality`` (1 or 0) and ``toxic`` (1, 0 or null); a
    good document has quality and is not toxic.  About ``labelled_rows`` labelled
    documents serve for learning.  In each round both views judge all other documents,
    and about ``taught_rows`` of those that they are sure of are passed on.
    ``quality_kept`` is true from a probability of ``border``.  If the labels do not
    show both good and bad documents, scores are null and every document is kept.

    Columns of these two names are replaced.  A null text, source or language counts as
    empty.  Rows that share an id are scored by themselves, and a label holds for all of them.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    known = labels.filter(F.col("quality").isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(good).alias("good"))
    labelled = _share(known, labelled_rows, F.col("id"))
    texts = docs.select(F.col(id_col).alias("id"), "text", "source", "lang")
    # Texts stay where they are read: only bounded lists of ids are sent to them.
    sample = checkpointed(texts.join(F.broadcast(labelled), "id").repartition(SAMPLE_PARTITIONS))
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    if sample.groupBy(held_out.alias("held"), "good").count().count() < 4:
        return docs.withColumns({"quality_score": F.lit(None).cast("double"), "quality_kept": F.lit(True)})
    train = sample.filter(~held_out).select("text", "source", "lang", *[F.col("good").alias(f"good_{view}") for view in VIEWS])
    weights = _fit(train, {view: np.zeros(size) for view, size in VIEWS.items()})
    sure = float(np.log(confidence / (1 - confidence)))
    for _ in range(rounds):
        told = checkpointed(texts.select("id", "source", _odds(weights).alias("odds"))).join(known, "id", "left_anti")
        taught = texts.join(F.broadcast(checkpointed(_confident(told, sure, taught_rows))), "id").select(train.columns)
        weights = _fit(checkpointed(train.unionAll(taught).repartition(SAMPLE_PARTITIONS)), weights)
    apart = np.array([(*odds, good) for odds, good in sample.filter(held_out).select(_odds(weights), "good").collect()])
    first, second, constant = _calibrated(apart[:, :2], apart[:, 2]).tolist()
    both = first * F.col("__odds.text") + second * F.col("__odds.metadata") + constant
    return docs.withColumn("__odds", _odds(weights)).withColumn("quality_score", 1 / (1 + F.exp(-both))).withColumn(
        "quality_kept", F.col("quality_score") >= border).drop("__odds")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to train on."""
    scored = classify_quality(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    return scored.select("doc_id", F.col("quality_score").alias("score"), F.col("quality_kept").alias("kept"))

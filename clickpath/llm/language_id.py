"""Identify languages by rank-order profiles of character n-grams.

A language's profile ranks the most frequent n-grams of one to three characters
in its training texts, word borders included.  A text gets the language whose
profile its own ranking is closest to, by the sum of out-of-place distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.llm.tables import fold, table

PROFILE_SIZE = 400
UNKNOWN = "und"
_BITS = 21  # of a code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.frombuffer(bytes(chr(k).isalpha() for k in range(0x110000)), np.bool_)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as numbers, in ascending order, with their counts.

    Letters count in lower case; runs of anything else are one border, 0.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = np.concatenate([[0], np.where(_letters()[points], points, 0), [0]])
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    pairs = points[:-1] << _BITS | points[1:]
    triples = pairs[:-1] << _BITS | points[2:]
    # a border inside a triple would join two words
    every = np.sort(np.concatenate([points[points != 0], pairs[points[1:] != 0], triples[points[1:-1] != 0]]))
    begins = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else every
    return every[begins], np.diff(np.append(begins, len(every)))


def profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """The most frequent n-grams of every language, as rows (lang, ngram, rank from 0).

    Rows without a language or text are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def summed(lang: str) -> tuple[np.ndarray, np.ndarray]:
            grams, counts = map(np.concatenate, zip(*held[lang]))
            order = np.argsort(grams, kind="stable")
            grams, counts = grams[order], counts[order]
            begins = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else grams
            return grams[begins], np.add.reduceat(counts, begins) if len(grams) else counts

        for batch in batches:
            for lang, text in zip(*(x.to_pylist() for x in batch.columns)):
                parts = held.setdefault(lang, [])
                parts.append(ngrams(text))
                if len(parts) > 500:
                    held[lang] = [summed(lang)]
            if len(held) > 1000:
                yield from rows(held, summed)
                held.clear()
        yield from rows(held, summed)

    def rows(held, summed) -> Iterator[pa.RecordBatch]:
        for lang in held:
            grams, counts = summed(lang)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "ngram", "n"])

    counted = (
        docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(lang_col).cast("string"), text_col).mapInArrow(count, "lang STRING, ngram LONG, n LONG")
        .groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    return counted.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < size).select("lang", "ngram", "rank")


class Identifier:
    """Profiles of all languages as one table of ranks."""

    def __init__(self, ranked: list[tuple[str, int, int]], size: int = PROFILE_SIZE, sharpness: float = 40.0):
        self.size, self.sharpness = size, sharpness
        self.langs = sorted({lang for lang, _, _ in ranked})
        self.ngrams = np.array(sorted({ngram for _, ngram, _ in ranked}), np.int64)
        self.ranks = np.full((len(self.langs), len(self.ngrams) + 1), -1, np.int64)
        for lang, ngram, rank in ranked:
            self.ranks[self.langs.index(lang), np.searchsorted(self.ngrams, ngram)] = rank

    def identify(self, text: str | None) -> tuple[str, float]:
        """The closest language and its share of the likeness, from 0 to 1."""
        grams, counts = ngrams(text or "")
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        order = np.argsort(-counts, kind="stable")[: self.size]
        place = np.searchsorted(self.ngrams, grams[order])
        place[place < len(self.ngrams)] = np.where(
            self.ngrams[place[place < len(self.ngrams)]] == grams[order][place < len(self.ngrams)],
            place[place < len(self.ngrams)], len(self.ngrams))
        ranks = self.ranks[:, place]
        # An n-gram's rank in a short text says little, so it is spread over the profile's length.
        own = np.arange(len(order)) * (self.size / len(order))
        apart = np.where(ranks < 0, self.size, np.abs(ranks - own)).mean(axis=1) / self.size
        odds = np.exp(-self.sharpness * (apart - apart.min()))
        best = int(apart.argmin())
        return self.langs[best], float(odds[best] / odds.sum())


def identify_languages(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Predict the language of every text from the labelled rows where ``training`` holds.

    Returns one row for each row of ``docs``: its id, ``lang_pred`` and
    ``score``.  A text that is null or has no letter is ``und`` with score 0;
    so are all texts if no training row has a language.
    """
    ranked = [tuple(r) for r in profiles(docs.filter(training), lang_col, text_col).collect()]
    model = docs.sparkSession.sparkContext.broadcast(Identifier(ranked))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.identify(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [id_col, "lang_pred", "score"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from three of four folds."""
    held_out = fold("doc_id", 4, 2)
    return identify_languages(table(spark, base_dir, "documents"), ~held_out).withColumn("held_out", held_out)

"""Find benchmark passages in training documents through a positional index.

Each benchmark item is cut into windows of consecutive words.  One pass over
the corpus counts the words that occur in windows; a second one stores postings
(document, position, the words around it) for just the rarest word of every
window.  A window is found where its rarest word has its other words at their
offsets: all of them for an exact match, most of them for a close one.

Benchmarks are looked up in blocks of ``BLOCK_WORDS`` words at most, so what a
task holds in memory has a bound, however long the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.llm.tables import table
from clickpath.llm.words import LETTERS_AND_DIGITS, texts_of, word_blocks
from clickpath.sources.store import checkpointed

#: Distinct benchmark words that one pass looks up, at most.
BLOCK_WORDS = 1_000_000

_POSTING = "position INT, term LONG, around ARRAY<LONG>"


def _words(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, hashes, splits in word_blocks(texts, LETTERS_AND_DIGITS):
        yield first, hashes.view(np.int64), splits


def item_windows(items: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (item, window_words): every run of ``width`` words, or the whole of a shorter item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, windows = [], []
            for first, hashes, splits in _words(texts_of(batch.column(1))):
                for k, (begin, end) in enumerate(zip(splits, splits[1:])):
                    for start in range(begin, max(end - width, begin) + 1 if end > begin else begin):
                        owners.append(first + k)
                        windows.append(hashes[start : min(start + width, end)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(windows, pa.list_(pa.int64()))],
                ["item", "window_words"])

    schema = T.StructType([T.StructField("item", items.schema[id_col].dataType),
                           T.StructField("window_words", T.ArrayType(T.LongType()))])
    return items.select(id_col, text_col).mapInArrow(cut, schema).distinct()


def _placed(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that are among the sorted ``terms``, and which terms they are."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    at = np.flatnonzero(terms[place] == hashes)
    return at, place[at]


def _term_counts(docs: DataFrame, terms: np.ndarray, text_col: str) -> DataFrame:
    """How often each of ``terms`` occurs in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, hashes, _ in _words(texts_of(batch.column(0))):
                total += np.bincount(_placed(hashes, terms)[1], minlength=len(terms))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms[seen]), pa.array(total[seen])], ["term", "n"])

    return docs.select(text_col).mapInArrow(count, "term LONG, n LONG").groupBy("term").agg(F.sum("n").alias("n"))


def _postings(docs: DataFrame, terms: np.ndarray, width: int, id_col: str, text_col: str) -> DataFrame:
    """One row for each document: ``doc``, ``n_words`` and the postings of ``terms``.

    A posting holds the words from ``width - 1`` before the term to as many after it.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.arange(1 - width, width)
        for batch in batches:
            counts, found = [], []
            for _, hashes, splits in _words(texts_of(batch.column(1))):
                at, _ = _placed(hashes, terms)
                owner = np.searchsorted(splits, at, "right") - 1
                places = at[:, None] + reach
                inside = (places >= splits[owner][:, None]) & (places < splits[owner + 1][:, None])
                around = np.where(inside, hashes[np.clip(places, 0, max(len(hashes) - 1, 0))], 0) if len(at) else places
                each = np.searchsorted(owner, np.arange(len(splits)))
                counts += np.diff(splits).tolist()
                positions = at - splits[owner]
                for begin, end in zip(each, each[1:]):
                    found.append([{"position": p, "term": t, "around": a} for p, t, a in
                                  zip(positions[begin:end].tolist(), hashes[at[begin:end]].tolist(), around[begin:end])])
            kind = pa.list_(pa.struct([("position", pa.int32()), ("term", pa.int64()), ("around", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)], ["doc", "n_words", "postings"])

    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType())])
    schema.add("postings", T.ArrayType(T.StructType.fromDDL(_POSTING)))
    return docs.select(id_col, text_col).mapInArrow(post, schema)


def passage_matches(
    docs: DataFrame, items: DataFrame, width: int = 10, close: float = 1.0,
    id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Look up all windows of ``items`` in ``docs``.

    Returns the documents' word counts (doc, n_words) and the matches (doc,
    item, start, length, n_equal).  A match has ``n_equal`` of its ``length``
    words in place, its rarest word among them; ``close`` is the least share,
    1.0 for exact phrases only.  Texts without words match nothing.
    """
    windows = checkpointed(item_windows(items, width, item_col, text_col).filter(F.col("item").isNotNull()))
    vocabulary = windows.select(F.explode("window_words").alias("term")).distinct()
    blocks = max(1, -(-vocabulary.count() * 2 // BLOCK_WORDS))
    # A window may lie in one block only; its rarest word decides which, so blocks are cut by word.
    vocabulary = checkpointed(vocabulary.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))))
    counts = []
    for block in range(blocks):
        terms = np.sort(np.array([r["term"] for r in vocabulary.filter(F.col("block") == block).select("term").collect()], np.int64))
        counts.append(_term_counts(docs, terms, text_col))
    counted = counts[0]
    for more in counts[1:]:
        counted = counted.unionAll(more)
    counted = checkpointed(counted)
    by_word = windows.withColumn("window_id", F.xxhash64("window_words")).select(
        "window_id", "window_words", F.posexplode("window_words").alias("offset", "term"))
    rarest = (
        by_word.select("window_id", "window_words", "offset", "term").distinct()
        .join(counted, "term", "left")
        .groupBy("window_id", "window_words")
        .agg(F.min(F.when(F.col("n").isNotNull(), F.struct("n", "offset", "term"))).alias("rare"),
             F.count("n").alias("present"))
        # words that no document has cannot be in place
        .filter((F.col("present") > 0) & (F.col("present") >= F.lit(close) * F.size("window_words")))
        .select("window_words", "rare.offset", "rare.term")
    )
    rarest = checkpointed(rarest)
    anchors = rarest.select("term").distinct().withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    found, sizes = [], None
    for block in range(blocks):
        terms = np.sort(np.array([r["term"] for r in anchors.filter(F.col("block") == block).collect()], np.int64))
        posted = checkpointed(_postings(docs, terms, width, id_col, text_col))
        sizes = sizes or posted.select("doc", "n_words")
        found.append(posted.filter(F.size("postings") > 0).select("doc", F.explode("postings").alias("p")).select("doc", "p.*"))
    postings = found[0]
    for more in found[1:]:
        postings = postings.unionAll(more)
    there = F.slice("around", F.lit(width) - F.col("offset"), F.size("window_words"))
    equal = F.aggregate(F.zip_with(there, "window_words", lambda a, b: (a == b).cast("int")), F.lit(0), lambda s, x: s + x)
    matches = (
        postings.join(rarest, "term").withColumn("n_equal", equal)
        .filter(F.col("n_equal") >= F.lit(close) * F.size("window_words"))
        .select("doc", (F.col("position") - F.col("offset")).alias("start"), F.size("window_words").alias("length"),
                "n_equal", "window_words")
    )
    return sizes, matches.join(windows, "window_words").select("doc", "item", "start", "length", "n_equal")


def contamination(
    docs: DataFrame, items: DataFrame, width: int = 10,
    id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """One row for each row of ``docs``: how much of it is benchmark text, word for word.

    ``n_hit`` counts the words inside any window found, each once; ``items``
    holds the ids of the items that they come from, sorted as strings.  Null and
    empty texts, and documents without an id, have no hits.  Rows that share an
    id count as one document.
    """
    sizes, matches = passage_matches(docs, items, width, 1.0, id_col, item_col, text_col)
    after = Window.partitionBy("doc").orderBy("start")
    places = matches.groupBy("doc", "start").agg(F.max("length").alias("length"))
    furthest = F.max(F.col("start") + F.col("length")).over(after.rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("start") + F.col("length") - F.greatest(F.col("start"), F.coalesce(furthest, F.lit(0)))
    hits = places.select("doc", F.greatest(new, F.lit(0)).alias("new")).groupBy("doc").agg(F.sum("new").alias("n_hit"))
    named = matches.groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return (
        sizes.join(hits, "doc", "left").join(named, "doc", "left")
        .select(F.col("doc").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in the training documents."""
    found = contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )

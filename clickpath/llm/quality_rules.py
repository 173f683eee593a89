"""Rules on text statistics whose thresholds keep a promise about good documents.

Each rule rejects documents with too much of something: symbols, repeated lines,
repeated words or overlong words.  How much is too much is learnt from labelled
documents: for every stratum (by default the language) and rule, ever stricter
thresholds are tested, and the last one in force is the strictest up to which
every test shows that good documents are rejected no more often than allowed.
The tests use exact binomial tails, with the error level shared out between all
strata and rules (Bonferroni).  Where labels are too few to show it, the rule
rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.llm.tables import table
from clickpath.llm.words import mix, per_text, runs, texts_of, word_blocks
from clickpath.sources.store import checkpointed

#: Share of good documents that all rules together may reject, and how sure that must be.
FALSE_REJECTIONS, ERROR = 0.04, 0.05

#: For each rule its measure and the thresholds to test, from lenient to strict.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / word_chars", [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03]),
    "repeated_lines": ("n_dup_lines / n_lines", [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]),
    "repeated_words": ("n_repeat_words / n_words", [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1]),
    "long_words": ("word_chars / n_words", [40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0]),
}

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUED = bytes(range(128, 192))
_PLAIN = bytes(set(range(256)) - set(b"#*$%&|<>"))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over the whole of every text; all are 0 for a null text.

    * ``n_words``, ``word_chars``: words between white space and their characters
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier line
    * ``n_repeat_words``: words inside runs of three that the text has more than once
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            words, repeats, rest = [], [], []
            for _, hashes, splits in word_blocks(texts, lower=False):
                words += np.diff(splits).tolist()
                repeats += per_text(_repeated(hashes, splits), splits).tolist()
            for text in texts:
                lines = [line for line in text.split(b"\n") if line.strip()]
                rest.append((len(text.translate(None, _SPACE + _CONTINUED)), len(text.translate(None, _PLAIN)),
                             len(lines), len(lines) - len(set(lines))))
            columns = [words, *zip(*rest), repeats] if rest else [[]] * len(_COUNTS)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in columns)], [id_col, *_COUNTS])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *(T.StructField(c, T.LongType()) for c in _COUNTS)])
    return docs.select(id_col, text_col).mapInArrow(measure, schema)


def _repeated(hashes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Flags the words inside runs of three that their text has more than once."""
    flags = np.zeros(len(hashes) + 2, bool)
    if len(hashes) > 2:
        owner = np.repeat(np.arange(len(splits) - 1), np.diff(splits))
        begins = np.flatnonzero(owner[2:] == owner[:-2])
        keys = runs(hashes, 3)[begins] ^ mix(owner[begins].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        for k in range(3):
            flags[begins[again] + k] = True
    return flags[: len(hashes)]


def binomial_tail(rejected: int, good: int, share: float) -> float:
    """Probability of at most ``rejected`` out of ``good`` if each is rejected with probability ``share``."""
    terms = (lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1) + k * log(share) + (good - k) * log(1 - share)
             for k in range(rejected + 1))
    return min(1.0, sum(map(exp, terms)))


def _excess(rule: str) -> Column:
    """The rule's measure; 0 where a text has no words."""
    over, under = (F.col(x) for x in RULES[rule][0].split(" / "))
    return F.when(under > 0, over / under).otherwise(0.0)


def thresholds(
    good: DataFrame, stratum: str, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR
) -> DataFrame:
    """The threshold of every rule for each stratum, from the statistics of good documents.

    A rule whose loosest threshold cannot be shown to be safe gets none (null).
    """
    sums = [F.sum((_excess(rule) > at).cast("long")).alias(f"{rule}_{k}") for rule in RULES for k, at in enumerate(RULES[rule][1])]
    counted = good.groupBy(stratum).agg(F.count(F.lit(1)).alias("good"), *sums)
    tests = max(1, counted.count()) * len(RULES)
    allowed = false_rejections / len(RULES)

    def choose(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = part[[stratum]].copy()
            for rule, (_, steps) in RULES.items():
                chosen = []
                for _, row in part.iterrows():
                    last = None
                    for k, at in enumerate(steps):
                        if binomial_tail(int(row[f"{rule}_{k}"]), int(row["good"]), allowed) > error / tests:
                            break
                        last = at
                    chosen.append(last)
                out[f"max_{rule}"] = pd.Series(chosen, index=part.index, dtype="float64")
            yield out

    schema = T.StructType([good.schema[stratum], *(T.StructField(f"max_{rule}", T.DoubleType()) for rule in RULES)])
    return counted.mapInPandas(choose, schema)


def apply_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang"
) -> DataFrame:
    """Statistics and verdict for each row of ``docs``.

    ``labels`` has the id and ``quality``, 1 for good documents.  ``base_failed``
    marks texts of under 50 words or with more than half of their words in
    repeated runs.  ``kept`` is false for those and for texts beyond a
    threshold of their stratum, whose rules ``reasons`` names.  Rows without a
    stratum form one of their own.
    """
    # The stratum travels through the statistics as part of the row's key.
    key = F.struct(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"))
    measured = checkpointed(
        text_statistics(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key")
        .select(F.col("key.id").alias(id_col), F.col("key.stratum").alias("stratum"), *_COUNTS)
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    )
    good = labels.filter(F.col("quality") == 1).select(F.col(id_col)).distinct()
    limits = thresholds(measured.filter(~F.col("base_failed")).join(good, id_col, "left_semi"), "stratum")
    broken = F.array_compact(F.array(*[F.when(_excess(rule) > F.col(f"max_{rule}"), rule) for rule in RULES]))
    return measured.join(limits, "stratum", "left").withColumn("reasons", broken).select(
        id_col, *_COUNTS, "base_failed", (~F.col("base_failed") & (F.size("reasons") == 0)).alias("kept"), "reasons")


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the statistics behind it."""
    return apply_rules(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))

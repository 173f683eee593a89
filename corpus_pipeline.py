"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept and the folder of the other tables, and returns a
DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.decontamination import contamination
from clickpath.llm.line_dedup import drop_shared_lines
from clickpath.llm.near_duplicates import near_duplicates
from clickpath.llm.packing import pack_texts
from clickpath.llm.quality_classifier import classify_quality
from clickpath.llm.tables import table
from clickpath.sources.store import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    judged = classify_quality(docs.select(F.struct("*").alias("document"), "doc_id", "text", "source", "lang"), table(spark, sf_dir, "labels"))
    return judged.filter("quality_kept").select("document.*")


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that ten or more documents share; a document without other lines stays, empty."""
    cut = drop_shared_lines(docs.select(F.struct("*").alias("document"), "doc_id", "text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Leave out documents whose ``doc_id`` is in ``ids``; those without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the least id."""
    return _without(docs, near_duplicates(docs).filter("NOT kept"))


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark."""
    return _without(docs, contamination(docs, table(spark, sf_dir, "benchmark")).filter("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", leave_out_benchmarks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's result to the shared folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

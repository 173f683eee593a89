"""Readers of the corpus tables and small helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(doc_id: str, folds: int, held: int) -> Column:
    """True for documents in fold ``held``, dealt by the CRC-32 of the id's text.

    A document without an id is never held out.
    """
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)) == held, F.lit(False))

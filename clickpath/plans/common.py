"""Small DataFrame helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame) -> Column:
    """128-bit digest of the whole row, nested hits included.

    Two differently seeded 64-bit xxHash values of the row as JSON, which tells
    apart NULL from an empty array and a value from the same one in a
    neighbouring field; hashing the columns directly would skip NULLs.  Exact
    repeats of a row share a fingerprint, so removing repeats needs only the key
    columns and this digest in the shuffle, not the nested hits.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return F.struct(F.xxhash64(F.lit(17), row).alias("a"), F.xxhash64(F.lit(29), row).alias("b"))


def drop_exact_repeats(df: DataFrame, keep: list[str | Column]) -> DataFrame:
    """Keep one row per group of identical rows, projecting ``keep`` columns."""
    keep_cols = [F.col(c) if isinstance(c, str) else c for c in keep]
    with_fp = df.select(*keep_cols, row_fingerprint(df).alias("__fp"))
    # The projected columns are functions of the row, so keying on them as
    # well only narrows a (vanishingly unlikely) digest collision.
    return with_fp.dropDuplicates([*[c for c in with_fp.columns if c != "__fp"], "__fp"]).drop("__fp")


def with_global(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast on a constant key; this avoids a global
    window, which would pull every row into one task.
    """
    left = df.withColumn("__all", F.lit(1))
    right = F.broadcast(totals.withColumn("__all", F.lit(1)))
    return left.join(right, "__all").drop("__all")


def nested(*paths: str) -> list[Column]:
    """Select struct leaves under their leaf names, e.g. ``device.deviceCategory``."""
    return [F.col(p).alias(p.split(".")[-1]) for p in paths]

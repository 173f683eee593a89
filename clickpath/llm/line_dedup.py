"""Drop lines that many documents share, such as licences, banners and menus.

Every line gets a key: the line without white space at both ends and with A-Z
in lower case.  Keys found in at least ``min_documents`` documents lose all
their lines in every document; the other lines stay in their order.

The corpus text itself is never shuffled by line.  Line hashes are counted with
partial sums, and only the places of the shared lines travel back to their
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.tables import table

_LINES = "line_dedup_id {id}, position INT, high LONG, low LONG, first BOOLEAN"


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each line that has a key: its document, position and 128-bit key hash."""
    digest = xxhash.xxh3_128_digest
    for batch in batches:
        ids = batch.column(0)
        owners, positions, keys, firsts = [], [], [], []
        for owner, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
            seen = set()
            for position, line in enumerate((text or b"").lower().split(b"\n")):
                if line := line.strip():
                    key = digest(line)
                    owners.append(owner)
                    positions.append(position)
                    keys.append(key)
                    firsts.append(key not in seen)
                    seen.add(key)
        halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
        columns = [ids.take(pa.array(owners, pa.int64())), pa.array(positions, pa.int32()),
                   pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(firsts, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["line_dedup_id", "position", "high", "low", "first"])


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``docs`` with shared lines cut out of its text.

    Adds ``n_lines`` (before dropping) and ``n_dropped``.  A null text counts as
    one empty line and comes back empty, as does an empty one; empty lines have
    no key and stay.  Rows that share an id count as one document, and lose the
    same line positions.  Rows without an id are counted together as one
    document and keep all their lines.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    lines = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(_line_rows, _LINES.format(id=id_type))
    shared = (
        lines.filter("first").groupBy("high", "low").agg(F.count(F.lit(1)).alias("line_documents"))
        .filter(F.col("line_documents") >= min_documents).select("high", "low")
    )
    drops = (
        lines.join(shared, ["high", "low"])
        .groupBy("line_dedup_id").agg(F.collect_set("position").alias("line_dedup_drops"))
    )
    joined = docs.join(drops, docs[id_col] == drops["line_dedup_id"], "left")
    all_lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("line_dedup_drops"))
    text = F.when(F.col("line_dedup_drops").isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")
    )
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *columns,
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("line_dedup_drops"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines shared by ten or more documents cut out of every document, with a digest of the rest."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )

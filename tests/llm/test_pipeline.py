"""The stages from raw documents to training sequences, on rows made up for these tests."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, left_out STRING, n_lines INT, quality_score STRING, document STRING"
SHARED = "\n".join(f"Shared line {k}" for k in range(3))
LONG = " ".join(f"word{k}" for k in range(9_000))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, f"{SHARED}\nown line {k} of {k * 7} words {k * 13}") for k in range(12)]
    rows += [(20, None), (21, ""), (22, " \n "), (23, LONG), (24, LONG + " end"), (25, "same"), (25, "same"), (None, "no id")]
    return spark.createDataFrame([(*row, "en", None, 1, "a", 2, "b", "c") for row in rows], DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(0, 1, 0)], "doc_id LONG, quality INT, toxic INT").write.parquet(os.path.join(folder, "labels.parquet"))
    item = " ".join(f"word{k}" for k in range(100, 120))
    spark.createDataFrame([("a", item), ("b", None)], "item_id STRING, text STRING").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def texts(rows) -> list[tuple]:
    return sorted(((row["doc_id"], row["text"]) for row in rows.collect()), key=str)


def test_stages_keep_columns_and_clean_documents(spark, docs, folder):
    whole = texts(docs)
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert texts(pipeline.keep_good_documents(spark, docs, folder)) == whole  # too few labels to learn from
    cut = dict(texts(pipeline.cut_shared_lines(spark, docs, folder)))
    assert cut[3] == "own line 3 of 21 words 39" and cut[23] == LONG and len(cut) == len(dict(whole))
    alone = {row[0] for row in texts(pipeline.keep_one_of_each_group(spark, docs, folder))}
    assert {None, 20, 21, 22, 23, 25} <= alone and 24 not in alone
    clean = {row[0] for row in texts(pipeline.leave_out_benchmarks(spark, docs, folder))}
    assert {row[0] for row in whole} - clean == {23, 24}


def test_packing_places_every_document(spark, docs, folder):
    packed = pipeline.pack_sequences(spark, docs, folder).collect()
    assert len({row["doc_id"] for row in packed}) == docs.select("doc_id").distinct().count()
    assert pipeline.pack_sequences(spark, docs.limit(0), folder).count() == 0

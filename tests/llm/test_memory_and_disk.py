"""What the corpus operators hold in memory and leave on disk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clickpath.llm import near_duplicates, quality_classifier


def test_examples_are_held_as_short_numbers():
    rows = 300  # made up for the test: one label in three is missing
    texts = [" ".join(f"word{(k * 7 + n) % 5000}" for n in range(200)) for k in range(rows)]
    labels = pa.array([None if k % 3 == 0 else k % 2 for k in range(rows)], pa.float64())
    batch = pa.RecordBatch.from_arrays(
        [pa.array(texts), pa.array(["web"] * rows), pa.array([None] * rows, pa.string()), labels, labels], ["text", "source", "lang", "good_text", "good_metadata"])
    seen, good = quality_classifier._examples(iter([batch.slice(0, 100), batch.slice(100)]))["text"]
    assert seen.n == len(good) == 200 and good.tolist() == [x for x in labels.to_pylist() if x is not None]
    assert sum(column.nbytes for column in seen[1:]) <= 9 * len(seen.owner)
    weights = np.random.default_rng(0).random(quality_classifier.VIEWS["text"])
    whole = np.concatenate([both[0].odds(weights) for both in quality_classifier._features(*batch.columns[:3])])
    assert np.allclose(seen.odds(weights), whole[np.arange(rows) % 3 > 0])


def test_few_links_stay_in_few_partitions(spark, monkeypatch):
    parts, checkpointed = [], near_duplicates.checkpointed

    def watched(df):
        parts.append(checkpointed(df))
        return parts[-1]

    monkeypatch.setattr(near_duplicates, "checkpointed", watched)
    monkeypatch.setattr(near_duplicates, "LINKS_TOGETHER", 40)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = spark.createDataFrame([(k, k + 1) for k in range(99) if k != 49], "a LONG, b LONG")  # two chains
        found = {r["doc"]: r["component"] for r in near_duplicates.components(links).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {k: 0 if k < 50 else 50 for k in range(100)}
    assert len(parts) > 2 and all(df.rdd.getNumPartitions() <= 3 for df in parts[1:])


def test_only_wanted_texts_are_moved_to_find_their_shingles(spark, monkeypatch):
    docs = spark.createDataFrame([(k % 1000, f"text number {k % 1000}") for k in range(2000)] + [(None, "no id")], "doc_id LONG, text STRING")
    wanted = spark.range(0, 1000, 50).toDF("wanted")
    left = [r["doc_id"] for r in near_duplicates._mostly_wanted(docs, wanted, "doc_id").collect()]
    assert len(left) < 60 and all(left.count(k) == 2 for k in range(0, 1000, 50))
    plans, checkpointed = [], near_duplicates.checkpointed

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed(df)

    monkeypatch.setattr(near_duplicates, "checkpointed", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_duplicates._shingles(docs, wanted, 2, "doc_id", "text").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r["doc"], len(r["shingles"])) for r in found) == [(k, 2) for k in range(0, 1000, 50)]
    assert "BroadcastHashJoin" in plans[-1].split("Exchange hashpartitioning(doc_id")[1]

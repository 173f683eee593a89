"""The quality classifier leaves texts where they are read."""

from __future__ import annotations

from clickpath.llm import quality_classifier


def test_texts_are_not_sorted_for_joins(spark, monkeypatch):
    # Made up for the test: good and bad texts, of which two in three are labelled.
    docs = spark.createDataFrame(
        [(k, f"{'calm river' if k % 2 else 'buy cheap'} {k}", "web", "en") for k in range(300)], "doc_id LONG, text STRING, source STRING, lang STRING")
    labels = spark.createDataFrame([(k, k % 2, None) for k in range(300) if k % 3], "doc_id LONG, quality INT, toxic INT")
    plans, checkpointed = [], quality_classifier.checkpointed

    def watched(df):
        if {"text", "odds"} & set(df.columns):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed(df)

    monkeypatch.setattr(quality_classifier, "checkpointed", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert quality_classifier.classify_quality(docs, labels, rounds=1).count() == 300
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 3 and not any("SortMergeJoin" in plan for plan in plans)

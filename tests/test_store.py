"""Stored outputs: nothing is lost when jobs save at the same time, and a stopped job publishes nothing."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from clickpath.plans import features, modeling
from clickpath.sources import store


def test_parallel_saves_are_all_found(spark, tmp_path):
    root = str(tmp_path)

    def save(number: int) -> str:
        return store.write_table(spark.range(number), f"table {number % 3}", root, lineage=str(number))

    with ThreadPoolExecutor(6) as pool:
        paths = set(pool.map(save, range(1, 25)))
    assert len(paths) == 24
    commits = store._commits(spark, root).collect()
    assert {commit["path"] for commit in commits} == paths
    for name in range(3):
        mine = [commit for commit in commits if commit["name"] == f"table {name}"]
        assert store.latest_commit(spark, f"table {name}", root=root) == max(mine, key=lambda commit: commit["version"])
        assert store.read_table_history(spark, f"table {name}", root).count() == sum(int(commit["lineage"]) for commit in mine)


def test_a_cluster_without_a_warehouse_keeps_its_store_with_the_checkpoints():
    def session(master: str, checkpoints: str | None, **conf: str) -> SimpleNamespace:
        conf = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", **conf}
        context = SimpleNamespace(master=master, getConf=dict, getCheckpointDir=lambda: checkpoints)
        return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)), sparkContext=context)

    cluster = "spark://made-up-host:7077"
    assert store.store_root(session(cluster, None, **{"spark.checkpoint.dir": "hdfs:///kept/"})) == "hdfs:///kept/clickpath"
    assert store.store_root(session(cluster, "hdfs:///kept/0b6c")) == "hdfs:///kept/clickpath"
    assert store.store_root(session("local[2]", "/kept/0b6c")) == f"file:{os.getcwd()}/spark-warehouse/clickpath"
    assert store.store_root(session("local-cluster[3,2,1024]", "/kept/0b6c")) == "/kept/clickpath"
    assert store.store_root(session("local-cluster[3,2,1024]", None)) == f"file:{os.getcwd()}/spark-warehouse/clickpath"
    with pytest.raises(ValueError, match="executors share"):
        store.store_root(session(cluster, None))


def test_outputs_of_a_job_appear_together_or_not_at_all(spark, tmp_path):
    root = str(tmp_path)
    assert store.read_table_snapshot(spark, "a", root) is None
    with store.Release(spark, root) as release:
        release.write_table(spark.range(3), "a")
        assert store.latest_commit(spark, "a", root=root) is None
        release.write_table(spark.range(4), "b")
    with pytest.raises(RuntimeError), store.Release(spark, root) as release:
        release.write_table(spark.range(5), "a")
        raise RuntimeError("stopped half way")
    assert [store.read_table_snapshot(spark, name, root).count() for name in "ab"] == [3, 4]


def test_a_damaged_commit_log_is_not_an_empty_store(spark, tmp_path):
    with pytest.raises(Exception, match="FileSystem"):
        store.latest_commit(spark, "a", root="nosuchscheme://x")


def test_a_stopped_refresh_leaves_the_old_outputs(spark, small_dir, monkeypatch):
    names = [modeling.BASIC_MODEL, modeling.SESSION_MODEL, f"evaluation_rows_{modeling.BASIC_MODEL}", f"predictions_{modeling.SESSION_MODEL}"]
    before = [store.latest_commit(spark, name) for name in names]

    def stop(*_):
        raise RuntimeError("stopped while the last model was trained")

    monkeypatch.setitem(modeling._FITTERS, modeling.BOOSTED_MODEL, (stop, "boosted_trees"))
    with pytest.raises(RuntimeError):
        modeling.propensity_refresh(spark, small_dir)
    assert [store.latest_commit(spark, name) for name in names] == before


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

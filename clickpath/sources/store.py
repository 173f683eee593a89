"""Where jobs keep what outlives a query: checkpoints, stored models and tables.

Checkpoints go to the shared folder named by ``spark.checkpoint.dir``; when
that is unset they go under the store folder below, never to a machine-local
temporary folder.  Models and result tables go under
``clickpath.store.dir`` (default: ``<spark.sql.warehouse.dir>/clickpath``, or on a
cluster without a warehouse folder of its own ``<spark.checkpoint.dir>/clickpath``).

Stored models and tables are append-only snapshots: each save writes a new
version directory and then commits it.  Readers take the newest committed
version, so a save that stops half way is never visible, a rerun replaces the
previous result instead of appending to it, and nothing is ever deleted.

Every commit is a folder of its own with one small file, which names all outputs
that a job publishes together.  Jobs that save at the same time share no files, and
readers see all outputs of a job or none.
"""

from __future__ import annotations

import os
import time
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STORE_CONF = "clickpath.store.dir"
COMMIT_SCHEMA = "name STRING, kind STRING, version STRING, path STRING, lineage STRING, committed_at TIMESTAMP"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, taking it from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # Unset: fall back to a folder under the session's warehouse, which a
        # cluster keeps on shared storage, never a machine-local temp folder.
        configured = store_root(spark) + "/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_root(spark: SparkSession) -> str:
    """The store's folder.

    Executors must share it.  On a cluster, also one on a single machine, Spark's default
    warehouse is a folder of the process that started the job, so the checkpoint folder
    takes its place.
    """
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    unset = warehouse.removeprefix("file:").replace("//", "/") == f"{os.getcwd()}/spark-warehouse"
    sc = spark.sparkContext
    if unset and sc.master.partition("[")[0] != "local":
        shared = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
        if not shared and sc.getCheckpointDir():
            shared = sc.getCheckpointDir().rpartition("/")[0]  # the last part is this session's own
        if shared:
            return shared.rstrip("/") + "/clickpath"
        if not sc.master.startswith("local"):
            raise ValueError(f"set {STORE_CONF}, spark.sql.warehouse.dir or spark.checkpoint.dir to a folder that all executors share")
    return warehouse + "/clickpath"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Release:
    """Outputs of one job, published together.

    Used as a context manager: what was written becomes visible when the block
    ends, and never if it fails::

        with Release(spark, lineage="hdfs:///shop") as release:
            release.save_model(model, "session_logistic", "logistic")
            release.write_table(scores, "scores")
    """

    def __init__(self, spark: SparkSession, root: str | None = None, lineage: str = ""):
        self.spark, self.root, self.lineage = spark, root or store_root(spark), lineage
        self.outputs: list[tuple] = []

    def __enter__(self) -> Release:
        return self

    def __exit__(self, failure, *_) -> None:
        if failure is None and self.outputs:
            commit = self.spark.createDataFrame(self.outputs, COMMIT_SCHEMA).coalesce(1)
            commit.write.mode("errorifexists").parquet(f"{self.root}/_commits/{_new_version()}")

    def add(self, name: str, kind: str, version: str, path: str) -> str:
        """Publish what is stored at ``path`` under a name."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        self.outputs.append((name, kind, version, path, self.lineage, now))
        return path

    def write_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        version = _new_version()
        path = f"{self.root}/tables/{name}/{version}"
        df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(path)
        return self.add(name, "table", version, path)

    def save_model(self, model, name: str, kind: str) -> str:
        """Store a fitted model (anything with ``write().save(path)``)."""
        version = _new_version()
        path = f"{self.root}/models/{name}/{version}"
        model.write().save(path)
        return self.add(name, kind, version, path)


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    """Every committed output, or None before the first commit."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).parquet(f"{root}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_commit(spark: SparkSession, name: str, kind: str | None = None, root: str | None = None):
    """Newest commit row for ``name`` (optionally of one kind), or None if nothing is stored."""
    commits = _commits(spark, root or store_root(spark))
    if commits is None:
        return None
    commits = commits.filter(F.col("name") == name)
    if kind:
        commits = commits.filter(F.col("kind") == kind)
    return commits.orderBy(F.col("version").desc()).first()


def write_table(df: DataFrame, name: str, root: str | None = None, lineage: str = "",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new version of table ``name`` and commit it."""
    with Release(df.sparkSession, root, lineage) as release:
        return release.write_table(df, name, partition_by)


def read_table_snapshot(spark: SparkSession, name: str, root: str | None = None,
                        schema: StructType | None = None) -> DataFrame | None:
    """The newest version of table ``name``, or None.

    ``schema`` keeps the types and order of columns that the table is
    partitioned by, which would else be guessed from folder names and come last.
    """
    commit = latest_commit(spark, name, "table", root)
    if commit is None:
        return None
    if schema is None:
        return spark.read.parquet(commit["path"])
    return spark.read.schema(schema).parquet(commit["path"]).select(schema.names)


def read_table_history(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """All versions of table ``name`` together, for tables to which every run adds its rows."""
    commits = _commits(spark, root or store_root(spark))
    found = [] if commits is None else commits.filter((F.col("name") == name) & (F.col("kind") == "table")).collect()
    return spark.read.parquet(*[commit["path"] for commit in found]) if found else None


def save_model(spark: SparkSession, model, name: str, kind: str, root: str | None = None, lineage: str = "") -> str:
    """Store a fitted model under ``name`` and commit it."""
    with Release(spark, root, lineage) as release:
        return release.save_model(model, name, kind)

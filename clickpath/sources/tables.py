"""Readers for the shop's tables.

Each table lives at ``<base_dir>/<name>.parquet`` (a file or a directory of
part files, possibly partitioned).  Readers apply the declared schema so that
Catalyst can prune nested columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from clickpath.sources import store
from clickpath.sources.schemas import SCHEMAS

SESSIONS_CONF = "clickpath.sessions"
SESSION_TABLE = "sessions"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def _with_product_fields(kind: DataType, fields: Collection[str], product: bool = False) -> DataType:
    """The type with only the named fields in its ``product`` structs."""
    if isinstance(kind, ArrayType):
        return ArrayType(_with_product_fields(kind.elementType, fields, product), kind.containsNull)
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _with_product_fields(f.dataType, fields, f.name == "product"), f.nullable)
                           for f in kind if not product or f.name in fields])
    return kind


def session_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw session log, with invalid and repeated rows."""
    return read_table(spark, base_dir, "web_sessions")


def web_sessions(spark: SparkSession, base_dir: str, product_fields: Collection[str] | None = None) -> DataFrame:
    """The sessions that jobs work on, on request with only some fields of the hits' product lines.

    They come from the raw log in ``base_dir`` or, if ``clickpath.sessions`` is set to
    ``table``, from the session table: valid rows, each once, of which a job reads only the
    days that it asks for.
    """
    schema = StructType.fromDDL(SCHEMAS["web_sessions"])
    if product_fields is not None:
        schema = _with_product_fields(schema, product_fields)
    if spark.conf.get(SESSIONS_CONF, "export") != "table":
        return spark.read.schema(schema).parquet(table_path(base_dir, "web_sessions"))
    sessions = store.read_table_snapshot(spark, SESSION_TABLE, schema=schema)
    if sessions is None:
        raise ValueError(f"{SESSIONS_CONF} is 'table', but no session table has been loaded")
    return sessions


def hit_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hit_stream")


def prediction_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prediction_log")


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_catalog")

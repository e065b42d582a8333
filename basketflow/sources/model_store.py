"""Storage of trained models as Parquet tables with one metadata row.

A model is a folder of tables (factors, neighbour lists, id maps, feature
statistics) plus a ``metadata`` table naming the model type, its parameters and
the column roles.  Each save goes to a fresh version folder; only after every
table of it and its metadata are complete does the ``current`` table get a row
that names it.  The latest row counts, so there is a complete model at any time.
Loading checks the stored model type against the one asked for.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METADATA_SCHEMA = T.StructType([
    T.StructField("model_type", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("roles", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("fingerprint", T.StringType()),
])
CURRENT_SCHEMA = T.StructType([T.StructField("version", T.StringType()), T.StructField("saved_ns", T.LongType())])
DEFAULT_ROLES = {"user": "client_id", "item": "product_id", "rating": "quantity"}


class ModelTypeError(ValueError):
    """The stored model is not of the type the caller asked for."""


@dataclass
class StoredModel:
    path: str
    model_type: str
    params: dict
    roles: dict
    fingerprint: str
    tables: dict[str, DataFrame]


def save_model(spark: SparkSession, folder: str, model_type: str, tables: dict[str, DataFrame],
               params: dict | None = None, roles: dict | None = None,
               fingerprint: str = "", writers: dict[str, Callable[[str], None]] | None = None) -> str:
    """Write ``tables`` (and parts written by ``writers``, given their path) and
    the metadata row to a new version below ``folder``, then point
    ``folder/current`` at it.  Returns the version path."""
    version = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{version}/{name}")
    for name, write in (writers or {}).items():
        write(f"{version}/{name}")
    meta = spark.createDataFrame(
        [(model_type, json.dumps(params or {}, sort_keys=True),
          json.dumps(roles or DEFAULT_ROLES, sort_keys=True), sorted(tables), fingerprint)],
        METADATA_SCHEMA)
    meta.coalesce(1).write.mode("overwrite").parquet(f"{version}/metadata")
    spark.createDataFrame([(version, time.time_ns())], CURRENT_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{folder.rstrip('/')}/current")
    return version


def read_model_folder(spark: SparkSession, version: str, expected_type: str | None,
                      schemas: dict[str, T.StructType] | None = None) -> StoredModel:
    """Read one model version; fail when its metadata names another model type (None: any will do)."""
    meta = spark.read.schema(METADATA_SCHEMA).parquet(f"{version}/metadata").first()
    if meta is None:
        raise FileNotFoundError(f"no metadata in {version}")
    if expected_type is not None and meta.model_type != expected_type:
        raise ModelTypeError(
            f"model at {version} is '{meta.model_type}', not '{expected_type}'")
    schemas = schemas or {}
    tables = {}
    for name in meta.tables:
        reader = spark.read.schema(schemas[name]) if name in schemas else spark.read
        tables[name] = reader.parquet(f"{version}/{name}")
    return StoredModel(version, meta.model_type, json.loads(meta.params), json.loads(meta.roles),
                       meta.fingerprint, tables)


def load_model(spark: SparkSession, folder: str, expected_type: str | None,
               schemas: dict[str, T.StructType] | None = None) -> StoredModel | None:
    """The current model stored below ``folder``, or None when there is none."""
    try:
        cur = spark.read.schema(CURRENT_SCHEMA).parquet(f"{folder.rstrip('/')}/current").orderBy(
            F.desc("saved_ns")).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if cur is None:
        return None
    return read_model_folder(spark, cur.version, expected_type, schemas)

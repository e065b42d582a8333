"""Where jobs keep what they write: the shared checkpoint folder of the cluster.

Every written table (matrix, neighbour lists, models, recommendation tables)
goes below the folder named by ``spark.checkpoint.dir``.  On a cluster that
folder is shared storage; a machine-local scratch folder is only chosen when
the session runs in local mode and names no folder, as in tests.

Intermediate tables are deleted when the application ends.  Results and the tables
that jobs write beside them stay, one version per run, and are found by the name of
the input folder, the job and the table (``latest_result``).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs, the same for every application with this setting."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so jobs can write their tables there")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketflow-ckpt-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/") + "/basketflow"


def dataset_key(data_dir: str) -> str:
    """Short stable name for an input folder, so models of different inputs never mix."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path below the work root, unique to this call; deleted when the application ends."""
    path = f"{work_root(spark)}/scratch/{label}-{uuid.uuid4().hex[:12]}"
    folder, files = _hadoop(spark, path)
    files.mkdirs(folder)  # a folder that doesn't exist yet would not be deleted
    files.deleteOnExit(folder)
    return f"{path}/data"


def _hadoop(spark: SparkSession, path: str):
    """The path and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def result_path(spark: SparkSession, data_dir: str, job: str) -> str:
    """A new version's folder for what ``job`` makes of ``data_dir``; it outlives the application."""
    return f"{work_root(spark)}/results/{dataset_key(data_dir)}/{job}/v-{time.time_ns()}"


def latest_result(spark: SparkSession, data_dir: str, job: str, table: str) -> DataFrame | None:
    """A table that ``job`` wrote last, also in an earlier application; None if it has written none.

    Each run writes a version of its own, and only complete tables count.
    """
    folder, files = _hadoop(spark, f"{work_root(spark)}/results/{dataset_key(data_dir)}/{job}")
    versions = [v.getPath().toString() for v in files.listStatus(folder)] if files.exists(folder) else []
    for version in sorted(versions, reverse=True):
        if files.exists(_hadoop(spark, f"{version}/{table}/_SUCCESS")[0]):
            return spark.read.parquet(f"{version}/{table}")
    return None


def publish(df: DataFrame, spark: SparkSession, data_dir: str, job: str, table: str) -> DataFrame:
    """Write ``df`` as a new version of a job's result and read it back."""
    path = f"{result_path(spark, data_dir, job)}/{table}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, spark: SparkSession, label: str,
                partition_cols: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the work folder and read it back.

    Cuts the lineage of a plan that several later steps reuse, so a lost
    executor recomputes from the written table rather than from the raw
    inputs, and the expensive plan runs once.
    """
    path = scratch_path(spark, label)
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path) if not partition_cols else spark.read.parquet(path)

"""Shared first steps of the model jobs: clean interactions and the written matrix."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.interactions import clean_interactions
from basketflow.operators.matrix import positive_matrix, user_item_matrix
from basketflow.sources.tables import OrderTables
from basketflow.sources.warehouse import dataset_key, materialize, work_root


@dataclass
class MatrixContext:
    """Order tables, interactions and the purchase matrix of one input folder.

    The matrix is written to the work folder when it is first asked for: every model
    step reads it several times (weights, similarities, bought pairs), and a written
    table is also the restart point when an executor is lost.
    """

    spark: SparkSession
    data_dir: str
    tables: OrderTables
    interactions: DataFrame

    @cached_property
    def matrix(self) -> DataFrame:
        return materialize(user_item_matrix(self.interactions), self.spark, "matrix")

    @property
    def positive(self) -> DataFrame:
        return positive_matrix(self.matrix)

    @property
    def ratings(self) -> DataFrame:
        return self.positive.select("client_id", "product_id", "rating")

    @property
    def bought(self) -> DataFrame:
        return self.positive.select("client_id", "product_id")

    def model_folder(self, name: str) -> str:
        return f"{work_root(self.spark)}/models/{dataset_key(self.data_dir)}/{name}"


def matrix_context(spark: SparkSession, data_dir: str, write_lines: bool = False) -> MatrixContext:
    """With ``write_lines`` the interactions are written too, for jobs that pass over them
    more than once: each pass would join the order tables again."""
    t = OrderTables.load(spark, data_dir)
    inter = clean_interactions(t)
    return MatrixContext(spark, data_dir, t, materialize(inter, spark, "lines") if write_lines else inter)


def literal_ids(spark: SparkSession, ids: list[int], name: str = "product_id") -> DataFrame:
    """A one-column table of ids given by the caller (a configured list)."""
    return spark.createDataFrame([(int(i),) for i in ids], f"{name} bigint").select(F.col(name))


def matrix_fingerprint(ctx: MatrixContext) -> str:
    """A stored model is reused only for the matrix it was trained on."""
    return rows_fingerprint(ctx.positive.select("client_id", "product_id", F.round("rating", 6)))


def rows_fingerprint(df: DataFrame) -> str:
    """Number of rows and the sum of their hashes, whatever their order."""
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    n, total = df.agg(F.count(F.lit(1)), F.sum(row_hash)).first()
    return f"{n}:{total or 0}"

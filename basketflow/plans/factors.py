"""Jobs of the factor recommenders: ALS (and the SGD-trained BPR and LMF models)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import factors as fx
from basketflow.operators import sgd_factors as sg
from basketflow.operators.weights import bm25_client_weights
from basketflow.plans.context import MatrixContext, matrix_context, matrix_fingerprint
from basketflow.sources.model_store import load_model, save_model


TRAINERS: dict[str, Callable[[DataFrame, SparkSession], DataFrame]] = {
    "als": fx.train_als,
    "bpr": sg.train_bpr,
    "lmf": sg.train_lmf,
}


FACTOR_PARAMS = {
    "als": {"factors": 50, "regularization": 0.01, "iterations": 20},
    "bpr": {"factors": 50, "learning_rate": 0.01, "iterations": 100},
    "lmf": {"factors": 30, "learning_rate": 1.0, "regularization": 0.6, "iterations": 30,
            "neg_prop": 30},
}


def train_factor_model(ctx: MatrixContext, kind: str, weighted: bool = False) -> DataFrame:
    """Train the ``kind`` factor model, store it, and return its stored factor rows.

    ``weighted`` trains on the BM25 client weights instead of raw ratings."""
    if kind not in TRAINERS:
        raise ValueError(f"unknown factor model '{kind}'; known: {sorted(TRAINERS)}")
    pos = ctx.positive
    if weighted:
        pos = bm25_client_weights(pos).withColumnRenamed("weight", "rating")
    if kind == "als":
        factors, client_map, product_map = fx.train_als_with_maps(pos, ctx.spark)
        tables = {"factors": factors, "client_map": client_map, "product_map": product_map}
    else:
        tables = {"factors": TRAINERS[kind](pos, ctx.spark)}
    folder = ctx.model_folder(f"{kind}_weighted" if weighted else kind)
    version = save_model(ctx.spark, folder, kind, tables,
                         params={**FACTOR_PARAMS[kind], "use_weighted": weighted},
                         fingerprint=matrix_fingerprint(ctx))
    return ctx.spark.read.schema(fx.FACTOR_SCHEMA).parquet(f"{version}/factors")


def stored_or_trained_factors(ctx: MatrixContext, kind: str, weighted: bool = False) -> DataFrame:
    """The stored ``kind`` model of this matrix and these settings, else a newly trained and stored one."""
    folder = ctx.model_folder(f"{kind}_weighted" if weighted else kind)
    stored = load_model(ctx.spark, folder, kind, {"factors": fx.FACTOR_SCHEMA})
    if (stored is not None and stored.fingerprint == matrix_fingerprint(ctx)
            and stored.params == {**FACTOR_PARAMS[kind], "use_weighted": weighted}):
        return stored.tables["factors"]
    return train_factor_model(ctx, kind, weighted)


def _factor_rows(factors: DataFrame) -> DataFrame:
    return factors.select("entity", "id", "factors")


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and product factors of implicit ALS (50 factors, 20 iterations)."""
    return _factor_rows(train_factor_model(matrix_context(spark, data_dir), "als"))


def bpr_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and product factors of Bayesian personalised ranking."""
    return _factor_rows(train_factor_model(matrix_context(spark, data_dir), "bpr"))


def lmf_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and product factors of logistic matrix factorisation."""
    return _factor_rows(train_factor_model(matrix_context(spark, data_dir), "lmf"))


def _new_items(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    ctx = matrix_context(spark, data_dir)
    factors = stored_or_trained_factors(ctx, kind)
    return fx.factor_recommendations(factors, ctx.bought, ctx.tables.products)


def new_items_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unbought products per client by ALS factor score."""
    return _new_items(spark, data_dir, "als")


def new_items_bpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unbought products per client by BPR factor score."""
    return _new_items(spark, data_dir, "bpr")


def new_items_lmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unbought products per client by logistic-MF score."""
    return _new_items(spark, data_dir, "lmf")


def repurchase_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per client by ALS score, bought ones included."""
    ctx = matrix_context(spark, data_dir)
    return fx.factor_recommendations(stored_or_trained_factors(ctx, "als"), None, ctx.tables.products)


def similar_items_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other products per product by cosine of ALS factors."""
    ctx = matrix_context(spark, data_dir)
    return fx.similar_by_factors(stored_or_trained_factors(ctx, "als"), ctx.tables.products)

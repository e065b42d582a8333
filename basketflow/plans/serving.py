"""Serving jobs: train and store the models, then answer every client at once.

Instead of one request per HTTP call, answers are computed for all clients
(or a whole queue of requests) in one distributed job and written as tables.
Stored models live in the model store below the work folder, one folder per
input and model; a stored model is reused only for the matrix it was
trained on.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.joins import broadcast_if_small
from basketflow.functions.ranking import top_n
from basketflow.operators import factors as fx
from basketflow.operators import features as ft
from basketflow.operators import recommend as rec
from basketflow.operators import regression as rg
from basketflow.operators.neighbors import DEFAULT_K, similar_from_neighbors
from basketflow.operators.requests import (answer_factor_requests, answer_neighbor_requests,
                                           answer_regressor_requests, answer_similar_from_lists,
                                           answer_similar_requests, exclusion_pairs, per_request_top,
                                           request_problems, with_size)
from basketflow.operators.weights import bm25_client_weights
from basketflow.plans.context import MatrixContext, matrix_context, matrix_fingerprint, rows_fingerprint
from basketflow.plans.evaluation import model_holdout_metrics
from basketflow.plans.factors import FACTOR_PARAMS, TRAINERS, stored_or_trained_factors, train_factor_model
from basketflow.operators.interactions import CLEAN_INTERACTIONS_SQL
from basketflow.plans.neighbours import (NEIGHBORS_COSINE_SQL, POSITIVE_SQL, WEIGHTINGS,
                                        stored_or_trained_neighbors, train_neighbors)
from basketflow.sources.model_store import load_model, save_model
from basketflow.sources.tables import read_table
from basketflow.sources.warehouse import materialize, publish, result_path

DEFAULT_RECOMMENDER = "als"
DEFAULT_REGRESSOR = "gbr"
RECOMMENDERS = sorted([*TRAINERS, *[k for k in WEIGHTINGS if k != "raw"]])


def interactions_fingerprint(ctx: MatrixContext) -> str:
    return rows_fingerprint(ctx.interactions)


# -- regressor ---------------------------------------------------------------

def train_regressor(ctx: MatrixContext, kind: str = DEFAULT_REGRESSOR) -> tuple[rg.RepurchaseModel, str]:
    """Fit the repurchase regressor on the training rows and store it with its
    scaler statistics and the client and product feature tables."""
    cf, pf = (materialize(side(ctx.interactions), ctx.spark, "features") for side in (ft.client_features, ft.product_features))
    rows = ft.training_rows(ctx.interactions, broadcast_if_small(cf), broadcast_if_small(pf))
    model = rg.fit_repurchase(rows, ctx.spark, kind)
    version = save_model(
        ctx.spark, ctx.model_folder(f"repurchase_{model.kind}"), model.kind,
        {"stats": model.stats, "client_features": cf, "product_features": pf},
        params=dict(rg.GBR_PARAMS if model.kind == "gbr" else rg.RF_PARAMS),
        fingerprint=interactions_fingerprint(ctx),
        writers={"pipeline": lambda path: model.pipeline.write().overwrite().save(path)})
    return model, version


def stored_or_trained_regressor(ctx: MatrixContext, kind: str = DEFAULT_REGRESSOR):
    """(model, client features, product features) of the stored regressor, or of a
    newly trained and stored one."""
    name = rg.REGRESSOR_NAMES.get(kind, kind)
    stored = load_model(ctx.spark, ctx.model_folder(f"repurchase_{name}"), name)
    if stored is None or stored.fingerprint != interactions_fingerprint(ctx):
        train_regressor(ctx, kind)
        stored = load_model(ctx.spark, ctx.model_folder(f"repurchase_{name}"), name)
    model = rg.RepurchaseModel(name, stored.tables["stats"],
                               PipelineModel.load(f"{stored.path}/pipeline"))
    return model, stored.tables["client_features"], stored.tables["product_features"]


def _ranked(ctx: MatrixContext, kind: str, fresh: bool) -> DataFrame:
    if fresh:
        model, version = train_regressor(ctx, kind)
        stored = load_model(ctx.spark, ctx.model_folder(f"repurchase_{model.kind}"), model.kind)
        cf, pf = stored.tables["client_features"], stored.tables["product_features"]
    else:
        model, cf, pf = stored_or_trained_regressor(ctx, kind)
    return rg.rank_all(model, cf, pf, ctx.tables.products)


def repurchase_gbr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products per client by gradient-boosted quantity prediction."""
    return _ranked(matrix_context(spark, data_dir, write_lines=True), "gbr", fresh=True)


def repurchase_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products per client by random-forest quantity prediction."""
    return _ranked(matrix_context(spark, data_dir, write_lines=True), "rf", fresh=True)


def repurchase_for_all_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products per client from the stored regressor (trained if absent),
    written as the ranking table."""
    out = _ranked(matrix_context(spark, data_dir, write_lines=True), DEFAULT_REGRESSOR, fresh=False)
    return publish(out, spark, data_dir, "repurchase_for_all_clients", "ranking")


def predict_quantities(spark: SparkSession, data_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """Predicted quantity of client-product pairs, by default of all that occur in
    orders, from the stored regressor (trained if absent)."""
    ctx = matrix_context(spark, data_dir, write_lines=True)
    if pairs is None:
        orders = ctx.tables.orders.select(F.col("id").alias("delivery_order_id"), "client_id")
        pairs = ctx.tables.lines.select("delivery_order_id", "product_id").join(orders, "delivery_order_id").where(
            F.col("client_id").isNotNull() & F.col("product_id").isNotNull())
    return rg.predict_pairs(*stored_or_trained_regressor(ctx, DEFAULT_REGRESSOR), pairs)


# -- recommender -------------------------------------------------------------

def train_recommender(ctx: MatrixContext, model_type: str, use_weighted: bool) -> str:
    """Fit and store the recommender ``model_type``; returns its model folder."""
    if model_type in TRAINERS:
        train_factor_model(ctx, model_type, weighted=use_weighted)
    elif model_type in WEIGHTINGS and model_type != "raw":
        train_neighbors(ctx, model_type, weighted=use_weighted)
    else:
        raise ValueError(f"unknown model_type '{model_type}'; known: {RECOMMENDERS}")
    save_model(ctx.spark, ctx.model_folder("default_recommender"), "default", {},
               params={"model_type": model_type, "use_weighted": use_weighted})
    return ctx.model_folder(f"{model_type}_weighted" if use_weighted else model_type)


def default_recommender(ctx: MatrixContext, model_dir: str | None = None) -> tuple[str, DataFrame, DataFrame]:
    """The recommender that was trained last, ALS if none was: its type, its factors
    or neighbour lists, and the ratings that its neighbour lists are weighted with.
    It is trained again only if the purchases have changed.

    With ``model_dir``, the model that ``publish_best_recommender`` stored there; it
    is never trained again here."""
    if model_dir is not None:
        stored = load_model(ctx.spark, model_dir, None)
        if stored is None:
            raise FileNotFoundError(f"no published recommender in {model_dir}")
        return stored.model_type, stored.tables["factors" if stored.model_type in TRAINERS else "neighbors"], ctx.ratings
    choice = load_model(ctx.spark, ctx.model_folder("default_recommender"), "default")
    params = choice.params if choice else {"model_type": DEFAULT_RECOMMENDER, "use_weighted": False}
    kind, weighted = params["model_type"], params["use_weighted"]
    if kind in TRAINERS:
        return kind, stored_or_trained_factors(ctx, kind, weighted), ctx.ratings
    ratings = bm25_client_weights(ctx.positive).withColumnRenamed("weight", "rating") if weighted else ctx.ratings
    return kind, stored_or_trained_neighbors(ctx, kind, weighted=weighted), ratings


def train_models(spark: SparkSession, data_dir: str, model_type: str = DEFAULT_RECOMMENDER,
                 use_weighted: bool = False) -> DataFrame:
    """Train and store the recommender and the repurchase regressor in one run;
    one report row with the matrix shape and where both models were written."""
    if model_type not in RECOMMENDERS:
        raise ValueError(f"unknown model_type '{model_type}'; known: {RECOMMENDERS}")
    ctx = matrix_context(spark, data_dir, write_lines=True)
    model_path = train_recommender(ctx, model_type, use_weighted)
    _, reg_path = train_regressor(ctx, DEFAULT_REGRESSOR)
    shape = ctx.positive.agg(F.count_distinct("client_id").alias("n_clients"),
                             F.count_distinct("product_id").alias("n_products"),
                             F.count(F.lit(1)).alias("n_pairs"))
    return shape.select(F.lit(model_type).alias("model_type"), "n_clients", "n_products", "n_pairs",
                        F.lit(model_path).alias("model_path"),
                        F.lit(DEFAULT_REGRESSOR).alias("repurchase_model"),
                        F.lit(reg_path).alias("repurchase_path"))


def _new_items(ctx: MatrixContext, kind: str, model: DataFrame, ratings: DataFrame) -> DataFrame:
    if kind in TRAINERS:
        return fx.factor_recommendations(model, ctx.bought, ctx.tables.products)
    return rec.new_items(ratings, model, ctx.bought, ctx.tables.products)


def publish_best_recommender(spark: SparkSession, data_dir: str, model_type: str | None = None,
                             model_dir: str | None = None) -> DataFrame:
    """Store the recommender that predicts held-out purchases best, trained on all of
    them, and publish its ten unbought products for every client.

    ``model_type`` takes the place of the choice by recall.  The model goes to
    ``model_dir``, by default a folder apart from the model that ``train_models``
    stores; an earlier one there answers until the new one is complete.  Given the same
    ``model_dir``, the other serving jobs answer from it.  The metrics of the choice are
    kept as the job's table ``metrics``."""
    if model_type is not None and model_type not in RECOMMENDERS:
        raise ValueError(f"unknown model_type '{model_type}'; known: {RECOMMENDERS}")
    ctx = matrix_context(spark, data_dir)
    if model_type is None:
        metrics = publish(model_holdout_metrics(spark, data_dir), spark, data_dir, "publish_best_recommender", "metrics")
        model_type = metrics.orderBy(F.desc("recall_at_10"), "model").first().model
    if model_type in TRAINERS:
        tables, params = {"factors": stored_or_trained_factors(ctx, model_type)}, FACTOR_PARAMS[model_type]
    else:
        tables, params = {"neighbors": stored_or_trained_neighbors(ctx, model_type)}, {"K": DEFAULT_K}
    model_dir = model_dir or ctx.model_folder("published_recommender")
    save_model(spark, model_dir, model_type, tables, params=params, fingerprint=matrix_fingerprint(ctx))
    answers = _new_items(ctx, *default_recommender(ctx, model_dir)).select(F.lit(model_type).alias("model_type"), "*")
    return publish(answers, spark, data_dir, "publish_best_recommender", "recommendations")


def new_items_for_all_clients(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Ten unbought products for every client from the stored default model (or the
    one published in ``model_dir``), trained first when none is stored.  Writes the recommendation table and the
    list of matrix clients that received no recommendation."""
    ctx = matrix_context(spark, data_dir)
    out = _new_items(ctx, *default_recommender(ctx, model_dir))
    base = result_path(spark, data_dir, "new_items_for_all_clients")
    out.write.mode("overwrite").parquet(f"{base}/recommendations")
    written = spark.read.schema(out.schema).parquet(f"{base}/recommendations")
    (ctx.positive.select("client_id").distinct()
     .join(written.select("client_id").distinct(), "client_id", "left_anti")
     .write.mode("overwrite").parquet(f"{base}/clients_without_recommendations"))
    return written


def similar_products_for_all(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Ten most similar other products for every matrix product under the stored
    default model (or the one published in ``model_dir``), written as a table."""
    ctx = matrix_context(spark, data_dir)
    kind, model, _ = default_recommender(ctx, model_dir)
    out = (fx.similar_by_factors if kind in TRAINERS else similar_from_neighbors)(model, ctx.tables.products)
    return publish(out, spark, data_dir, "similar_products_for_all", "products")


# -- request queue -----------------------------------------------------------

def unknown_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued requests that cannot be answered, one row per reason."""
    ctx = matrix_context(spark, data_dir)
    return request_problems(read_table(spark, data_dir, "rec_requests"), ctx.positive,
                            ctx.interactions)


def answer_requests(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Answer the whole request queue with the stored models: new items and similar
    products (recommender, or the one published in ``model_dir``) and repurchase (regressor); exclusion lists apply before
    the cut.  Rejected requests are written with reasons."""
    ctx = matrix_context(spark, data_dir, write_lines=True)
    requests = read_table(spark, data_dir, "rec_requests")
    problems = request_problems(requests, ctx.positive, ctx.interactions)
    base = result_path(spark, data_dir, "answer_requests")
    problems.write.mode("overwrite").parquet(f"{base}/rejected")
    rejected = spark.read.schema(problems.schema).parquet(f"{base}/rejected")
    good = with_size(requests.join(rejected.select("request_id").distinct(), "request_id", "left_anti"))
    kind, recommender, ratings = default_recommender(ctx, model_dir)
    model, cf, pf = stored_or_trained_regressor(ctx, DEFAULT_REGRESSOR)
    excluded = exclusion_pairs(good)
    new, similar = good.where(F.col("kind") == "new_item"), good.where(F.col("kind") == "similar")
    if kind in TRAINERS:
        new_answers = answer_factor_requests(new, recommender, ctx.bought, excluded)
        similar_answers = answer_similar_requests(similar, recommender, excluded)
    else:
        new_answers = answer_neighbor_requests(new, ratings, recommender, ctx.bought, excluded)
        similar_answers = answer_similar_from_lists(similar, recommender, excluded)
    parts = [
        new_answers,
        answer_regressor_requests(good.where(F.col("kind") == "repurchase"), model, cf, pf, excluded),
        similar_answers,
    ]
    answers = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = rec.with_names(answers, ctx.tables.products).select(
        "request_id", "rank", "product_id", "name", "score")
    out.write.mode("overwrite").parquet(f"{base}/answers")
    return spark.read.schema(out.schema).parquet(f"{base}/answers")


def _exclusion_requests(ctx: MatrixContext, requests: DataFrame) -> DataFrame:
    clients = ctx.positive.select("client_id").distinct()
    return with_size(requests.where((F.col("kind") == "new_item") & (F.size("items_to_exclude") > 0))
                     .join(clients, "client_id", "left_semi"))


def _cosine_candidates(ctx: MatrixContext, req: DataFrame) -> DataFrame:
    nb = stored_or_trained_neighbors(ctx, "cosine")
    ratings = ctx.ratings.join(req.select("client_id").distinct(), "client_id", "left_semi")
    return rec.neighbor_scores(ratings, nb, ctx.bought)


def exclude_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-item requests with exclusion lists: excluded products removed before the top-n cut."""
    ctx = matrix_context(spark, data_dir)
    req = _exclusion_requests(ctx, read_table(spark, data_dir, "rec_requests"))
    order = [F.round("score", 6).desc(), F.col("product_id").asc()]
    n_products = ctx.positive.select("product_id").distinct().count()
    ranked = per_request_top(_cosine_candidates(ctx, req), req, exclusion_pairs(req), order, n_products)
    return ranked.select("request_id", F.col("rank").cast("int"), "product_id",
                         F.round("score", 4).alias("score"))


def exclude_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-item requests with exclusion lists: top n first, excluded products dropped after."""
    ctx = matrix_context(spark, data_dir)
    req = _exclusion_requests(ctx, read_table(spark, data_dir, "rec_requests"))
    n_products = ctx.positive.select("product_id").distinct().count()
    # The longest requested list bounds every client's cut (one number, so a partial limit).
    longest = int(min(req.agg(F.max("n")).first()[0] or 0, n_products))
    per_client = top_n(_cosine_candidates(ctx, req), ["client_id"],
                       [F.round("score", 6).desc(), F.col("product_id").asc()], max(longest, 1),
                       rank_col="_r")
    cut = (per_client.join(req.select("request_id", "client_id", "n"), "client_id")
           .where(F.col("_r") <= F.col("n")))
    kept = cut.join(exclusion_pairs(req), ["request_id", "product_id"], "left_anti")
    ranked = top_n(kept, ["request_id"], [F.col("_r").asc()], F.col("n"))
    return ranked.select("request_id", F.col("rank").cast("int"), "product_id",
                         F.round("score", 4).alias("score"))


# Reference SQL (DuckDB over the raw tables registered under their names).
UNKNOWN_REQUEST_IDS_SQL = f"""
WITH i AS ({CLEAN_INTERACTIONS_SQL}), p AS ({POSITIVE_SQL}), r AS (SELECT * FROM rec_requests)
SELECT request_id, kind, reason FROM (
  SELECT request_id, kind, 'unknown_client' AS reason FROM r
  WHERE kind = 'new_item' AND (client_id IS NULL OR client_id NOT IN (SELECT client_id FROM p))
  UNION ALL SELECT request_id, kind, 'unknown_client' FROM r
  WHERE kind = 'repurchase' AND (client_id IS NULL OR client_id NOT IN (SELECT client_id FROM i))
  UNION ALL SELECT request_id, kind, 'unknown_product' FROM r
  WHERE kind = 'similar' AND (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM p))
  UNION ALL SELECT request_id, kind, 'bad_n' FROM r WHERE n_items IS NOT NULL AND n_items < 1
  UNION ALL SELECT request_id, kind, 'unknown_kind' FROM r
  WHERE kind NOT IN ('new_item', 'repurchase', 'similar'))
"""
_REQUEST_CANDIDATES = f"""
p AS ({POSITIVE_SQL}), nb AS ({NEIGHBORS_COSINE_SQL}),
req AS (SELECT request_id, client_id, coalesce(n_items, 10) AS n, items_to_exclude FROM rec_requests
        WHERE kind = 'new_item' AND len(items_to_exclude) > 0
          AND client_id IN (SELECT client_id FROM p)),
s AS (SELECT r.client_id, nb.neighbor_id AS product_id, sum(r.rating * nb.sim) AS score
      FROM p r JOIN nb ON r.product_id = nb.product_id GROUP BY 1, 2),
c AS (SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM p b WHERE b.client_id = s.client_id
                                          AND b.product_id = s.product_id))
"""
EXCLUDE_BEFORE_SQL = f"""
WITH {_REQUEST_CANDIDATES},
x AS (SELECT req.request_id, req.n, c.product_id, c.score FROM req JOIN c ON c.client_id = req.client_id
      WHERE NOT list_contains(req.items_to_exclude, c.product_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, product_id) AS rank
      FROM x)
SELECT request_id, rank::INTEGER AS rank, product_id, round(score, 4) AS score FROM k WHERE rank <= n
"""
EXCLUDE_AFTER_SQL = f"""
WITH {_REQUEST_CANDIDATES},
k AS (SELECT c.*, row_number() OVER (PARTITION BY client_id ORDER BY round(score, 6) DESC, product_id) AS r
      FROM c),
x AS (SELECT req.request_id, k.product_id, k.score, k.r FROM req JOIN k ON k.client_id = req.client_id
      WHERE k.r <= req.n AND NOT list_contains(req.items_to_exclude, k.product_id))
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY r))::INTEGER AS rank,
       product_id, round(score, 4) AS score FROM x
"""

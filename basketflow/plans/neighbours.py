"""Jobs of the neighbour recommenders: weights, neighbour lists and answers.

Four neighbour models share one pipeline - weight the positive matrix, compare
its products, keep the K best products per product - and differ
only in the weighting: cosine (unit-length product rows), TF-IDF, BM25 and the
raw summed quantities.  Every neighbour table is written to the model store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.operators import neighbors as nbr
from basketflow.operators import recommend as rec
from basketflow.operators import weights as wt
from basketflow.operators.interactions import CLEAN_INTERACTIONS_SQL
from basketflow.plans.context import MatrixContext, literal_ids, matrix_context, matrix_fingerprint
from basketflow.sources.export import export, read_csv
from basketflow.sources.model_store import load_model, read_model_folder, save_model
from basketflow.sources.warehouse import publish, result_path

WEIGHTINGS = {
    "cosine": wt.cosine_product_norms,
    "tfidf": wt.tfidf_product_weights,
    "bm25": wt.bm25_product_weights,
    "raw": wt.raw_weights,
}
NEIGHBOR_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("sim", T.DoubleType()),
])
RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def train_neighbors(ctx: MatrixContext, kind: str, k: int = nbr.DEFAULT_K,
                    weighted: bool = False) -> DataFrame:
    """Fit the ``kind`` neighbour model, store it, and return the stored table.

    ``weighted`` first replaces ratings by their BM25 client weights (training
    with weighting on)."""
    if kind not in WEIGHTINGS:
        raise ValueError(f"unknown neighbour model '{kind}'; known: {sorted(WEIGHTINGS)}")
    pos = ctx.positive
    if weighted:
        pos = wt.bm25_client_weights(pos).withColumnRenamed("weight", "rating")
    table = nbr.neighbors(WEIGHTINGS[kind](pos), k)
    name = f"{kind}_weighted" if weighted else kind
    version = save_model(ctx.spark, ctx.model_folder(name), kind, {"neighbors": table},
                         params={"K": k, "use_weighted": weighted},
                         fingerprint=matrix_fingerprint(ctx))
    return read_model_folder(ctx.spark, version, kind, {"neighbors": NEIGHBOR_SCHEMA}).tables["neighbors"]


def stored_or_trained_neighbors(ctx: MatrixContext, kind: str, k: int = nbr.DEFAULT_K,
                                weighted: bool = False) -> DataFrame:
    """The stored ``kind`` neighbour model when it was trained on this matrix with
    these settings, else a newly trained and stored one."""
    name = f"{kind}_weighted" if weighted else kind
    stored = load_model(ctx.spark, ctx.model_folder(name), kind, {"neighbors": NEIGHBOR_SCHEMA})
    if (stored is not None and stored.fingerprint == matrix_fingerprint(ctx)
            and stored.params == {"K": k, "use_weighted": weighted}):
        return stored.tables["neighbors"]
    return train_neighbors(ctx, kind, k, weighted)


def stored_neighbors_path(ctx: MatrixContext, kind: str) -> str:
    """Folder of the ``kind`` neighbour table of this matrix, trained first when none is stored."""
    stored_or_trained_neighbors(ctx, kind)
    return f"{load_model(ctx.spark, ctx.model_folder(kind), kind).path}/neighbors"


# -- weights ---------------------------------------------------------------

def bm25_client_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25-weighted matrix with clients as rows."""
    return wt.bm25_client_weights(matrix_context(spark, data_dir).positive)


def bm25_product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25-weighted matrix with products as rows."""
    return wt.bm25_product_weights(matrix_context(spark, data_dir).positive)


def tfidf_product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF-weighted matrix with unit-length product rows."""
    return wt.tfidf_product_weights(matrix_context(spark, data_dir).positive)


def cosine_product_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix with unit-length product rows."""
    return wt.cosine_product_norms(matrix_context(spark, data_dir).positive)


# -- neighbour lists -------------------------------------------------------

def neighbors_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest products per product by cosine similarity."""
    return train_neighbors(matrix_context(spark, data_dir), "cosine")


def neighbors_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest products per product by TF-IDF similarity."""
    return train_neighbors(matrix_context(spark, data_dir), "tfidf")


def neighbors_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest products per product by BM25 dot product."""
    return train_neighbors(matrix_context(spark, data_dir), "bm25")


def neighbors_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest products per product by raw co-purchase dot product."""
    return train_neighbors(matrix_context(spark, data_dir), "raw")


# -- answers ---------------------------------------------------------------

def _new_items(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    ctx = matrix_context(spark, data_dir)
    nb = stored_or_trained_neighbors(ctx, kind)
    return rec.new_items(ctx.ratings, nb, ctx.bought, ctx.tables.products)


def new_items_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unbought products per client through the cosine neighbour model, written
    as the recommendation table."""
    return publish(_new_items(spark, data_dir, "cosine"), spark, data_dir, "new_items_cosine", "recommendations")


def new_items_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unbought products per client through the TF-IDF neighbour model."""
    return _new_items(spark, data_dir, "tfidf")


def new_items_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unbought products per client through the BM25 neighbour model."""
    return _new_items(spark, data_dir, "bm25")


def new_items_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unbought products per client through the unweighted neighbour model."""
    return _new_items(spark, data_dir, "raw")


def new_items_cosine_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine model trained and scored on the BM25 client-weighted matrix."""
    ctx = matrix_context(spark, data_dir)
    nb = stored_or_trained_neighbors(ctx, "cosine", weighted=True)
    v = wt.bm25_client_weights(ctx.positive).withColumnRenamed("weight", "rating")
    return rec.new_items(v, nb, ctx.bought, ctx.tables.products)


def repurchase_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per client, bought ones included, through the cosine model."""
    ctx = matrix_context(spark, data_dir)
    return rec.repurchase(ctx.ratings, stored_or_trained_neighbors(ctx, "cosine"), ctx.tables.products)


def repurchase_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per client, bought ones included, through the TF-IDF model."""
    ctx = matrix_context(spark, data_dir)
    return rec.repurchase(ctx.ratings, stored_or_trained_neighbors(ctx, "tfidf"), ctx.tables.products)


def repurchase_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per client, bought ones included, through the BM25 model."""
    ctx = matrix_context(spark, data_dir)
    return rec.repurchase(ctx.ratings, stored_or_trained_neighbors(ctx, "bm25"), ctx.tables.products)


def similar_items_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other products per product from the cosine lists."""
    ctx = matrix_context(spark, data_dir)
    return nbr.similar_from_neighbors(stored_or_trained_neighbors(ctx, "cosine"), ctx.tables.products)


def similar_items_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other products per product from the TF-IDF lists."""
    ctx = matrix_context(spark, data_dir)
    return nbr.similar_from_neighbors(stored_or_trained_neighbors(ctx, "tfidf"), ctx.tables.products)


def similar_items_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other products per product from the BM25 lists."""
    ctx = matrix_context(spark, data_dir)
    return nbr.similar_from_neighbors(stored_or_trained_neighbors(ctx, "bm25"), ctx.tables.products)


def blocked_items_new_items(spark: SparkSession, data_dir: str,
                            blocked: list[int] | None = None) -> DataFrame:
    """Cosine new-item answers with a configured block-list removed before the cut."""
    ctx = matrix_context(spark, data_dir)
    nb = stored_or_trained_neighbors(ctx, "cosine")
    block = literal_ids(spark, blocked or [])
    return rec.new_items(ctx.ratings, nb, ctx.bought, ctx.tables.products, blocked=block)


def first_clients_new_items(spark: SparkSession, data_dir: str, n_clients: int = 100) -> DataFrame:
    """Cosine new-item answers for the n smallest client ids only (a bounded batch);
    the model itself is trained on the whole matrix."""
    ctx = matrix_context(spark, data_dir)
    nb = stored_or_trained_neighbors(ctx, "cosine")
    first = ctx.positive.select("client_id").distinct().orderBy("client_id").limit(n_clients)
    ratings = ctx.ratings.join(F.broadcast(first), "client_id", "left_semi")
    return rec.new_items(ratings, nb, ctx.bought, ctx.tables.products)


def store_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cosine neighbour model with metadata and read it back for serving."""
    ctx = matrix_context(spark, data_dir)
    table = nbr.neighbors(wt.cosine_product_norms(ctx.positive))
    version = save_model(spark, ctx.model_folder("cosine"), "cosine", {"neighbors": table},
                         params={"K": nbr.DEFAULT_K, "use_weighted": False},
                         fingerprint=matrix_fingerprint(ctx))
    return read_model_folder(spark, version, "cosine", {"neighbors": NEIGHBOR_SCHEMA}).tables["neighbors"]


# Reference SQL (DuckDB over the raw tables registered under their names).
_CLEAN = CLEAN_INTERACTIONS_SQL
POSITIVE_SQL = wt.POSITIVE_MATRIX_SQL.format(clean=_CLEAN)
BM25_CLIENT_WEIGHTS_SQL = wt.BM25_CLIENT_WEIGHTS_SQL.format(pos=POSITIVE_SQL)
BM25_PRODUCT_WEIGHTS_SQL = wt.BM25_PRODUCT_WEIGHTS_SQL.format(pos=POSITIVE_SQL)
TFIDF_PRODUCT_WEIGHTS_SQL = wt.TFIDF_PRODUCT_WEIGHTS_SQL.format(pos=POSITIVE_SQL)
COSINE_PRODUCT_NORMS_SQL = wt.COSINE_PRODUCT_NORMS_SQL.format(pos=POSITIVE_SQL)
_RAW_WEIGHTS_SQL = f"SELECT client_id, product_id, rating AS weight FROM ({POSITIVE_SQL}) p"
NEIGHBORS_COSINE_SQL = nbr.NEIGHBORS_SQL.format(weights=COSINE_PRODUCT_NORMS_SQL)
NEIGHBORS_TFIDF_SQL = nbr.NEIGHBORS_SQL.format(weights=TFIDF_PRODUCT_WEIGHTS_SQL)
NEIGHBORS_BM25_SQL = nbr.NEIGHBORS_SQL.format(weights=BM25_PRODUCT_WEIGHTS_SQL)
NEIGHBORS_RAW_SQL = nbr.NEIGHBORS_SQL.format(weights=_RAW_WEIGHTS_SQL)
_BOUGHT_SQL = f"SELECT client_id, product_id FROM ({POSITIVE_SQL}) p"
_NOTHING_SQL = f"SELECT client_id, product_id FROM ({POSITIVE_SQL}) p WHERE false"
NEW_ITEMS_COSINE_SQL = rec.NEW_ITEMS_SQL.format(ratings=POSITIVE_SQL, neighbors=NEIGHBORS_COSINE_SQL,
                                                bought=_BOUGHT_SQL)
NEW_ITEMS_TFIDF_SQL = rec.NEW_ITEMS_SQL.format(ratings=POSITIVE_SQL, neighbors=NEIGHBORS_TFIDF_SQL,
                                               bought=_BOUGHT_SQL)
NEW_ITEMS_BM25_SQL = rec.NEW_ITEMS_SQL.format(ratings=POSITIVE_SQL, neighbors=NEIGHBORS_BM25_SQL,
                                              bought=_BOUGHT_SQL)
NEW_ITEMS_RAW_SQL = rec.NEW_ITEMS_SQL.format(ratings=POSITIVE_SQL, neighbors=NEIGHBORS_RAW_SQL,
                                             bought=_BOUGHT_SQL)
REPURCHASE_COSINE_SQL = rec.NEW_ITEMS_SQL.format(ratings=POSITIVE_SQL, neighbors=NEIGHBORS_COSINE_SQL,
                                                 bought=_NOTHING_SQL)
REPURCHASE_TFIDF_SQL = rec.NEW_ITEMS_SQL.format(ratings=POSITIVE_SQL, neighbors=NEIGHBORS_TFIDF_SQL,
                                                bought=_NOTHING_SQL)
REPURCHASE_BM25_SQL = rec.NEW_ITEMS_SQL.format(ratings=POSITIVE_SQL, neighbors=NEIGHBORS_BM25_SQL,
                                               bought=_NOTHING_SQL)
_V_SQL = f"SELECT client_id, product_id, weight AS rating FROM ({BM25_CLIENT_WEIGHTS_SQL}) v"
_V_UNIT_SQL = f"""
WITH v AS ({BM25_CLIENT_WEIGHTS_SQL}),
     s AS (SELECT product_id, sqrt(sum(weight * weight)) AS norm FROM v GROUP BY 1)
SELECT v.client_id, v.product_id, CASE WHEN s.norm > 0 THEN v.weight / s.norm ELSE 0.0 END AS weight
FROM v JOIN s USING (product_id)
"""
NEW_ITEMS_COSINE_WEIGHTED_SQL = rec.NEW_ITEMS_SQL.format(
    ratings=_V_SQL, neighbors=nbr.NEIGHBORS_SQL.format(weights=_V_UNIT_SQL), bought=_BOUGHT_SQL)
SIMILAR_ITEMS_COSINE_SQL = nbr.SIMILAR_FROM_NEIGHBORS_SQL.format(neighbors=NEIGHBORS_COSINE_SQL)
SIMILAR_ITEMS_TFIDF_SQL = nbr.SIMILAR_FROM_NEIGHBORS_SQL.format(neighbors=NEIGHBORS_TFIDF_SQL)
SIMILAR_ITEMS_BM25_SQL = nbr.SIMILAR_FROM_NEIGHBORS_SQL.format(neighbors=NEIGHBORS_BM25_SQL)
FIRST_CLIENTS_NEW_ITEMS_SQL = f"""
SELECT * FROM ({NEW_ITEMS_COSINE_SQL}) a
WHERE client_id IN (SELECT client_id FROM (SELECT DISTINCT client_id FROM ({POSITIVE_SQL}) p)
                    ORDER BY client_id LIMIT 100)
"""


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cosine new-item answers of all clients as CSV and JSON lines and
    return the rows read back from the CSV with the declared schema."""
    out = new_items_cosine(spark, data_dir)
    csv_path, _ = export(out, result_path(spark, data_dir, "export_recommendations"))
    return read_csv(spark, csv_path, RECOMMENDATION_SCHEMA)


EXPORT_RECOMMENDATIONS_SQL = NEW_ITEMS_COSINE_SQL

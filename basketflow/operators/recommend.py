"""Answers of the neighbour models: scores per (client, product) and top-n lists.

score(c, j) = sum over products i the client rated and j among i's
neighbours of r(c, i) * sim(i, j).  The rating side is large and skewed (a
best-selling product has a row for nearly every client); the neighbour side
has at most K rows per product and is broadcast when its measured size allows.

Each rating has as many terms as its product has neighbours.  So ratings and the
bought pairs are shuffled by client first, and a product's neighbours come to them as
one row: terms, sums and top lists of a client are made where its ratings are.
Bought pairs take part in the sums as markers, and marked pairs are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.joins import broadcast_if_small
from basketflow.functions.ranking import top_n

DEFAULT_N = 10
TASK_RATINGS = 50_000       # whose terms one task sums, about
LISTS_BYTES = 256 << 20     # of all neighbour lists, above which they are joined by shuffle


def neighbor_scores(ratings: DataFrame, nb: DataFrame, bought: DataFrame | None) -> DataFrame:
    """(client_id, product_id, score) for every product reached through a neighbour
    list; with ``bought`` given, pairs present in it are left out."""
    near = F.sort_array(F.collect_list(F.struct("neighbor_id", "sim")))
    lists = nb.groupBy("product_id").agg(near.alias("_near")).select(
        "product_id", F.col("_near.neighbor_id").alias("_ids"), F.col("_near.sim").alias("_sims"))
    rows = ratings.select("client_id", "product_id", F.col("rating").cast("double").alias("rating"), F.lit(0).alias("_b"))
    if bought is not None:
        rows = rows.unionByName(bought.select("client_id", "product_id", F.lit(None).cast("double").alias("rating"), F.lit(1).alias("_b")))
    rows = rows.repartition(ratings.count() // TASK_RATINGS + 1, "client_id")
    itself = F.array(F.struct(F.col("product_id"), F.lit(None).cast("double").alias("sim")))
    near = F.when(F.col("_b") == 1, itself).otherwise(F.arrays_zip(F.col("_ids").alias("product_id"), F.col("_sims").alias("sim")))
    terms = rows.join(broadcast_if_small(lists, LISTS_BYTES), "product_id", "left").select(
        "client_id", "rating", "_b", F.explode(near).alias("_l")).select(
        "client_id", F.col("_l.product_id"), (F.col("rating") * F.col("_l.sim")).alias("_t"), "_b")
    agg = terms.groupBy("client_id", "product_id").agg(
        F.sum("_t").alias("score"), F.count("_t").alias("_n"), F.max("_b").alias("_b"))
    return agg.where((F.col("_n") > 0) & (F.col("_b") == 0)).select("client_id", "product_id", "score")


def top_products(scores: DataFrame, n: int = DEFAULT_N, group: str = "client_id") -> DataFrame:
    """Top n per group by score rounded to 6 decimals, ties to the lower product id;
    score returned rounded to 4 decimals."""
    ranked = top_n(scores, [group], [F.round("score", 6).desc(), F.col("product_id").asc()], n)
    return ranked.select(group, F.col("rank").cast("int"), "product_id",
                         F.round("score", 4).alias("score"))


def with_names(df: DataFrame, products: DataFrame, id_col: str = "product_id") -> DataFrame:
    """Add the product name (null when the product has none)."""
    names = products.select(F.col("id").alias(id_col), "name")
    return df.join(names, id_col, "left")


def new_items(ratings: DataFrame, nb: DataFrame, bought: DataFrame, products: DataFrame,
              n: int = DEFAULT_N, blocked: DataFrame | None = None) -> DataFrame:
    """Up to n unbought products per client, with names.  ``blocked`` products
    (product_id column) are removed before the cut."""
    scores = neighbor_scores(ratings, nb, bought)
    if blocked is not None:
        scores = scores.join(broadcast_if_small(blocked.select("product_id").distinct()),
                             "product_id", "left_anti")
    return (with_names(top_products(scores, n), products)
            .select("client_id", "rank", "product_id", "name", "score"))


def repurchase(ratings: DataFrame, nb: DataFrame, products: DataFrame,
               n: int = DEFAULT_N) -> DataFrame:
    """Up to n products per client, bought ones included."""
    return (with_names(top_products(neighbor_scores(ratings, nb, None), n), products)
            .select("client_id", "rank", "product_id", "name", "score"))


# Reference SQL (DuckDB): {ratings} (client_id, product_id, rating), {neighbors},
# {bought} (client_id, product_id) pairs to leave out.
NEW_ITEMS_SQL = """
WITH r AS ({ratings}), nb AS ({neighbors}), b AS ({bought}),
     s AS (SELECT r.client_id, nb.neighbor_id AS product_id, sum(r.rating * nb.sim) AS score
           FROM r JOIN nb ON r.product_id = nb.product_id GROUP BY 1, 2),
     c AS (SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.client_id = s.client_id
                                               AND b.product_id = s.product_id)),
     k AS (SELECT *, row_number() OVER (PARTITION BY client_id
                                        ORDER BY round(score, 6) DESC, product_id) AS rank FROM c)
SELECT k.client_id, k.rank::INTEGER AS rank, k.product_id, p.name, round(k.score, 4) AS score
FROM k LEFT JOIN products p ON p.id = k.product_id WHERE k.rank <= 10
"""

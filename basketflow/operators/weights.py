"""Weightings of the long purchase matrix used by the neighbour models.

All weights keep the long (client_id, product_id, weight) shape.  Per-row
statistics (row length, document frequency) are grouped sums joined back by
key; the few global numbers (row count, mean length) are one-row aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# BM25 settings of the two orientations: (K1, B).
BM25_CLIENT_ROWS = (100.0, 0.8)
BM25_PRODUCT_ROWS = (100.0, 0.5)


def _bm25(pos: DataFrame, row: str, col: str, k1: float, b: float) -> DataFrame:
    """BM25 over rows ``row`` (documents) and columns ``col`` (terms).

    weight = r (K1+1) / (K1 ((1-B) + B L/avgL) + r) * idf,
    L = row sum of r, avgL = mean L, idf = ln N - ln(1 + df) with N rows and
    df = rows holding the column.  idf may be zero or negative; it is kept.
    """
    lengths = pos.groupBy(row).agg(F.sum("rating").alias("_len"))
    dfreq = pos.groupBy(col).agg(F.count(F.lit(1)).alias("_df"))
    totals = lengths.agg(F.count(F.lit(1)).alias("_n"), F.avg("_len").alias("_avg"))
    w = (F.col("rating") * F.lit(k1 + 1.0)
         / (F.lit(k1) * ((1.0 - b) + b * F.col("_len") / F.col("_avg")) + F.col("rating"))
         * (F.log(F.col("_n").cast("double")) - F.log1p(F.col("_df").cast("double"))))
    return (pos.join(lengths, row).join(dfreq, col).crossJoin(F.broadcast(totals))
            .select("client_id", "product_id", w.alias("weight")))


def bm25_client_weights(pos: DataFrame) -> DataFrame:
    """BM25 with clients as rows (K1 100, B 0.8): the weighting applied before
    training when weighting is switched on."""
    k1, b = BM25_CLIENT_ROWS
    return _bm25(pos, "client_id", "product_id", k1, b)


def bm25_product_weights(pos: DataFrame) -> DataFrame:
    """BM25 with products as rows (K1 100, B 0.5): input of the BM25 neighbour model."""
    k1, b = BM25_PRODUCT_ROWS
    return _bm25(pos, "product_id", "client_id", k1, b)


def unit_rows(weights: DataFrame) -> DataFrame:
    """Scale each product's weight vector to unit length; an all-zero row stays 0."""
    norms = weights.groupBy("product_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    scaled = F.when(F.col("_norm") > 0, F.col("weight") / F.col("_norm")).otherwise(F.lit(0.0))
    return weights.join(norms, "product_id").select("client_id", "product_id", scaled.alias("weight"))


def tfidf_product_weights(pos: DataFrame) -> DataFrame:
    """TF-IDF with products as rows: sqrt(r) * (ln N - ln(1 + df)), N products,
    df = products the client has; then each product row scaled to unit length.
    A negative r, as BM25 gives a product that nearly all clients have, weighs 0."""
    dfreq = pos.groupBy("client_id").agg(F.count(F.lit(1)).alias("_df"))
    n = pos.agg(F.count_distinct("product_id").alias("_n"))
    raw = (pos.join(dfreq, "client_id").crossJoin(F.broadcast(n))
           .select("client_id", "product_id",
                   (F.sqrt(F.greatest("rating", F.lit(0.0))) * (F.log(F.col("_n").cast("double"))
                                        - F.log1p(F.col("_df").cast("double")))).alias("weight")))
    return unit_rows(raw)


def cosine_product_norms(pos: DataFrame) -> DataFrame:
    """Each product's rating vector scaled to unit length (input of the cosine model)."""
    return unit_rows(pos.select("client_id", "product_id", F.col("rating").alias("weight")))


def raw_weights(pos: DataFrame) -> DataFrame:
    """Summed quantities as weights (the unweighted neighbour model)."""
    return pos.select("client_id", "product_id", F.col("rating").alias("weight"))


# Reference SQL (DuckDB); {pos} is the positive matrix.
POSITIVE_MATRIX_SQL = """
SELECT client_id, product_id, sum(quantity) AS rating FROM ({clean}) i
GROUP BY client_id, product_id HAVING sum(quantity) > 0
"""

BM25_CLIENT_WEIGHTS_SQL = """
WITH p AS ({pos}),
     l AS (SELECT client_id, sum(rating) AS len FROM p GROUP BY 1),
     d AS (SELECT product_id, count(*) AS df FROM p GROUP BY 1),
     t AS (SELECT count(*) AS n, avg(len) AS avgl FROM l)
SELECT p.client_id, p.product_id,
       p.rating * 101.0 / (100.0 * (0.2 + 0.8 * l.len / t.avgl) + p.rating)
       * (ln(t.n) - ln(1 + d.df)) AS weight
FROM p JOIN l USING (client_id) JOIN d USING (product_id), t
"""

BM25_PRODUCT_WEIGHTS_SQL = """
WITH p AS ({pos}),
     l AS (SELECT product_id, sum(rating) AS len FROM p GROUP BY 1),
     d AS (SELECT client_id, count(*) AS df FROM p GROUP BY 1),
     t AS (SELECT count(*) AS n, avg(len) AS avgl FROM l)
SELECT p.client_id, p.product_id,
       p.rating * 101.0 / (100.0 * (0.5 + 0.5 * l.len / t.avgl) + p.rating)
       * (ln(t.n) - ln(1 + d.df)) AS weight
FROM p JOIN l USING (product_id) JOIN d USING (client_id), t
"""

TFIDF_PRODUCT_WEIGHTS_SQL = """
WITH p AS ({pos}),
     d AS (SELECT client_id, count(*) AS df FROM p GROUP BY 1),
     t AS (SELECT count(DISTINCT product_id) AS n FROM p),
     r AS (SELECT p.client_id, p.product_id, sqrt(p.rating) * (ln(t.n) - ln(1 + d.df)) AS raw
           FROM p JOIN d USING (client_id), t),
     s AS (SELECT product_id, sqrt(sum(raw * raw)) AS norm FROM r GROUP BY 1)
SELECT r.client_id, r.product_id, CASE WHEN s.norm > 0 THEN r.raw / s.norm ELSE 0.0 END AS weight
FROM r JOIN s USING (product_id)
"""

COSINE_PRODUCT_NORMS_SQL = """
WITH p AS ({pos}),
     s AS (SELECT product_id, sqrt(sum(rating * rating)) AS norm FROM p GROUP BY 1)
SELECT p.client_id, p.product_id, p.rating / s.norm AS weight FROM p JOIN s USING (product_id)
"""

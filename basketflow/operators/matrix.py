"""The client-by-product purchase matrix and the summaries built on it.

The matrix is kept long, one row per (client, product) pair: the wide form has
clients x products cells, almost all zero, and is only made where asked for.
Summing duplicate pairs is a grouped sum with map-side partial aggregation, so
a very active client or a best-selling product is combined inside each map
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.ranking import dense_codes
from basketflow.sources.tables import OrderTables
from basketflow.sources.warehouse import materialize

PIVOT_WIDTH = 1024  # products in one row of the wide table
INTERACTION_COLUMNS = ["client_id", "product_id", "quantity", "unit_price", "minimal_price"]


def user_item_matrix(interactions: DataFrame) -> DataFrame:
    """Summed quantity (``rating``) and line count per (client, product) pair.
    Ratings may be zero or negative when returns outweigh purchases."""
    return (interactions.groupBy("client_id", "product_id")
            .agg(F.sum("quantity").alias("rating"), F.count(F.lit(1)).alias("n_lines")))


def positive_matrix(matrix: DataFrame) -> DataFrame:
    """The pairs a client has really bought: rating above zero."""
    return matrix.where(F.col("rating") > 0)


def matrix_stats(raw: dict[str, DataFrame], matrix: DataFrame) -> DataFrame:
    """One row: raw table sizes (copies included) and the shape of the matrix, which is read once."""
    bought = F.col("rating") > 0
    row = matrix.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_interactions"),
        F.count_distinct(F.when(bought, F.col("client_id"))).alias("n_clients"),
        F.count_distinct(F.when(bought, F.col("product_id"))).alias("n_products"),
        F.count_if(bought).alias("n_pairs"), F.count(F.lit(1)).alias("n_all_pairs"))
    sizes = {"n_line_rows": "delivery_order_items", "n_order_rows": "delivery_orders",
             "n_client_rows": "client_accounts", "n_product_rows": "products"}
    for name, table in sizes.items():
        row = row.crossJoin(raw[table].agg(F.count(F.lit(1)).alias(name)))  # one row each
    cells = F.col("n_clients").cast("double") * F.col("n_products").cast("double")
    return row.select(*sizes, "n_interactions", "n_clients", "n_products", "n_pairs", "n_all_pairs", F.when(
        cells > 0, F.col("n_pairs") / cells).alias("density"))


def column_cardinality(interactions: DataFrame, approximate: bool = False,
                       rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per interaction column; ``is_category`` below 10.

    The approximate form uses HyperLogLog++ (relative standard deviation
    ``rsd``), which is deterministic for the same input and needs constant
    memory per column instead of a shuffle of all distinct values.
    """
    if approximate:
        aggs = [F.approx_count_distinct(c, rsd).alias(c) for c in INTERACTION_COLUMNS]
    else:
        aggs = [F.count_distinct(c).alias(c) for c in INTERACTION_COLUMNS]
    counts = interactions.agg(*aggs)
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("n_distinct"))
        for c in INTERACTION_COLUMNS])).alias("c")).select("c.*")
    return stacked.withColumn("is_category", F.col("n_distinct") < 10)


def client_profile(interactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client: interactions, distinct orders and products, total quantity and amount."""
    prof = interactions.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_interactions"),
        F.count_distinct("delivery_order_id").alias("n_orders"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total_amount"),
    )
    names = clients.select(F.col("id").alias("client_id"), "name")
    return (prof.join(names, "client_id", "left")
            .select("client_id", "name", "n_interactions", "n_orders", "n_products",
                    "total_quantity", "total_amount"))


def client_codes(interactions: DataFrame, spark: SparkSession) -> DataFrame:
    """Dense code per client of the interactions, in ascending id order from 0."""
    return dense_codes(interactions, spark, "client_id", label="client-codes")


def product_codes(interactions: DataFrame, spark: SparkSession) -> DataFrame:
    """Dense code per product of the interactions, in ascending id order from 0."""
    return dense_codes(interactions, spark, "product_id", label="product-codes")


def active_clients(matrix: DataFrame, clients: DataFrame) -> DataFrame:
    """Client accounts with at least one positive-matrix pair, with their names."""
    buyers = positive_matrix(matrix).select("client_id").distinct()
    return (clients.select(F.col("id").alias("client_id"), "name")
            .join(buyers, "client_id", "left_semi"))


def product_quantity_summary(t: OrderTables) -> DataFrame:
    """Per product: least, greatest and total delivered quantity over all of its
    distinct lines (order and client need not exist), 0 when none; by product id.

    Lines are aggregated per product before the join, so the best-selling
    product is reduced map-side to one partial row per task.
    """
    per_product = (t.distinct_lines("product_id", "quantity")
                   .groupBy("product_id")
                   .agg(F.min("quantity").alias("minimum"), F.max("quantity").alias("maximum"),
                        F.sum("quantity").alias("quantity")))
    out = (t.products.select(F.col("id").alias("product_id"), "name")
           .join(per_product, "product_id", "left")
           .select("product_id", "name",
                   *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                     for c in ("minimum", "maximum", "quantity")]))
    return out.orderBy("product_id")


def pivot_client_product(matrix: DataFrame, spark: SparkSession, width: int = PIVOT_WIDTH) -> DataFrame:
    """Wide client x product table of summed quantity, 0 for pairs never bought.

    Products are the positions of ``quantities``, in the order of their codes
    (``product_codes``).  A catalogue of more than ``width`` products is cut into
    groups of that many: ``quantities[i]`` belongs to code ``first_code + i``, and
    each client has one row per group, so no row grows with the catalogue.
    """
    codes = materialize(dense_codes(matrix, spark, "product_id", label="pivot-codes"), spark, "pivot-codes")
    n = codes.count()
    first = (F.floor(F.col("code") / width) * width).cast("int")
    bought = (matrix.join(codes, "product_id").groupBy("client_id", first.alias("first_code")).agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("code") % width).alias("i"), "rating"))).alias("cells")))
    rows = matrix.select("client_id").distinct().select(
        "client_id", F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0)), F.lit(width))).alias("first_code"))
    size = F.least(F.lit(width), F.lit(n) - F.col("first_code"))
    return rows.join(bought, ["client_id", "first_code"], "left").select(
        "client_id", "first_code",
        F.when(F.col("cells").isNull(), F.array_repeat(F.lit(0.0), size)).otherwise(F.transform(
            F.sequence(F.lit(0), size - 1), lambda i: F.coalesce(F.try_element_at("cells", i), F.lit(0.0)))).alias("quantities"))


# Reference SQL (DuckDB), over the clean interactions defined in interactions.py.
USER_ITEM_MATRIX_SQL = """
SELECT client_id, product_id, sum(quantity) AS rating, count(*) AS n_lines
FROM ({clean}) i GROUP BY client_id, product_id
"""

MATRIX_STATS_SQL = """
WITH i AS ({clean}),
     m AS (SELECT client_id, product_id, sum(quantity) AS rating FROM i GROUP BY 1, 2),
     p AS (SELECT * FROM m WHERE rating > 0)
SELECT (SELECT count(*) FROM delivery_order_items) AS n_line_rows,
       (SELECT count(*) FROM delivery_orders) AS n_order_rows,
       (SELECT count(*) FROM client_accounts) AS n_client_rows,
       (SELECT count(*) FROM products) AS n_product_rows,
       (SELECT count(*) FROM i) AS n_interactions,
       (SELECT count(DISTINCT client_id) FROM p) AS n_clients,
       (SELECT count(DISTINCT product_id) FROM p) AS n_products,
       (SELECT count(*) FROM p) AS n_pairs,
       (SELECT count(*) FROM m) AS n_all_pairs,
       CASE WHEN (SELECT count(DISTINCT client_id) FROM p) * (SELECT count(DISTINCT product_id) FROM p) > 0
            THEN (SELECT count(*) FROM p)::DOUBLE / ((SELECT count(DISTINCT client_id) FROM p)::DOUBLE
                  * (SELECT count(DISTINCT product_id) FROM p)) END AS density
"""

COLUMN_CARDINALITY_SQL = """
WITH i AS ({clean})
SELECT "column", n_distinct, n_distinct < 10 AS is_category FROM (
  SELECT 'client_id' AS "column", count(DISTINCT client_id) AS n_distinct FROM i
  UNION ALL SELECT 'product_id', count(DISTINCT product_id) FROM i
  UNION ALL SELECT 'quantity', count(DISTINCT quantity + 0.0) FROM i
  UNION ALL SELECT 'unit_price', count(DISTINCT unit_price + 0.0) FROM i
  UNION ALL SELECT 'minimal_price', count(DISTINCT minimal_price + 0.0) FROM i
) s
"""

CLIENT_PROFILE_SQL = """
WITH i AS ({clean})
SELECT i.client_id, c.name, count(*) AS n_interactions,
       count(DISTINCT delivery_order_id) AS n_orders, count(DISTINCT product_id) AS n_products,
       sum(quantity) AS total_quantity, sum(quantity * unit_price) AS total_amount
FROM i LEFT JOIN client_accounts c ON i.client_id = c.id
GROUP BY i.client_id, c.name
"""

CLIENT_CODES_SQL = """
SELECT client_id, (dense_rank() OVER (ORDER BY client_id) - 1)::INTEGER AS code
FROM (SELECT DISTINCT client_id FROM ({clean}) i) s
"""

PRODUCT_CODES_SQL = """
SELECT product_id, (dense_rank() OVER (ORDER BY product_id) - 1)::INTEGER AS code
FROM (SELECT DISTINCT product_id FROM ({clean}) i) s
"""

ACTIVE_CLIENTS_SQL = """
SELECT c.id AS client_id, c.name FROM client_accounts c
WHERE c.id IN (SELECT client_id FROM ({clean}) i GROUP BY client_id, product_id
               HAVING sum(quantity) > 0)
"""

PRODUCT_QUANTITY_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM delivery_order_items)
SELECT p.id AS product_id, p.name,
       coalesce(min(l.quantity), 0) AS minimum, coalesce(max(l.quantity), 0) AS maximum,
       coalesce(sum(l.quantity), 0) AS quantity
FROM products p LEFT JOIN l ON l.product_id = p.id
GROUP BY p.id, p.name ORDER BY p.id
"""

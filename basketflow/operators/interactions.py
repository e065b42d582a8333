"""Canonical interaction rows built from the raw order tables.

An interaction is one order line whose order, client and product all exist.
The clean form also needs quantity, unit price and the product's minimal price;
lines that fail are kept apart with a reason instead of vanishing silently.

Plan shape: null filters run before the per-id deduplication (copies are
identical, so they pass or fail together), the one big join (lines to orders)
shuffles on the order id, and the client and product tables join as small
dimension sides that Spark broadcasts when their measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.sources.tables import OrderTables

CLEAN_COLUMNS = ["line_id", "delivery_order_id", "client_id", "product_id",
                 "quantity", "unit_price", "minimal_price"]
JOINED_COLUMNS = ["line_id", "quantity", "unit_price", "client_id", "product_id",
                  "minimal_price"]


def _orders_with_client(t: OrderTables, *others: str) -> DataFrame:
    """Orders whose client is a known client account: (delivery_order_id, client_id, others)."""
    clients = t.clients.select(F.col("id").alias("client_id"))
    return (t.distinct_orders("client_id")
            .select(F.col("id").alias("delivery_order_id"), "client_id", *others)
            .join(clients, "client_id", "left_semi"))


def _line_rows(t: OrderTables, *required: str) -> DataFrame:
    return t.distinct_lines(*required).select(
        F.col("id").alias("line_id"), "delivery_order_id", "product_id", "quantity", "unit_price")


def clean_interactions(t: OrderTables, *order_columns: str) -> DataFrame:
    """One row per order line with a known order, client and product and non-null
    quantity, unit price and product minimal price.  Zero and negative quantities
    (returns) and zero prices are kept.  ``order_columns`` of the line's order follow."""
    products = (t.products.where(F.col("minimal_price").isNotNull())
                .select(F.col("id").alias("product_id"), "minimal_price"))
    lines = _line_rows(t, "product_id", "quantity", "unit_price")
    return (lines.join(_orders_with_client(t, *order_columns), "delivery_order_id")
            .join(products, "product_id")
            .select(*CLEAN_COLUMNS, *order_columns))


def _matched_lines(t: OrderTables) -> DataFrame:
    """Lines with a known order and client and a product id, nulls elsewhere kept."""
    lines = _line_rows(t, "product_id")
    return lines.join(_orders_with_client(t), "delivery_order_id")


def interactions_inner(t: OrderTables) -> DataFrame:
    """Lines joined to order, client and product by inner joins only."""
    products = t.products.select(F.col("id").alias("product_id"), "minimal_price")
    return _matched_lines(t).join(products, "product_id").select(*JOINED_COLUMNS)


def interactions_right(t: OrderTables) -> DataFrame:
    """Matched lines plus one all-null row per product that no matched line names.

    Written as inner join + anti join instead of a RIGHT JOIN: the outer side
    of a right join cannot be broadcast, and a hot product would sit in a single
    join task; the inner join broadcasts products and the anti join only sees
    one row per sold product after a map-side combined distinct.
    """
    products = t.products.select(F.col("id").alias("product_id"), "minimal_price")
    matched = _matched_lines(t).join(products, "product_id").select(*JOINED_COLUMNS)
    sold = matched.select("product_id").distinct()
    unsold = (products.join(sold, "product_id", "left_anti")
              .select(F.lit(None).cast("bigint").alias("line_id"),
                      F.lit(None).cast("double").alias("quantity"),
                      F.lit(None).cast("double").alias("unit_price"),
                      F.lit(None).cast("bigint").alias("client_id"),
                      "product_id", "minimal_price"))
    return matched.unionByName(unsold)


def interactions_wide(t: OrderTables) -> DataFrame:
    """Matched lines with client and product names and the product cost/sales columns."""
    clients = t.clients.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    products = t.products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "minimal_price",
        "usd_cost", "mnx_cost_no_iva", "sales_no_taxes", "sales_with_taxes")
    return (_matched_lines(t).join(clients, "client_id").join(products, "product_id")
            .select("line_id", "delivery_order_id", "client_id", "client_name", "product_id",
                    "product_name", "quantity", "unit_price", "minimal_price", "usd_cost",
                    "mnx_cost_no_iva", "sales_no_taxes", "sales_with_taxes"))


def items(t: OrderTables) -> DataFrame:
    """The items role: (id, name, minimal_price) of every product."""
    return t.products.select("id", "name", "minimal_price")


def users(t: OrderTables) -> DataFrame:
    """The users role: (id, name) of every client account."""
    return t.clients.select("id", "name")


def _first_reason(*cases: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for cond, reason in reversed(cases):
        out = F.when(cond, F.lit(reason)).otherwise(out)
    return out


def split_interactions(t: OrderTables) -> DataFrame:
    """Every distinct line with ``reason`` null when it is a clean interaction,
    else the first check it fails.  Clean rows carry the clean columns."""
    orders = t.orders.select(F.col("id").alias("delivery_order_id"), "client_id",
                             F.lit(True).alias("_order"))
    clients = t.clients.select(F.col("id").alias("client_id"), F.lit(True).alias("_client"))
    products = t.products.select(F.col("id").alias("product_id"), "minimal_price",
                                 F.lit(True).alias("_product"))
    rows = (t.lines.select(F.col("id").alias("line_id"), "delivery_order_id", "product_id",
                           "quantity", "unit_price")
            .join(orders, "delivery_order_id", "left")
            .join(clients, "client_id", "left")
            .join(products, "product_id", "left"))
    reason = _first_reason(
        (F.col("_order").isNull(), "unknown_order"),
        (F.col("client_id").isNull(), "order_without_client"),
        (F.col("_client").isNull(), "unknown_client"),
        (F.col("product_id").isNull(), "missing_product_id"),
        (F.col("_product").isNull(), "unknown_product"),
        (F.col("quantity").isNull(), "missing_quantity"),
        (F.col("unit_price").isNull(), "missing_unit_price"),
        (F.col("minimal_price").isNull(), "missing_minimal_price"),
    )
    return rows.select(*CLEAN_COLUMNS, reason.alias("reason"))


# Reference SQL (DuckDB, raw tables registered as views under their names).
CLEAN_INTERACTIONS_SQL = """
WITH l AS (SELECT DISTINCT * FROM delivery_order_items),
     o AS (SELECT DISTINCT id, client_id FROM delivery_orders)
SELECT l.id AS line_id, l.delivery_order_id, o.client_id, l.product_id,
       l.quantity, l.unit_price, p.minimal_price
FROM l JOIN o ON l.delivery_order_id = o.id
JOIN client_accounts c ON o.client_id = c.id
JOIN products p ON l.product_id = p.id
WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND p.minimal_price IS NOT NULL
"""

INTERACTIONS_INNER_SQL = """
WITH l AS (SELECT DISTINCT * FROM delivery_order_items),
     o AS (SELECT DISTINCT id, client_id FROM delivery_orders)
SELECT l.id AS line_id, l.quantity, l.unit_price, o.client_id, p.id AS product_id, p.minimal_price
FROM l JOIN o ON l.delivery_order_id = o.id
JOIN client_accounts c ON o.client_id = c.id
JOIN products p ON l.product_id = p.id
"""

INTERACTIONS_RIGHT_SQL = """
WITH l AS (SELECT DISTINCT * FROM delivery_order_items),
     o AS (SELECT DISTINCT id, client_id FROM delivery_orders),
     m AS (SELECT l.id AS line_id, l.quantity, l.unit_price, o.client_id, l.product_id
           FROM l JOIN o ON l.delivery_order_id = o.id
           JOIN client_accounts c ON o.client_id = c.id)
SELECT m.line_id, m.quantity, m.unit_price, m.client_id, p.id AS product_id, p.minimal_price
FROM m RIGHT JOIN products p ON m.product_id = p.id
"""

INTERACTIONS_WIDE_SQL = """
WITH l AS (SELECT DISTINCT * FROM delivery_order_items),
     o AS (SELECT DISTINCT id, client_id FROM delivery_orders)
SELECT l.id AS line_id, l.delivery_order_id, o.client_id, c.name AS client_name,
       p.id AS product_id, p.name AS product_name, l.quantity, l.unit_price, p.minimal_price,
       p.usd_cost, p.mnx_cost_no_iva, p.sales_no_taxes, p.sales_with_taxes
FROM l JOIN o ON l.delivery_order_id = o.id
JOIN client_accounts c ON o.client_id = c.id
JOIN products p ON l.product_id = p.id
"""

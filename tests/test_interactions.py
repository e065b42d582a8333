"""Canonical interactions: reference SQL on the given tables and built edge cases."""

import pytest


from basketflow.operators import interactions as inter
from basketflow.sources.tables import SCHEMAS, OrderTables


def _tables(spark, lines, orders, clients, products):
    return OrderTables.from_frames(
        spark.createDataFrame(lines, SCHEMAS["delivery_order_items"]),
        spark.createDataFrame(orders, SCHEMAS["delivery_orders"]),
        spark.createDataFrame(clients, SCHEMAS["client_accounts"]),
        spark.createDataFrame(products, SCHEMAS["products"]))


def test_edge_cases_and_reasons(spark):
    lines = [
        (1, 100, 10, 2.0, 5.0), (1, 100, 10, 2.0, 5.0),   # re-sent copy: counts once
        (2, 100, 10, -1.0, 0.0),                          # return with zero price: kept
        (3, 100, None, 1.0, 1.0),                         # no product
        (4, 100, 11, None, 1.0),                          # no quantity
        (5, 100, 12, 1.0, 1.0),                           # product without minimal price
        (6, 101, 10, 1.0, 1.0),                           # order without client
        (7, 102, 10, 1.0, 1.0),                           # client not in accounts
        (8, 999, 10, 1.0, 1.0),                           # unknown order
        (9, 100, 77, 1.0, 1.0),                           # unknown product
    ]
    orders = [(100, 1, None, None), (100, 1, None, None), (101, None, None, None),
              (102, 5, None, None)]
    clients = [(1, " Ana ", None, None)]
    products = [(10, "x", None, 3.0, None, None, None, None), (11, "y", None, 3.0, None, None, None, None),
                (12, "z", None, None, None, None, None, None), (13, "never sold", None, 1.0, None, None, None, None)]
    t = _tables(spark, lines, orders, clients, products)
    clean = {r.line_id: r for r in inter.clean_interactions(t).collect()}
    assert sorted(clean) == [1, 2]
    assert clean[2].quantity == -1.0 and clean[2].unit_price == 0.0
    reasons = {r.line_id: r.reason for r in inter.split_interactions(t).collect()}
    assert reasons == {1: None, 2: None, 3: "missing_product_id", 4: "missing_quantity",
                       5: "missing_minimal_price", 6: "order_without_client", 7: "unknown_client",
                       8: "unknown_order", 9: "unknown_product"}
    right = inter.interactions_right(t).collect()
    unsold = [r for r in right if r.line_id is None]
    assert sorted(r.product_id for r in unsold) == [13]
    assert all(r.client_id is None and r.quantity is None for r in unsold)


def test_empty_input_keeps_schema(spark):
    t = _tables(spark, [], [], [], [])
    out = inter.clean_interactions(t)
    assert out.columns == inter.CLEAN_COLUMNS and out.count() == 0
    assert inter.interactions_right(t).count() == 0

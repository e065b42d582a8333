"""Sources by URI scheme, role queries, column helpers, JSON definitions."""

import json

import pytest

from basketflow.operators import features as ft
from basketflow.sources.connectors import (RoleQueries, Source, bind, numeric_columns, rename_roles,
                                           source_kind)
from basketflow.sources.tables import SCHEMAS, read_definitions_json


def test_role_query_precedence():
    q = RoleQueries(interactions="SELECT 1", items=None, users="SELECT 2")
    assert q.choose("interactions") == "SELECT 1"
    assert q.choose("interactions", "SELECT 3") == "SELECT 3"
    with pytest.raises(ValueError, match="no query"):
        q.choose("items")
    with pytest.raises(ValueError, match="unknown role"):
        q.choose("orders")


def test_source_kind_by_scheme():
    assert source_kind("postgresql://h/db") == "jdbc" and source_kind("postgres://h/db") == "jdbc"
    assert source_kind("csv:///data") == "csv" and source_kind("parquet:///data") == "parquet"
    with pytest.raises(ValueError, match="unsupported"):
        source_kind("mysql://h/db")


def test_bind_quotes_strings():
    assert bind("SELECT * FROM t WHERE a = :a AND ab = :ab", {"a": "x'y", "ab": 3}) == \
        "SELECT * FROM t WHERE a = 'x''y' AND ab = 3"


def test_parquet_and_spark_sources(spark, sf0001):
    src = Source(spark, f"parquet://{sf0001}",
                 RoleQueries("delivery_order_items.parquet", "products.parquet", "client_accounts.parquet"),
                 schemas={"products.parquet": SCHEMAS["products"]})
    roles = src.load_roles()
    assert set(roles) == {"interactions", "items", "users"}
    assert roles["items"].schema == SCHEMAS["products"]
    roles["items"].createOrReplaceTempView("products_view")
    lake = Source(spark, "spark://catalog")
    n = lake.run("SELECT count(*) AS n FROM products_view WHERE id > :lo", {"lo": 0}).first().n
    assert n == roles["items"].where("id > 0").count()
    named = lake.named_queries({"a": "SELECT 1 AS x", "b": "SELECT 2 AS x"})
    assert {k: v.first().x for k, v in named.items()} == {"a": 1, "b": 2}


def test_csv_source_reads_roles(spark, tmp_path):
    (tmp_path / "users.csv").write_text("id,name\n1,\"Ana, S.A.\"\n2,Bo\n", encoding="utf-8")
    src = Source(spark, f"csv://{tmp_path}", RoleQueries(users="users.csv"),
                 schemas={"users.csv": "id long, name string"})
    assert [tuple(r) for r in src.role("users").orderBy("id").collect()] == [(1, "Ana, S.A."), (2, "Bo")]


def test_rename_and_numeric_split(spark):
    df = spark.createDataFrame([(1, 2, 3.0, "x")], "user_col long, item_col long, q double, s string")
    out = rename_roles(df, {"user_col": "client_id", "item_col": "product_id", "missing": "z"})
    assert out.columns == ["client_id", "product_id", "q", "s"]
    assert numeric_columns(out) == (["client_id", "product_id", "q"], ["s"])


def test_definitions_from_json_folder(spark, tmp_path):
    good = {"workflow_id": 1, "name": "w", "description": None,
            "nodes": [{"id": "a", "type": "t", "processing_function": "f", "fields": []}],
            "connections": [], "initial_data": [], "saved_at": "2024-01-01T00:00:00Z"}
    (tmp_path / "w1.json").write_text(json.dumps(good, indent=2))
    # Made-up broken document for the test.
    (tmp_path / "w2.json").write_text('{"workflow_id": 2, "nodes": [')
    defs, bad = read_definitions_json(spark, str(tmp_path))
    assert [r.workflow_id for r in defs.collect()] == [1]
    assert bad.count() == 1


def test_scale_dispatch_and_price_free_features(spark):
    rows = spark.createDataFrame([(i, *[float(i + k) for k in range(15)], 1.0) for i in range(5)],
                                 ["line_id", *ft.FEATURES, "quantity"])
    assert ft.scale(rows, None) is rows
    assert ft.scale(rows, "minmax").columns == ["line_id", *ft.FEATURES]
    with pytest.raises(ValueError):
        ft.scale(rows, "log")
    inter = spark.createDataFrame([(1, 1, 10, 2.0), (2, 1, 11, 4.0)],
                                  "line_id long, client_id long, product_id long, quantity double")
    tr = ft.training_rows(inter)
    assert tr.columns == ["line_id", "client_id", "product_id", "u_total_quantity", "u_avg_quantity",
                          "u_std_quantity", "u_n_purchases", "i_total_sold", "i_avg_quantity",
                          "i_std_quantity", "i_n_buyers", "quantity"]

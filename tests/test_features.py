"""Regression features, scalers, splits and one-hot vectors."""

import math

import pytest
from basketflow.operators import features as ft


def test_constant_column_scales_to_zero(spark):
    rows = spark.createDataFrame([(i, *([5.0] * 15), 1.0) for i in range(4)],
                                 ["line_id", *ft.FEATURES, "quantity"])
    for out in (ft.scaled_standard(rows), ft.scaled_minmax(rows), ft.scaled_robust(rows, spark)):
        assert all(v == 0.0 for r in out.collect() for v in r[1:])


def test_single_purchase_client_has_zero_deviation(spark):
    inter = spark.createDataFrame([(1, 1, 10, 3.0, 2.0, 1.0)],
                                  "line_id long, client_id long, product_id long, quantity double, "
                                  "unit_price double, minimal_price double")
    assert ft.client_features(inter).first().std_quantity == 0.0


def test_one_hot_columns_declared_and_default(spark):
    df = spark.createDataFrame([(1, "b", "x"), (2, "a", None), (3, "b", "y")], "id long, c string, d string")
    out = {r.id: (r.c_vector, r.d_vector) for r in ft.one_hot_columns(df).collect()}
    assert out == {1: ([0.0, 1.0], [1.0, 0.0]), 2: ([1.0, 0.0], [0.0, 0.0]), 3: ([0.0, 1.0], [0.0, 1.0])}
    only_c = ft.one_hot_columns(df, ["c"])
    assert only_c.columns == ["id", "d", "c_vector"]
    labels = [r.label for r in ft.category_labels(df, "c").orderBy("_idx").collect()]
    assert labels == ["c=a", "c=b"]

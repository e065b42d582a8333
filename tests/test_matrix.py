"""Purchase matrix, summaries and dense codes."""

import pytest

from basketflow.functions.ranking import dense_codes, running_positions
from basketflow.operators.matrix import pivot_client_product, user_item_matrix


def test_duplicate_pair_is_summed(spark):
    rows = spark.createDataFrame([(1, 10, 2.0), (1, 10, 3.0), (2, 10, -1.0)],
                                 "client_id long, product_id long, quantity double")
    got = {(r.client_id, r.product_id): (r.rating, r.n_lines) for r in user_item_matrix(rows).collect()}
    assert got == {(1, 10): (5.0, 2), (2, 10): (-1.0, 1)}


def test_pivot_has_a_place_for_every_product(spark):
    rows = spark.createDataFrame([(1, 10, 5.0), (1, 40, 2.0), (2, 20, -1.0), (3, 30, 4.0)],
                                 "client_id long, product_id long, rating double")
    whole = {r.client_id: r.quantities for r in pivot_client_product(rows, spark).collect()}
    assert whole == {1: [5.0, 0.0, 0.0, 2.0], 2: [0.0, -1.0, 0.0, 0.0], 3: [0.0, 0.0, 4.0, 0.0]}
    cut = {(r.client_id, r.first_code): r.quantities for r in pivot_client_product(rows, spark, width=3).collect()}
    assert cut == {(c, i): q[i:i + 3] for c, q in whole.items() for i in (0, 3)}
    assert pivot_client_product(rows.limit(0), spark).count() == 0


def test_pivot_rows_without_purchases_look_nothing_up(spark, capsys):
    rows = spark.createDataFrame([(1, 10, 5.0)], "client_id long, product_id long, rating double")
    pivot_client_product(rows, spark).explain()
    assert "isnull(cells" in (plan := capsys.readouterr().out) and "THEN array_repeat(0.0" in plan


def test_dense_codes_unsorted_ids(spark):
    ids = spark.createDataFrame([(30,), (10,), (20,), (10,), (None,)], "id long")
    got = {r.id: r.code for r in dense_codes(ids, spark, "id").collect()}
    assert got == {10: 0, 20: 1, 30: 2}


def test_running_positions_match_a_sort(spark):
    rows = [(k % 3, float((k * 7919) % 101), 1 + k % 4) for k in range(500)]
    df = spark.createDataFrame(rows, "key int, value double, w int").dropDuplicates(["key", "value"])
    got = running_positions(df.repartition(7), spark, ["key"], ["value"], weight="w").collect()
    local = sorted((r.key, r.value, r.w) for r in df.collect())
    expect, before, last = {}, 0, None
    for key, value, w in local:
        before = 0 if key != last else before
        expect[(key, value)] = before
        before += w
        last = key
    assert {(r.key, r.value): r._before for r in got} == expect

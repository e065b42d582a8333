"""Merging delivered values, processor nodes and model-node modes."""

import datetime as dt
import json

from pyspark.sql import functions as F

from basketflow.operators.merging import merge_inputs
from basketflow.operators.ml_nodes import model_node
from basketflow.operators.processors import run_processor
from basketflow.plans import workflows as wf
from basketflow.sources.tables import SCHEMAS, read_table


def test_merge_rules(spark, sf001):
    defs = spark.createDataFrame([(
        1, "w", None,
        [("a", "src", "f", []), ("b", "src", "f", []), ("t", "sink", "g", [])],
        [("a", "out", "t", "d"), ("b", "out", "t", "d"), ("a", "out", "t", "l"), ("b", "out", "t", "l"),
         ("a", "out", "t", "s"), ("b", "out", "t", "s"), ("a", "out", "t", "f")],
        [], None)], SCHEMAS["workflow_definitions"])
    catalog = spark.createDataFrame([
        ("src", "f", [], [("out", ["dict"])], []),
        ("sink", "g", [("d", ["dict"], None, None), ("l", ["list"], None, None),
                       ("s", ["set"], None, None), ("f", ["Any"], None, "first")], [], [])],
        SCHEMAS["node_catalog"])
    t = dt.datetime(2024, 1, 1)
    # Made-up results of two completed nodes.
    events = spark.createDataFrame([
        (1, "x", 1, "a", "completed", t, t, None, '{"out": {"k": 1, "j": 1}}'),
        (2, "x", 1, "b", "completed", t + dt.timedelta(seconds=1), t, None, '{"out": {"k": 2}}'),
    ], SCHEMAS["execution_events"])
    got = {r.input: (r.rule, r.n_values, r.value) for r in merge_inputs(defs, catalog, events).collect()}
    assert got["d"][0] == "update" and json.loads(got["d"][2]) == {"k": 2, "j": 1}
    assert got["l"][0] == "append" and json.loads(got["l"][2]) == [{"k": 1, "j": 1}, {"k": 2}]
    assert got["s"][0] == "union"
    assert got["f"] == ("first", 1, '{"k":1,"j":1}')
    assert merge_inputs(read_table(spark, sf001, "workflow_definitions"),
                        read_table(spark, sf001, "node_catalog"),
                        read_table(spark, sf001, "execution_events")).count() >= 0


def test_processor_operations(spark):
    a = spark.createDataFrame([(1, 2.0), (2, 5.0), (2, 1.0)], "k long, v double")
    b = spark.createDataFrame([(2, "two")], "k long, name string")
    assert run_processor(spark, "filter", {"condition": "v > 1.5"}, {"a": a}).count() == 2
    assert run_processor(spark, "transform", {"expressions": ["k", "v * 2 AS w"]}, {"a": a}).columns == ["k", "w"]
    assert run_processor(spark, "join", {"on": ["k"]}, {"a": a, "b": b}).count() == 2
    agg = run_processor(spark, "aggregate", {"keys": ["k"], "aggregations": ["sum(v) AS s"]}, {"a": a})
    assert {r.k: r.s for r in agg.collect()} == {1: 2.0, 2: 6.0}
    sql = run_processor(spark, "sql", {"query": "SELECT count(*) AS n FROM {a} JOIN {b} USING (k)"},
                        {"a": a, "b": b})
    assert sql.first().n == 2


def test_model_node_modes(spark, sf001):
    df = spark.createDataFrame([(i, float(i % 5), float(i % 3), float(i % 2)) for i in range(60)],
                               "id long, x double, y double, label double")
    for mode in ("regression", "classification", "clustering"):
        out = model_node(df, mode, ["x", "y"], label="label", params={"k": 3, "iterations": 5})
        assert out.count() == 60 and out.where(F.col("prediction").isNull()).count() == 0
    assert wf.processor_nodes(spark, sf001).count() > 0

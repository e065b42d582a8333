"""Processor nodes of a workflow: filter, transform, join, aggregate and SQL.

Each node takes its input tables (by input name) and a small configuration and
returns one table.  Expressions are Spark SQL text, so every node stays a
declarative DataFrame step that Catalyst optimises together with its inputs.

Configurations:
  filter     {"condition": "<boolean expression>"}
  transform  {"expressions": ["<expr> AS <name>", ...]}
  join       {"on": ["<column>", ...], "how": "inner|left|right|full|left_semi|left_anti"}
  aggregate  {"keys": ["<column>", ...], "aggregations": ["<agg expr> AS <name>", ...]}
  sql        {"query": "<SELECT over the input names>"}
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OPERATIONS = ("filter", "transform", "join", "aggregate", "sql")


def run_processor(spark: SparkSession, operation: str, config: dict,
                  inputs: dict[str, DataFrame]) -> DataFrame:
    """Run one processor node over its named inputs."""
    if operation not in OPERATIONS:
        raise ValueError(f"unknown processor operation '{operation}'; known: {list(OPERATIONS)}")
    first = next(iter(inputs.values()))
    if operation == "filter":
        return first.where(F.expr(config["condition"]))
    if operation == "transform":
        return first.selectExpr(*config["expressions"])
    if operation == "join":
        left, right = list(inputs.values())[:2]
        return left.join(right, on=list(config["on"]), how=config.get("how", "inner"))
    if operation == "aggregate":
        return first.groupBy(*config.get("keys", [])).agg(*[F.expr(e) for e in config["aggregations"]])
    # sql: inputs are visible under their names for this statement only.
    suffix = uuid.uuid4().hex[:8]
    query = config["query"]
    for name, df in inputs.items():
        view = f"{name}_{suffix}"
        df.createOrReplaceTempView(view)
        query = query.replace("{" + name + "}", view)
    try:
        return spark.sql(query)
    finally:
        for name in inputs:
            spark.catalog.dropTempView(f"{name}_{suffix}")


def run_chain(spark: SparkSession, steps: list[tuple[str, str, dict, list[str]]],
              tables: dict[str, DataFrame]) -> DataFrame:
    """Run processor nodes in order; each step is (output name, operation,
    config, input names) and may read the outputs of earlier steps."""
    known = dict(tables)
    out = None
    for name, operation, config, input_names in steps:
        out = run_processor(spark, operation, config, {n: known[n] for n in input_names})
        known[name] = out
    return out

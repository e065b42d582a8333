"""Merging the values that several edges deliver to one node input during a run.

A completed node event may carry a small JSON result.  An edge delivers, to
its target input, the value its source port produced in that execution: the
result's field named like the source port when the result is an object
holding that field, else the whole result text.  Values reaching one input
are taken in edge definition order and merged by the input's declared rule,
or by the rule of its declared type:

* update - JSON objects merged key by key, a later edge wins (non-objects ignored)
* append / extend - lists concatenated, other values appended as one element
* union - like append, each distinct value once, in first-seen order
* first / last - the first / last delivered value

Grouping is per (execution, target node, input); a group holds at most the
edges of one definition, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.joins import broadcast_if_small
from basketflow.operators.graphs import edge_entries, merge_rule, node_types
from basketflow.operators.status import distinct_events


def quoted(text: Column) -> Column:
    """A text as a JSON string."""
    return F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", "")


def json_text(text: Column, value: Column) -> Column:
    """JSON text of a parsed ``value`` whose content is ``text``: only strings need quotes."""
    return F.coalesce(F.when(F.schema_of_variant(value) == "STRING", quoted(text)).otherwise(text), F.lit("null"))


def elements(value: Column) -> Column:
    """JSON texts of a list's elements; anything else is one element."""
    whole = F.when(F.try_parse_json(value).isNull(), quoted(value)).otherwise(value)
    return F.when(value.rlike(r"^\s*\["), F.zip_with(
        F.from_json(value, "array<string>"), F.from_json(value, "array<variant>"), json_text)).otherwise(F.array(whole))


def delivered_values(defs: DataFrame, events: DataFrame) -> DataFrame:
    """(execution_id, workflow_id, to_node, to_input, position, value) per edge
    whose source node completed with a result in the execution."""
    done = (distinct_events(events)
            .where((F.col("status") == "completed") & F.col("node_id").isNotNull()
                   & F.col("result").isNotNull())
            .groupBy("execution_id", "workflow_id", "node_id")
            .agg(F.max_by("result", F.struct("ts", "event_id")).alias("result")))
    edges = edge_entries(defs).withColumnRenamed("from_node", "node_id")
    joined = done.join(edges, ["workflow_id", "node_id"])
    field = F.from_json("result", "map<string,string>")[F.col("from_output")]
    typed = F.from_json("result", "map<string,variant>")[F.col("from_output")]
    field = F.when(field.isNotNull(), json_text(field, typed))
    return joined.select("execution_id", "workflow_id", "to_node", "to_input", "position",
                         F.coalesce(field, F.col("result")).alias("value")).where(F.col("value").isNotNull())


def merge_inputs(defs: DataFrame, catalog: DataFrame, events: DataFrame) -> DataFrame:
    """(execution_id, workflow_id, node_id, input, rule, n_values, value) per input
    that received at least one value; ``value`` is JSON text."""
    ports = broadcast_if_small(
        catalog.select("type", F.explode("inputs").alias("i"))
        .select("type", F.col("i.id").alias("to_input"), merge_rule(F.col("i.types"), F.col("i.merge")).alias("rule")))
    types = node_types(defs).withColumnRenamed("node_id", "to_node")
    vals = (delivered_values(defs, events).join(types, ["workflow_id", "to_node"], "left")
            .join(ports, ["type", "to_input"], "left")
            .withColumn("rule", F.coalesce("rule", F.lit("last"))))
    key = ["execution_id", "workflow_id", "to_node", "to_input", "rule"]
    ordered = F.array_sort(F.collect_list(F.struct("position", "value")))
    grouped = vals.groupBy(*key).agg(ordered.alias("vals"), F.count(F.lit(1)).alias("n_values"))
    values = F.transform("vals", lambda x: x["value"])
    pieces = F.flatten(F.transform("vals", lambda x: elements(x["value"])))

    def json_list(parts: Column) -> Column:
        return F.concat(F.lit("["), F.array_join(parts, ","), F.lit("]"))

    rule = F.col("rule")
    merged = (F.when(F.col("n_values") == 1, F.element_at(values, 1))
              .when(rule == "first", F.element_at(values, 1))
              .when(rule.isin("append", "extend"), json_list(pieces))
              .when(rule == "union", json_list(F.array_distinct(pieces)))
              .when(rule == "update", F.lit("{}"))
              .otherwise(F.element_at(values, -1)))
    simple = grouped.select(*key, "n_values", merged.alias("value"))
    # update: explode object entries, later edge wins per key, rebuild the object.
    upd = (grouped.where((F.col("rule") == "update") & (F.col("n_values") > 1))
           .select(*key, "n_values", F.posexplode("vals").alias("_p", "v"))
           .select(*key, "n_values", "_p", F.explode(F.from_json("v.value", "map<string,string>")).alias("k", "val"),
                   F.from_json("v.value", "map<string,variant>").alias("typed"))
           .withColumn("val", json_text(F.col("val"), F.col("typed")[F.col("k")]))
           .groupBy(*key, "n_values", "k").agg(F.max_by("val", "_p").alias("val"))
           .groupBy(*key, "n_values")
           .agg(F.concat(F.lit("{"), F.array_join(F.transform(
               F.array_sort(F.collect_list(F.struct("k", "val"))),
               lambda e: F.concat(quoted(e["k"]), F.lit(":"), e["val"])), ","), F.lit("}")).alias("value")))
    out = (simple.join(upd.select(*key, F.col("value").alias("_u")), key, "left")
           .select(*key, "n_values", F.coalesce("_u", "value").alias("value")))
    return out.select("execution_id", "workflow_id", F.col("to_node").alias("node_id"),
                      F.col("to_input").alias("input"), "rule", "n_values", "value")

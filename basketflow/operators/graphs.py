"""Checks over stored workflow definitions (node graphs), as table operators.

A definition is one row holding its node list and edge list.  Most checks
flatten the lists (``posexplode`` keeps the definition order as ``position``)
and join them with the node catalogue and the port-compatibility table, both
small fixed tables broadcast after a size check.

Cycle membership and execution levels need a graph walk.  A definition's
graph is already held whole in one row, so the walk runs per row inside
``mapInPandas`` on the rows' own partitions: no shuffle, linear in the size of
each definition, and spread over as many tasks as there are input splits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions.joins import broadcast_if_small

# Connection limits of an input port by declared type, when the catalogue gives none.
PORT_LIMITS = {"list": 100, "tuple": 100, "set": 100, "dict": 20}
DEFAULT_PORT_LIMIT = 1
# Merge rule of an input port by declared type, when the catalogue gives none
# (checked in this order; any other type keeps the last value).
MERGE_BY_TYPE = [("dict", "update"), ("list", "append"), ("tuple", "extend"), ("set", "union")]
# Unicode white space (Java regex property), plus the ASCII separators 0x1C-0x1F.
BLANK_PATTERN = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]*$"


def node_entries(defs: DataFrame) -> DataFrame:
    """One row per element of ``nodes``: (workflow_id, position, node_id, type,
    processing_function, fields)."""
    return (defs.select("workflow_id", F.posexplode("nodes").alias("position", "n"))
            .select("workflow_id", F.col("position").cast("int"), F.col("n.id").alias("node_id"),
                    F.col("n.type").alias("type"), F.col("n.processing_function").alias("processing_function"),
                    F.col("n.fields").alias("fields")))


def edge_entries(defs: DataFrame) -> DataFrame:
    """One row per element of ``connections``, repeated edges kept."""
    return (defs.select("workflow_id", F.posexplode("connections").alias("position", "e"))
            .select("workflow_id", F.col("position").cast("int"), "e.from_node", "e.from_output",
                    "e.to_node", "e.to_input"))


def node_ids(defs: DataFrame) -> DataFrame:
    """Distinct (workflow_id, node_id) of every definition."""
    return node_entries(defs).select("workflow_id", "node_id").distinct()


def node_types(defs: DataFrame) -> DataFrame:
    """(workflow_id, node_id, type): the type of a node id's first entry."""
    return (node_entries(defs).groupBy("workflow_id", "node_id")
            .agg(F.min_by("type", "position").alias("type")))


def flatten_definitions(defs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Node table and edge table of the stored definitions."""
    nodes = node_entries(defs).select(
        "workflow_id", "position", "node_id", "type", "processing_function",
        F.coalesce(F.size("fields"), F.lit(0)).cast("int").alias("n_fields"))
    return nodes, edge_entries(defs)


def unknown_node_types(defs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Node entries whose type is not catalogued, or whose function is missing or
    not the catalogue's."""
    cat = broadcast_if_small(catalog.select("type", F.col("processing_function").alias("_cat_fn")))
    rows = node_entries(defs).join(cat, "type", "left").withColumn("_known", F.col("_cat_fn").isNotNull())
    problem = (F.when(~F.col("_known"), F.lit("unknown_type"))
               .when(F.col("processing_function").isNull()
                     | (F.col("processing_function") != F.col("_cat_fn")), F.lit("bad_function")))
    return (rows.select("workflow_id", "position", "node_id", "type", "processing_function",
                        problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def _with_end_flags(defs: DataFrame) -> DataFrame:
    edges = edge_entries(defs)
    ids = node_ids(defs)
    src = ids.select("workflow_id", F.col("node_id").alias("from_node"), F.lit(True).alias("_src"))
    dst = ids.select("workflow_id", F.col("node_id").alias("to_node"), F.lit(True).alias("_dst"))
    return (edges.join(src, ["workflow_id", "from_node"], "left")
            .join(dst, ["workflow_id", "to_node"], "left"))


def dangling_edges(defs: DataFrame) -> DataFrame:
    """Edge entries whose source or target is not a node of the definition; an
    edge missing both ends gives a row for each."""
    flagged = _with_end_flags(defs)
    missing = F.explode(F.array_compact(F.array(
        F.when(F.col("_src").isNull(), F.lit("source")),
        F.when(F.col("_dst").isNull(), F.lit("target")))))
    return flagged.select("workflow_id", "position", "from_node", "to_node", missing.alias("missing"))


def valid_edges(defs: DataFrame) -> DataFrame:
    """Edge entries whose two ends are nodes of the definition."""
    return (_with_end_flags(defs).where(F.col("_src") & F.col("_dst"))
            .select("workflow_id", "position", "from_node", "from_output", "to_node", "to_input"))


def self_loops(defs: DataFrame) -> DataFrame:
    """Distinct self-loop edges with the number of their entries."""
    return (edge_entries(defs).where(F.col("from_node") == F.col("to_node"))
            .groupBy("workflow_id", F.col("from_node").alias("node_id"), "from_output", "to_input")
            .agg(F.count(F.lit(1)).alias("n")))


# -- graph walk per definition ------------------------------------------------

_WALK_SCHEMA = T.StructType([
    T.StructField("workflow_id", T.LongType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("on_cycle", T.BooleanType()),
    T.StructField("level", T.IntegerType()),
])


def _walk(nodes: list, edges: list) -> list[tuple]:
    """(node, position, on_cycle, level) for one graph; level only when acyclic."""
    first: dict[str, int] = {}
    for pos, n in enumerate(nodes):
        if n is not None and n not in first:
            first[n] = pos
    succ: dict[str, list[str]] = {n: [] for n in first}
    for e in edges:
        succ[e["from_node"]].append(e["to_node"])
    # Tarjan's strongly connected components, iterative.
    index, low, stack, on_stack, comp = {}, {}, [], set(), {}
    counter = 0
    for root in first:
        if root in index:
            continue
        work = [(root, 0)]
        while work:
            v, i = work.pop()
            if i == 0:
                index[v] = low[v] = counter
                counter += 1
                stack.append(v)
                on_stack.add(v)
            recurse = False
            nxt = succ[v]
            while i < len(nxt):
                w = nxt[i]
                i += 1
                if w not in index:
                    work.append((v, i))
                    work.append((w, 0))
                    recurse = True
                    break
                if w in on_stack:
                    low[v] = min(low[v], index[w])
            if recurse:
                continue
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on_stack.discard(w)
                    members.append(w)
                    if w == v:
                        break
                for w in members:
                    comp[w] = len(members)
            if work:
                parent = work[-1][0]
                low[parent] = min(low[parent], low[v])
    cyclic = {v for v in first if comp[v] > 1 or v in succ[v]}
    levels: dict[str, int | None] = {v: None for v in first}
    if not cyclic:
        indeg = {v: 0 for v in first}
        for v in first:
            for w in succ[v]:
                indeg[w] += 1
        level = {v: 0 for v in first}
        ready = [v for v in first if indeg[v] == 0]
        while ready:
            v = ready.pop()
            for w in succ[v]:
                level[w] = max(level[w], level[v] + 1)
                indeg[w] -= 1
                if indeg[w] == 0:
                    ready.append(w)
        levels = dict(level)
    return [(v, first[v], v in cyclic, levels[v]) for v in first]


def _walk_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for wid, nodes, edges in zip(pdf["workflow_id"], pdf["ids"], pdf["edges"]):
            for v, pos, cyc, lvl in _walk(list(nodes), list(edges)):
                out.append((wid, v, pos, cyc, lvl))
        yield pd.DataFrame(out, columns=[f.name for f in _WALK_SCHEMA.fields]).astype(
            {"workflow_id": "int64", "position": "int32", "on_cycle": "bool", "level": "Int32"})


def graph_walk(defs: DataFrame) -> DataFrame:
    """Per node of every definition: first position, whether it lies on a directed
    cycle, and its level (longest path from a start node) when the graph is acyclic.

    Only edges whose both ends are nodes count, and repeated edges count once;
    both are decided with higher-order functions on the row itself.
    """
    ids = F.transform("nodes", lambda n: n["id"])
    rows = defs.select("workflow_id", ids.alias("ids"), "connections").select(
        "workflow_id", "ids",
        F.array_distinct(F.transform(
            F.filter("connections", lambda e: F.array_contains(F.col("ids"), e["from_node"])
                     & F.array_contains(F.col("ids"), e["to_node"])),
            lambda e: F.struct(e["from_node"].alias("from_node"), e["to_node"].alias("to_node"))
        )).alias("edges"))
    return rows.mapInPandas(_walk_batches, _WALK_SCHEMA)


def workflow_cycles(defs: DataFrame) -> DataFrame:
    """Every node that a path of one or more edges leads back to."""
    return graph_walk(defs).where("on_cycle").select("workflow_id", "node_id")


def workflow_levels(defs: DataFrame) -> DataFrame:
    """Level and 1-based execution order of every node of the acyclic definitions."""
    walk = graph_walk(defs).where(F.col("level").isNotNull())
    w = Window.partitionBy("workflow_id").orderBy("level", "position")
    return walk.select("workflow_id", "node_id", "position", "level",
                       F.row_number().over(w).cast("int").alias("order"))


# -- catalogue checks -----------------------------------------------------------

def _catalog_inputs(catalog: DataFrame) -> DataFrame:
    return (catalog.select("type", F.explode("inputs").alias("i"))
            .select("type", F.col("i.id").alias("input"), F.col("i.types").alias("in_types"),
                    F.col("i.connection_count").alias("connection_count"),
                    F.col("i.merge").alias("merge")))


def _catalog_outputs(catalog: DataFrame) -> DataFrame:
    return (catalog.select("type", F.explode("outputs").alias("o"))
            .select("type", F.col("o.id").alias("output"), F.col("o.types").alias("out_types")))


def port_limit(types: Column) -> Column:
    """Largest connection limit over a port's declared types."""
    per_type = F.transform(types, lambda t: F.coalesce(
        F.create_map(*[x for k, v in PORT_LIMITS.items() for x in (F.lit(k), F.lit(v))])[t],
        F.lit(DEFAULT_PORT_LIMIT)))
    return F.coalesce(F.array_max(per_type), F.lit(DEFAULT_PORT_LIMIT))


def merge_rule(types: Column, declared: Column) -> Column:
    """The declared merge rule of a port, else the rule of its declared types."""
    rule = F.lit("last")
    for t, r in reversed(MERGE_BY_TYPE):
        rule = F.when(F.array_contains(types, F.lit(t)), F.lit(r)).otherwise(rule)
    return F.coalesce(declared, rule)


def fan_in_excess(defs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Input ports receiving more edge entries than their limit."""
    ports = broadcast_if_small(_catalog_inputs(catalog))
    edges = edge_entries(defs).join(
        node_types(defs).select("workflow_id", F.col("node_id").alias("to_node"), "type"),
        ["workflow_id", "to_node"])
    counted = (edges.groupBy("workflow_id", "to_node", "to_input", "type")
               .agg(F.count(F.lit(1)).alias("n")))
    limit = F.coalesce(F.col("connection_count"), port_limit(F.col("in_types"))).cast("int")
    return (counted.join(ports, (counted.type == ports.type) & (counted.to_input == ports.input))
            .select("workflow_id", F.col("to_node").alias("node_id"), F.col("to_input").alias("input"),
                    "n", limit.alias("limit"))
            .where(F.col("n") > F.col("limit")))


def port_type_mismatch(defs: DataFrame, catalog: DataFrame, compat: DataFrame) -> DataFrame:
    """Edges between catalogued nodes whose ports are unknown or whose types
    cannot feed each other (equal, target accepts Any, or a compatible pair)."""
    types = node_types(defs)
    outs = broadcast_if_small(_catalog_outputs(catalog))
    ins = broadcast_if_small(_catalog_inputs(catalog))
    edges = (edge_entries(defs)
             .join(types.select("workflow_id", F.col("node_id").alias("from_node"),
                                F.col("type").alias("_ft")), ["workflow_id", "from_node"])
             .join(types.select("workflow_id", F.col("node_id").alias("to_node"),
                                F.col("type").alias("_tt")), ["workflow_id", "to_node"]))
    known = broadcast_if_small(catalog.select("type"))
    edges = (edges.join(known.withColumnRenamed("type", "_ft"), "_ft", "left_semi")
             .join(known.withColumnRenamed("type", "_tt"), "_tt", "left_semi"))
    edges = (edges.join(outs, (edges._ft == outs.type) & (edges.from_output == outs.output), "left")
             .drop("type")
             .join(ins, (edges._tt == ins.type) & (edges.to_input == ins.input), "left"))
    pairs = compat.groupBy("from_type").agg(F.collect_set("to_type").alias("_to"))
    table = pairs.agg(F.map_from_entries(F.collect_list(F.struct("from_type", "_to"))).alias("_compat"))
    edges = edges.crossJoin(F.broadcast(table))
    s, t = F.col("out_types"), F.col("in_types")
    ok = (F.arrays_overlap(s, t) | F.array_contains(t, F.lit("Any"))
          | F.exists(s, lambda x: F.arrays_overlap(
              F.coalesce(F.col("_compat")[x], F.array().cast("array<string>")), t)))
    reason = (F.when(F.col("output").isNull() | F.col("input").isNull(), F.lit("unknown_port"))
              .when(~F.coalesce(ok, F.lit(False)), F.lit("incompatible")))
    return (edges.select("workflow_id", "from_node", "from_output", "to_node", "to_input",
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


def required_fields_blank(defs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Required catalogue fields that a node lacks or leaves empty or blank; the
    last entry of a repeated key counts."""
    req = broadcast_if_small(
        catalog.select("type", F.explode("fields").alias("f"))
        .where(F.col("f.required")).select("type", F.col("f.id").alias("field")))
    nodes = node_entries(defs).join(req, "type")
    hits = F.filter("fields", lambda kv: kv["key"] == F.col("field"))
    last = F.element_at(hits, -1)
    problem = (F.when(F.coalesce(F.size(hits), F.lit(0)) == 0, F.lit("missing"))
               .when(last["value"].isNull() | last["value"].rlike(BLANK_PATTERN), F.lit("blank")))
    return (nodes.select("workflow_id", "position", "node_id", "field", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def input_sources(defs: DataFrame) -> DataFrame:
    """Per node entry and input name, where the value comes from: an edge from a
    node of the definition, else the node's fields, else the run's initial data."""
    nodes = node_entries(defs)
    conn = (valid_edges(defs).select("workflow_id", F.col("to_node").alias("node_id"),
                                     F.col("to_input").alias("input")).distinct()
            .join(nodes.select("workflow_id", "node_id", "position"), ["workflow_id", "node_id"])
            .select("workflow_id", "position", "node_id", "input",
                    F.lit("connection").alias("source"), F.lit(None).cast("string").alias("value"),
                    F.lit(0).alias("_p"), F.lit(0).alias("_i")))
    fields = (nodes.select("workflow_id", "position", "node_id",
                           F.posexplode("fields").alias("_i", "kv"))
              .select("workflow_id", "position", "node_id", F.col("kv.key").alias("input"),
                      F.lit("field").alias("source"), F.col("kv.value").alias("value"),
                      F.lit(1).alias("_p"), "_i"))
    init = (defs.select("workflow_id", F.posexplode("initial_data").alias("_i", "kv"))
            .join(nodes.select("workflow_id", "position", "node_id"), "workflow_id")
            .select("workflow_id", "position", "node_id", F.col("kv.key").alias("input"),
                    F.lit("initial").alias("source"), F.col("kv.value").alias("value"),
                    F.lit(2).alias("_p"), "_i"))
    allrows = conn.unionByName(fields).unionByName(init)
    # Lowest source rank wins; within a source the last entry of a key wins.
    best = F.min_by(F.struct("source", "value"), F.struct("_p", -F.col("_i")))
    return (allrows.groupBy("workflow_id", "position", "node_id", "input").agg(best.alias("b"))
            .select("workflow_id", "position", "node_id", "input", "b.source", "b.value"))


def validate_workflows(defs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every problem of every definition: (workflow_id, problem, subject)."""
    unknown = unknown_node_types(defs, catalog).select(
        "workflow_id", "problem", F.col("node_id").alias("subject"))
    arrow = F.concat(F.coalesce("from_node", F.lit("")), F.lit("->"), F.coalesce("to_node", F.lit("")))
    dangling = dangling_edges(defs).select(
        "workflow_id", F.concat(F.lit("missing_"), F.col("missing")).alias("problem"),
        arrow.alias("subject"))
    loops = self_loops(defs).select("workflow_id", F.lit("self_loop").alias("problem"),
                                    F.col("node_id").alias("subject"))
    cycles = workflow_cycles(defs).select("workflow_id", F.lit("cycle").alias("problem"),
                                          F.col("node_id").alias("subject"))
    return unknown.unionByName(dangling).unionByName(loops).unionByName(cycles).distinct()


def workflow_validity(defs: DataFrame, problems: DataFrame) -> DataFrame:
    """(workflow_id, valid, n_problems) for every stored definition."""
    counts = problems.groupBy("workflow_id").agg(F.count(F.lit(1)).alias("n_problems"))
    return (defs.select("workflow_id").join(counts, "workflow_id", "left")
            .select("workflow_id", F.col("n_problems").isNull().alias("valid"),
                    F.coalesce("n_problems", F.lit(0)).alias("n_problems")))


# The batch functions above run in Python workers; shipping this module's
# functions by value lets executors run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

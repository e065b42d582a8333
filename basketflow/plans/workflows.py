"""Jobs over stored workflow definitions and their execution status events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import graphs as gr
from basketflow.operators import merging as merge
from basketflow.operators import status as st
from basketflow.operators.processors import run_chain
from basketflow.sources.tables import read_table
from basketflow.sources.warehouse import result_path


def _defs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workflow_definitions")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "node_catalog")


def load_workflow_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every stored definition into a node table (returned) and an edge
    table, both written to the work folder.  Definitions without a readable list of
    nodes are written beside them, as ``unreadable``."""
    defs = _defs(spark, data_dir)
    nodes, edges = gr.flatten_definitions(defs)
    base = result_path(spark, data_dir, "load_workflow_definitions")
    defs.where("nodes IS NULL").write.mode("overwrite").parquet(f"{base}/unreadable")
    nodes.write.mode("overwrite").parquet(f"{base}/nodes")
    edges.write.mode("overwrite").parquet(f"{base}/edges")
    return spark.read.schema(nodes.schema).parquet(f"{base}/nodes")


def unknown_node_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node entries of unknown kind or with a wrong or missing function."""
    return gr.unknown_node_types(_defs(spark, data_dir), _catalog(spark, data_dir))


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose source or target is not a node of their definition."""
    return gr.dangling_edges(_defs(spark, data_dir))


def self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges from a node to itself, counted."""
    return gr.self_loops(_defs(spark, data_dir))


def workflow_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes lying on a directed cycle."""
    return gr.workflow_cycles(_defs(spark, data_dir))


def workflow_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and execution order of the nodes of acyclic definitions."""
    return gr.workflow_levels(_defs(spark, data_dir))


def fan_in_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input ports receiving more edges than they accept."""
    return gr.fan_in_excess(_defs(spark, data_dir), _catalog(spark, data_dir))


def port_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges between ports of unknown or incompatible types."""
    return gr.port_type_mismatch(_defs(spark, data_dir), _catalog(spark, data_dir),
                                 read_table(spark, data_dir, "port_compat"))


def required_fields_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required node fields that are missing, empty or blank."""
    return gr.required_fields_blank(_defs(spark, data_dir), _catalog(spark, data_dir))


def input_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every node input, whether it comes from an edge, a field or initial data."""
    return gr.input_sources(_defs(spark, data_dir))


def validate_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of every stored definition; the per-workflow valid flag table
    is written to the work folder beside it."""
    defs = _defs(spark, data_dir)
    base = result_path(spark, data_dir, "validate_workflows")
    problems = gr.validate_workflows(defs, _catalog(spark, data_dir))
    problems.write.mode("overwrite").parquet(f"{base}/problems")
    written = spark.read.schema(problems.schema).parquet(f"{base}/problems")
    gr.workflow_validity(defs, written).write.mode("overwrite").parquet(f"{base}/validity")
    return written


def merge_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per execution and node input, the values its edges delivered, merged by the
    input's rule (update, append, extend, union, first, last)."""
    return merge.merge_inputs(_defs(spark, data_dir), _catalog(spark, data_dir),
                              read_table(spark, data_dir, "execution_events"))


# A chain of processor nodes over the flattened definitions: per node kind, how
# many nodes and workflows use it, their mean field count and incoming edges.
NODE_KIND_CHAIN = [
    ("typed", "filter", {"condition": "type IS NOT NULL AND node_id IS NOT NULL"}, ["nodes"]),
    ("slim", "transform", {"expressions": ["workflow_id", "node_id", "type", "n_fields"]}, ["typed"]),
    ("fan_in", "aggregate", {"keys": ["workflow_id", "to_node"],
                             "aggregations": ["count(*) AS n_in"]}, ["edges"]),
    ("fan_in_named", "transform", {"expressions": ["workflow_id", "to_node AS node_id", "n_in"]},
     ["fan_in"]),
    ("joined", "join", {"on": ["workflow_id", "node_id"], "how": "left"}, ["slim", "fan_in_named"]),
    ("per_kind", "sql", {"query": "SELECT type, count(*) AS n_nodes, count(DISTINCT workflow_id) "
                                  "AS n_workflows, avg(n_fields) AS avg_fields, "
                                  "sum(coalesce(n_in, 0)) AS n_edges_in FROM {joined} GROUP BY type"},
     ["joined"]),
]


def processor_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, transform, aggregate, join and SQL processor nodes run as a chain over
    the node and edge tables of the stored definitions."""
    nodes, edges = gr.flatten_definitions(_defs(spark, data_dir))
    return run_chain(spark, NODE_KIND_CHAIN, {"nodes": nodes, "edges": edges})


def execution_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status record per execution from its events."""
    return st.execution_status_rollup(read_table(spark, data_dir, "execution_events"))


def execution_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, failures and run times of each workflow's executions."""
    return st.execution_durations(read_table(spark, data_dir, "execution_events"))


def node_status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status of every node of every execution."""
    return st.node_status_latest(read_table(spark, data_dir, "execution_events"))


def stopped_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes that never ran in stopped or failed executions."""
    nodes = gr.node_ids(_defs(spark, data_dir))
    return st.stopped_nodes(read_table(spark, data_dir, "execution_events"), nodes)


# Reference SQL (DuckDB over the raw tables registered under their names).
_N = """n AS (SELECT workflow_id, unnest(range(len(nodes)))::INTEGER AS position, unnest(nodes) AS u
             FROM workflow_definitions)"""
_E = """e AS (SELECT workflow_id, unnest(range(len(connections)))::INTEGER AS position,
                    unnest(connections) AS c FROM workflow_definitions)"""
_IDS = "ids AS (SELECT DISTINCT workflow_id, u.id AS node_id FROM n)"
_NT = "nt AS (SELECT workflow_id, u.id AS node_id, arg_min(u.type, position) AS type FROM n GROUP BY 1, 2)"
_VE = """ve AS (SELECT DISTINCT e.workflow_id, e.c.from_node AS a, e.c.to_node AS b FROM e
              JOIN ids i1 ON i1.workflow_id = e.workflow_id AND i1.node_id = e.c.from_node
              JOIN ids i2 ON i2.workflow_id = e.workflow_id AND i2.node_id = e.c.to_node)"""
_CI = "ci AS (SELECT type, unnest(inputs) AS i FROM node_catalog)"
_CO = "co AS (SELECT type, unnest(outputs) AS o FROM node_catalog)"

LOAD_WORKFLOW_DEFINITIONS_SQL = f"""
WITH {_N}
SELECT workflow_id, position, u.id AS node_id, u.type AS type,
       u.processing_function AS processing_function, coalesce(len(u.fields), 0)::INTEGER AS n_fields
FROM n
"""
UNKNOWN_NODE_TYPES_SQL = f"""
WITH {_N}
SELECT n.workflow_id, n.position, n.u.id AS node_id, n.u.type AS type,
       n.u.processing_function AS processing_function,
       CASE WHEN c.type IS NULL THEN 'unknown_type' ELSE 'bad_function' END AS problem
FROM n LEFT JOIN node_catalog c ON c.type = n.u.type
WHERE c.type IS NULL OR n.u.processing_function IS NULL
   OR n.u.processing_function <> c.processing_function
"""
DANGLING_EDGES_SQL = f"""
WITH {_N}, {_E}, {_IDS}
SELECT e.workflow_id, e.position, e.c.from_node AS from_node, e.c.to_node AS to_node, m.missing
FROM e, (VALUES ('source'), ('target')) m(missing)
WHERE (m.missing = 'source' AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.workflow_id = e.workflow_id
                                            AND ids.node_id = e.c.from_node))
   OR (m.missing = 'target' AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.workflow_id = e.workflow_id
                                            AND ids.node_id = e.c.to_node))
"""
SELF_LOOPS_SQL = f"""
WITH {_E}
SELECT workflow_id, c.from_node AS node_id, c.from_output AS from_output, c.to_input AS to_input,
       count(*) AS n
FROM e WHERE c.from_node = c.to_node GROUP BY 1, 2, 3, 4
"""
WORKFLOW_CYCLES_SQL = f"""
WITH RECURSIVE {_N}, {_E}, {_IDS}, {_VE},
reach(workflow_id, a, b) AS (
  SELECT workflow_id, a, b FROM ve
  UNION SELECT r.workflow_id, r.a, ve.b FROM reach r JOIN ve ON ve.workflow_id = r.workflow_id AND ve.a = r.b)
SELECT DISTINCT workflow_id, a AS node_id FROM reach WHERE a = b
"""
WORKFLOW_LEVELS_SQL = f"""
WITH RECURSIVE {_N}, {_E}, {_IDS}, {_VE},
reach(workflow_id, a, b) AS (
  SELECT workflow_id, a, b FROM ve
  UNION SELECT r.workflow_id, r.a, ve.b FROM reach r JOIN ve ON ve.workflow_id = r.workflow_id AND ve.a = r.b),
cyclic AS (SELECT DISTINCT workflow_id FROM reach WHERE a = b),
pos AS (SELECT workflow_id, u.id AS node_id, min(position) AS position FROM n
        WHERE u.id IS NOT NULL AND workflow_id NOT IN (SELECT workflow_id FROM cyclic) GROUP BY 1, 2),
lv(workflow_id, node_id, level) AS (
  SELECT workflow_id, node_id, 0 FROM pos
  WHERE NOT EXISTS (SELECT 1 FROM ve WHERE ve.workflow_id = pos.workflow_id AND ve.b = pos.node_id)
  UNION SELECT lv.workflow_id, ve.b, lv.level + 1 FROM lv
  JOIN ve ON ve.workflow_id = lv.workflow_id AND ve.a = lv.node_id),
best AS (SELECT workflow_id, node_id, max(level) AS level FROM lv GROUP BY 1, 2)
SELECT pos.workflow_id, pos.node_id, pos.position, best.level::INTEGER AS level,
       (row_number() OVER (PARTITION BY pos.workflow_id ORDER BY best.level, pos.position))::INTEGER AS "order"
FROM pos JOIN best USING (workflow_id, node_id)
"""
FAN_IN_EXCESS_SQL = f"""
WITH {_N}, {_E}, {_NT}, {_CI},
cnt AS (SELECT e.workflow_id, e.c.to_node AS node_id, e.c.to_input AS input, nt.type, count(*) AS n
        FROM e JOIN nt ON nt.workflow_id = e.workflow_id AND nt.node_id = e.c.to_node GROUP BY 1, 2, 3, 4),
x AS (SELECT cnt.workflow_id, cnt.node_id, cnt.input, cnt.n,
             coalesce(ci.i.connection_count,
                      list_max(list_transform(ci.i.types, lambda t: CASE WHEN t IN ('list', 'tuple', 'set')
                               THEN 100 WHEN t = 'dict' THEN 20 ELSE 1 END)), 1)::INTEGER AS "limit"
      FROM cnt JOIN ci ON ci.type = cnt.type AND ci.i.id = cnt.input)
SELECT * FROM x WHERE n > "limit"
"""
PORT_TYPE_MISMATCH_SQL = f"""
WITH {_N}, {_E}, {_NT}, {_CI}, {_CO},
ed AS (SELECT e.workflow_id, e.c.from_node AS from_node, e.c.from_output AS from_output,
              e.c.to_node AS to_node, e.c.to_input AS to_input, f.type AS ft, t.type AS tt
       FROM e JOIN nt f ON f.workflow_id = e.workflow_id AND f.node_id = e.c.from_node
       JOIN nt t ON t.workflow_id = e.workflow_id AND t.node_id = e.c.to_node
       WHERE f.type IN (SELECT type FROM node_catalog) AND t.type IN (SELECT type FROM node_catalog)),
x AS (SELECT ed.*, co.o.types AS s, ci.i.types AS t FROM ed
      LEFT JOIN co ON co.type = ed.ft AND co.o.id = ed.from_output
      LEFT JOIN ci ON ci.type = ed.tt AND ci.i.id = ed.to_input)
SELECT DISTINCT workflow_id, from_node, from_output, to_node, to_input,
       CASE WHEN s IS NULL OR t IS NULL THEN 'unknown_port' ELSE 'incompatible' END AS reason
FROM x
WHERE s IS NULL OR t IS NULL OR NOT (
  len(list_intersect(s, t)) > 0 OR list_contains(t, 'Any')
  OR EXISTS (SELECT 1 FROM port_compat pc WHERE list_contains(s, pc.from_type)
             AND list_contains(t, pc.to_type)))
"""
REQUIRED_FIELDS_BLANK_SQL = f"""
WITH {_N},
req AS (SELECT type, f.id AS field FROM (SELECT type, unnest(fields) AS f FROM node_catalog) WHERE f.required),
x AS (SELECT n.workflow_id, n.position, n.u.id AS node_id, req.field,
             list_filter(n.u.fields, lambda kv: kv.key = req.field) AS hits
      FROM n JOIN req ON req.type = n.u.type)
SELECT workflow_id, position, node_id, field,
       CASE WHEN coalesce(len(hits), 0) = 0 THEN 'missing' ELSE 'blank' END AS problem
FROM x
WHERE coalesce(len(hits), 0) = 0 OR hits[-1].value IS NULL
   OR regexp_full_match(hits[-1].value, '[\\t\\n\\x{{0B}}\\f\\r\\x{{1C}}-\\x{{1F}}\\x{{85}}\\pZ]*')
"""
INPUT_SOURCES_SQL = f"""
WITH {_N}, {_E}, {_IDS},
conn AS (SELECT DISTINCT e.workflow_id, e.c.to_node AS node_id, e.c.to_input AS input FROM e
         WHERE EXISTS (SELECT 1 FROM ids WHERE ids.workflow_id = e.workflow_id AND ids.node_id = e.c.from_node)),
fl AS (SELECT workflow_id, position, u.id AS node_id, unnest(range(len(u.fields))) AS i,
              unnest(u.fields) AS kv FROM n),
init AS (SELECT workflow_id, unnest(range(len(initial_data))) AS i, unnest(initial_data) AS kv
         FROM workflow_definitions),
allrows AS (
  SELECT n.workflow_id, n.position, n.u.id AS node_id, conn.input, 'connection' AS source,
         NULL::VARCHAR AS value, 0 AS p, 0 AS i
  FROM n JOIN conn ON conn.workflow_id = n.workflow_id AND conn.node_id = n.u.id
  UNION ALL SELECT workflow_id, position, node_id, kv.key, 'field', kv.value, 1, i FROM fl
  UNION ALL SELECT n.workflow_id, n.position, n.u.id, init.kv.key, 'initial', init.kv.value, 2, init.i
  FROM n JOIN init ON init.workflow_id = n.workflow_id)
SELECT workflow_id, position, node_id, input, source, value FROM (
  SELECT *, row_number() OVER (PARTITION BY workflow_id, position, input ORDER BY p, i DESC) AS k
  FROM allrows) WHERE k = 1
"""
VALIDATE_WORKFLOWS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT workflow_id, problem, node_id AS subject FROM ({UNKNOWN_NODE_TYPES_SQL})
  UNION ALL SELECT workflow_id, 'missing_' || missing,
                   coalesce(from_node, '') || '->' || coalesce(to_node, '') FROM ({DANGLING_EDGES_SQL})
  UNION ALL SELECT workflow_id, 'self_loop', node_id FROM ({SELF_LOOPS_SQL})
  UNION ALL SELECT workflow_id, 'cycle', node_id FROM ({WORKFLOW_CYCLES_SQL})
)
"""
EXECUTION_STATUS_ROLLUP_SQL = st.EXECUTION_STATUS_ROLLUP_SQL
EXECUTION_DURATIONS_SQL = st.EXECUTION_DURATIONS_SQL
NODE_STATUS_LATEST_SQL = st.NODE_STATUS_LATEST_SQL
STOPPED_NODES_SQL = st.STOPPED_NODES_SQL.format(rollup=st.EXECUTION_STATUS_ROLLUP_SQL)
PROCESSOR_NODES_SQL = f"""
WITH {_N}, {_E},
nodes AS (SELECT workflow_id, u.id AS node_id, u.type AS type, coalesce(len(u.fields), 0) AS n_fields FROM n),
fan_in AS (SELECT workflow_id, c.to_node AS node_id, count(*) AS n_in FROM e GROUP BY 1, 2),
joined AS (SELECT nodes.*, fan_in.n_in FROM nodes LEFT JOIN fan_in USING (workflow_id, node_id)
           WHERE type IS NOT NULL AND node_id IS NOT NULL)
SELECT type, count(*) AS n_nodes, count(DISTINCT workflow_id) AS n_workflows, avg(n_fields) AS avg_fields,
       sum(coalesce(n_in, 0)) AS n_edges_in FROM joined GROUP BY type
"""

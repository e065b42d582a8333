"""Workflow definition checks."""

import pytest
from compare import assert_same, duck

from basketflow.operators import graphs as gr
from basketflow.plans import workflows as wf
from basketflow.sources.tables import SCHEMAS

QUERIES = [
    (wf.load_workflow_definitions, wf.LOAD_WORKFLOW_DEFINITIONS_SQL),
    (wf.unknown_node_types, wf.UNKNOWN_NODE_TYPES_SQL),
    (wf.dangling_edges, wf.DANGLING_EDGES_SQL),
    (wf.self_loops, wf.SELF_LOOPS_SQL),
    (wf.workflow_cycles, wf.WORKFLOW_CYCLES_SQL),
    (wf.workflow_levels, wf.WORKFLOW_LEVELS_SQL),
    (wf.fan_in_excess, wf.FAN_IN_EXCESS_SQL),
    (wf.port_type_mismatch, wf.PORT_TYPE_MISMATCH_SQL),
    (wf.required_fields_blank, wf.REQUIRED_FIELDS_BLANK_SQL),
    (wf.input_sources, wf.INPUT_SOURCES_SQL),
    (wf.validate_workflows, wf.VALIDATE_WORKFLOWS_SQL),
    (wf.processor_nodes, wf.PROCESSOR_NODES_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sql, sf001))


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(sql, odd))


def _defs(spark, graphs):
    rows = []
    for wid, nodes, edges in graphs:
        rows.append((wid, f"w{wid}", None, [(n, "t", "f", []) for n in nodes],
                     [(a, "out", b, "in") for a, b in edges], [], None))
    return spark.createDataFrame(rows, SCHEMAS["workflow_definitions"])


def test_cycles_levels_and_dangling(spark):
    defs = _defs(spark, [
        (1, ["a", "b", "c", "d"], [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")]),
        (2, ["a", "b", "c"], [("a", "b"), ("a", "c"), ("b", "c"), ("a", "c")]),
        (3, ["x"], [("x", "x"), ("x", "ghost"), ("ghost", "phantom")]),
        (4, [], []),
    ])
    cyc = {(r.workflow_id, r.node_id) for r in gr.workflow_cycles(defs).collect()}
    assert cyc == {(1, "a"), (1, "b"), (1, "c"), (3, "x")}
    lv = {(r.workflow_id, r.node_id): (r.level, r.order) for r in gr.workflow_levels(defs).collect()}
    assert lv == {(2, "a"): (0, 1), (2, "b"): (1, 2), (2, "c"): (2, 3)}
    dang = sorted((r.workflow_id, r.position, r.missing) for r in gr.dangling_edges(defs).collect())
    assert dang == [(3, 1, "target"), (3, 2, "source"), (3, 2, "target")]


def test_blank_pattern_covers_unicode_space(spark):
    # Made-up field values for the test: spaces, a tab and a no-break space.
    df = spark.createDataFrame([(" \t ",), ("",), (" x ",)], "v string")
    got = [r.b for r in df.select(df.v.rlike(gr.BLANK_PATTERN).alias("b")).collect()]
    assert got == [True, True, False]

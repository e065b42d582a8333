"""Status of workflow executions, rolled up from their status-change events.

Events arrive out of order and some are re-sent; every roll-up first keeps
one event per event id and then decides by event time ``ts`` alone.  All
roll-ups are grouped aggregations whose per-group state is a handful of
values (latest status, earliest start, ...), so they combine map-side and an
execution with a huge number of events never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tie order of statuses at an equal ts: a later one in the list wins.
RUN_STATUS_ORDER = ["pending", "running", "completed", "failed", "stopped"]
NODE_STATUS_ORDER = ["pending", "running", "completed", "failed", "stopped", "skipped"]
TERMINAL = ["completed", "failed", "stopped"]


def _rank(order: list[str]) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in order]), F.col("status"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (re-sent copies are identical)."""
    return events.dropDuplicates(["event_id"])


def rollup_aggregates(is_run: Column) -> list[Column]:
    """Aggregates of the execution record; shared by the batch and streaming jobs."""
    run_key = F.when(is_run, F.struct(F.col("ts"), _rank(RUN_STATUS_ORDER)))
    failed = F.col("status") == "failed"
    return [
        F.max("workflow_id").alias("workflow_id"),
        F.max_by(F.when(is_run, F.col("status")), run_key).alias("status"),
        F.min(F.when(is_run & (F.col("status") == "running"), F.col("ts"))).alias("started_at"),
        F.max(F.when(is_run & F.col("status").isin(TERMINAL), F.col("ts"))).alias("ended_at"),
        F.max_by(F.when(failed, F.col("error")),
                 F.when(failed, F.struct(F.col("ts"), F.col("event_id")))).alias("error"),
    ]


def execution_status_rollup(events: DataFrame) -> DataFrame:
    """One record per execution: run status by latest run event, start and end
    time, latest error, and the number of nodes that completed."""
    ev = distinct_events(events)
    is_run = F.col("node_id").isNull()
    return (ev.groupBy("execution_id")
            .agg(*rollup_aggregates(is_run),
                 F.count_distinct(F.when(F.col("status") == "completed", F.col("node_id")))
                 .alias("n_nodes_completed"))
            .select("execution_id", "workflow_id", "status", "started_at", "ended_at", "error",
                    "n_nodes_completed"))


def execution_durations(events: DataFrame) -> DataFrame:
    """Per workflow: executions, share failed or stopped, median and 90th-percentile
    run time in seconds (interpolated between the two nearest runs)."""
    runs = execution_status_rollup(events)
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    bad = F.coalesce(F.col("status").isin("failed", "stopped"), F.lit(False)).cast("double")
    return (runs.select("workflow_id", bad.alias("bad"), seconds.alias("s")).groupBy("workflow_id")
            .agg(F.count(F.lit(1)).alias("n_executions"), F.avg("bad").alias("failed_or_stopped_share"),
                 F.percentile("s", [0.5, 0.9]).alias("q"))
            .select("workflow_id", "n_executions", "failed_or_stopped_share",
                    F.get("q", F.lit(0)).alias("median_seconds"), F.get("q", F.lit(1)).alias("p90_seconds")))


def node_status_latest(events: DataFrame) -> DataFrame:
    """Latest status of every node of every execution, its time, and when it first ran."""
    ev = distinct_events(events).where(F.col("node_id").isNotNull())
    key = F.struct(F.col("ts"), _rank(NODE_STATUS_ORDER))
    return (ev.groupBy("execution_id", "node_id")
            .agg(F.max_by("status", key).alias("status"), F.max("ts").alias("last_ts"),
                 F.min(F.when(F.col("status") == "running", F.col("ts"))).alias("first_running_ts")))


def stopped_nodes(events: DataFrame, definition_nodes: DataFrame) -> DataFrame:
    """Nodes of stopped or failed executions that have no event: 'skipped' after a
    stop, 'pending' after a failure.  ``definition_nodes`` is (workflow_id, node_id)."""
    runs = (execution_status_rollup(events).where(F.col("status").isin("stopped", "failed"))
            .select("execution_id", "workflow_id", "status"))
    seen = distinct_events(events).where(F.col("node_id").isNotNull()).select(
        "execution_id", "node_id").distinct()
    expected = runs.join(definition_nodes.where(F.col("node_id").isNotNull()).distinct(),
                         "workflow_id")
    return (expected.join(seen, ["execution_id", "node_id"], "left_anti")
            .select("execution_id", "node_id",
                    F.when(F.col("status") == "stopped", F.lit("skipped"))
                    .otherwise(F.lit("pending")).alias("status")))


# Reference SQL (DuckDB over the raw tables registered under their names).
EXECUTION_STATUS_ROLLUP_SQL = """
WITH e AS (SELECT DISTINCT * FROM execution_events),
     r AS (SELECT execution_id, status,
                  row_number() OVER (PARTITION BY execution_id ORDER BY ts DESC,
                    list_position(['pending','running','completed','failed','stopped'], status) DESC) AS k
           FROM e WHERE node_id IS NULL),
     f AS (SELECT execution_id, error,
                  row_number() OVER (PARTITION BY execution_id ORDER BY ts DESC, event_id DESC) AS k
           FROM e WHERE status = 'failed'),
     a AS (SELECT execution_id, max(workflow_id) AS workflow_id,
                  min(CASE WHEN node_id IS NULL AND status = 'running' THEN ts END) AS started_at,
                  max(CASE WHEN node_id IS NULL AND status IN ('completed','failed','stopped') THEN ts END) AS ended_at,
                  count(DISTINCT CASE WHEN status = 'completed' THEN node_id END) AS n_nodes_completed
           FROM e GROUP BY execution_id)
SELECT a.execution_id, a.workflow_id, r.status, a.started_at, a.ended_at, f.error, a.n_nodes_completed
FROM a LEFT JOIN r ON r.execution_id = a.execution_id AND r.k = 1
LEFT JOIN f ON f.execution_id = a.execution_id AND f.k = 1
"""

EXECUTION_DURATIONS_SQL = f"""
WITH runs AS ({EXECUTION_STATUS_ROLLUP_SQL}),
     t AS (SELECT workflow_id, coalesce(status IN ('failed', 'stopped'), false)::int AS bad,
                  (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS s FROM runs)
SELECT workflow_id, count(*) AS n_executions, avg(bad) AS failed_or_stopped_share,
       quantile_cont(s, 0.5) AS median_seconds, quantile_cont(s, 0.9) AS p90_seconds
FROM t GROUP BY workflow_id
"""

NODE_STATUS_LATEST_SQL = """
WITH e AS (SELECT DISTINCT * FROM execution_events WHERE node_id IS NOT NULL),
     r AS (SELECT execution_id, node_id, status, ts,
                  row_number() OVER (PARTITION BY execution_id, node_id ORDER BY ts DESC,
                    list_position(['pending','running','completed','failed','stopped','skipped'], status) DESC) AS k
           FROM e)
SELECT r.execution_id, r.node_id, r.status, r.ts AS last_ts,
       (SELECT min(ts) FROM e x WHERE x.execution_id = r.execution_id AND x.node_id = r.node_id
        AND x.status = 'running') AS first_running_ts
FROM r WHERE k = 1
"""

STOPPED_NODES_SQL = """
WITH roll AS ({rollup}),
     n AS (SELECT DISTINCT d.workflow_id, u.id AS node_id
           FROM workflow_definitions d, unnest(d.nodes) AS t(u) WHERE u.id IS NOT NULL),
     seen AS (SELECT DISTINCT execution_id, node_id FROM execution_events WHERE node_id IS NOT NULL)
SELECT roll.execution_id, n.node_id,
       CASE WHEN roll.status = 'stopped' THEN 'skipped' ELSE 'pending' END AS status
FROM roll JOIN n ON n.workflow_id = roll.workflow_id
WHERE roll.status IN ('stopped', 'failed')
  AND NOT EXISTS (SELECT 1 FROM seen WHERE seen.execution_id = roll.execution_id
                  AND seen.node_id = n.node_id)
"""

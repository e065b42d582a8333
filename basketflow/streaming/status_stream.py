"""Execution status kept current while status events arrive as a stream.

Each micro-batch merges its events into the status table.  Everything that a
record holds (latest run status, earliest start, latest error, completed nodes)
is a maximum, a minimum or a set, so an event that arrives twice changes nothing
and no list of seen events is kept, also across restarts.

An event more than 72 hours behind the latest event time of earlier batches is
late: it goes to the late-events output and is not merged.

The table has two parts.  Of the executions that may still change, each batch
writes a new version, and the latest version counts.  An execution without events
in the last 72 hours is set aside, ended or not, and not written again, so a batch only
rewrites recent executions.  If it goes on after all, its later part is kept by itself
and joined to the earlier one when the table is read.  Every output is partitioned by batch number and a
repeated batch replaces its own partition, so a restart neither loses nor doubles
anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketflow.operators.status import RUN_STATUS_ORDER, TERMINAL
from basketflow.sources.tables import SCHEMAS
from basketflow.streaming.written import read_written, write_batch

LATENESS = "72 hours"
PROGRESS = "max_ts timestamp, batch_id long"
STATE = (
    "execution_id string, workflow_id long, run struct<ts: timestamp, place: int, status: string>, "
    "started_at timestamp, ended_at timestamp, failure struct<ts: timestamp, event_id: long, error: string>, "
    "nodes array<string>, last_ts timestamp, batch_id long, closed boolean")
LATE = T.StructType([*SCHEMAS["execution_events"].fields, T.StructField("batch_id", T.LongType())])


def event_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Status events from Parquet files landing in ``source_dir``, oldest first; a
    batch takes all new files unless ``files_per_batch`` bounds it."""
    reader = spark.readStream.schema(SCHEMAS["execution_events"])
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source_dir)


def event_state(events: DataFrame) -> DataFrame:
    """What each event alone says about its execution."""
    status, is_run = F.col("status"), F.col("node_id").isNull()
    place = F.array_position(F.array(*map(F.lit, RUN_STATUS_ORDER)), status).cast("int")
    return events.select(
        "execution_id", "workflow_id",
        F.when(is_run, F.struct("ts", place.alias("place"), "status")).alias("run"),
        F.when(is_run & (status == "running"), F.col("ts")).alias("started_at"),
        F.when(is_run & status.isin(TERMINAL), F.col("ts")).alias("ended_at"),
        F.when(status == "failed", F.struct("ts", "event_id", "error")).alias("failure"),
        F.array_compact(F.array(F.when(status == "completed", F.col("node_id")))).alias("nodes"),
        F.col("ts").alias("last_ts"))


def merged(states: DataFrame) -> DataFrame:
    """One state per execution from any number of partial ones, in any order."""
    return states.groupBy("execution_id").agg(
        F.max("workflow_id").alias("workflow_id"), F.max("run").alias("run"),
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.max("failure").alias("failure"),
        F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes"), F.max("last_ts").alias("last_ts"))


def _open_states(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Executions that may still change, as the last complete batch (before a given one) left them."""
    done = read_written(spark, f"{out_dir}/progress", PROGRESS)
    last = (done if before is None else done.where(F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]
    return read_written(spark, f"{out_dir}/status", STATE).where(~F.col("closed") & (F.col("batch_id") == F.lit(last)))


def _older(ts: Column, latest: Column) -> Column:
    return F.coalesce(ts < latest - F.expr(f"INTERVAL {LATENESS}"), F.lit(False))


def merge_batch(events: DataFrame, batch_id: int, out_dir: str) -> None:
    """Bring the tables below ``out_dir`` up to date with one micro-batch."""
    spark = events.sparkSession
    seen = read_written(spark, f"{out_dir}/progress", PROGRESS).where(F.col("batch_id") < batch_id).agg(
        F.max("max_ts").alias("_seen"))
    events = events.persist()
    marked = events.crossJoin(F.broadcast(seen))  # one row
    late = _older(F.col("ts"), F.col("_seen"))
    write_batch(marked.where(late).drop("_seen"), f"{out_dir}/late_events", batch_id)
    latest = events.agg(F.max("ts").alias("ts")).crossJoin(seen).select(F.greatest("ts", "_seen").alias("max_ts"))
    states = merged(_open_states(spark, out_dir, batch_id).drop("batch_id", "closed").unionByName(
        event_state(marked.where(~late)))).crossJoin(F.broadcast(latest))
    closed = _older(F.col("last_ts"), F.col("max_ts"))
    write_batch(states.withColumn("closed", closed).drop("max_ts"), f"{out_dir}/status", batch_id, "closed")
    write_batch(latest, f"{out_dir}/progress", batch_id)
    events.unpersist()


def start_status_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = False, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the query that keeps the status table; returns its handle.

    ``available_now`` processes what has landed and stops (catch-up runs);
    otherwise the query keeps running on new files.
    """
    writer = event_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(
        lambda events, batch_id: merge_batch(events, batch_id, out_dir)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """The status table: one record per execution."""
    closed = read_written(spark, f"{out_dir}/status", STATE).where("closed")
    # An execution that went on after it was closed is in both parts.
    states = merged(closed.unionByName(_open_states(spark, out_dir)))
    return states.select("execution_id", "workflow_id", "run.status", "started_at", "ended_at", "failure.error",
                         F.size("nodes").cast("long").alias("n_nodes_completed"))


def late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events that came too late to be merged."""
    return read_written(spark, f"{out_dir}/late_events", LATE)

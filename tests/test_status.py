"""Execution status roll-ups, batch and streaming."""

import datetime as dt
import os

import pytest
from compare import assert_same, duck

from basketflow.operators import status as st
from basketflow.plans import workflows as wf
from basketflow.sources.tables import SCHEMAS
from basketflow.streaming.status_stream import current_status, late_events, merge_batch, start_status_stream

QUERIES = [
    (wf.execution_status_rollup, wf.EXECUTION_STATUS_ROLLUP_SQL),
    (wf.node_status_latest, wf.NODE_STATUS_LATEST_SQL),
    (wf.stopped_nodes, wf.STOPPED_NODES_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sql, sf001))


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(sql, odd))


T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _ev(eid, ex, node, status, minutes, arrive_minutes=None, error=None):
    ts = T0 + dt.timedelta(minutes=minutes)
    rec = T0 + dt.timedelta(minutes=arrive_minutes if arrive_minutes is not None else minutes)
    return (eid, ex, 7, node, status, ts, rec, error, None)


def test_rollup_tie_breaks_and_copies(spark):
    # Made-up events: a run that starts, fails at the same ts as a stop, with a re-sent copy.
    rows = [_ev(1, "e1", None, "running", 0), _ev(2, "e1", "n1", "completed", 5),
            _ev(2, "e1", "n1", "completed", 5), _ev(3, "e1", "n2", "failed", 6, error="boom"),
            _ev(4, "e1", None, "failed", 7, error="run failed"), _ev(5, "e1", None, "stopped", 7)]
    ev = spark.createDataFrame(rows, SCHEMAS["execution_events"])
    r = st.execution_status_rollup(ev).first()
    assert r.status == "stopped" and r.error == "run failed" and r.n_nodes_completed == 1
    assert r.started_at == T0 and r.ended_at == T0 + dt.timedelta(minutes=7)


def test_stream_equals_batch_with_copies_late_event_and_restart(spark, tmp_path):
    # Made-up events in three arrival files; the third repeats an event and
    # brings one event more than 72 hours behind the latest event time seen.
    files = [
        [_ev(1, "a", None, "running", 0), _ev(2, "a", "n1", "running", 1),
         _ev(3, "b", None, "running", 2)],
        [_ev(4, "a", "n1", "completed", 3000), _ev(5, "b", None, "completed", 6000),
         _ev(6, "a", None, "completed", 6001)],
        [_ev(4, "a", "n1", "completed", 3000, arrive_minutes=7000),
         _ev(7, "b", "n9", "completed", 10, arrive_minutes=7000)],
    ]
    landing = tmp_path / "landing"
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    for i, rows in enumerate(files[:2]):
        spark.createDataFrame(rows, SCHEMAS["execution_events"]).coalesce(1).write.parquet(
            str(landing / f"f{i}"))
    start_status_stream(spark, f"{landing}/*", out, ck, available_now=True).awaitTermination()
    spark.createDataFrame(files[2], SCHEMAS["execution_events"]).coalesce(1).write.parquet(
        str(landing / "f2"))
    start_status_stream(spark, f"{landing}/*", out, ck, available_now=True).awaitTermination()
    got = current_status(spark, out)
    on_time = [r for rows in files for r in rows if r[0] != 7]
    expected = st.execution_status_rollup(spark.createDataFrame(on_time, SCHEMAS["execution_events"]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert [r.event_id for r in late_events(spark, out).collect()] == [7]
    assert os.path.isdir(out)


def test_no_event_is_both_counted_and_late(spark, tmp_path):
    # Made-up events: batches far apart, a repeated batch, and a run that goes on after it was closed.
    batches = [[_ev(1, "a", None, "running", 0), _ev(2, "a", None, "completed", 1), _ev(3, "b", None, "running", 2)],
               [_ev(4, "b", "n1", "completed", 9000)],
               [_ev(5, "b", "n2", "completed", 3), _ev(6, "a", "n1", "completed", 8999),
                _ev(7, "b", None, "stopped", 9001)]]
    out = str(tmp_path)
    for number in (0, 1, 1, 2, 2):
        merge_batch(spark.createDataFrame(batches[number], SCHEMAS["execution_events"]), number, out)
    assert [r.event_id for r in late_events(spark, out).collect()] == [5]
    on_time = [e for b in batches for e in b if e[0] != 5]
    expected = st.execution_status_rollup(spark.createDataFrame(on_time, SCHEMAS["execution_events"]))
    assert sorted(map(tuple, current_status(spark, out).collect())) == sorted(map(tuple, expected.collect()))


def test_run_that_never_ends_is_set_aside(spark, tmp_path):
    # Made-up events: "a" never ends and goes on long after it was set aside.
    batches = [[_ev(1, "a", None, "running", 0), _ev(2, "a", "n1", "completed", 1)],
               [_ev(3, "b", None, "running", 9000)], [_ev(4, "b", "n1", "completed", 9001)],
               [_ev(5, "a", "n2", "completed", 9002)], [_ev(6, "c", None, "running", 30000)]]
    out = str(tmp_path)
    for number, rows in enumerate(batches):
        merge_batch(spark.createDataFrame(rows, SCHEMAS["execution_events"]), number, out)
    written = spark.read.parquet(f"{out}/status").where("execution_id = 'a'")
    assert sorted(r.batch_id for r in written.collect()) == [0, 1, 3, 4]
    expected = st.execution_status_rollup(spark.createDataFrame(sum(batches, []), SCHEMAS["execution_events"]))
    assert sorted(map(tuple, current_status(spark, out).collect())) == sorted(map(tuple, expected.collect()))


def test_execution_durations_equal_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(wf.execution_durations(spark, folder), duck(wf.EXECUTION_DURATIONS_SQL, folder))

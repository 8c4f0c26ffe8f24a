"""Driver sessions in stream state, across restarts and with late events.  The events are
made up for the restart test."""

from __future__ import annotations

import time
from datetime import datetime, timedelta

import pytest

from tests.compare import compare, duck
from tiffin.spec import STATUS_EVENTS
from tiffin.streaming import common, sessions
from tiffin.streaming.common import read_table_stream, run_available

START = datetime(2021, 1, 5, 10)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_all_sessions(spark, data, request):
    folder = request.getfixturevalue(data)
    same, message = compare(sessions.driver_session_stream(spark, folder), duck(folder), sessions.DRIVER_SESSION_STREAM_SQL)
    assert same, message


def test_late_events_join_sessions_across_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(common, "COMPACT_EVERY", 2)
    at = lambda minutes: START + timedelta(minutes=minutes)

    def arrive(*events):
        rows = [(i, "order", "PLACED", at(m), at(m), driver, None) for i, driver, m in events]
        spark.createDataFrame(rows, STATUS_EVENTS.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        time.sleep(1.1)  # distinct file times keep the arrival order

    def run():
        query, table = sessions.start_driver_sessions(read_table_stream(spark, f"{scratch}/events", STATUS_EVENTS, 1), f"{scratch}/job")
        run_available(query)
        return sorted((r["driver_id"], r["session_start"], r["session_end"], r["events"]) for r in sessions.current_sessions(spark, table).collect())

    arrive((1, "A", 0), (2, "A", 50), (3, "B", 0), (4, "B", 30), (5, None, 0))
    assert run() == [("A", at(0), at(30), 1), ("A", at(50), at(80), 1), ("B", at(0), at(30), 1), ("B", at(30), at(60), 1)]
    # A late event joins two sessions, another one moves a start back.
    arrive((6, "A", 25))
    arrive((7, "B", -10))
    joined = [("A", at(0), at(80), 3), ("B", at(-10), at(30), 2), ("B", at(30), at(60), 1)]
    assert run() == joined
    assert run() == joined
    # Five days later the sessions are closed: they stay in the table, and too late an event changes nothing.
    arrive((8, "A", 5 * 24 * 60))
    later = sorted([*joined, ("A", at(7200), at(7230), 1)])
    assert run() == later
    arrive((9, "A", 70), (10, "C", 7200))
    assert run() == [*later, ("C", at(7200), at(7230), 1)]
    assert any(name.startswith("upto=") for name in common.storage.committed_children(spark, f"{scratch}/job/table/base", "upto="))
    open_sessions = spark.read.format("statestore").option("stateVarName", "open").load(f"{scratch}/job/checkpoint")
    assert open_sessions.select("key.driver_id").distinct().count() == 2


def test_one_state_value_per_driver(spark, scratch):
    rows = [(i, "order", "PLACED", START + timedelta(hours=i), START, "busy", None) for i in range(30)]
    spark.createDataFrame(rows, STATUS_EVENTS.schema).write.parquet(f"{scratch}/events")
    query, table = sessions.start_driver_sessions(read_table_stream(spark, f"{scratch}/events", STATUS_EVENTS), f"{scratch}/job")
    run_available(query)
    assert sessions.current_sessions(spark, table).count() == 30
    state = spark.read.format("statestore").option("stateVarName", "open").option("batchId", 0).load(f"{scratch}/job/checkpoint")
    assert state.count() == 1

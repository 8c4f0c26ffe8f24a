"""Matching streams of orders and events, also across a restart.  Both are made up for the
restart test."""

from __future__ import annotations

import time
from datetime import datetime, timedelta

import pytest

from tests.compare import compare, duck
from tiffin.spec import ORDER_SOURCE, STATUS_EVENTS
from tiffin.streaming import matching
from tiffin.streaming.common import run_available
from tiffin.streaming.events import event_stream

START = datetime(2021, 1, 5, 10)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_all_orders_with_their_events(spark, data, request):
    folder = request.getfixturevalue(data)
    same, message = compare(matching.order_event_match_stream(spark, folder), duck(folder), matching.ORDER_EVENT_MATCH_STREAM_SQL)
    assert same, message


def test_silent_orders_come_out_while_the_streams_run(spark, scratch):
    at = lambda hours: START + timedelta(hours=hours)

    def arrive(orders, events):
        rows = [(at(h), "COMPLETED", 1, None, key, None, None, None) for key, h in orders]
        spark.createDataFrame(rows, ORDER_SOURCE.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/order_detail.parquet")
        rows = [(i, key, "PLACED", at(h), at(h), None, None) for i, key, h in events]
        spark.createDataFrame(rows, STATUS_EVENTS.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/order_status_events.parquet")
        time.sleep(1.1)  # distinct file times keep the arrival order

    def run():
        streams = lambda: (matching.order_stream(spark, scratch, 1), event_stream(spark, scratch, 1))
        query, table = matching.start_order_events(*streams(), f"{scratch}/job/known")
        run_available(matching.start_silent_orders(*streams(), f"{scratch}/job"))
        run_available(query)
        found = {r["id"]: (r["events"], r["first_event_at"]) for r in matching.matched_orders(table.read(spark)).collect()}
        return sorted(r["id"] for r in matching.silent_orders(spark, f"{scratch}/job").collect()), found

    arrive([("followed", 0), ("silent", 0), ("silent", 0), ("late", 0)], [(1, "followed", 1), (2, "early", 12)])
    arrive([("new", 12)], [(3, "followed", 2), (1, "followed", 1)])
    # All times up to ten hours after the start are past: two orders have no event.
    silent, found = run()
    assert silent == ["late", "silent"]
    assert found == {"followed": (2, at(1)), "silent": (0, None), "late": (0, None), "new": (0, None)}
    # After a restart, a late event and a late order find each other; nothing is reported twice.
    arrive([("early", 11), ("next", 40)], [(4, "late", 2), (5, "new", 16), (6, "next", 40)])
    silent, found = run()
    assert len(silent) == len(set(silent)) and {"late", "silent", "new"} <= set(silent) and "followed" not in silent
    assert found == {"followed": (2, at(1)), "silent": (0, None), "late": (1, at(2)), "new": (0, None), "early": (1, at(12)), "next": (1, at(40))}


def test_state_grows_with_orders_not_events(spark, scratch):
    order = [(START, "COMPLETED", 1, None, "busy", None, None, None)]
    events = [(i, "busy", "PLACED", START + timedelta(minutes=i), START, None, None) for i in range(100)]
    spark.createDataFrame(order, ORDER_SOURCE.schema).write.parquet(f"{scratch}/order_detail.parquet")
    spark.createDataFrame(events, STATUS_EVENTS.schema).write.parquet(f"{scratch}/order_status_events.parquet")
    streams = lambda: (matching.order_stream(spark, scratch), event_stream(spark, scratch))
    silent = matching.start_silent_orders(*streams(), f"{scratch}/job")
    known, table = matching.start_order_events(*streams(), f"{scratch}/job/known")
    run_available(silent)
    run_available(known)
    assert max(sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in silent.recentProgress) == 1
    assert not any(p["stateOperators"] for p in known.recentProgress)
    assert matching.matched_orders(table.read(spark)).first()["events"] == 100

"""Driver sessions kept in the stream's own state.

The state holds the open sessions of each driver, not their events.  A late event
extends a session, opens an earlier one or joins two; a timer releases a session once
the watermark says that no event can reach it any more.  Every change goes to a keyed
table, which so holds the current sessions at any time, open ones included.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tiffin.functions.columns import instant_to_ntz, ntz_to_instant
from tiffin.session import run_folder
from tiffin.streaming.common import KeyedTable, rocksdb_state, run_available
from tiffin.streaming.events import DRIVER_ACTIVITY_SESSIONS_SQL, distinct_event_table_stream, start_keyed_table

GAP_MICROS = 30 * 60 * 1_000_000
#: Events that arrive later than this are left out once their time has passed.
LATEST_ARRIVAL = "48 hours"
#: First and last event of a session in microseconds, and its number of events.
SPAN = ["first", "last", "events"]
SPAN_SCHEMA = "first long, last long, events long"
#: The same of all open sessions of a driver.
OPEN_SCHEMA = "first array<long>, last array<long>, events array<long>"
SESSION_SCHEMA = "driver_id string, session_start timestamp_ntz, session_end timestamp_ntz, events long"

Span = tuple[int, int, int]


def join_spans(spans: list[Span]) -> list[Span]:
    """Join spans of events that are less than the gap apart; returns them in order."""
    joined: list[Span] = []
    for first, last, events in sorted(spans):
        if joined and first - joined[-1][1] < GAP_MICROS:
            start, end, count = joined.pop()
            first, last, events = start, max(end, last), count + events
        joined.append((first, last, events))
    return joined


def _per_minute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One span per driver and minute, so that a busy driver's events don't all travel."""
    for rows in batches:
        minutes = rows.groupby(["driver_id", rows["at"] // 60_000_000])["at"].agg(first="min", last="max", events="size")
        yield minutes.reset_index("driver_id")


class DriverSessions(StatefulProcessor):
    """The open sessions of one driver; brings out each one that changes.

    A session that another one has taken in comes out once more, without events."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # One value for all sessions of a driver is stored much faster than a list of them.
        self.open = handle.getValueState("open", OPEN_SCHEMA)

    def _open_sessions(self) -> list[Span]:
        return list(zip(*(self.open.get() or ())))

    def _keep(self, sessions: list[Span], watermark_millis: int) -> None:
        still_open = [s for s in sessions if s[1] + GAP_MICROS > watermark_millis * 1000]
        if still_open:
            self.open.update(tuple(list(values) for values in zip(*still_open)))
            self.handle.registerTimer((still_open[0][1] + GAP_MICROS) // 1000 + 1)
        else:
            self.open.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = self._open_sessions()
        sessions = before
        for batch in rows:
            sessions = join_spans(sessions + list(batch[SPAN].itertuples(index=False, name=None)))
        self._keep(sessions, timerValues.getCurrentWatermarkInMs())
        starts = {first for first, _, _ in sessions}
        changed = [s for s in sessions if s not in before] + [(first, last, 0) for first, last, _ in before if first not in starts]
        yield pd.DataFrame([(key[0], *s) for s in changed], columns=["driver_id", *SPAN])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._keep(self._open_sessions(), timerValues.getCurrentWatermarkInMs())
        return iter([])

    def close(self) -> None:
        pass


def start_driver_sessions(events: DataFrame, root: str, trigger: dict | None = None) -> tuple[StreamingQuery, KeyedTable]:
    """Start keeping the sessions of a stream of distinct events in a table under ``root``.

    Events without a driver are left out."""
    known = events.where("driver_id is not null").select("driver_id", F.unix_micros(ntz_to_instant("event_time")).alias("at"))
    minutes = known.mapInPandas(_per_minute, f"driver_id string, {SPAN_SCHEMA}")
    changes = (
        minutes.withColumn("happened", F.timestamp_micros("last")).withWatermark("happened", LATEST_ARRIVAL).groupBy("driver_id")
        .transformWithStateInPandas(DriverSessions(), f"driver_id string, {SPAN_SCHEMA}", "Update", "EventTime")
    )
    sessions = changes.select(
        "driver_id", instant_to_ntz(F.timestamp_micros("first")).alias("session_start"),
        instant_to_ntz(F.timestamp_micros(F.col("last") + GAP_MICROS)).alias("session_end"), "events",
    )
    with rocksdb_state(events.sparkSession):
        return start_keyed_table(sessions, ["driver_id", "session_start"], root, trigger)


def current_sessions(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """All sessions so far, open ones included."""
    sessions = table.read(spark)
    return spark.createDataFrame([], SESSION_SCHEMA) if sessions is None else sessions.where("events > 0")


def driver_session_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream over all status events; returns every driver's sessions."""
    root = run_folder(spark, "driver_session_stream")
    query, table = start_driver_sessions(distinct_event_table_stream(spark, source_dir, root, "driver_id is not null"), root)
    run_available(query)
    return current_sessions(spark, table)


DRIVER_SESSION_STREAM_SQL = DRIVER_ACTIVITY_SESSIONS_SQL

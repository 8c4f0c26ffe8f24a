"""Zoneless times must not depend on the session time zone.  The jobs below
re-run under a zone whose clocks jump forward on 2021-03-14 (inside the data's
span) and must still match the expected-result SQL."""

from __future__ import annotations

import pytest

from tests.compare import compare, duck
from tiffin.plans import analytics, warehouse
from tiffin.streaming import events

JOBS = [
    (warehouse.order_detail_build, warehouse.ORDER_DETAIL_BUILD_SQL),
    (analytics.hourly_order_volume, analytics.HOURLY_ORDER_VOLUME_SQL),
    (analytics.user_cohort_retention, analytics.USER_COHORT_RETENTION_SQL),
    (analytics.user_order_gaps, analytics.USER_ORDER_GAPS_SQL),
    (analytics.daily_gap_check, analytics.DAILY_GAP_CHECK_SQL),
    (events.restaurant_hourly_activity, events.RESTAURANT_HOURLY_ACTIVITY_SQL),
    (events.status_counts_by_window, events.STATUS_COUNTS_BY_WINDOW_SQL),
    (events.driver_activity_sessions, events.DRIVER_ACTIVITY_SESSIONS_SQL),
    (events.late_event_report, events.LATE_EVENT_REPORT_SQL),
    (events.delivery_duration_stream, events.DELIVERY_DURATION_STREAM_SQL),
]


@pytest.fixture()
def shifted_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_results_ignore_session_zone(spark, sf001, shifted_zone, job, sql):
    ok, msg = compare(job(spark, sf001), duck(sf001), sql)
    assert ok, msg

"""Forecasts, breaks, competitors, customers and report drift: quality bounds, laws and
plain computations.  Small tables here are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import time
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tiffin.operators.nearest import nearest_of_group
from tiffin.plans import customers, drift, forecast
from tiffin.sources import tables


@pytest.mark.parametrize("data", ["sf0001", "sf001", "odd"])
def test_forecast_beats_the_training_mean(spark, data, request):
    folder = request.getfixturevalue(data)
    got = forecast.order_demand_forecast(spark, folder).collect()
    hours = [forecast.TRAIN_UNTIL + timedelta(hours=h) for h in range(336)]
    expected = defaultdict(float)
    for r in got:
        assert r["expected_orders"] >= 0
        expected[r["hour_start"]] += r["expected_orders"]
    groups = {r["category"] for r in got}
    assert len(got) == len({(r["category"], r["hour_start"]) for r in got}) == len(groups) * 336
    counts = forecast.hourly_orders(tables.orders(spark, folder), tables.restaurants(spark, folder)).collect()
    actual = defaultdict(int)
    for r in counts:
        if r["category"] in groups and r["hour_start"]:
            actual[r["hour_start"]] += r["orders"]
    mean = sum(n for h, n in actual.items() if forecast.TRAIN_FROM <= h < forecast.TRAIN_UNTIL) / 1824
    error = lambda guess: sum((actual[h] - guess(h)) ** 2 for h in hours)
    assert error(lambda h: expected[h]) <= 0.75 * error(lambda h: mean)


def test_forecast_follows_level_and_season(spark):
    until = datetime(2021, 3, 1)
    # Twelve orders an hour around noon, only on weekdays, twice as many in the last weeks.
    rows = [("A", t, 12 * (1 + (until - t < timedelta(days=60))) * 100) for t in (until - timedelta(hours=h) for h in range(1, 24 * 364)) if t.hour == 12 and t.weekday() < 5]
    got = forecast.seasonal_forecast(spark.createDataFrame(rows, "category string, hour_start timestamp_ntz, orders long"), until, 168).collect()
    noon = [r["expected_orders"] for r in got if r["hour_start"].hour == 12 and r["hour_start"].weekday() < 5]
    assert len(got) == 168 and all(2000 < n < 2500 for n in noon)
    assert all(r["expected_orders"] < 1 for r in got if r["hour_start"].hour != 12 or r["hour_start"].weekday() > 4)
    nothing = spark.createDataFrame([], "category string, hour_start timestamp_ntz, orders long")
    assert forecast.seasonal_forecast(nothing, until, 5).count() == 0


def test_pattern_breaks_are_found(spark):
    first, r = date(2021, 1, 1), random.Random(1)
    day = lambda i: first + timedelta(days=i)
    rows = [("constant", day(i), 7) for i in range(90)] + [(None, day(i), 50 + r.randint(-3, 3)) for i in range(90) if i != 60]
    rows += [("sudden", day(i), 500 if i == 40 else 20) for i in range(90)]
    schema = "category string, day date, orders long"
    got = forecast.pattern_breaks(spark.createDataFrame(rows, schema), first, day(89)).collect()
    assert {(r["category"], r["day"], r["orders"]) for r in got} == {(None, day(60), 0), ("sudden", day(40), 500)}
    # Later days change nothing about earlier ones.
    early = forecast.pattern_breaks(spark.createDataFrame([r for r in rows if r[1] <= day(50)], schema), first, day(50)).collect()
    assert set(early) == {r for r in got if r["day"] <= day(50)}


def test_nearest_on_the_whole_globe(spark):
    r = random.Random(2)
    points = [(f"p{i}", r.choice("ab"), math.degrees(math.asin(r.uniform(-1, 1))), r.uniform(-180, 180)) for i in range(60)]
    points += [(f"city{i}", "a", 13.7 + r.gauss(0, 0.01), 100.5 + r.gauss(0, 0.01)) for i in range(80)] + [(f"mall{i:02}", "a", 13.7, 100.5) for i in range(30)]
    points += [("north", "b", 90.0, 10.0), ("north2", "b", 89.99, -170.0), ("east", "b", 0.0, 179.99), ("west", "b", -0.0, -179.99), ("lonely", "c", 1.0, 1.0), ("x", "d", 5.0, 5.0), ("y", "d", -5.0, -175.0)]
    got = defaultdict(list)
    for row in nearest_of_group(spark.createDataFrame(points, "id string, group string, latitude double, longitude double"), 4).orderBy("id", "rank").collect():
        got[row["id"]].append((row["other_id"], row["distance_km"]))

    def km(a, b):
        half = lambda x, y: math.sin(math.radians(y - x) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, half(a[2], b[2]) + math.cos(math.radians(a[2])) * math.cos(math.radians(b[2])) * half(a[3], b[3]))))

    for a in points:
        wanted = sorted((km(a, b), b[0]) for b in points if b[1] == a[1] and b[0] != a[0])[:4]
        assert [i for i, _ in got[a[0]]] == [i for _, i in wanted]
        assert all(abs(d - w) < 1e-6 for (_, d), (w, _) in zip(got[a[0]], wanted))


def test_nearest_in_a_crowded_town(spark):
    # All pairs of 40,000 places would take minutes.
    r = np.random.default_rng(4)
    at = np.column_stack([13.7 + r.uniform(0, 0.01, 40_000), 100.5 + r.uniform(0, 0.01, 40_000)])
    rows = pd.DataFrame({"id": [f"p{i:05}" for i in range(len(at))], "group": "a", "latitude": at[:, 0], "longitude": at[:, 1]})
    began = time.monotonic()
    got = nearest_of_group(spark.createDataFrame(rows), 3).toPandas()
    assert time.monotonic() - began < 60 and len(got) == 3 * len(at)
    found = got.sort_values(["id", "rank"]).groupby("id")["other_id"].agg(list)
    for i in range(0, len(at), 400):
        flat = np.hypot(at[:, 0] - at[i, 0], (at[:, 1] - at[i, 1]) * math.cos(math.radians(at[i, 0])))
        assert set(found[f"p{i:05}"]) == {f"p{j:05}" for j in np.argsort(flat)[1:4]}


def test_active_customers_from_stored_summaries(spark, scratch):
    r = random.Random(3)
    orders = [(f"U{int(r.paretovariate(0.7)) % 40000}", datetime(2021, 1, 1) + timedelta(days=r.randrange(40), hours=3)) for _ in range(60_000)] + [(None, datetime(2021, 1, 1)), ("U1", None)]
    table = spark.createDataFrame(orders, "user_id string, order_created_timestamp timestamp_ntz")
    path = f"{scratch}/daily"
    customers.store_daily_customers(table.where("order_created_timestamp is null or order_created_timestamp < '2021-02-09'"), path)
    before = {r["day"]: bytes(r["customers"]) for r in spark.read.schema(customers.SUMMARY_SCHEMA).parquet(path).collect()}
    # The last day comes later and leaves the other summaries alone.
    customers.store_daily_customers(table.where("order_created_timestamp >= '2021-02-09'"), path)
    after = {r["day"]: bytes(r["customers"]) for r in spark.read.schema(customers.SUMMARY_SCHEMA).parquet(path).collect()}
    assert len(after) == 40 and all(after[day] == summary for day, summary in before.items())
    users = defaultdict(set)
    for user, at in orders:
        if user and at:
            users[at.date()].add(user)
    span = lambda a, b: set().union(*[users[a + timedelta(days=i)] for i in range((b - a).days + 1)])
    ranges = [(date(2021, 1, 10), date(2021, 1, 12)), (date(2021, 1, 21), date(2021, 2, 9)), (date(2020, 1, 1), date(2020, 1, 5)), (date(2021, 1, 1), date(2021, 1, 1))]
    got = {(r["first_day"], r["last_day"]): r for r in customers.active_customers(spark, path, ranges).collect()}
    assert set(got) == set(ranges)
    for first, last in ranges:
        now, earlier = span(first, last), span(first - (last - first) - timedelta(days=1), first - timedelta(days=1))
        assert abs(got[first, last]["active_customers"] - len(now)) <= 0.05 * len(now)
        assert abs(got[first, last]["returning_customers"] - len(now & earlier)) <= 0.05 * len(now | earlier)
    assert customers.active_customers(spark, path).count() == 40


def test_shared_restaurants_against_all_subsets(spark):
    r = random.Random(4)
    tastes = [set(r.sample("abcdefgh", 5)) for _ in range(4)]
    uses = {u: {x for x in r.choice(tastes) if r.random() < 0.8} | {x for x in "abcdefghij" if r.random() < 0.1} for u in range(300)}
    rows = [(str(u), x) for u, items in uses.items() for x in items]
    n = len({u for u, _ in rows})
    got = customers.shared_restaurants(spark.createDataFrame(rows, "user_id string, restaurant_id string"), 10, 0.05).collect()
    wanted = {}
    for size in range(2, 9):
        for items in itertools.combinations("abcdefghij", size):
            count = sum(set(items) <= chosen for chosen in uses.values())
            if count >= max(10, 0.05 * n):
                wanted[items] = (count, count / n / math.prod(sum(x in chosen for chosen in uses.values()) / n for x in items))
    assert {tuple(r["restaurants"]): r["customers"] for r in got} == {k: v[0] for k, v in wanted.items()} and max(map(len, wanted)) > 3
    assert all(math.isclose(r["lift"], wanted[tuple(r["restaurants"])][1], rel_tol=1e-9) for r in got)
    assert customers.shared_restaurants(spark.createDataFrame([], "user_id string, restaurant_id string")).count() == 0


def test_report_drift(spark):
    schema, nan = "report string, group_value string, measure string, value double", float("nan")
    old = [("d", "same", "m", 1.0), ("d", "little", "m", 100.0), ("d", "much", "m", 100.0), ("d", "gone", "m", 1.0), ("d", None, "m", None), ("d", "nan", "m", nan), ("d", "broke", "m", 1.0), ("d", "zero", "m", 0.0)]
    new = [("d", "same", "m", 1.0), ("d", "little", "m", 105.0), ("d", "much", "m", 94.0), ("d", "came", "m", 1.0), ("d", None, "m", None), ("d", "nan", "m", nan), ("d", "broke", "m", nan), ("d", "zero", "m", 0.1)]
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    assert {r["group_value"] for r in drift.report_drift(old, new).where("moved").collect()} == {"much", "gone", "came", "broke", "zero"}
    assert drift.report_drift(old, old).where("moved or moved is null").count() == 0


def test_drift_of_the_reports_after_an_extract(spark, sf0001):
    got = drift.report_drift_check(spark, sf0001).collect()
    assert {(r["report"], r["measure"]) for r in got} == {("discount", "avg_discount"), ("discount", "avg_discount_no_null"), ("cooking", "order_count")}
    assert any(r["previous_value"] != r["current_value"] for r in got if r["report"] == "cooking")
    previous = {r["cooking_bin"]: r["order_count"] for r in drift.reports.orders_by_cooking_bin_report(spark, sf0001).collect()}
    assert {r["group_value"]: r["previous_value"] for r in got if r["report"] == "cooking" and r["previous_value"]} == {k and str(k): v for k, v in previous.items()}

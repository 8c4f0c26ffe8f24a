"""Column functions on hand-made edge rows.  All ids and values below are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from tiffin.functions import (
    cooking_bin,
    day_key,
    fill_missing_zero,
    normalised_status,
    parse_decimal_text,
    parse_float_text,
    parse_int_text,
    parse_timestamp_text,
    to_coordinate,
    to_float32,
)
from tiffin.plans.reports import discount_by_category, orders_by_cooking_bin
from tiffin.plans.warehouse import typed_orders, typed_restaurants, with_cooking_bin, with_discount_no_null

NAN = float("nan")

# Made-up restaurants on every bin edge and gap: (id, category, minutes, expected bin).
EDGE_RESTAURANTS = [
    ("r01", "A", 9.5, None), ("r02", "A", 10.0, 1), ("r03", "A", 40.0, 1), ("r04", "B", 40.5, None),
    ("r05", "B", 41.0, 2), ("r06", "B", 80.0, 2), ("r07", "C", 80.5, None), ("r08", "C", 81.0, 3),
    ("r09", "D", 120.0, 3), ("r10", None, 120.5, 4), ("r11", "D", None, None), ("r12", "D", NAN, 4),
    ("r13", "E", 40.000001, 1), ("r14", "E", -5.0, None),
]

# Made-up orders: (id, timestamp, discount, restaurant_id, expected dt, expected filled discount).
EDGE_ORDERS = [
    ("o1", dt.datetime(2021, 1, 1, 0, 0, 0), 10.0, "r02", "20210101", 10.0),
    ("o2", dt.datetime(2021, 1, 1, 23, 59, 59), None, "r02", "20210101", 0.0),
    ("o3", dt.datetime(2021, 1, 2, 0, 0, 0), 20.0, "r03", "20210102", 20.0),
    ("o4", dt.datetime(2020, 12, 31, 12, 0, 0), 0.0, "r04", "20201231", 0.0),
    ("o5", dt.datetime(2020, 2, 29, 8, 0, 0), 5.0, "r05", "20200229", 5.0),
    ("o6", None, None, "r08", None, 0.0),
    ("o7", dt.datetime(2021, 1, 2, 9, 0, 0), 7.5, "r10", "20210102", 7.5),
    ("o8", dt.datetime(2021, 1, 2, 10, 0, 0), NAN, "r99", "20210102", 0.0),
    ("o9", dt.datetime(2021, 1, 2, 11, 0, 0), 99.0, None, "20210102", 99.0),
]


def _restaurants(spark):
    rows = [(i, f"name {i}", c, m, 13.5, 100.25) for i, c, m, _ in EDGE_RESTAURANTS]
    return spark.createDataFrame(rows, "id string, restaurant_name string, category string, "
                                       "estimated_cooking_time double, latitude double, longitude double")


def _orders(spark):
    rows = [(ts, "COMPLETED", 100, d, i, "D1", "U1", r) for i, ts, d, r, _, _ in EDGE_ORDERS]
    return spark.createDataFrame(rows, "order_created_timestamp timestamp_ntz, status string, price int, "
                                       "discount double, id string, driver_id string, user_id string, restaurant_id string")


def test_cooking_bin_edges(spark):
    got = {r["id"]: r["cooking_bin"] for r in with_cooking_bin(typed_restaurants(_restaurants(spark))).collect()}
    assert got == {i: b for i, _, _, b in EDGE_RESTAURANTS}


def test_day_key_and_fill(spark):
    rows = with_discount_no_null(typed_orders(_orders(spark))).collect()
    got = {r["id"]: (r["dt"], r["discount_no_null"]) for r in rows}
    assert got == {i: (d, f) for i, _, _, _, d, f in EDGE_ORDERS}
    o8 = [r for r in rows if r["id"] == "o8"][0]
    assert math.isnan(o8["discount"])  # the original keeps its NaN


def test_edge_reports(spark):
    orders = with_discount_no_null(typed_orders(_orders(spark)))
    rest = with_cooking_bin(typed_restaurants(_restaurants(spark)))
    disc = {r["category"]: (r["avg_discount"], r["avg_discount_no_null"]) for r in discount_by_category(orders, rest).collect()}
    assert disc == {"A": (15.0, 10.0), "B": (2.5, 2.5), "C": (None, 0.0), None: (7.5, 7.5)}
    cook = {r["cooking_bin"]: r["order_count"] for r in orders_by_cooking_bin(orders, rest).collect()}
    assert cook == {1: 3, 2: 1, 3: 1, 4: 1, None: 1}


def test_repeated_dimension_rows_repeat_pairs(spark):
    orders = with_discount_no_null(typed_orders(_orders(spark)))
    rest = with_cooking_bin(typed_restaurants(_restaurants(spark).unionByName(_restaurants(spark).where("id = 'r02'"))))
    cook = {r["cooking_bin"]: r["order_count"] for r in orders_by_cooking_bin(orders, rest).collect()}
    assert cook[1] == 5  # o1 and o2 pair with both copies of r02


def test_text_casts(spark):
    df = spark.createDataFrame(
        [("12",), (" 12 ",), ("12.7",), ("3000000000",), ("abc",), ("-7",), ("",)], "s string"
    )
    got = [r[0] for r in df.select(parse_int_text("s")).collect()]
    assert got == [12, 12, None, None, None, -7, None]
    dec = spark.createDataFrame([("13.123456785",), ("1.0E-4",), ("1000.0",), ("NaN",), ("-999.99999999",)], "s string")
    got = [r[0] for r in dec.select(parse_decimal_text("s")).collect()]
    assert got == [Decimal("13.12345679"), Decimal("0.00010000"), None, None, Decimal("-999.99999999")]
    fl = spark.createDataFrame([("NaN",), ("1.5e2",), ("44.29",), ("x1",)], "s string")
    got = [r[0] for r in fl.select(parse_float_text("s")).collect()]
    assert math.isnan(got[0]) and got[1] == 150.0 and abs(got[2] - 44.29) < 1e-5 and got[3] is None


def test_timestamp_text(spark):
    df = spark.createDataFrame(
        [("2021-04-01 06:16:02.0",), ("2021-04-01T03:15:01",), ("2021-02-30 00:00:00",), ("2021-04-01 06:16:02",),
         ("2021-04-01 06:16:02.1234567",), ("",), ("2021-04-01",), (" 2021-04-01 06:16:02.123456 ",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_timestamp_text("s")).collect()]
    assert got == [
        dt.datetime(2021, 4, 1, 6, 16, 2), dt.datetime(2021, 4, 1, 3, 15, 1), None, dt.datetime(2021, 4, 1, 6, 16, 2),
        None, None, None, dt.datetime(2021, 4, 1, 6, 16, 2, 123456),
    ]


def test_coordinates_and_float(spark):
    df = spark.createDataFrame([(13.123456785,), (1e-4,), (1000.0,), (NAN,), (None,), (999.999999995,)], "x double")
    got = [r[0] for r in df.select(to_coordinate("x")).collect()]
    assert got == [Decimal("13.12345679"), Decimal("0.00010000"), None, None, None, None]
    f = spark.createDataFrame([(40.000001,)], "x double").select(to_float32("x")).collect()[0][0]
    assert f == 40.0


def test_status_and_fill_helpers(spark):
    df = spark.createDataFrame([(" completed ", None), ("Cancelled ", NAN), (None, 2.5)], "s string, d float")
    rows = df.select(normalised_status("s"), fill_missing_zero("d"), day_key(F.lit(None).cast("timestamp"))).collect()
    assert [r[0] for r in rows] == ["COMPLETED", "CANCELLED", None]
    assert [r[1] for r in rows] == [0.0, 0.0, 2.5]
    assert cooking_bin(F.lit(1.0)) is not None


def test_positional_names_and_constant(spark):
    import pytest

    from tiffin.operators.transforms import constant_column, filter_is_null, rename_positional

    df = spark.createDataFrame([("a", None), ("b", 1.0)], "_c0 string, _c1 double")
    named = rename_positional(df, ["id", "x"])
    assert named.columns == ["id", "x"]
    with pytest.raises(ValueError):
        rename_positional(df, ["id", "x", "extra"])
    assert [r["dt"] for r in constant_column(named, "dt", "latest").collect()] == ["latest", "latest"]
    assert [r["id"] for r in filter_is_null(named, "x").collect()] == ["a"]


def test_command_line_lists_and_runs_jobs(spark, sf0001, scratch, capsys):
    from tiffin.__main__ import main

    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == 80 and any(line.startswith("discount_by_category_report") for line in listed)
    out = f"{scratch}/status_by_day"
    main(["status_by_day", sf0001, "--out", out])
    assert spark.read.parquet(out).columns == ["dt", "status", "order_rows"]

"""Parsing extract lines by the text rules.  Every line below is made up for
the test, including the deliberately broken ones."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from tiffin.plans.extract import parse_order_lines, parse_restaurant_lines
from tiffin.spec import EXTRACT_LINES

ORDER_LINES = [
    (1, "2021-04-01 06:16:02.0,COMPLETED,373,81.82,o1,D1,U1,R0000000001"),
    (2, "2021-04-01T03:15:01,completed , 57 ,NaN,o2,D2,U2,R0000000002 "),
    (3, "2021-02-30 10:00:00,CANCELLED,12.7,1.0E-4,o3,null,U3,R3"),
    (4, ""),
    (5, "2021-04-01 06:16:02,COMPLETED,3000000000,abc,o5,D5,U5,R5"),
    (6, "2021-04-01 06:16:02.1234567,COMPLETED,5,1,o6,D6,U6,R6"),
    (7, ",COMPLETED,5,1,o7,D7,U7,R7"),
    (8, "null,null,null,null,null,null,null,null"),
    (9, "2021-04-01 23:59:59,COMPLETED,+7,-2.5e1,o9,D9,U9,R9,extra"),
]
RESTAURANT_LINES = [
    (20, "R1,Name, with comma,PIZZA,30.0,13.5,100.5"),
    (21, "R2,Line\nBreak,SUSHI,40.5,13.123456785,1000.0"),
    (22, "R3, Spaced ,null,NaN,1.0E-4,-999.999999995"),
    (23, "R4,Plain,GRILL, 12 ,13.000000001,100.123456789"),
]


def _lines(spark):
    rows = [(i, "order_detail", "order_detail/part-m-00000", i, text) for i, text in ORDER_LINES]
    rows += [(i, "restaurant_detail", "restaurant_detail/part-m-00000", i, text) for i, text in RESTAURANT_LINES]
    return spark.createDataFrame(rows, EXTRACT_LINES.schema)


def test_order_lines(spark):
    good, bad = parse_order_lines(_lines(spark))
    rows = {r["line_id"]: r for r in good.collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6, 7, 8]
    assert sorted(r["line_id"] for r in bad.collect()) == [4, 9]
    assert rows[1]["order_created_timestamp"] == dt.datetime(2021, 4, 1, 6, 16, 2) and rows[1]["dt"] == "20210401"
    assert rows[2]["order_created_timestamp"] == dt.datetime(2021, 4, 1, 3, 15, 1)
    assert rows[2]["status"] == "completed " and rows[2]["price"] == 57 and math.isnan(rows[2]["discount"])
    assert rows[2]["restaurant_id"] == "R0000000002 "  # text fields keep their spaces
    assert rows[3]["order_created_timestamp"] is None and rows[3]["dt"] is None
    assert rows[3]["price"] is None and abs(rows[3]["discount"] - 1e-4) < 1e-9 and rows[3]["driver_id"] is None
    assert rows[5]["price"] is None and rows[5]["discount"] is None
    assert rows[6]["order_created_timestamp"] is None and rows[7]["order_created_timestamp"] is None
    assert all(rows[8][c] is None for c in rows[8].asDict() if c != "line_id")


def test_restaurant_lines(spark):
    good, bad = parse_restaurant_lines(_lines(spark))
    rows = {r["line_id"]: r for r in good.collect()}
    assert sorted(rows) == [21, 22, 23] and [r["line_id"] for r in bad.collect()] == [20]
    assert rows[21]["restaurant_name"] == "Line\nBreak"
    assert rows[21]["latitude"] == Decimal("13.12345679") and rows[21]["longitude"] is None
    assert rows[22]["restaurant_name"] == " Spaced " and rows[22]["category"] is None
    assert math.isnan(rows[22]["estimated_cooking_time"])
    assert rows[22]["latitude"] == Decimal("0.00010000") and rows[22]["longitude"] is None
    assert rows[23]["estimated_cooking_time"] == 12.0
    assert rows[23]["latitude"] == Decimal("13.00000000") and rows[23]["longitude"] == Decimal("100.12345679")
    assert {r["dt"] for r in rows.values()} == {"latest"}

"""Physical plans: pruned columns, pushed filters, pruned partitions, a
partial top-k before the shuffle and no Python in the report plans."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from tiffin.plans import analytics, warehouse
from tiffin.plans.reports import discount_by_category, orders_by_cooking_bin
from tiffin.sources import files
from tiffin.spec import ORDER_DETAIL


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_scans_are_pruned_and_jvm_only(spark, sf001):
    orders = warehouse.order_detail_new_frame(spark, sf001)
    rest = warehouse.restaurant_detail_new_frame(spark, sf001)
    for df in (discount_by_category(orders, rest), orders_by_cooking_bin(orders, rest)):
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
        assert all("price" not in s and "user_id" not in s and "restaurant_name" not in s for s in schemas), schemas
        assert "IsNotNull(restaurant_id)" in text


def test_null_filter_reaches_scan(spark, sf001):
    assert "PushedFilters: [IsNull(discount)]" in plan(warehouse.null_discount_orders(spark, sf001))


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(analytics.top_restaurants_per_category(spark, sf001))


def test_day_filter_prunes_partitions(spark, sf0001, scratch):
    out = f"{scratch}/order_detail"
    files.parquet_daily_write(warehouse.order_detail_frame(spark, sf0001), out)
    df = files.parquet_partitioned_scan(spark, out, ORDER_DETAIL).where(F.col("dt") == "20210115")
    text = plan(df)
    assert re.search(r"PartitionFilters: \[.*dt.*20210115", text), text

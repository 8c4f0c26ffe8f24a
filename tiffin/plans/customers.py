"""Customers over time, and the restaurants that they share."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import run_folder, shared_root
from tiffin.sources import tables

#: The binary logarithm of a sketch's size: its counts err by less than 1% mostly.
SKETCH_SIZE = 14
RANGE_DAYS = 28
SUMMARY_SCHEMA = "customers binary, day date"

LEAST_CUSTOMERS = 10
LEAST_SHARE = 0.001


def store_daily_customers(orders: DataFrame, path: str) -> None:
    """Store one summary of its distinct customers for each day in ``orders``.

    Days that ``orders`` lacks keep their summaries.  A summary is a sketch of fixed size."""
    known = orders.where("user_id is not null and order_created_timestamp is not null")
    daily = known.groupBy(F.to_date("order_created_timestamp").alias("day")).agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("customers"))
    daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def active_customers(spark: SparkSession, path: str, ranges: Iterable[tuple[date, date]] | None = None) -> DataFrame:
    """Distinct and returning customers in ranges of days, from the stored summaries only.

    ``ranges`` are pairs of first and last day, both included; by default the 28 days up to every
    day between the first and last stored one.  ``returning_customers`` also ordered in the
    equally long range just before."""
    daily = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    if ranges is None:
        until = daily.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("last_day"))
        wanted = until.select(F.date_sub("last_day", RANGE_DAYS - 1).alias("first_day"), "last_day")
    else:
        wanted = spark.createDataFrame(list(ranges), "first_day date, last_day date").distinct()
    length = F.datediff("last_day", "first_day") + 1
    days = wanted.select("first_day", "last_day", F.explode(F.sequence(F.date_sub("first_day", length), F.col("last_day"))).alias("day"))
    now = F.col("day") >= F.col("first_day")
    merged = days.join(daily, "day", "left").groupBy("first_day", "last_day").agg(
        F.theta_union_agg(F.when(now, F.col("customers")), SKETCH_SIZE).alias("now"),
        F.theta_union_agg(F.when(~now, F.col("customers")), SKETCH_SIZE).alias("before"),
    )
    return merged.select(
        "first_day", "last_day", F.theta_sketch_estimate("now").alias("active_customers"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("returning_customers"),
    )


def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct and returning customers of the 28 days up to each day."""
    path = f"{run_folder(spark, 'rolling_active_customers')}/daily_customers"
    store_daily_customers(tables.orders(spark, source_dir), path)
    return active_customers(spark, path)


def shared_restaurants(uses: DataFrame, least_customers: int = LEAST_CUSTOMERS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Sets of two or more restaurants that many customers use all of.

    ``uses`` has distinct pairs of ``user_id`` and ``restaurant_id``.  A set needs at least
    ``least_customers`` and ``least_share`` of all customers.  ``lift`` says how many times more
    customers it has than if they chose restaurants independently."""
    shared_root(uses.sparkSession)
    n = uses.select("user_id").distinct().count()
    least = max(least_customers, -(-n * round(least_share * 10**9) // 10**9))
    # No set has more customers than one of its restaurants, or than a smaller set within
    # it, so only frequent restaurants, and then only frequent sets, are built upon.
    popular = uses.groupBy("restaurant_id").agg(F.count("*").alias("own")).where(F.col("own") >= least).checkpoint()
    uses = uses.join(popular, "restaurant_id", "left_semi").select("user_id", F.col("restaurant_id").alias("last")).checkpoint()
    first = uses.select("user_id", F.col("last").alias("first"))
    pairs = first.join(uses, "user_id").where("first < last")
    together = pairs.groupBy("first", "last").agg(F.count("*").alias("customers")).where(F.col("customers") >= least).checkpoint()
    sets = together.select(F.array("first", "last").alias("restaurants"), "customers")
    members = pairs.join(together, ["first", "last"], "left_semi").select("user_id", F.array("first", "last").alias("restaurants"), "last").checkpoint()
    while not members.isEmpty():
        # A set grows by a restaurant that is frequent together with its last one.
        grown = members.withColumnRenamed("last", "first").join(together.select("first", "last"), "first").join(uses, ["user_id", "last"])
        grown = grown.select("user_id", F.concat("restaurants", F.array("last")).alias("restaurants"), "last").checkpoint()
        larger = grown.groupBy("restaurants").agg(F.count("*").alias("customers")).where(F.col("customers") >= least).checkpoint()
        sets, members = sets.union(larger), grown.join(larger, "restaurants", "left_semi").checkpoint()
    shares = sets.select("*", F.explode("restaurants").alias("restaurant_id")).join(popular, "restaurant_id")
    independent = F.aggregate(F.array_sort(F.collect_list(F.col("own") / n)), F.lit(1.0), lambda a, b: a * b)
    return shares.groupBy("restaurants", "customers").agg((F.col("customers") / n / independent).alias("lift"))


def restaurants_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants that at least 10 customers, and one in 1,000, order from."""
    orders = tables.orders(spark, source_dir).where("user_id is not null and restaurant_id is not null")
    return shared_restaurants(orders.select("user_id", "restaurant_id").distinct())

"""Orders per restaurant category over time: forecasts, and days that break the pattern."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.columns import hour_start
from tiffin.operators.joins import distinct_by_key, fact_dimension_join, null_safe_join
from tiffin.plans.history import ORDER_RESTAURANT_AS_OF_SQL, order_restaurant_as_of
from tiffin.sources import tables

TRAIN_FROM, TRAIN_UNTIL = datetime(2021, 1, 1), datetime(2021, 3, 18)
FORECAST_HOURS = 14 * 24
#: After so many days, a day counts half for the level of orders.
HALF_LIFE_DAYS = 28
#: A category's own daily and weekly pattern counts as much as that of all categories
#: once it has this many orders per hour of the day or day of the week.
PATTERN_ORDERS = 50

USUAL_DAYS = 28
MOST_DEVIATIONS = 6.0


def _pattern(counts: DataFrame, period: Column, length: int) -> DataFrame:
    """The share of each category's orders in each ``period``, a number from 0 below
    ``length``.  Categories with few orders lean on the pattern of all."""
    counts = counts.groupBy("category", period.alias("period")).agg(F.sum("orders").alias("orders"))
    both = Window.partitionBy("period")
    share = F.sum("orders").over(both) / F.sum("orders").over(Window.partitionBy(F.lit(0)))
    everywhere = counts.withColumn("share", share).groupBy("period").agg(F.first("share").alias("share"))
    own = counts.groupBy("category").agg(F.sum("orders").alias("total"), F.map_from_entries(F.collect_list(F.struct("period", "orders"))).alias("by_period"))
    periods = F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("period")
    prior = PATTERN_ORDERS * length
    return own.select("category", "total", "by_period", periods).join(everywhere, "period", "left").select(
        "category", "period",
        ((F.coalesce(F.try_element_at("by_period", "period"), F.lit(0)) + prior * F.coalesce("share", F.lit(0.0))) / (F.col("total") + prior)).alias("share"),
    )


def seasonal_forecast(counts: DataFrame, until: datetime, hours: int) -> DataFrame:
    """Forecast the ``hours`` from ``until`` on for every category.

    ``counts`` has the ``orders`` of each ``category`` and ``hour_start`` before ``until``; hours
    without orders may be missing.  The forecast is the category's recent level times the
    usual shares of the day of the week and the hour of the day.  Returns ``category``,
    ``hour_start`` and ``expected_orders``.
    """
    first = counts.agg(F.min("hour_start")).first()[0] or until
    days = max(1, -(-(until - first) // timedelta(days=1)))
    weight = lambda age: F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)
    age = F.floor(F.timestamp_diff("HOUR", F.col("hour_start"), F.lit(until)) / 24)
    # Days without orders count for the level, too, so its weights are those of the calendar.
    weights = sum(0.5 ** (day / HALF_LIFE_DAYS) for day in range(days))
    level = counts.groupBy("category").agg((F.sum(F.col("orders") * weight(age)) / weights).alias("level"))
    by_hour = _pattern(counts, F.hour("hour_start"), 24).withColumnRenamed("share", "hour_share")
    by_day = _pattern(counts, F.weekday("hour_start"), 7).withColumnRenamed("share", "day_share")
    ahead = F.explode(F.sequence(F.lit(until), F.lit(until + timedelta(hours=hours - 1)), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    wanted = level.select("category", "level", ahead)
    found = null_safe_join(wanted.withColumn("period", F.hour("hour_start")), by_hour, ["category", "period"])
    found = null_safe_join(found.withColumn("period", F.weekday("hour_start")), by_day, ["category", "period"])
    return found.select("category", "hour_start", (F.col("level") * F.col("hour_share") * F.col("day_share") * 7).alias("expected_orders"))


def hourly_orders(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Distinct order ids per restaurant category and hour."""
    placed = orders.select("restaurant_id", "id", hour_start("order_created_timestamp").alias("hour_start")).distinct()
    known = fact_dimension_join(placed, distinct_by_key(restaurants.select(F.col("id").alias("key"), "category"), "key"), "restaurant_id", "key")
    return known.select("category", "hour_start", "id").distinct().groupBy("category", "hour_start").agg(F.count("*").alias("orders"))


def order_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected orders per category and hour for the two weeks after the training time."""
    placed = F.col("order_created_timestamp")
    orders = tables.orders(spark, source_dir).where((placed >= F.lit(TRAIN_FROM)) & (placed < F.lit(TRAIN_UNTIL)))
    counts = hourly_orders(orders, tables.restaurants(spark, source_dir)).cache()
    return seasonal_forecast(counts, TRAIN_UNTIL, FORECAST_HOURS)


def _median(values: Column) -> Column:
    """The mean of the middle two of an even number of values."""
    half = USUAL_DAYS // 2
    return F.transform(F.array(F.array_sort(values)), lambda v: (v[half - 1] + v[half]) / 2.0)[0]


def pattern_breaks(daily: DataFrame, first_day: object, last_day: object, most_deviations: float = MOST_DEVIATIONS) -> DataFrame:
    """Days on which a category's orders are far from those of the 28 days before.

    ``daily`` has the ``orders`` of each ``category`` and ``day``; other days of the period have
    none.  Medians make the usual number and its deviation robust: single odd days
    before don't hide or cause a break."""
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    calendar = null_safe_join(daily.select("category").distinct().select("category", days), daily, ["category", "day"], "left")
    # A category has one row per day of the calendar, whatever its orders are.
    before = Window.partitionBy("category").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    known = calendar.withColumn("orders", F.coalesce("orders", F.lit(0))).withColumn("before", F.collect_list("orders").over(before))
    known = known.where(F.size("before") == USUAL_DAYS).withColumn("usual_orders", _median(F.col("before")))
    known = known.withColumn("usual_deviation", _median(F.transform("before", lambda n: F.abs(n - F.col("usual_orders")))))
    apart = F.abs(F.col("orders") - F.col("usual_orders")) > most_deviations * F.greatest("usual_deviation", F.lit(1.0))
    return known.where(apart).select("category", "day", "orders", "usual_orders", "usual_deviation")


def category_order_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaks in the daily orders per category, as the restaurants were when ordered from."""
    matched = order_restaurant_as_of(spark, source_dir).where("matched")
    daily = matched.select("category", F.to_date("order_created_timestamp").alias("day"), "id").distinct()
    daily = daily.groupBy("category", "day").agg(F.count("id").alias("orders")).cache()
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    return pattern_breaks(daily, first, last) if first else pattern_breaks(daily, TRAIN_UNTIL.date(), TRAIN_UNTIL.date())


CATEGORY_ORDER_BREAKS_SQL = f"""
WITH m AS (SELECT category, CAST(order_created_timestamp AS DATE) AS day, id FROM ({ORDER_RESTAURANT_AS_OF_SQL}) WHERE matched),
     c AS (SELECT category, unnest(generate_series((SELECT min(day) FROM m), (SELECT max(day) FROM m), INTERVAL 1 DAY))::DATE AS day
           FROM (SELECT DISTINCT category FROM m)),
     n AS (SELECT c.category, c.day, count(DISTINCT id) AS orders
           FROM c LEFT JOIN m ON c.category IS NOT DISTINCT FROM m.category AND c.day = m.day GROUP BY ALL),
     u AS (SELECT a.category, a.day, a.orders, median(b.orders) AS usual_orders, list(b.orders) AS before
           FROM n a JOIN n b ON a.category IS NOT DISTINCT FROM b.category AND b.day BETWEEN a.day - 28 AND a.day - 1
           GROUP BY ALL HAVING count(*) = 28),
     d AS (SELECT category, day, orders, usual_orders,
                  list_aggregate([abs(x - usual_orders) FOR x IN before], 'median') AS usual_deviation FROM u)
SELECT category, day, orders, usual_orders, usual_deviation FROM d
WHERE abs(orders - usual_orders) > 6 * greatest(usual_deviation, 1)
"""

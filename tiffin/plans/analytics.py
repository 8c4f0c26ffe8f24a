"""Order analytics: per-category, per-day, per-restaurant and per-customer
statistics.

Category statistics follow one pattern.  Orders are aggregated map-side per
``restaurant_id`` (plus the statistic's own group keys) before they meet the
restaurants, so the join input is one row per restaurant key and group: a
restaurant with a third of all orders costs one row per group, not a third of
the join.  The restaurant side is de-duplicated by id (rows sharing an id are
copies) and the planner picks broadcast or sort-merge from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions import cooking_bin, day_key, normalised_status, to_coordinate, to_float32
from tiffin.functions.columns import hour_of, week_monday
from tiffin.operators.joins import distinct_by_key, fact_dimension_join
from tiffin.operators.ordered import with_previous
from tiffin.operators.percentiles import approx_percentiles, exact_percentiles
from tiffin.operators.sampling import bernoulli_sample
from tiffin.operators.sketches import approx_distinct, heavy_hitters
from tiffin.sources import tables

COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"


def _distinct_restaurants(spark: SparkSession, source_dir: str, *cols: str) -> DataFrame:
    """One row per restaurant id with the requested columns."""
    r = tables.restaurants(spark, source_dir).select("id", "category", "estimated_cooking_time")
    r = distinct_by_key(r, "id")
    r = r.withColumn("cooking_bin", cooking_bin(to_float32("estimated_cooking_time")))
    return r.select("id", *cols)


def _matched(per_key: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Join per-restaurant aggregates to restaurants (exact id match)."""
    return fact_dimension_join(per_key, restaurants, "restaurant_id", "id")


def _keyed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.orders(spark, source_dir).where(F.col("restaurant_id").isNotNull())


def _valid_discount() -> F.Column:
    return F.col("discount").isNotNull() & ~F.isnan("discount")


# ------------------------------------------------------ category statistics
def discount_by_category_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average discount per category and order day: over present discounts,
    and with missing (NULL or NaN) discounts taken as zero."""
    valid = _valid_discount()
    per_key = (
        _keyed_orders(spark, source_dir)
        .groupBy("restaurant_id", day_key("order_created_timestamp").alias("dt"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(valid, F.col("discount"))).alias("s"),
            F.count_if(valid).alias("nv"),
        )
    )
    joined = _matched(per_key, _distinct_restaurants(spark, source_dir, "category"))
    return joined.groupBy("category", "dt").agg(
        F.sum("n").cast("bigint").alias("order_rows"),
        F.try_divide(F.sum("s"), F.sum("nv")).alias("avg_discount"),
        F.try_divide(F.coalesce(F.sum("s"), F.lit(0.0)), F.sum("n")).alias("avg_discount_filled"),
    )


def null_discount_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of matched orders with a NULL discount per category."""
    per_key = _keyed_orders(spark, source_dir).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("discount").isNull()).alias("nn")
    )
    joined = _matched(per_key, _distinct_restaurants(spark, source_dir, "category"))
    return joined.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("order_rows"),
        F.sum("nn").cast("bigint").alias("null_discount_rows"),
    ).withColumn("null_share", F.col("null_discount_rows") / F.col("order_rows"))


def _orders_per_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    return _keyed_orders(spark, source_dir).groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))


def orders_by_category_cooking_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched orders per (category, cooking bin)."""
    joined = _matched(_orders_per_restaurant(spark, source_dir), _distinct_restaurants(spark, source_dir, "category", "cooking_bin"))
    return joined.groupBy("category", "cooking_bin").agg(F.sum("n").cast("bigint").alias("order_rows"))


def order_count_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts at three levels -- (category, bin), category, total -- in
    one ROLLUP; the level column tells a subtotal from a NULL in the data."""
    joined = _matched(_orders_per_restaurant(spark, source_dir), _distinct_restaurants(spark, source_dir, "category", "cooking_bin"))
    rolled = joined.rollup("category", "cooking_bin").agg(
        F.sum("n").cast("bigint").alias("order_rows"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, "category_bin").when(F.col("g") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "category", "cooking_bin", "order_rows")


def top_restaurants_per_category(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k restaurants with most orders per category, ties kept.

    ``rank() <= k`` over a category window is planned with a partial
    per-task group limit before the shuffle, so each task sends at most k
    restaurants (plus ties) per category instead of all of them."""
    rest = _distinct_restaurants(spark, source_dir, "category").where(F.col("category").isNotNull())
    joined = _matched(_orders_per_restaurant(spark, source_dir), rest)
    per_rest = joined.select("category", "restaurant_id", F.col("n").cast("bigint").alias("order_rows"))
    w = Window.partitionBy("category").orderBy(F.desc("order_rows"))
    ranked = per_rest.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select("category", "restaurant_id", "order_rows", F.col("rank").cast("int"))


def price_percentiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of price per category.

    Orders are counted per (restaurant, price) first, so the percentile
    rounds work on weighted distinct prices."""
    per_key = (
        _keyed_orders(spark, source_dir)
        .where(F.col("price").isNotNull())
        .groupBy("restaurant_id", "price")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    joined = _matched(per_key, _distinct_restaurants(spark, source_dir, "category"))
    return exact_percentiles(joined, ["category"], "price", {"p50": 0.5, "p90": 0.9}, weight_col="w", count_name="price_count")


def approx_price_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of price per category, rank
    error at most n / 10000."""
    orders = _keyed_orders(spark, source_dir).where(F.col("price").isNotNull()).select("restaurant_id", "price")
    joined = _matched(orders, _distinct_restaurants(spark, source_dir, "category"))
    return approx_percentiles(joined, ["category"], "price", {"p50": 0.5, "p90": 0.9}, count_name="price_count")


def cancellation_rate_by_category_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled share of completed-or-cancelled matched orders per category
    and hour of day."""
    st = normalised_status("status")
    per_key = (
        _keyed_orders(spark, source_dir)
        .where(F.col("order_created_timestamp").isNotNull() & st.isin(COMPLETED, CANCELLED))
        .groupBy("restaurant_id", F.hour("order_created_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(st == CANCELLED).alias("c"))
    )
    joined = _matched(per_key, _distinct_restaurants(spark, source_dir, "category"))
    return joined.groupBy("category", "hour").agg(
        F.sum("n").cast("bigint").alias("orders"), F.sum("c").cast("bigint").alias("cancelled")
    ).select("category", F.col("hour").cast("int"), "orders", "cancelled", (F.col("cancelled") / F.col("orders")).alias("cancel_rate"))


# ------------------------------------------------------ per-key statistics
def restaurant_daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant and day: orders, completed orders, revenue and the
    average present discount."""
    valid = _valid_discount()
    return (
        _keyed_orders(spark, source_dir)
        .groupBy("restaurant_id", day_key("order_created_timestamp").alias("dt"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("order_rows"),
            F.count_if(normalised_status("status") == COMPLETED).cast("bigint").alias("completed_rows"),
            F.sum(F.col("price").cast("bigint")).alias("revenue"),
            F.avg(F.when(valid, F.col("discount"))).alias("avg_discount"),
        )
    )


def hourly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per day and hour of day."""
    ts = F.col("order_created_timestamp")
    return (
        tables.orders(spark, source_dir)
        .where(ts.isNotNull())
        .groupBy(day_key(ts).alias("dt"), F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("order_rows"))
    )


def status_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per day and normalised status (NULLs their own groups)."""
    return (
        tables.orders(spark, source_dir)
        .groupBy(day_key("order_created_timestamp").alias("dt"), normalised_status("status").alias("status"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("order_rows"))
    )


def user_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: rows, distinct orders, first and last order time, spend
    and distinct restaurants."""
    return (
        tables.orders(spark, source_dir)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("order_rows"),
            F.count_distinct("id").cast("bigint").alias("distinct_orders"),
            F.min("order_created_timestamp").alias("first_order_at"),
            F.max("order_created_timestamp").alias("last_order_at"),
            F.sum(F.col("price").cast("bigint")).alias("total_price"),
            F.count_distinct("restaurant_id").cast("bigint").alias("distinct_restaurants"),
        )
    )


def driver_daily_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver and day: distinct orders, distinct completed orders and
    distinct restaurants."""
    ts = F.col("order_created_timestamp")
    return (
        tables.orders(spark, source_dir)
        .where(F.col("driver_id").isNotNull() & ts.isNotNull())
        .groupBy("driver_id", day_key(ts).alias("dt"))
        .agg(
            F.count_distinct("id").cast("bigint").alias("orders"),
            F.count_distinct(F.when(normalised_status("status") == COMPLETED, F.col("id"))).cast("bigint").alias("completed_orders"),
            F.count_distinct("restaurant_id").cast("bigint").alias("distinct_restaurants"),
        )
    )


def reorder_rate_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant: customers, customers with two or more distinct orders
    there, and their share.

    A customer has two distinct order ids at a restaurant exactly when the
    smallest and largest of them differ, so one map-side-combined aggregate
    per (restaurant, customer) replaces an exact distinct count."""
    per_user = (
        tables.orders(spark, source_dir)
        .where(F.col("restaurant_id").isNotNull() & F.col("user_id").isNotNull() & F.col("id").isNotNull())
        .groupBy("restaurant_id", "user_id")
        .agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    )
    return (
        per_user.groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("users"),
             F.count_if(F.col("lo") != F.col("hi")).cast("bigint").alias("repeat_users"))
        .withColumn("repeat_share", F.col("repeat_users") / F.col("users"))
    )


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention by cohort (Monday of the first order's week).

    Each customer's active weeks are gathered in one map-side-combined
    aggregate; a customer has at most one entry per calendar week, so the
    set is bounded by the calendar however many orders the customer places.
    The cohort is the earliest of them."""
    ts = F.col("order_created_timestamp")
    weeks = (
        tables.orders(spark, source_dir)
        .where(F.col("user_id").isNotNull() & ts.isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(week_monday(ts)).alias("weeks"))
        .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    )
    return weeks.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("active_users"))


def user_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each distinct (user, order, time): minutes since the user's latest
    strictly earlier order time.

    One ordered scan over the distinct triples, by customer and hour, where orders
    at the same instant share their predecessor."""
    ts = F.col("order_created_timestamp")
    triples = (
        tables.orders(spark, source_dir)
        .where(F.col("user_id").isNotNull() & ts.isNotNull())
        .select("user_id", "id", "order_created_timestamp")
        .distinct()
    )
    timed = triples.withColumn("at", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts))
    prev = with_previous(timed, ["user_id"], ["at"], ["order_created_timestamp"], hour_of(ts), strictly_before=True)
    return prev.select(
        "user_id",
        "id",
        "order_created_timestamp",
        (F.timestamp_diff("MICROSECOND", "prev_order_created_timestamp", "order_created_timestamp") / 60e6)
        .alias("minutes_since_previous"),
    )


def daily_gap_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per calendar day from the first to the last order day, 0 for days
    without orders.  The calendar is generated from the observed range, one
    row per day of the period."""
    ts = F.col("order_created_timestamp")
    per_day = (
        tables.orders(spark, source_dir)
        .where(ts.isNotNull())
        .groupBy(F.to_date(ts).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    calendar = per_day.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    return calendar.join(per_day, "d", "left").select(
        F.date_format("d", "yyyyMMdd").alias("dt"), F.coalesce("n", F.lit(0)).cast("bigint").alias("order_rows")
    )


def restaurant_grid_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct restaurants per 0.01-degree grid cell, computed exactly on the
    decimal(11,8) coordinates."""
    r = tables.restaurants(spark, source_dir).select("id", "latitude", "longitude").distinct()
    lat, lon = to_coordinate("latitude"), to_coordinate("longitude")
    cells = r.select(
        "id",
        F.floor(lat * F.lit(100)).cast("bigint").alias("lat_cell"),
        F.floor(lon * F.lit(100)).cast("bigint").alias("lon_cell"),
    ).where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())
    return cells.groupBy("lat_cell", "lon_cell").agg(F.count_distinct("id").cast("bigint").alias("restaurants"))


# ------------------------------------------------------------ sketches
def approx_distinct_users_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per order day."""
    ts = F.col("order_created_timestamp")
    orders = tables.orders(spark, source_dir).where(ts.isNotNull()).withColumn("dt", day_key(ts))
    return approx_distinct(orders, ["dt"], "user_id", name="approx_users")


def heavy_hitter_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants with at least one percent of all order rows."""
    hh = heavy_hitters(tables.orders(spark, source_dir).select("restaurant_id"), "restaurant_id", 0.0095, 0.005)
    return hh.select("restaurant_id", F.col("est_rows").alias("est_order_rows"))


def stratified_order_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A one-percent Bernoulli sample of orders with their day key; every day
    is represented in proportion."""
    sample = bernoulli_sample(tables.orders(spark, source_dir), fraction, seed)
    return sample.withColumn("dt", day_key("order_created_timestamp"))


# ------------------------------------------- expected-result SQL (DuckDB)
_RESTAURANTS_SQL = """(SELECT id, any_value(category) AS category,
        any_value(CAST(estimated_cooking_time AS FLOAT)) AS c
   FROM restaurant_detail GROUP BY id)"""
_BIN_SQL = """CASE WHEN r.c BETWEEN 10 AND 40 THEN 1 WHEN r.c BETWEEN 41 AND 80 THEN 2
     WHEN r.c BETWEEN 81 AND 120 THEN 3 WHEN r.c > 120 OR isnan(r.c) THEN 4 END"""
_DAY = "strftime(order_created_timestamp, '%Y%m%d')"

DISCOUNT_BY_CATEGORY_DAY_SQL = f"""
SELECT r.category, strftime(o.order_created_timestamp, '%Y%m%d') AS dt, count(*)::BIGINT AS order_rows,
       avg(CASE WHEN NOT isnan(o.discount) THEN o.discount END) AS avg_discount,
       avg(CASE WHEN o.discount IS NULL OR isnan(o.discount) THEN 0 ELSE o.discount END) AS avg_discount_filled
FROM order_detail o JOIN {_RESTAURANTS_SQL} r ON o.restaurant_id = r.id
GROUP BY 1, 2
"""

NULL_DISCOUNT_SHARE_BY_CATEGORY_SQL = f"""
SELECT r.category, count(*)::BIGINT AS order_rows, count(*) FILTER (WHERE o.discount IS NULL)::BIGINT AS null_discount_rows,
       count(*) FILTER (WHERE o.discount IS NULL) / count(*) AS null_share
FROM order_detail o JOIN {_RESTAURANTS_SQL} r ON o.restaurant_id = r.id
GROUP BY 1
"""

ORDERS_BY_CATEGORY_COOKING_BIN_SQL = f"""
SELECT r.category, CAST({_BIN_SQL} AS INTEGER) AS cooking_bin, count(*)::BIGINT AS order_rows
FROM order_detail o JOIN {_RESTAURANTS_SQL} r ON o.restaurant_id = r.id
GROUP BY 1, 2
"""

ORDER_COUNT_ROLLUP_SQL = f"""
WITH j AS (SELECT r.category, CAST({_BIN_SQL} AS INTEGER) AS cooking_bin
           FROM order_detail o JOIN {_RESTAURANTS_SQL} r ON o.restaurant_id = r.id)
SELECT 'category_bin' AS level, category, cooking_bin, count(*)::BIGINT AS order_rows FROM j GROUP BY 2, 3
UNION ALL SELECT 'category', category, NULL, count(*)::BIGINT FROM j GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, count(*)::BIGINT FROM j
"""

TOP_RESTAURANTS_PER_CATEGORY_SQL = f"""
WITH c AS (SELECT r.category, r.id AS restaurant_id, count(*)::BIGINT AS order_rows
           FROM order_detail o JOIN {_RESTAURANTS_SQL} r ON o.restaurant_id = r.id
           WHERE r.category IS NOT NULL GROUP BY 1, 2),
     k AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY order_rows DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM k WHERE rank <= 10
"""

PRICE_PERCENTILES_BY_CATEGORY_SQL = f"""
WITH p AS (SELECT r.category, o.price FROM order_detail o JOIN {_RESTAURANTS_SQL} r ON o.restaurant_id = r.id
           WHERE o.price IS NOT NULL),
     s AS (SELECT category, price, row_number() OVER (PARTITION BY category ORDER BY price) AS i,
                  count(*) OVER (PARTITION BY category) AS n FROM p)
SELECT category, max(n)::BIGINT AS price_count,
       CAST(max(CASE WHEN i = greatest(1, ceil(0.5 * n)) THEN price END) AS INTEGER) AS p50,
       CAST(max(CASE WHEN i = greatest(1, ceil(0.9 * n)) THEN price END) AS INTEGER) AS p90
FROM s GROUP BY 1
"""

CANCELLATION_RATE_BY_CATEGORY_HOUR_SQL = f"""
SELECT r.category, CAST(hour(o.order_created_timestamp) AS INTEGER) AS hour, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE upper(trim(o.status)) = 'CANCELLED')::BIGINT AS cancelled,
       count(*) FILTER (WHERE upper(trim(o.status)) = 'CANCELLED') / count(*) AS cancel_rate
FROM order_detail o JOIN {_RESTAURANTS_SQL} r ON o.restaurant_id = r.id
WHERE o.order_created_timestamp IS NOT NULL AND upper(trim(o.status)) IN ('COMPLETED', 'CANCELLED')
GROUP BY 1, 2
"""

RESTAURANT_DAILY_STATS_SQL = f"""
SELECT restaurant_id, {_DAY} AS dt, count(*)::BIGINT AS order_rows,
       count(*) FILTER (WHERE upper(trim(status)) = 'COMPLETED')::BIGINT AS completed_rows,
       sum(price)::BIGINT AS revenue,
       avg(CASE WHEN NOT isnan(discount) THEN discount END) AS avg_discount
FROM order_detail WHERE restaurant_id IS NOT NULL GROUP BY 1, 2
"""

HOURLY_ORDER_VOLUME_SQL = f"""
SELECT {_DAY} AS dt, CAST(hour(order_created_timestamp) AS INTEGER) AS hour, count(*)::BIGINT AS order_rows
FROM order_detail WHERE order_created_timestamp IS NOT NULL GROUP BY 1, 2
"""

STATUS_BY_DAY_SQL = f"""
SELECT {_DAY} AS dt, upper(trim(status)) AS status, count(*)::BIGINT AS order_rows FROM order_detail GROUP BY 1, 2
"""

USER_ORDER_SUMMARY_SQL = """
SELECT user_id, count(*)::BIGINT AS order_rows, count(DISTINCT id)::BIGINT AS distinct_orders,
       min(order_created_timestamp) AS first_order_at, max(order_created_timestamp) AS last_order_at,
       sum(price)::BIGINT AS total_price, count(DISTINCT restaurant_id)::BIGINT AS distinct_restaurants
FROM order_detail WHERE user_id IS NOT NULL GROUP BY 1
"""

DRIVER_DAILY_WORKLOAD_SQL = f"""
SELECT driver_id, {_DAY} AS dt, count(DISTINCT id)::BIGINT AS orders,
       count(DISTINCT CASE WHEN upper(trim(status)) = 'COMPLETED' THEN id END)::BIGINT AS completed_orders,
       count(DISTINCT restaurant_id)::BIGINT AS distinct_restaurants
FROM order_detail WHERE driver_id IS NOT NULL AND order_created_timestamp IS NOT NULL GROUP BY 1, 2
"""

REORDER_RATE_BY_RESTAURANT_SQL = """
WITH u AS (SELECT restaurant_id, user_id, count(DISTINCT id) AS n FROM order_detail
           WHERE restaurant_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
SELECT restaurant_id, count(*)::BIGINT AS users, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_users,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_share
FROM u GROUP BY 1
"""

USER_COHORT_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', order_created_timestamp) AS DATE) AS week
           FROM order_detail WHERE user_id IS NOT NULL AND order_created_timestamp IS NOT NULL),
     c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*)::BIGINT AS active_users
FROM w JOIN c USING (user_id) GROUP BY 1, 2
"""

USER_ORDER_GAPS_SQL = """
WITH t AS (SELECT DISTINCT user_id, id, order_created_timestamp FROM order_detail
           WHERE user_id IS NOT NULL AND order_created_timestamp IS NOT NULL),
     d AS (SELECT DISTINCT user_id, order_created_timestamp FROM t),
     p AS (SELECT user_id, order_created_timestamp,
                  lag(order_created_timestamp) OVER (PARTITION BY user_id ORDER BY order_created_timestamp) AS prev
           FROM d)
SELECT t.user_id, t.id, t.order_created_timestamp,
       (epoch_us(p.order_created_timestamp) - epoch_us(p.prev)) / 60e6 AS minutes_since_previous
FROM t JOIN p USING (user_id, order_created_timestamp)
"""

DAILY_GAP_CHECK_SQL = """
WITH d AS (SELECT CAST(order_created_timestamp AS DATE) AS d, count(*) AS n FROM order_detail
           WHERE order_created_timestamp IS NOT NULL GROUP BY 1),
     cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM d)
SELECT strftime(cal.d, '%Y%m%d') AS dt, coalesce(d.n, 0)::BIGINT AS order_rows FROM cal LEFT JOIN d USING (d)
"""

RESTAURANT_GRID_DENSITY_SQL = """
WITH r AS (SELECT DISTINCT id, latitude, longitude FROM restaurant_detail),
     c AS (SELECT id,
             CASE WHEN latitude IS NULL OR isnan(latitude) THEN NULL
                  ELSE round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38,20)), 8) END AS lat,
             CASE WHEN longitude IS NULL OR isnan(longitude) THEN NULL
                  ELSE round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38,20)), 8) END AS lon
           FROM r)
SELECT CAST(floor(lat * 100) AS BIGINT) AS lat_cell, CAST(floor(lon * 100) AS BIGINT) AS lon_cell,
       count(DISTINCT id)::BIGINT AS restaurants
FROM c WHERE lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) < 1000 AND abs(lon) < 1000
GROUP BY 1, 2
"""

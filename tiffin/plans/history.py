"""Jobs over the daily extracts that follow the first load: what each one backfills,
how restaurants changed, and which restaurant version an order was placed under."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions import cooking_bin, day_key, to_float32
from tiffin.session import run_folder
from tiffin.sources import tables
from tiffin.spec import ORDER_SOURCE, RESTAURANT_SOURCE

ATTRIBUTES = [c for c in RESTAURANT_SOURCE.columns if c != "id"]


def late_order_backfill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract and order day: orders that arrived after their day, how many days
    late they were, and how many orders of that day earlier extracts had brought.

    An order arrives with the first row of its id; corrections don't count."""
    rows = tables.order_extracts(spark, source_dir)
    first = rows.groupBy("id").agg(F.min(F.struct("extracted_at", "row_id", "order_created_timestamp")).alias("first")).select("first.*")
    arrived = (
        first.where("order_created_timestamp is not null")
        .groupBy(F.to_date("extracted_at").alias("arrival"), F.to_date("order_created_timestamp").alias("placed")).count()
    )
    # One row per extract and day, so the window is small whatever the orders are.
    earlier = Window.partitionBy("placed").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    return arrived.withColumn("stored", F.coalesce(F.sum("count").over(earlier), F.lit(0))).where("arrival > placed").select(
        day_key("arrival").alias("extract_day"), day_key("placed").alias("dt"), F.col("count").alias("late_orders"),
        F.datediff("arrival", "placed").alias("days_late"), F.col("stored").alias("stored_orders"),
    )


def extend_history(history: DataFrame, extracts: DataFrame) -> DataFrame:
    """Restaurant versions after applying later extracts.

    A row opens a version if an attribute differs from the restaurant's latest one;
    NULL equals NULL and NaN equals NaN.  Of several rows of a restaurant in one
    extract the last counts.  Applying the same extracts again changes nothing."""
    states = history.select("id", F.col("valid_from").alias("at"), F.lit(-1).cast("long").alias("row_id"), F.struct(*ATTRIBUTES).alias("state"))
    states = states.unionByName(extracts.select("id", F.col("extracted_at").alias("at"), "row_id", F.struct(*ATTRIBUTES).alias("state")))
    in_time = Window.partitionBy("id").orderBy(F.asc_nulls_first("at"))
    versions = (
        states.groupBy("id", "at").agg(F.max_by("state", "row_id").alias("state"))
        .withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    )
    return versions.select("id", "state.*", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"))


def restaurant_scd_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every restaurant, with the time it was valid.

    The first snapshot is stored as a history of its own, which the extracts extend."""
    folder, unbounded = run_folder(spark, "restaurant_history"), F.lit(None).cast("timestamp_ntz")
    snapshot = tables.restaurants(spark, source_dir).dropDuplicates(["id"])
    snapshot.withColumns({"valid_from": unbounded, "valid_to": unbounded}).write.parquet(f"{folder}/snapshot")
    extended = extend_history(spark.read.parquet(f"{folder}/snapshot"), tables.restaurant_extracts(spark, source_dir))
    extended.write.parquet(f"{folder}/extended")
    return spark.read.parquet(f"{folder}/extended")


def corrected_orders(orders: DataFrame, extracts: DataFrame) -> DataFrame:
    """Orders after applying extracts: an id's last extracted row replaces all its
    earlier rows, and other rows stay as they are, repeats included."""
    columns = F.struct(*ORDER_SOURCE.columns)
    last = extracts.groupBy("id").agg(F.max_by(columns, F.struct("extracted_at", "row_id")).alias("last")).select("last.*")
    return orders.join(last.select("id"), "id", "left_anti").select(*ORDER_SOURCE.columns).unionByName(last)


def order_restaurant_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with the attributes its restaurant had when the order was placed.

    An order matches one version at most; orders without a match are kept."""
    orders = corrected_orders(tables.orders(spark, source_dir), tables.order_extracts(spark, source_dir))
    versions = restaurant_scd_history(spark, source_dir).select(
        F.col("id").alias("version_of"), "category", cooking_bin(to_float32("estimated_cooking_time")).alias("cooking_bin"),
        "valid_from", "valid_to",
    )
    placed = F.col("order_created_timestamp")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= placed)) & (F.col("valid_to").isNull() | (placed < F.col("valid_to")))
    match = (F.col("restaurant_id") == F.col("version_of")) & placed.isNotNull() & valid
    return orders.select("id", "order_created_timestamp", "restaurant_id").join(versions, match, "left").select(
        "id", "order_created_timestamp", "restaurant_id", F.col("version_of").isNotNull().alias("matched"),
        "category", "cooking_bin", "valid_from",
    )


# ------------------------------------------------------ expected-result SQL
LATE_ORDER_BACKFILL_AUDIT_SQL = """
WITH f AS (SELECT CAST(extracted_at AS DATE) AS e, CAST(order_created_timestamp AS DATE) AS d FROM order_extracts
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at, row_id) = 1),
     late AS (SELECT e, d, count(*) AS n FROM f WHERE e > d GROUP BY e, d)
SELECT strftime(e, '%Y%m%d') AS extract_day, strftime(d, '%Y%m%d') AS dt, n AS late_orders,
       CAST(e - d AS INTEGER) AS days_late,
       (SELECT count(*) FROM f WHERE f.d = late.d AND f.e < late.e) AS stored_orders
FROM late
"""

_VERSIONS_SQL = """
WITH s AS (SELECT DISTINCT *, NULL::TIMESTAMP AS t FROM restaurant_detail
           UNION ALL
           SELECT id, restaurant_name, category, estimated_cooking_time, latitude, longitude, extracted_at
           FROM (SELECT * FROM restaurant_extracts
                 QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY row_id DESC) = 1)),
     c AS (SELECT *, row_number() OVER w AS n,
                  restaurant_name IS DISTINCT FROM lag(restaurant_name) OVER w
                  OR category IS DISTINCT FROM lag(category) OVER w
                  OR estimated_cooking_time IS DISTINCT FROM lag(estimated_cooking_time) OVER w
                  OR latitude IS DISTINCT FROM lag(latitude) OVER w
                  OR longitude IS DISTINCT FROM lag(longitude) OVER w AS changed
           FROM s WINDOW w AS (PARTITION BY id ORDER BY t NULLS FIRST))
SELECT id, restaurant_name, category, estimated_cooking_time, latitude, longitude, t AS valid_from,
       lead(t) OVER (PARTITION BY id ORDER BY t NULLS FIRST) AS valid_to
FROM c WHERE n = 1 OR changed
"""

RESTAURANT_SCD_HISTORY_SQL = _VERSIONS_SQL

ORDER_RESTAURANT_AS_OF_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
     o AS (SELECT id, order_created_timestamp, restaurant_id FROM order_detail
           WHERE id IS NULL OR id NOT IN (SELECT id FROM order_extracts WHERE id IS NOT NULL)
           UNION ALL
           SELECT id, order_created_timestamp, restaurant_id
           FROM (SELECT * FROM order_extracts
                 QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, row_id DESC) = 1)),
     m AS (SELECT v.*, CAST(estimated_cooking_time AS FLOAT) AS minutes FROM v)
SELECT o.id, order_created_timestamp, restaurant_id, m.id IS NOT NULL AS matched, category,
       CAST(CASE WHEN minutes BETWEEN 10 AND 40 THEN 1 WHEN minutes BETWEEN 41 AND 80 THEN 2
                 WHEN minutes BETWEEN 81 AND 120 THEN 3 WHEN minutes > 120 THEN 4 END AS INTEGER) AS cooking_bin,
       valid_from
FROM o LEFT JOIN m ON restaurant_id = m.id AND order_created_timestamp >= coalesce(valid_from, '-infinity')
                  AND order_created_timestamp < coalesce(valid_to, 'infinity')
"""

"""Building the warehouse: typed fact and dimension tables and their
enriched versions, plus the checks and views over them.

Flow of one daily build::

    source tables -> text landing -> typed tables -> enriched tables
                  -> count gate -> catalog -> reports
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import cooking_bin, day_key, to_coordinate
from tiffin.operators.aggregates import null_counts
from tiffin.operators.transforms import fill_null_copy, filter_is_null, insert_after, preview_limit
from tiffin.session import run_folder
from tiffin.sources import files, tables
from tiffin.spec import (
    ORDER_DETAIL,
    ORDER_DETAIL_NEW,
    ORDER_SOURCE,
    RESTAURANT_DETAIL,
    RESTAURANT_DETAIL_NEW,
    RESTAURANT_SOURCE,
)

SNAPSHOT_LABEL = "latest"


# ------------------------------------------------------------- typing rules
def typed_orders(raw: DataFrame, *kept: str) -> DataFrame:
    """Type order rows (text or source-typed) into the fact's columns and add
    ``dt``, the order day as yyyyMMdd (NULL when the time is NULL).  Bad values
    become NULL; the discount is read as a double and narrowed to 32-bit.  The ``kept``
    columns stay as they are."""
    ts = F.col("order_created_timestamp").try_cast("timestamp_ntz")
    return raw.select(
        ts.alias("order_created_timestamp"),
        F.col("status").cast("string").alias("status"),
        F.col("price").try_cast("int").alias("price"),
        F.col("discount").try_cast("double").cast("float").alias("discount"),
        F.col("id").cast("string").alias("id"),
        F.col("driver_id").cast("string").alias("driver_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("restaurant_id").cast("string").alias("restaurant_id"),
        day_key(ts).alias("dt"),
        *kept,
    )


def typed_restaurants(raw: DataFrame, *kept: str) -> DataFrame:
    """Type restaurant rows into the snapshot's columns; coordinates become
    decimal(11,8) (NULL when NaN or 1000 or more), ``dt`` is ``latest``."""
    return raw.select(
        F.col("id").cast("string").alias("id"),
        F.col("restaurant_name").cast("string").alias("restaurant_name"),
        F.col("category").cast("string").alias("category"),
        F.col("estimated_cooking_time").try_cast("double").cast("float").alias("estimated_cooking_time"),
        to_coordinate(F.col("latitude").try_cast("double")).alias("latitude"),
        to_coordinate(F.col("longitude").try_cast("double")).alias("longitude"),
        F.lit(SNAPSHOT_LABEL).alias("dt"),
        *kept,
    )


def with_discount_no_null(orders: DataFrame) -> DataFrame:
    """Add ``discount_no_null`` right after ``discount``: the discount with
    NULL and NaN set to zero, as 32-bit float."""
    return fill_null_copy(orders, "discount", "discount_no_null", after="discount")


def with_cooking_bin(restaurants: DataFrame) -> DataFrame:
    """Add ``cooking_bin`` right after ``estimated_cooking_time``."""
    return insert_after(restaurants, cooking_bin("estimated_cooking_time").alias("cooking_bin"), "estimated_cooking_time")


# In-memory equivalents of the written tables, for jobs that only read them.
def order_detail_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_orders(tables.orders(spark, source_dir))


def restaurant_detail_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_restaurants(tables.restaurants(spark, source_dir))


def order_detail_new_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_discount_no_null(order_detail_frame(spark, source_dir))


def restaurant_detail_new_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_cooking_bin(restaurant_detail_frame(spark, source_dir))


# ------------------------------------------------------- build steps (I/O)
def land_source(spark: SparkSession, source_dir: str, name: str, landing_root: str) -> str:
    """Extract one source table whole into its own landing folder."""
    spec = {ORDER_SOURCE.name: ORDER_SOURCE, RESTAURANT_SOURCE.name: RESTAURANT_SOURCE}[name]
    path = f"{landing_root}/{name}"
    files.text_landing(tables.read_source(spark, source_dir, name).select(*spec.columns), path)
    return path


def land_sources(spark: SparkSession, source_dir: str, landing_root: str) -> dict[str, str]:
    """Extract both source tables whole into their own landing folders."""
    return {name: land_source(spark, source_dir, name, landing_root) for name in (ORDER_SOURCE.name, RESTAURANT_SOURCE.name)}


def build_order_detail(spark: SparkSession, landing: str, out: str, legacy: bool | None = True) -> DataFrame:
    raw = files.csv_headerless_scan(spark, landing, ORDER_SOURCE.columns)
    files.parquet_daily_write(typed_orders(raw), out, "dt", legacy=legacy)
    return files.parquet_partitioned_scan(spark, out, ORDER_DETAIL)


def build_restaurant_detail(spark: SparkSession, landing: str, out: str, legacy: bool | None = True) -> DataFrame:
    raw = files.csv_headerless_scan(spark, landing, RESTAURANT_SOURCE.columns)
    files.parquet_snapshot_write(typed_restaurants(raw).drop("dt"), out, SNAPSHOT_LABEL, legacy=legacy)
    return files.parquet_partitioned_scan(spark, out, RESTAURANT_DETAIL)


def build_order_detail_new(spark: SparkSession, order_detail_path: str, out: str, legacy: bool | None = True) -> DataFrame:
    orders = files.parquet_partitioned_scan(spark, order_detail_path, ORDER_DETAIL)
    files.parquet_daily_write(with_discount_no_null(orders), out, "dt", legacy=legacy, by_day=True)
    return files.parquet_partitioned_scan(spark, out, ORDER_DETAIL_NEW)


def build_restaurant_detail_new(spark: SparkSession, restaurant_detail_path: str, out: str, legacy: bool | None = True) -> DataFrame:
    rest = files.parquet_partitioned_scan(spark, restaurant_detail_path, RESTAURANT_DETAIL)
    files.parquet_snapshot_write(with_cooking_bin(rest).drop("dt"), out, SNAPSHOT_LABEL, legacy=legacy)
    return files.parquet_partitioned_scan(spark, out, RESTAURANT_DETAIL_NEW)


# ------------------------------------------------------------------- jobs
def source_extract_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land both source tables as headerless quoted text and read the landed
    records back: (source_table, record)."""
    run = run_folder(spark, "source_extract_landing")
    paths = land_sources(spark, source_dir, f"{run}/landing")
    parts = [files.landed_records(spark, p).select(F.lit(name).alias("source_table"), "record") for name, p in paths.items()]
    return parts[0].unionByName(parts[1])


def order_detail_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed, day-partitioned order fact, built from the text landing and
    read back by path with its declared schema."""
    run = run_folder(spark, "order_detail_build")
    paths = {ORDER_SOURCE.name: f"{run}/landing/order_detail"}
    files.text_landing(tables.orders(spark, source_dir), paths["order_detail"])
    return build_order_detail(spark, paths["order_detail"], f"{run}/warehouse/order_detail")


def restaurant_detail_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed restaurant snapshot in partition dt=latest, read back."""
    run = run_folder(spark, "restaurant_detail_build")
    landing = f"{run}/landing/restaurant_detail"
    files.text_landing(tables.restaurants(spark, source_dir), landing)
    return build_restaurant_detail(spark, landing, f"{run}/warehouse/restaurant_detail")


def order_detail_new_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """order_detail plus discount_no_null, written and read back."""
    run = run_folder(spark, "order_detail_new_build")
    landing = f"{run}/landing/order_detail"
    files.text_landing(tables.orders(spark, source_dir), landing)
    build_order_detail(spark, landing, f"{run}/warehouse/order_detail")
    return build_order_detail_new(spark, f"{run}/warehouse/order_detail", f"{run}/warehouse/order_detail_new")


def restaurant_detail_new_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """restaurant_detail plus cooking_bin, written and read back."""
    run = run_folder(spark, "restaurant_detail_new_build")
    landing = f"{run}/landing/restaurant_detail"
    files.text_landing(tables.restaurants(spark, source_dir), landing)
    build_restaurant_detail(spark, landing, f"{run}/warehouse/restaurant_detail")
    return build_restaurant_detail_new(
        spark, f"{run}/warehouse/restaurant_detail", f"{run}/warehouse/restaurant_detail_new"
    )


def partition_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per day partition of the written order fact (NULL dt for the
    default partition).  Counting by the partition column reads only the
    Parquet footers' row counts per folder, not the data."""
    run = run_folder(spark, "partition_audit")
    orders = files.parquet_partitioned_scan(spark, _write_order_detail(spark, source_dir, run), ORDER_DETAIL)
    return orders.groupBy("dt").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def _write_order_detail(spark: SparkSession, source_dir: str, run: str) -> str:
    out = f"{run}/warehouse/order_detail"
    files.parquet_daily_write(order_detail_frame(spark, source_dir), out, "dt", legacy=True)
    return out


def discount_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing discounts before and after filling, in one pass."""
    counts = null_counts(order_detail_new_frame(spark, source_dir), ["discount", "discount_no_null"], ["discount"])
    return counts.select(
        F.col("total_rows").cast("bigint"),
        F.col("null_discount").cast("bigint"),
        F.col("nan_discount").cast("bigint"),
        F.col("null_discount_no_null").cast("bigint"),
    )


def null_discount_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose discount is NULL (NaN is not NULL); the filter is pushed
    into the Parquet scan."""
    return filter_is_null(tables.orders(spark, source_dir), "discount")


def table_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` orders by id, ties broken by the other columns."""
    orders = tables.orders(spark, source_dir)
    order = ["id"] + [c for c in ORDER_SOURCE.columns if c != "id"]
    return preview_limit(orders, n, order).select(*ORDER_SOURCE.columns)


def _null_safe_preview_sql() -> str:
    cols = ["id"] + [c for c in ORDER_SOURCE.columns if c != "id"]
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


DISCOUNT_NULL_COUNTS_SQL = """
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE discount IS NULL)::BIGINT AS null_discount,
       count(*) FILTER (WHERE isnan(discount))::BIGINT AS nan_discount,
       count(*) FILTER (WHERE CASE WHEN discount IS NULL OR isnan(discount) THEN 0 ELSE CAST(discount AS FLOAT) END IS NULL)::BIGINT
           AS null_discount_no_null
FROM order_detail
"""

NULL_DISCOUNT_ORDERS_SQL = "SELECT * FROM order_detail WHERE discount IS NULL"

TABLE_PREVIEW_SQL = f"SELECT * FROM order_detail ORDER BY {_null_safe_preview_sql()} LIMIT 5"

ORDER_DETAIL_BUILD_SQL = """
SELECT order_created_timestamp, status, price, CAST(discount AS FLOAT) AS discount, id, driver_id, user_id,
       restaurant_id, strftime(order_created_timestamp, '%Y%m%d') AS dt
FROM order_detail
"""

ORDER_DETAIL_NEW_BUILD_SQL = """
SELECT order_created_timestamp, status, price, CAST(discount AS FLOAT) AS discount,
       CAST(CASE WHEN discount IS NULL OR isnan(discount) THEN 0 ELSE CAST(discount AS FLOAT) END AS FLOAT)
           AS discount_no_null,
       id, driver_id, user_id, restaurant_id, strftime(order_created_timestamp, '%Y%m%d') AS dt
FROM order_detail
"""

# Coordinates: the double's shortest decimal text, rounded half up to 8
# places, NULL at 1000 or more.
_COORD = """CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL
     WHEN abs(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,20)), 8)) >= 1000 THEN NULL
     ELSE CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,20)), 8) AS DECIMAL(11,8)) END"""

RESTAURANT_DETAIL_BUILD_SQL = f"""
SELECT id, restaurant_name, category, CAST(estimated_cooking_time AS FLOAT) AS estimated_cooking_time,
       {_COORD.format(c='latitude')} AS latitude,
       {_COORD.format(c='longitude')} AS longitude,
       'latest' AS dt
FROM restaurant_detail
"""

COOKING_BIN_SQL = """CASE WHEN {c} BETWEEN 10 AND 40 THEN 1 WHEN {c} BETWEEN 41 AND 80 THEN 2
     WHEN {c} BETWEEN 81 AND 120 THEN 3 WHEN {c} > 120 OR isnan({c}) THEN 4 END"""

RESTAURANT_DETAIL_NEW_BUILD_SQL = f"""
SELECT id, restaurant_name, category, CAST(estimated_cooking_time AS FLOAT) AS estimated_cooking_time,
       CAST({COOKING_BIN_SQL.format(c='CAST(estimated_cooking_time AS FLOAT)')} AS INTEGER) AS cooking_bin,
       {_COORD.format(c='latitude')} AS latitude,
       {_COORD.format(c='longitude')} AS longitude,
       'latest' AS dt
FROM restaurant_detail
"""

PARTITION_AUDIT_SQL = """
SELECT strftime(order_created_timestamp, '%Y%m%d') AS dt, count(*)::BIGINT AS row_count
FROM order_detail GROUP BY 1
"""

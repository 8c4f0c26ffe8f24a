"""Bringing the warehouse up to date from daily extracts instead of rebuilding it.

Every table is stored by day, and each day in versions: ``<table>/dt=<day>/version=<run>``.
A list of the current versions is the published warehouse.  A run writes new versions of
the days that its extracts touch, checks them, makes the reports, and then replaces the
list in one step, so tables and reports change together.  Whatever happens before
that step leaves the published warehouse as it was, and a run that is started again
begins anew, with the same result.

Stored rows remember the extract they came from.  So a correction is only applied over
older rows, and extracts may be applied one by one, together or repeatedly.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators.quality import QualityGateError
from tiffin.plans import reports, warehouse
from tiffin.session import run_folder
from tiffin.sources import files, storage, tables
from tiffin.spec import ORDER_DETAIL, ORDER_SOURCE, RESTAURANT_DETAIL, RESTAURANT_SOURCE, WAREHOUSE, TableSpec

#: Where a stored row came from; NULL for rows of the first load.
ORIGIN = T.StructType([T.StructField("extracted_at", T.TimestampNTZType()), T.StructField("row_id", T.LongType())])
PART_SCHEMA = "name string, dt string, path string, row_count long"
REPORTS = {
    "discount_report": (reports.discount_by_category, reports.DISCOUNT_REPORT_FILE, reports.DISCOUNT_REPORT_SCHEMA),
    "cooking_report": (reports.orders_by_cooking_bin, reports.COOKING_REPORT_FILE, reports.COOKING_REPORT_SCHEMA),
}
#: Typed tables, how their source rows are typed, and the table made from each.
BRANCHES: list[tuple[TableSpec, TableSpec, Callable, str, Callable]] = [
    (ORDER_DETAIL, ORDER_SOURCE, warehouse.typed_orders, "order_detail_new", warehouse.with_discount_no_null),
    (RESTAURANT_DETAIL, RESTAURANT_SOURCE, warehouse.typed_restaurants, "restaurant_detail_new", warehouse.with_cooking_bin),
]

#: Tables that hold customer ids.
ORDER_TABLES = [ORDER_DETAIL.name, "order_detail_new"]
#: Days without an order after which a customer is inactive.
INACTIVE_DAYS = 90
#: Ids of inactive customers that are sent to every executor, so that no order is shuffled.
BROADCAST_CUSTOMERS = 2_000_000


def published_parts(spark: SparkSession, root: str) -> list[Row]:
    """The published versions: one row per table and day, and one per report."""
    path = f"{root}/published.json"
    return spark.read.schema(PART_SCHEMA).json(path).collect() if storage.exists(spark, path) else []


def _publish(spark: SparkSession, root: str, parts: Iterable[Row]) -> None:
    staged = f"{root}/published-{uuid.uuid4().hex[:12]}.json"
    storage.write_text(spark, staged, "".join(json.dumps(part.asDict()) + "\n" for part in parts))
    storage.rename_replacing(spark, staged, f"{root}/published.json")


def _read(spark: SparkSession, root: str, name: str, parts: Iterable[Row]) -> DataFrame:
    """Some versions of a table, with the rows' ``origin``."""
    schema = T.StructType([*WAREHOUSE[name].schema.fields, T.StructField("origin", ORIGIN), T.StructField("version", T.StringType())])
    paths = [part["path"] for part in parts if part["name"] == name]
    if not paths:
        return spark.createDataFrame([], schema).drop("version")
    return spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(*paths).select(*WAREHOUSE[name].columns, "origin")


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published warehouse table."""
    return _read(spark, root, name, published_parts(spark, root)).drop("origin")


def published_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published report: ``discount_report`` or ``cooking_report``."""
    path = next(part["path"] for part in published_parts(spark, root) if part["name"] == name)
    return files.csv_report_read(spark, path, REPORTS[name][2])


def _write(rows: DataFrame, root: str, name: str, version: str, by_day: bool = False) -> list[Row]:
    """Write a new version of every day in ``rows``; returns the versions.

    Rows that are read ``by_day`` already, without a join, are written where they are read."""
    spark, base = rows.sparkSession, f"{root}/{name}"
    rows = rows.withColumn("version", F.lit(version))
    with files.legacy_parquet_format(spark, name.startswith("restaurant")):
        (rows if by_day else rows.hint("rebalance", "dt")).write.mode("append").partitionBy("dt", "version").parquet(base)
    paths = storage.matching(spark, f"{base}/dt=*/version={version}")
    written = [Row(name=name, dt=None, path=path, row_count=0) for path in paths]
    counts = dict(_read(spark, root, name, written).groupBy("dt").count().collect())
    days = {None if (day := path.split("/dt=")[1].split("/")[0]) == "__HIVE_DEFAULT_PARTITION__" else day: path for path in paths}
    return [Row(name=name, dt=day, path=path, row_count=counts.get(day, 0)) for day, path in days.items()]


def _merge(spark: SparkSession, root: str, spec: TableSpec, rows: DataFrame, parts: list[Row], version: str) -> tuple[list[Row], set, int]:
    """Apply typed extract rows with their ``origin``, one per id, to a stored table.

    Returns the new versions, the days that they replace, and the rows they must hold.
    """
    stored = _read(spark, root, spec.name, parts)
    # Only ids, days and origins of the stored rows are read to find what is replaced.
    held = stored.select("id", "dt", "origin").join(rows.select("id"), "id", "left_semi").checkpoint()
    newest = held.groupBy("id").agg(F.max("origin").alias("stored"))
    newer = F.col("stored.extracted_at").isNull() | (F.col("origin") > F.col("stored"))
    fresh = rows.join(newest, "id", "left").where(newer).select(*rows.columns).checkpoint()
    replaced = held.join(fresh.select("id"), "id", "left_semi")
    per_day = replaced.groupBy("dt").agg(F.count("*").alias("gone"), F.lit(0).alias("come")).union(
        fresh.groupBy("dt").agg(F.lit(0), F.count("*"))
    ).groupBy("dt").agg(F.sum("gone").alias("gone"), F.sum("come").alias("come")).collect()
    days = {r["dt"] for r in per_day}
    if not days:
        return [], days, 0
    old = [part for part in parts if part["name"] == spec.name and part["dt"] in days]
    kept = _read(spark, root, spec.name, old).join(fresh.select("id"), "id", "left_anti")
    wanted = sum(part["row_count"] for part in old) + sum(r["come"] - r["gone"] for r in per_day)
    return _write(kept.select(*fresh.columns).union(fresh), root, spec.name, version), days, wanted


def _finish(spark: SparkSession, root: str, parts: list[Row], wanted: dict[str, int], version: str) -> None:
    """Check the row counts of ``parts``, make the reports from them and publish all."""
    actual = {name: sum(part["row_count"] for part in parts if part["name"] == name) for name in wanted}
    results = [(name, wanted[name], actual[name], wanted[name] == actual[name]) for name in wanted]
    spark.createDataFrame(results, "table_name string, expected long, actual long, passed boolean").write.parquet(f"{root}/checks/{version}")
    if failed := [name for name, _, _, passed in results if not passed]:
        raise QualityGateError("incremental refresh", failed)
    orders, restaurants = (_read(spark, root, name, parts) for name in ("order_detail_new", "restaurant_detail_new"))
    made = []
    for name, (make, file_name, schema) in REPORTS.items():
        path = files.csv_report_export(make(orders, restaurants).select(*schema.names), f"{root}/reports/{version}/{file_name}")
        made.append(Row(name=name, dt=None, path=path, row_count=None))
    _publish(spark, root, [*parts, *made])


def first_load(spark: SparkSession, root: str, source_dir: str) -> None:
    """Publish the warehouse made from the source tables, repeats kept."""
    version, parts, wanted = uuid.uuid4().hex[:12], [], {}
    for spec, source, typed, enriched, enrich in BRANCHES:
        rows = tables.read_source(spark, source_dir, source.name)
        written = _write(typed(rows).withColumn("origin", F.lit(None).cast(ORIGIN)), root, spec.name, version)
        parts += written + _write(enrich(_read(spark, root, spec.name, written)), root, enriched, version, True)
        wanted[spec.name] = wanted[enriched] = rows.count()
    _finish(spark, root, parts, wanted, version)


def apply_extracts(spark: SparkSession, root: str, order_extracts: DataFrame, restaurant_extracts: DataFrame) -> list[str]:
    """Apply extracts to the published warehouse.  Returns the tables and days that were
    written anew, as ``table/day``.

    Of each id the last row, by ``extracted_at`` and then ``row_id``, replaces all earlier
    ones, also on another day and where its values are NULL.  Other rows stay, and days
    without changes keep their files.
    """
    current, version = published_parts(spark, root), uuid.uuid4().hex[:12]
    parts = [part for part in current if part["name"] in WAREHOUSE]
    wanted = {name: sum(part["row_count"] for part in parts if part["name"] == name) for name in WAREHOUSE}
    touched = []
    for (spec, source, typed, enriched, enrich), extracts in zip(BRANCHES, (order_extracts, restaurant_extracts)):
        origin = F.struct(*ORIGIN.names)
        last = extracts.groupBy("id").agg(F.max_by(F.struct(*source.columns, origin.alias("origin")), origin).alias("row")).select("row.*")
        written, days, rows = _merge(spark, root, spec, typed(last, "origin").checkpoint(), parts, version)
        if not days:
            continue
        written += _write(enrich(_read(spark, root, spec.name, written)), root, enriched, version, True)
        for name in (spec.name, enriched):
            wanted[name] += rows - sum(part["row_count"] for part in parts if part["name"] == name and part["dt"] in days)
            touched += [f"{name}/{day}" for day in days]
        parts = [part for part in parts if part["name"] not in (spec.name, enriched) or part["dt"] not in days] + written
    if touched:
        _finish(spark, root, parts, wanted, version)
    return sorted(touched)


def daily_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the first load, apply all daily extracts to it, and return the order fact."""
    root = run_folder(spark, "daily_incremental_refresh")
    first_load(spark, root, source_dir)
    apply_extracts(spark, root, tables.order_extracts(spark, source_dir), tables.restaurant_extracts(spark, source_dir))
    return published_table(spark, root, ORDER_DETAIL.name)


def unpublished_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions of order days that are no longer, or not yet, published."""
    published = {part["path"] for part in published_parts(spark, root)}
    found = [path for name in ORDER_TABLES for path in storage.matching(spark, f"{root}/{name}/dt=*/version=*")]
    return [path for path in found if path not in published]


def erase_inactive_customers(spark: SparkSession, root: str, days: int = INACTIVE_DAYS) -> list[str]:
    """Publish the orders without the ids of customers who stopped ordering.

    A customer is inactive if their last order is more than ``days`` older than the newest
    one of all; customers without any order time are not.  Their orders stay, so all
    figures and reports do, too.  Only days with such orders are written anew, and they
    are published together after a check that no erased id is left.

    Returns the folders that still hold erased ids or may do so: all versions that aren't
    published.  Nothing is deleted here; remove them once no reader uses them.
    """
    current, version = published_parts(spark, root), uuid.uuid4().hex[:12]
    orders = _read(spark, root, ORDER_DETAIL.name, current)
    newest = orders.agg(F.max("order_created_timestamp")).first()[0]
    last = orders.where("user_id is not null").groupBy("user_id").agg(F.max("order_created_timestamp").alias("last"))
    too_early = F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL '{days}' DAY")
    inactive = last.where(F.col("last") < too_early).select("user_id", F.lit(True).alias("inactive")).checkpoint()
    if few := inactive.count() <= BROADCAST_CUSTOMERS:
        inactive = F.broadcast(inactive)
    touched = orders.join(inactive, "user_id", "left_semi").select("dt").distinct()
    found = {row["dt"] for row in touched.collect()}
    parts, failed, rows = current, [], None
    for name in ORDER_TABLES if found else []:
        old = [part for part in current if part["name"] == name and part["dt"] in found]
        if rows is None:
            rows = _read(spark, root, name, old)
            erased = rows.join(inactive, "user_id", "left").withColumn("user_id", F.when(F.col("inactive").isNull(), F.col("user_id")))
            written = _write(erased.select(*rows.columns), root, name, version, few)
        else:
            # The second table is made from the first, as in every refresh.
            written = _write(warehouse.with_discount_no_null(_read(spark, root, ORDER_DETAIL.name, written)), root, name, version, True)
        left = _read(spark, root, name, written).join(inactive, "user_id", "left_semi")
        if {p["dt"]: p["row_count"] for p in written} != {p["dt"]: p["row_count"] for p in old} or not left.isEmpty():
            failed.append(name)
        parts = [part for part in parts if part not in old] + written
    if failed:
        raise QualityGateError("customer erasure", failed)
    if parts != current:
        _publish(spark, root, parts)
    return unpublished_versions(spark, root)


def inactive_customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the warehouse up to date, erase inactive customers, and return the order fact."""
    root = run_folder(spark, "inactive_customer_erasure")
    first_load(spark, root, source_dir)
    apply_extracts(spark, root, tables.order_extracts(spark, source_dir), tables.restaurant_extracts(spark, source_dir))
    erase_inactive_customers(spark, root)
    return published_table(spark, root, ORDER_DETAIL.name)


DAILY_INCREMENTAL_REFRESH_SQL = """
WITH o AS (SELECT order_created_timestamp, status, price, discount, id, driver_id, user_id, restaurant_id FROM order_detail
           WHERE id IS NULL OR id NOT IN (SELECT id FROM order_extracts WHERE id IS NOT NULL)
           UNION ALL
           SELECT order_created_timestamp, status, price, discount, id, driver_id, user_id, restaurant_id
           FROM (SELECT * FROM order_extracts
                 QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, row_id DESC) = 1))
SELECT order_created_timestamp, status, price, CAST(discount AS FLOAT) AS discount, id, driver_id, user_id, restaurant_id,
       strftime(order_created_timestamp, '%Y%m%d') AS dt
FROM o
"""

INACTIVE_CUSTOMER_ERASURE_SQL = f"""
WITH fact AS ({DAILY_INCREMENTAL_REFRESH_SQL}),
     inactive AS (SELECT user_id FROM fact WHERE user_id IS NOT NULL GROUP BY user_id
                  HAVING max(order_created_timestamp) < (SELECT max(order_created_timestamp) FROM fact) - INTERVAL {INACTIVE_DAYS} DAY)
SELECT * REPLACE (CASE WHEN user_id NOT IN (SELECT user_id FROM inactive) THEN user_id END AS user_id) FROM fact
"""

"""How the reports changed since they were last published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.plans import extract, reports, warehouse
from tiffin.session import run_folder
from tiffin.sources import files, tables
from tiffin.spec import ORDER_DETAIL, RESTAURANT_DETAIL

THRESHOLD = 0.05


def report_values(discount: DataFrame, cooking: DataFrame) -> DataFrame:
    """Both reports as rows of ``report``, ``group_value``, ``measure`` and ``value``."""
    discounts = discount.unpivot("category", ["avg_discount", "avg_discount_no_null"], "measure", "value").select(
        F.lit("discount").alias("report"), F.col("category").alias("group_value"), "measure", "value"
    )
    counts = cooking.select(F.lit("cooking"), F.col("cooking_bin").cast("string"), F.lit("order_count"), F.col("order_count").cast("double"))
    return discounts.union(counts)


def report_drift(previous: DataFrame, current: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compare two sets of ``report_values``; ``moved`` marks values that changed by more than
    ``threshold`` of the previous one, appeared, vanished, or became or stopped being NaN."""
    sides = previous.withColumn("now", F.lit(False)).union(current.withColumn("now", F.lit(True)))
    both = sides.groupBy("report", "group_value", "measure").agg(
        F.max(F.when(~F.col("now"), F.col("value"))).alias("previous_value"), F.max(F.when(F.col("now"), F.col("value"))).alias("current_value")
    )
    old, new = F.col("previous_value"), F.col("current_value")
    moved = (
        F.when(old.isNull() | new.isNull(), old.isNull() != new.isNull())
        .when(F.isnan(old) | F.isnan(new), F.isnan(old) != F.isnan(new))
        .otherwise(F.abs(new - old) > threshold * F.abs(old))
    )
    return both.withColumn("moved", moved)


def report_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both reports, merge the later extract into the warehouse, and compare.

    The published reports are read before today's replace them."""
    published = f"{run_folder(spark, 'report_drift_check')}"
    fact, snapshot = f"{published}/order_detail", f"{published}/restaurant_detail"
    files.parquet_daily_write(warehouse.order_detail_frame(spark, source_dir), fact, legacy=True)
    files.parquet_snapshot_write(warehouse.restaurant_detail_frame(spark, source_dir).drop("dt"), snapshot)

    def publish() -> DataFrame:
        orders = warehouse.with_discount_no_null(files.parquet_partitioned_scan(spark, fact, ORDER_DETAIL))
        restaurants = warehouse.with_cooking_bin(files.parquet_partitioned_scan(spark, snapshot, RESTAURANT_DETAIL))
        return report_values(
            reports.export_report(reports.discount_by_category(orders, restaurants), published, reports.DISCOUNT_REPORT_FILE, reports.DISCOUNT_REPORT_SCHEMA),
            reports.export_report(reports.orders_by_cooking_bin(orders, restaurants), published, reports.COOKING_REPORT_FILE, reports.COOKING_REPORT_SCHEMA),
        )

    previous = spark.createDataFrame(publish().collect(), "report string, group_value string, measure string, value double")
    lines = tables.extract_lines(spark, source_dir)
    extract.merge_order_days(spark, fact, extract.parse_order_lines(lines)[0])
    merged = extract.merge_restaurant_snapshot(files.parquet_partitioned_scan(spark, snapshot, RESTAURANT_DETAIL), extract.parse_restaurant_lines(lines)[0])
    snapshot = f"{published}/restaurant_detail_merged"
    files.parquet_snapshot_write(merged.drop("dt", "source"), snapshot)
    return report_drift(previous, publish())

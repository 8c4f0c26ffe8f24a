"""The two published reports: average discount per category and joined
orders per cooking bin.

Both join every order row to every restaurant row with the same id (repeats
on either side repeat).  Instead of joining the raw fact, orders are first
aggregated per restaurant_id map-side -- sums and counts are additive over
join pairs -- so the join sees one row per restaurant key, a hot restaurant
costs one row, and the join input shrinks by the average orders per
restaurant.  The per-key aggregate is then joined to the dimension and
re-aggregated by the report key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators.joins import fact_dimension_join
from tiffin.session import run_folder
from tiffin.sources import files
from tiffin.plans.warehouse import order_detail_new_frame, restaurant_detail_new_frame

DISCOUNT_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("avg_discount", T.DoubleType()),
        T.StructField("avg_discount_no_null", T.DoubleType()),
    ]
)
COOKING_REPORT_SCHEMA = T.StructType(
    [T.StructField("cooking_bin", T.IntegerType()), T.StructField("order_count", T.LongType())]
)
DISCOUNT_REPORT_FILE = "discount.csv"
COOKING_REPORT_FILE = "cooking.csv"


def discount_by_category(orders_new: DataFrame, restaurants_new: DataFrame) -> DataFrame:
    """Per category: mean discount over joined pairs with a non-NULL discount
    (NaN propagates), and mean of discount_no_null over all joined pairs."""
    per_key = (
        orders_new.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.sum(F.col("discount").cast("double")).alias("s_d"),
            F.count("discount").alias("n_d"),
            F.sum(F.col("discount_no_null").cast("double")).alias("s_f"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    joined = fact_dimension_join(per_key, restaurants_new.select("id", "category"), "restaurant_id", "id")
    return joined.groupBy("category").agg(
        F.try_divide(F.sum("s_d"), F.sum("n_d")).alias("avg_discount"),
        F.try_divide(F.sum("s_f"), F.sum("n")).alias("avg_discount_no_null"),
    )


def orders_by_cooking_bin(orders_new: DataFrame, restaurants_new: DataFrame) -> DataFrame:
    """Joined order rows per cooking bin (NULL bin its own row)."""
    per_key = (
        orders_new.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = fact_dimension_join(per_key, restaurants_new.select("id", "cooking_bin"), "restaurant_id", "id")
    return joined.groupBy("cooking_bin").agg(F.sum("n").cast("bigint").alias("order_count"))


def export_report(df: DataFrame, folder: str, file_name: str, schema: T.StructType) -> DataFrame:
    """Write the report as one CSV file and return it read back."""
    path = f"{folder}/{file_name}"
    files.csv_report_export(df.select(*schema.names), path)
    return files.csv_report_read(df.sparkSession, path, schema)


def discount_by_category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average discount per restaurant category, exported as one CSV file."""
    report = discount_by_category(
        order_detail_new_frame(spark, source_dir), restaurant_detail_new_frame(spark, source_dir)
    )
    return export_report(report, f"{run_folder(spark, 'reports')}", DISCOUNT_REPORT_FILE, DISCOUNT_REPORT_SCHEMA)


def orders_by_cooking_bin_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined orders per cooking bin, exported as one CSV file."""
    report = orders_by_cooking_bin(
        order_detail_new_frame(spark, source_dir), restaurant_detail_new_frame(spark, source_dir)
    )
    return export_report(report, f"{run_folder(spark, 'reports')}", COOKING_REPORT_FILE, COOKING_REPORT_SCHEMA)


DISCOUNT_BY_CATEGORY_SQL = """
SELECT r.category,
       avg(CAST(o.discount AS FLOAT)) AS avg_discount,
       avg(CASE WHEN o.discount IS NULL OR isnan(o.discount) THEN 0 ELSE CAST(o.discount AS FLOAT) END)
           AS avg_discount_no_null
FROM order_detail o JOIN restaurant_detail r ON o.restaurant_id = r.id
GROUP BY r.category
"""

ORDERS_BY_COOKING_BIN_SQL = """
WITH r AS (SELECT id, CAST(estimated_cooking_time AS FLOAT) AS c FROM restaurant_detail)
SELECT CAST(CASE WHEN c BETWEEN 10 AND 40 THEN 1 WHEN c BETWEEN 41 AND 80 THEN 2
                 WHEN c BETWEEN 81 AND 120 THEN 3 WHEN c > 120 OR isnan(c) THEN 4 END AS INTEGER) AS cooking_bin,
       count(*)::BIGINT AS order_count
FROM order_detail o JOIN r ON o.restaurant_id = r.id
GROUP BY 1
"""

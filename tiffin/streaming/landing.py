"""Landing orders that arrive as a stream into the day-partitioned fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.plans.warehouse import typed_orders
from tiffin.session import run_folder
from tiffin.sources import files, tables
from tiffin.spec import ORDER_DETAIL, ORDER_SOURCE
from tiffin.streaming.common import read_table_stream, run_available, start


def start_order_landing(spark: SparkSession, source_path: str, root: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start typing each micro-batch of orders and appending it to the fact
    ``root/order_detail``, one folder per order day.

    The Parquet file sink records every committed batch in its log, and the
    checkpoint records source progress, so a restart on the same ``root``
    resumes exactly where it stopped; rows dated before earlier rows are
    appended to their own past day."""
    writer = (
        typed_orders(read_table_stream(spark, source_path, ORDER_SOURCE, max_files_per_trigger))
        .writeStream.format("parquet")
        .option("path", f"{root}/order_detail")
        .partitionBy("dt")
        .outputMode("append")
    )
    return start(writer, f"{root}/checkpoint", trigger)


def land_order_stream(spark: SparkSession, source_path: str, root: str, max_files_per_trigger: int | None = None) -> str:
    """Land every available order and return the fact's path."""
    run_available(start_order_landing(spark, source_path, root, max_files_per_trigger=max_files_per_trigger))
    return f"{root}/order_detail"


def order_stream_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed order fact after the stream has processed every order."""
    out = land_order_stream(spark, tables.source_path(source_dir, "order_detail"), run_folder(spark, "order_stream_landing"))
    return files.parquet_partitioned_scan(spark, out, ORDER_DETAIL)


ORDER_STREAM_LANDING_SQL = """
SELECT order_created_timestamp, status, price, CAST(discount AS FLOAT) AS discount, id, driver_id, user_id,
       restaurant_id, strftime(order_created_timestamp, '%Y%m%d') AS dt
FROM order_detail
"""

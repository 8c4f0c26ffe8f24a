"""Matching orders with their status events as both arrive.

Two streams run side by side.  One gathers the rows of an order that are close in time and
brings out orders that no event follows, as soon as the watermark says that none should
come any more; its state is released with the watermark.  The other keeps everything known
about each order in a keyed table, however late it comes, so an order reported too early
has its events there in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.columns import instant_to_ntz, ntz_to_instant
from tiffin.session import run_folder
from tiffin.sources import tables
from tiffin.spec import ORDER_SOURCE
from tiffin.streaming.common import KeyedTable, UnitedTable, read_table_stream, rocksdb_state, run_available, start
from tiffin.streaming.events import WATERMARK_DELAY, event_stream, start_keyed_table

MATCH_WITHIN = "3 hours"
SILENT_SCHEMA = "id string, order_created_timestamp timestamp_ntz"


def order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order table as a stream, in stored order."""
    return read_table_stream(spark, tables.source_path(source_dir, ORDER_SOURCE.name), ORDER_SOURCE, max_files_per_trigger)


def start_silent_orders(orders: DataFrame, events: DataFrame, root: str, within: str = MATCH_WITHIN, trigger: dict | None = None) -> StreamingQuery:
    """Start writing orders without events to ``root/silent``, each once, when the
    watermark of both streams has passed the time in which events count."""
    no_time = F.lit(None).cast("timestamp")
    placed = orders.select("id", ntz_to_instant("order_created_timestamp").alias("at")).where("at is not null").withWatermark("at", WATERMARK_DELAY)
    happened = events.select(F.col("order_id").alias("id"), ntz_to_instant("event_time").alias("at")).withWatermark("at", WATERMARK_DELAY)
    rows = placed.select("id", "at", F.col("at").alias("placed"), no_time.alias("happened")).union(happened.select("id", "at", no_time, "at"))
    # An event that counts is in its order's session, also at the very end of the time.
    session = F.session_window("at", f"{within} 1 microsecond")
    near = rows.groupBy("id", session).agg(F.collect_set("placed").alias("placed"), F.collect_set("happened").alias("happened"))
    follows = lambda order: F.exists("happened", lambda event: (event >= order) & (event <= order + F.expr(f"INTERVAL {within}")))
    silent = near.select("id", F.explode(F.filter("placed", lambda order: ~follows(order))).alias("placed"))
    silent = silent.select("id", instant_to_ntz("placed").alias("order_created_timestamp"))
    with rocksdb_state(orders.sparkSession):
        return start(silent.writeStream.format("parquet").option("path", f"{root}/silent").outputMode("append"), f"{root}/silent_checkpoint", trigger)


def silent_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders reported so far because no event followed them in time."""
    return spark.read.schema(SILENT_SCHEMA).parquet(f"{root}/silent")


def start_order_events(orders: DataFrame, events: DataFrame, root: str, trigger: dict | None = None) -> tuple[StreamingQuery, KeyedTable]:
    """Start keeping the distinct times and events of every order id in a keyed table.

    An order has few events, so a row stays small.  Nothing is ever dropped as late.  The
    table unites what its micro-batches bring, so the stream needs no state."""
    no_order, no_event = F.array().cast("array<struct<at: timestamp_ntz>>"), F.array().cast("array<struct<event_id: bigint, at: timestamp_ntz>>")
    sides = orders.select("id", F.array(F.struct(F.col("order_created_timestamp").alias("at"))).alias("orders"), no_event.alias("events")).union(
        events.select("order_id", no_order, F.array(F.struct("event_id", F.col("event_time").alias("at"))))
    )
    return start_keyed_table(sides, ["id"], root, trigger, UnitedTable)


def matched_orders(known: DataFrame, within: str = MATCH_WITHIN) -> DataFrame:
    """Every order with the number of its events and their first and last time."""
    order = known.select("id", F.explode("orders.at").alias("order_created_timestamp"), "events")
    until = F.col("order_created_timestamp") + F.expr(f"INTERVAL {within}")
    mine = F.filter("events", lambda e: (e["at"] >= F.col("order_created_timestamp")) & (e["at"] <= until))
    return order.withColumn("mine", mine).select(
        "id", "order_created_timestamp", F.size("mine").cast("bigint").alias("events"),
        F.array_min("mine.at").alias("first_event_at"), F.array_max("mine.at").alias("last_event_at"),
    )


def order_event_match_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run both streams over all orders and events; returns every order with its events."""
    root = run_folder(spark, "order_event_match_stream")
    silent = start_silent_orders(order_stream(spark, source_dir), event_stream(spark, source_dir), root)
    query, table = start_order_events(order_stream(spark, source_dir), event_stream(spark, source_dir), f"{root}/known")
    run_available(silent)
    run_available(query)
    known = table.read(spark)
    return matched_orders(known if known is not None else spark.createDataFrame([], table.schema))


ORDER_EVENT_MATCH_STREAM_SQL = """
SELECT o.id, o.order_created_timestamp, count(e.event_id) AS events, min(e.event_time) AS first_event_at, max(e.event_time) AS last_event_at
FROM (SELECT DISTINCT id, order_created_timestamp FROM order_detail) o
LEFT JOIN (SELECT DISTINCT event_id, order_id, event_time FROM order_status_events) e
       ON e.order_id = o.id AND e.event_time BETWEEN o.order_created_timestamp AND o.order_created_timestamp + INTERVAL 3 HOUR
GROUP BY o.id, o.order_created_timestamp
"""

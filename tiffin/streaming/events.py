"""Jobs over the order status event stream.

The stream is read in arrival order from the events table.  Redelivered
events (same event_id, identical rows) are dropped by one stateful
de-duplication stream on event_id that lands each event once; the jobs
that count events read that landed table as their stream, so every count
is a count of distinct events and the event-id state exists only once.
Per-key results are stateful streaming aggregations in update mode,
merged batch by batch into a keyed table (``KeyedTable``); because
aggregation state is keyed by the result key and combines with max/min/count,
arrival order never changes a result and a late event only changes the row it
belongs to.

Exactness for events that arrive arbitrarily late needs state for every key
ever seen; on a cluster run these jobs with the RocksDB state store provider
so that state lives on local disk and in checkpoints rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions import day_key, normalised_status
from tiffin.functions.columns import hour_start, instant_to_ntz, ntz_to_instant
from tiffin.session import run_folder
from tiffin.sources import tables
from tiffin.spec import STATUS_EVENTS
from tiffin.streaming.common import KeyedTable, read_table_stream, run_available, start

PLACED, ACCEPTED, PICKED_UP, DELIVERED, CANCELLED = "PLACED", "ACCEPTED", "PICKED_UP", "DELIVERED", "CANCELLED"
WINDOW = "15 minutes"
WATERMARK_DELAY = "2 hours"
SESSION_GAP = "30 minutes"
_SESSION_GAP_MICROS = 30 * 60 * 1_000_000
_EPOCH = "1970-01-01 00:00:00"
LATE_SECONDS = 3600


def event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw status events as a stream, in arrival order."""
    return read_table_stream(spark, tables.source_path(source_dir, "order_status_events"), STATUS_EVENTS,
                             max_files_per_trigger)


def distinct_events(stream: DataFrame) -> DataFrame:
    """Each event_id once; redeliveries are identical rows, so the kept copy
    is fully determined."""
    return stream.dropDuplicates(["event_id"])


def start_keyed_table(
    aggregated: DataFrame, keys: list[str], root: str, trigger: dict | None = None, kind: type[KeyedTable] = KeyedTable
) -> tuple[StreamingQuery, KeyedTable]:
    """Start an update-mode aggregation that upserts its rows, batch by
    batch, into a keyed table under ``root``; restarting on the same
    ``root`` resumes from the checkpoint."""
    table = kind(f"{root}/table", keys, aggregated.schema)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: table.upsert(df, batch_id))
    return start(writer, f"{root}/checkpoint", trigger), table


def _upsert_job(spark: SparkSession, aggregated: DataFrame, keys: list[str], root: str) -> KeyedTable:
    query, table = start_keyed_table(aggregated, keys, root)
    run_available(query)
    return table


def _final(spark: SparkSession, table: KeyedTable, empty_schema: str) -> DataFrame:
    df = table.read(spark)
    return df if df is not None else spark.createDataFrame([], empty_schema)


# -------------------------------------------------------------- dedup sink
def start_distinct_events(spark: SparkSession, source_dir: str, root: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None, wanted: str = "true") -> StreamingQuery:
    """Start streaming distinct events into the Parquet table ``root/events``;
    only the ``wanted`` ones take up state.
    The file sink commits each micro-batch once, so a restart never writes
    an event twice."""
    writer = (
        distinct_events(event_stream(spark, source_dir, max_files_per_trigger).where(wanted))
        .writeStream.format("parquet")
        .option("path", f"{root}/events")
        .outputMode("append")
    )
    return start(writer, f"{root}/checkpoint", trigger)


def land_distinct_events(spark: SparkSession, source_dir: str, root: str, wanted: str = "true") -> str:
    """Land every available distinct event that is wanted and return the table's path."""
    run_available(start_distinct_events(spark, source_dir, root, wanted=wanted))
    return f"{root}/events"


def distinct_event_table_stream(spark: SparkSession, source_dir: str, root: str, wanted: str = "true") -> DataFrame:
    """Distinct events as a stream read from the de-duplicated event table.

    One de-duplication stream lands each event once into ``root/distinct``;
    downstream streams read that table (only its committed files), so they
    keep no de-duplication state of their own -- one copy of the event-id
    state serves every downstream job."""
    landed = land_distinct_events(spark, source_dir, f"{root}/distinct", wanted)
    return read_table_stream(spark, landed, STATUS_EVENTS)


def status_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each status event once, all seven columns unchanged."""
    out = land_distinct_events(spark, source_dir, run_folder(spark, "status_event_dedup"))
    return spark.read.schema(STATUS_EVENTS.schema).parquet(out)


# ------------------------------------------------------- current-state upsert
def order_state_aggregate(events: DataFrame) -> DataFrame:
    """Per order: last event by (event_time, event_id), distinct event count,
    last non-NULL driver and the order's restaurant."""
    order_key = F.struct("event_time", "event_id")
    return events.groupBy("order_id").agg(
        F.max_by(F.struct("status", "event_time"), order_key).alias("__last"),
        F.count(F.lit(1)).alias("event_count"),
        F.max_by("driver_id", F.when(F.col("driver_id").isNotNull(), order_key)).alias("driver_id"),
        F.max("restaurant_id").alias("restaurant_id"),
    ).select(
        "order_id",
        F.col("__last.status").alias("status"),
        F.col("__last.event_time").alias("status_time"),
        F.col("event_count").cast("bigint"),
        "driver_id",
        "restaurant_id",
    )


def order_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with its current status, upserted from the stream."""
    root = run_folder(spark, "order_status_upsert")
    agg = order_state_aggregate(distinct_event_table_stream(spark, source_dir, root))
    table = _upsert_job(spark, agg, ["order_id"], root)
    return _final(spark, table, "order_id string, status string, status_time timestamp_ntz, event_count bigint, "
                                "driver_id string, restaurant_id string")


# ------------------------------------------------------------ durations
def delivery_aggregate(events: DataFrame) -> DataFrame:
    st = F.col("status")
    return events.groupBy("order_id").agg(
        F.min(F.when(st == PLACED, F.col("event_time"))).alias("placed_at"),
        F.min(F.when(st == DELIVERED, F.col("event_time"))).alias("delivered_at"),
        F.max("restaurant_id").alias("restaurant_id"),
    )


def minutes_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 60e6


def delivery_duration_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placement-to-delivery minutes for each delivered order.  Earliest
    times are min aggregates, so redeliveries need no de-duplication."""
    root = run_folder(spark, "delivery_duration_stream")
    table = _upsert_job(spark, delivery_aggregate(event_stream(spark, source_dir)), ["order_id"], root)
    df = _final(spark, table, "order_id string, placed_at timestamp_ntz, delivered_at timestamp_ntz, restaurant_id string")
    return df.where(F.col("placed_at").isNotNull() & F.col("delivered_at").isNotNull()).select(
        "order_id", "placed_at", "delivered_at", minutes_between("placed_at", "delivered_at").alias("delivery_minutes"),
        "restaurant_id",
    )


# ------------------------------------------------------------ windows
def status_counts_by_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct events per 15-minute event-time window and status, counting
    every event however late it arrives (no watermark: each window's count
    stays open and is updated in place)."""
    root = run_folder(spark, "status_counts_by_window")
    agg = (
        distinct_event_table_stream(spark, source_dir, root)
        .groupBy(F.window("event_time", WINDOW).start.alias("window_start"), "status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    )
    table = _upsert_job(spark, agg, ["window_start", "status"], root)
    return _final(spark, table, "window_start timestamp_ntz, status string, events bigint")


def start_windowed_counts(spark: SparkSession, source_dir: str, root: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start counting distinct events per 15-minute window with bounded state.

    The event-time watermark trails the latest event seen by two hours.  A
    window is appended to ``root/counts`` once the watermark passes its end;
    a micro-batch drops events older than the watermark the previous batch
    reached (their windows are closed).  De-duplication and window state are
    released as the watermark passes, so state stays bounded."""
    counted = (
        event_stream(spark, source_dir, max_files_per_trigger)
        .withColumn("event_instant", ntz_to_instant("event_time"))
        .withWatermark("event_instant", WATERMARK_DELAY)
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("event_instant", WINDOW))
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
        .select(
            instant_to_ntz("window.start").alias("window_start"),
            instant_to_ntz("window.end").alias("window_end"),
            "events",
        )
    )
    writer = counted.writeStream.format("parquet").option("path", f"{root}/counts").outputMode("append")
    return start(writer, f"{root}/checkpoint", trigger)


def windowed_counts_with_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct events per closed 15-minute window under a two-hour
    watermark (see ``start_windowed_counts``)."""
    root = run_folder(spark, "windowed_counts_with_watermark")
    run_available(start_windowed_counts(spark, source_dir, root))
    return spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, events bigint").parquet(
        f"{root}/counts"
    )


def restaurant_hourly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant and event hour: distinct events of each status."""
    root = run_folder(spark, "restaurant_hourly_activity")
    st = F.col("status")
    agg = (
        distinct_event_table_stream(spark, source_dir, root)
        .where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", hour_start("event_time").alias("hour_start"))
        .agg(
            F.count_if(st == PLACED).cast("bigint").alias("placed"),
            F.count_if(st == ACCEPTED).cast("bigint").alias("accepted"),
            F.count_if(st == PICKED_UP).cast("bigint").alias("picked_up"),
            F.count_if(st == DELIVERED).cast("bigint").alias("delivered"),
            F.count_if(st == CANCELLED).cast("bigint").alias("cancelled"),
        )
    )
    table = _upsert_job(spark, agg, ["restaurant_id", "hour_start"], root)
    return _final(spark, table, "restaurant_id string, hour_start timestamp_ntz, placed bigint, accepted bigint, "
                                "picked_up bigint, delivered bigint, cancelled bigint")


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event day: distinct events, late (> 1 hour) and early (ingested
    before their event time) events and the worst delay in seconds."""
    root = run_folder(spark, "late_event_report")
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingest_time")) / 1e6
    agg = (
        distinct_event_table_stream(spark, source_dir, root)
        .withColumn("__delay", delay)
        .groupBy(day_key("event_time").alias("dt"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.count_if(F.col("__delay") > LATE_SECONDS).cast("bigint").alias("late_events"),
            F.count_if(F.col("__delay") < 0).cast("bigint").alias("early_events"),
            F.max("__delay").alias("max_delay_seconds"),
        )
    )
    table = _upsert_job(spark, agg, ["dt"], root)
    return _final(spark, table, "dt string, events bigint, late_events bigint, early_events bigint, "
                                "max_delay_seconds double")


# ------------------------------------------------------------ sessions
def driver_sessions(events: DataFrame) -> DataFrame:
    """Sessions per driver split by 30 minutes of silence.

    Events closer than the gap always share a session, so each driver's
    events are first summarised per minute (first and last time, count) with
    a map-side-combined aggregate.  The summaries are then merged with a
    session window whose gap runs from each summary's first time to 30
    minutes after its last.  The merge therefore sees at most one row per
    driver and active minute -- bounded by the calendar, not by how many
    events a very active driver produces.
    """
    minutes = (
        events.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id", F.timestamp_diff("MINUTE", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("event_time"))
                 .alias("__minute"))
        .agg(F.min("event_time").alias("__first"), F.max("event_time").alias("__last"),
             F.count(F.lit(1)).alias("__n"))
    )
    # Spark merges windows whose bounds touch, but a silence of exactly the gap
    # starts a new session: each window ends one microsecond short of
    # last + gap, and the microsecond is added back to the reported end.
    span_micros = F.timestamp_diff("MICROSECOND", F.col("__first"), F.col("__last")) + F.lit(_SESSION_GAP_MICROS - 1)
    gap = F.make_interval(secs=(span_micros / F.lit(1_000_000)).cast("decimal(18,6)"))
    return (
        minutes.groupBy("driver_id", F.session_window("__first", gap).alias("s"))
        .agg(F.sum("__n").cast("bigint").alias("events"))
        .select(
            "driver_id",
            F.col("s.start").cast("timestamp_ntz").alias("session_start"),
            (F.col("s.end").cast("timestamp_ntz") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
            "events",
        )
    )


def driver_activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver activity sessions over the stream's distinct events.

    The stream lands distinct events exactly once; sessions are then merged
    over the landed events, because a late event can join two sessions long
    after both closed."""
    out = land_distinct_events(spark, source_dir, run_folder(spark, "driver_activity_sessions"))
    return driver_sessions(spark.read.schema(STATUS_EVENTS.schema).parquet(out))


# ---------------------------------------------------------- reconciliation
def event_outcomes(events: DataFrame) -> DataFrame:
    st = F.col("status")
    return events.groupBy("order_id").agg(
        F.max((st == DELIVERED).cast("int")).alias("delivered"),
        F.max((st == CANCELLED).cast("int")).alias("cancelled"),
    )


def reconcile(outcomes: DataFrame, orders: DataFrame) -> DataFrame:
    """(event_outcome, order_status) pairs with their distinct order counts."""
    statuses = (
        orders.where(F.col("status").isNotNull())
        .select(F.col("id").alias("order_id"), normalised_status("status").alias("s"))
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("s").alias("s"))
    )
    outcome = F.when(F.col("delivered") == 1, DELIVERED).when(F.col("cancelled") == 1, CANCELLED).otherwise("OPEN")
    order_status = F.when(F.col("n").isNull(), "MISSING").when(F.col("n") > 1, "CONFLICT").otherwise(F.col("s"))
    return (
        outcomes.join(statuses, "order_id", "left")
        .groupBy(outcome.alias("event_outcome"), order_status.alias("order_status"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def event_order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tracked order's outcome in the stream against its status in the
    order table."""
    root = run_folder(spark, "event_order_reconciliation")
    table = _upsert_job(spark, event_outcomes(event_stream(spark, source_dir)), ["order_id"], root)
    outcomes = _final(spark, table, "order_id string, delivered int, cancelled int")
    return reconcile(outcomes, tables.orders(spark, source_dir))


# ------------------------------------------- expected-result SQL (DuckDB)
STATUS_EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM order_status_events"

ORDER_STATUS_UPSERT_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_status_events),
     last AS (SELECT order_id, status, event_time FROM (
                SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
                FROM e) WHERE rn = 1),
     drv AS (SELECT order_id, driver_id FROM (
                SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
                FROM e WHERE driver_id IS NOT NULL) WHERE rn = 1),
     agg AS (SELECT order_id, count(*) AS event_count, max(restaurant_id) AS restaurant_id FROM e GROUP BY order_id)
SELECT agg.order_id, last.status, last.event_time AS status_time, agg.event_count::BIGINT AS event_count,
       drv.driver_id, agg.restaurant_id
FROM agg JOIN last ON agg.order_id = last.order_id LEFT JOIN drv ON agg.order_id = drv.order_id
"""

DELIVERY_DURATION_STREAM_SQL = """
SELECT order_id, placed_at, delivered_at, (epoch_us(delivered_at) - epoch_us(placed_at)) / 60e6 AS delivery_minutes,
       restaurant_id
FROM (SELECT order_id, min(event_time) FILTER (WHERE status = 'PLACED') AS placed_at,
             min(event_time) FILTER (WHERE status = 'DELIVERED') AS delivered_at, max(restaurant_id) AS restaurant_id
      FROM order_status_events GROUP BY order_id)
WHERE placed_at IS NOT NULL AND delivered_at IS NOT NULL
"""

STATUS_COUNTS_BY_WINDOW_SQL = """
SELECT date_trunc('hour', event_time) + to_minutes(CAST(floor(minute(event_time) / 15) * 15 AS BIGINT))
           AS window_start,
       status, count(DISTINCT event_id)::BIGINT AS events
FROM order_status_events GROUP BY 1, 2
"""

RESTAURANT_HOURLY_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_status_events WHERE restaurant_id IS NOT NULL)
SELECT restaurant_id, date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (WHERE status = 'PLACED')::BIGINT AS placed,
       count(*) FILTER (WHERE status = 'ACCEPTED')::BIGINT AS accepted,
       count(*) FILTER (WHERE status = 'PICKED_UP')::BIGINT AS picked_up,
       count(*) FILTER (WHERE status = 'DELIVERED')::BIGINT AS delivered,
       count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT AS cancelled
FROM e GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = """
WITH d AS (SELECT *, (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS delay
           FROM (SELECT DISTINCT * FROM order_status_events))
SELECT strftime(event_time, '%Y%m%d') AS dt, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_events,
       count(*) FILTER (WHERE delay < 0)::BIGINT AS early_events, max(delay) AS max_delay_seconds
FROM d GROUP BY 1
"""

DRIVER_ACTIVITY_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_status_events WHERE driver_id IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                            OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
           FROM e WINDOW w AS (PARTITION BY driver_id ORDER BY event_time, event_id)),
     s AS (SELECT *, sum(new_s) OVER (PARTITION BY driver_id ORDER BY event_time, event_id
                                      ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT driver_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS events
FROM s GROUP BY driver_id, sid
"""

EVENT_ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT order_id,
                  CASE WHEN bool_or(status = 'DELIVERED') THEN 'DELIVERED'
                       WHEN bool_or(status = 'CANCELLED') THEN 'CANCELLED' ELSE 'OPEN' END AS event_outcome
           FROM order_status_events GROUP BY order_id),
     s AS (SELECT id, count(DISTINCT upper(trim(status))) AS n, min(upper(trim(status))) AS st
           FROM order_detail WHERE status IS NOT NULL GROUP BY id)
SELECT event_outcome, CASE WHEN s.n IS NULL THEN 'MISSING' WHEN s.n > 1 THEN 'CONFLICT' ELSE s.st END
           AS order_status,
       count(*)::BIGINT AS orders
FROM o LEFT JOIN s ON o.order_id = s.id GROUP BY 1, 2
"""

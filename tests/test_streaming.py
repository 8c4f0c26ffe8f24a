"""Streaming jobs stopped and restarted on the same checkpoint give the same
result as one run over all input, with nothing lost or repeated."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tiffin.plans.warehouse import order_detail_frame
from tiffin.sources import files
from tiffin.spec import ORDER_DETAIL, STATUS_EVENTS
from tiffin.streaming import events, landing


def _split_into_files(spark, df, n: int, order_col: str) -> list:
    """Split a table into ``n`` arrival-ordered chunks (one file each)."""
    pdf = df.toPandas().sort_values([order_col]).reset_index(drop=True)
    return [pdf.iloc[len(pdf) * i // n: len(pdf) * (i + 1) // n] for i in range(n)]


def _write_chunk(spark, pdf: pd.DataFrame, schema, folder: str) -> None:
    spark.createDataFrame(pdf, schema).coalesce(1).write.mode("append").parquet(folder)


def test_event_dedup_survives_restart(spark, sf0001, scratch):
    src = f"{scratch}/src/order_status_events.parquet"
    ev = spark.read.schema(STATUS_EVENTS.schema).parquet(f"{sf0001}/order_status_events.parquet")
    chunks = _split_into_files(spark, ev, 3, "ingest_time")
    _write_chunk(spark, chunks[0], STATUS_EVENTS.schema, src)
    _write_chunk(spark, chunks[1], STATUS_EVENTS.schema, src)
    root = f"{scratch}/job"
    events.land_distinct_events(spark, f"{scratch}/src", root)      # first run: two files
    _write_chunk(spark, chunks[2], STATUS_EVENTS.schema, src)
    out = events.land_distinct_events(spark, f"{scratch}/src", root)  # restart: the third file
    got = spark.read.schema(STATUS_EVENTS.schema).parquet(out)
    assert got.count() == got.select("event_id").distinct().count() == ev.select("event_id").distinct().count()
    assert got.exceptAll(ev.distinct()).count() == 0


def test_upsert_restart_and_late_events(spark, sf0001, scratch):
    src = f"{scratch}/src/order_status_events.parquet"
    ev = spark.read.schema(STATUS_EVENTS.schema).parquet(f"{sf0001}/order_status_events.parquet")
    # Deliver the events newest first, so earlier events arrive late.
    pdf = ev.toPandas().sort_values("event_time", ascending=False).reset_index(drop=True)
    half = len(pdf) // 2
    root = f"{scratch}/job"

    def run():
        agg = events.order_state_aggregate(events.distinct_events(
            events.event_stream(spark, f"{scratch}/src", max_files_per_trigger=1)))
        return events._upsert_job(spark, agg, ["order_id"], root)

    _write_chunk(spark, pdf.iloc[:half], STATUS_EVENTS.schema, src)
    run().compact(spark)  # later reads start from the compacted base
    _write_chunk(spark, pdf.iloc[half:], STATUS_EVENTS.schema, src)
    table = run()
    got = table.read(spark)
    expected = events.order_state_aggregate(ev.dropDuplicates(["event_id"]))
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_order_stream_landing_restart(spark, sf0001, scratch):
    src = f"{scratch}/src/order_detail.parquet"
    orders = spark.read.parquet(f"{sf0001}/order_detail.parquet")
    first = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    root = f"{scratch}/job"
    orders.where(first).coalesce(1).write.mode("append").parquet(src)
    landing.land_order_stream(spark, src, root, max_files_per_trigger=1)
    orders.where(~first).coalesce(1).write.mode("append").parquet(src)
    out = landing.land_order_stream(spark, src, root, max_files_per_trigger=1)
    got = files.parquet_partitioned_scan(spark, out, ORDER_DETAIL)
    expected = order_detail_frame(spark, sf0001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_watermark_counts_are_bounded(spark, sf0001):
    got = events.windowed_counts_with_watermark(spark, sf0001)
    assert got.columns == ["window_start", "window_end", "events"]
    assert got.where((F.unix_timestamp(F.col("window_end").cast("timestamp")) -
                      F.unix_timestamp(F.col("window_start").cast("timestamp"))) != 900).count() == 0
    distinct_events = spark.read.parquet(f"{sf0001}/order_status_events.parquet").select("event_id").distinct().count()
    assert got.agg(F.sum("events")).collect()[0][0] <= distinct_events


def test_watermark_drops_late_events(spark, scratch):
    import datetime as dt
    import time

    from tiffin.spec import STATUS_EVENTS

    def ev(i, hh, mm):
        t = dt.datetime(2021, 1, 5, hh, mm)
        return (i, f"o{i}", "PLACED", t, t, None, "R1")

    # Made-up events, arriving in four files (one micro-batch each).  A batch
    # drops events older than the watermark the previous batch reached, and
    # closes windows that end before its own watermark.
    arrivals = [
        [ev(1, 10, 0), ev(2, 10, 5), ev(3, 10, 20)],
        [ev(4, 13, 0)],  # the next batch's watermark is 11:00
        [ev(6, 12, 50), ev(1, 10, 0)],  # on time, and a redelivery; 10:00 and 10:15 windows close
        [ev(5, 10, 10)],  # older than the 11:00 watermark: dropped
    ]
    src = f"{scratch}/src/order_status_events.parquet"
    for rows in arrivals:
        spark.createDataFrame(rows, STATUS_EVENTS.schema).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)  # distinct file times keep the arrival order
    root = f"{scratch}/job"
    events.run_available(events.start_windowed_counts(spark, f"{scratch}/src", root, max_files_per_trigger=1))
    got = sorted((r["window_start"], r["events"]) for r in
                 spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, events bigint")
                 .parquet(f"{root}/counts").collect())
    # Only windows that closed before the 11:00 watermark are emitted; the
    # redelivery counts once and the 10:10 straggler is dropped.
    assert got == [(dt.datetime(2021, 1, 5, 10, 0), 2), (dt.datetime(2021, 1, 5, 10, 15), 1)]


def test_chained_streams_restart(spark, sf0001, scratch):
    src = f"{scratch}/src/order_status_events.parquet"
    ev = spark.read.schema(STATUS_EVENTS.schema).parquet(f"{sf0001}/order_status_events.parquet")
    chunks = _split_into_files(spark, ev, 2, "ingest_time")
    root = f"{scratch}/job"

    def run():
        agg = events.order_state_aggregate(events.distinct_event_table_stream(spark, f"{scratch}/src", root))
        return events._upsert_job(spark, agg, ["order_id"], root)

    _write_chunk(spark, chunks[0], STATUS_EVENTS.schema, src)
    run()
    _write_chunk(spark, chunks[1], STATUS_EVENTS.schema, src)
    got = run().read(spark)
    expected = events.order_state_aggregate(ev.dropDuplicates(["event_id"]))
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0

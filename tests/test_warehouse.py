"""Warehouse behaviour: overwrites, day merges, catalog publishing, gates and
reruns of the daily refresh.  Small CSV inputs are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tiffin.plans import refresh, source_gate, warehouse
from tiffin.sources import files, storage, tables
from tiffin.spec import ORDER_DETAIL


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _days(path: str) -> set[str]:
    return {d for d in os.listdir(_local(path)) if d.startswith("dt=")}


def test_static_overwrite_drops_absent_days(spark, sf0001, scratch):
    orders = warehouse.order_detail_frame(spark, sf0001)
    out = f"{scratch}/order_detail"
    files.parquet_daily_write(orders, out)
    before = _days(out)
    assert "dt=__HIVE_DEFAULT_PARTITION__" in before  # NULL timestamps keep their rows
    files.parquet_daily_write(orders.where(~F.col("dt").eqNullSafe("20210115")), out)
    assert _days(out) == before - {"dt=20210115"}
    back = files.parquet_partitioned_scan(spark, out, ORDER_DETAIL)
    assert back.count() == orders.where(~F.col("dt").eqNullSafe("20210115")).count()


def test_day_replace_is_idempotent_and_local(spark, sf0001, scratch):
    orders = warehouse.order_detail_frame(spark, sf0001)
    out = f"{scratch}/order_detail"
    files.parquet_daily_write(orders, out)
    untouched = os.path.join(_local(out), "dt=20210201")
    stamp = {f: os.stat(os.path.join(untouched, f)).st_mtime_ns for f in os.listdir(untouched)}
    new_rows = orders.where(F.col("dt") == "20210115").limit(3)
    files.parquet_days_replace(new_rows, out)
    files.parquet_days_replace(new_rows, out)
    back = files.parquet_partitioned_scan(spark, out, ORDER_DETAIL)
    assert back.where(F.col("dt") == "20210115").count() == 3
    assert {f: os.stat(os.path.join(untouched, f)).st_mtime_ns for f in os.listdir(untouched)} == stamp


def test_catalog_publish_and_republish(spark, sf0001, scratch):
    paths = refresh.build_all(spark, sf0001, scratch)
    refresh.publish_tables(spark, paths, "tiffin_test", f"{scratch}/catalog")
    info = {r["table_name"]: r for r in refresh.inspect_tables(spark, list(paths), "tiffin_test").collect()}
    n = tables.orders(spark, sf0001).count()
    assert info["order_detail"]["row_count"] == n and info["order_detail_new"]["null_discount_no_null"] == 0
    assert [info[t]["column_count"] for t in ("order_detail", "restaurant_detail", "order_detail_new",
                                              "restaurant_detail_new")] == [9, 7, 10, 8]
    cols = spark.table("tiffin_test.order_detail_new").columns
    assert cols.index("discount_no_null") == cols.index("discount") + 1
    # dropping the definition leaves the files
    spark.sql("DROP TABLE tiffin_test.order_detail")
    assert os.path.isdir(_local(paths["order_detail"]))
    # a day removed from storage disappears from the catalog on republish
    orders = files.parquet_partitioned_scan(spark, paths["order_detail"], ORDER_DETAIL)
    # the new content is materialised first: the table is read and replaced
    files.parquet_daily_write(orders.where(~F.col("dt").eqNullSafe("20210115")).checkpoint(eager=True), paths["order_detail"])
    refresh.publish_tables(spark, {"order_detail": paths["order_detail"]}, "tiffin_test")
    parts = {r[0] for r in spark.sql("SHOW PARTITIONS tiffin_test.order_detail").collect()}
    assert "dt=20210115" not in parts and "dt=20210116" in parts


def test_refresh_rerun_gate_and_restart(spark, sf0001, scratch):
    root = f"{scratch}/wh"
    first = {r["artifact"]: (r["row_count"], r["state"]) for r in refresh.refresh(spark, sf0001, root, "r1").collect()}
    assert {s for _, s in first.values()} == {"published"}
    # decimals of both restaurant tables use the legacy fixed-length encoding
    import glob

    import pyarrow.parquet as pq

    for table in ("restaurant_detail", "restaurant_detail_new"):
        part = glob.glob(f"{_local(root)}/runs/r1/attempt-1/warehouse/{table}/dt=latest/*.parquet")[0]
        schema = pq.ParquetFile(part).schema
        assert schema.column(schema.names.index("latitude")).physical_type == "FIXED_LEN_BYTE_ARRAY"
    report = _local(f"{root}/reports/discount.csv")
    with open(report) as fh:
        published = fh.read()
    # a failed gate publishes nothing and leaves the last reports intact
    bad = {"order_detail": 1, "order_detail_new": 1, "restaurant_detail": 1, "restaurant_detail_new": 1}
    failed = {r["artifact"]: r["state"] for r in refresh.refresh(spark, sf0001, root, "r2", expected=bad).collect()}
    assert failed["order_detail"] == "failed" and failed["discount_report"] == "skipped"
    with open(report) as fh:
        assert fh.read() == published
    assert spark.table("warehouse.order_detail").count() == first["order_detail"][0]
    # restarting r2 with correct expectations finishes it; the result equals a clean run
    again = {r["artifact"]: (r["row_count"], r["state"]) for r in refresh.refresh(spark, sf0001, root, "r2").collect()}
    assert again == first
    with open(report) as fh:
        assert sorted(fh.read().splitlines()) == sorted(published.splitlines())


def test_source_load_gate(spark, scratch):
    base = _local(scratch)
    os.makedirs(base, exist_ok=True)
    header = "order_created_timestamp,status,price,discount,id,driver_id,user_id,restaurant_id\n"
    # Made-up orders: a clean file, one with a repeated id, one with a bad price.
    good = header + "2021-01-01 10:00:00,COMPLETED,100,1.5,a1,D1,U1,R1\n2021-01-02 11:00:00,,,,a2,,,\n"
    dup = good + "2021-01-03 12:00:00,CANCELLED,5,,a1,,,R2\n"
    badval = header + "2021-01-01 10:00:00,COMPLETED,oops,1.5,b1,D1,U1,R1\n"
    rest = "id,restaurant_name,category,estimated_cooking_time,latitude,longitude\nR1,\"Comma, Cafe\",PIZZA,30,13.5,100.5\n"
    for name, text in {"good.csv": good, "dup.csv": dup, "bad.csv": badval, "rest.csv": rest}.items():
        with open(os.path.join(base, name), "w") as fh:
            fh.write(text)
    ok = refresh.load_source_tables(spark, {"order_detail": f"{base}/good.csv", "restaurant_detail": f"{base}/rest.csv"},
                                     f"{scratch}/db1")
    assert {r["table_name"]: (r["file_rows"], r["loaded_rows"], r["passed"]) for r in ok.collect()} == {
        "order_detail": (2, 2, True), "restaurant_detail": (1, 1, True)}
    res = refresh.load_source_tables(spark, {"order_detail": f"{base}/dup.csv", "restaurant_detail": f"{base}/rest.csv"},
                                      f"{scratch}/db2")
    rows = {r["table_name"]: r for r in res.collect()}
    assert rows["order_detail"]["duplicate_keys"] == 1 and rows["order_detail"]["loaded_rows"] == 0
    with pytest.raises(refresh.QualityGateError) as err:
        refresh.source_load_gate(res)
    assert err.value.failures == ["order_detail"]
    res = refresh.load_source_tables(spark, {"order_detail": f"{base}/bad.csv"}, f"{scratch}/db3")
    assert [(r["loaded_rows"], r["passed"]) for r in res.collect()] == [(0, False)]


def test_count_gate_defaults_pass(spark, sf0001):
    rows = {r["table_name"]: r for r in refresh.warehouse_count_gate(spark, sf0001).collect()}
    n_orders = tables.orders(spark, sf0001).count()
    n_rest = tables.restaurants(spark, sf0001).count()
    assert {k: (r["expected"], r["actual"], r["passed"]) for k, r in rows.items()} == {
        "order_detail": (n_orders, n_orders, True), "order_detail_new": (n_orders, n_orders, True),
        "restaurant_detail": (n_rest, n_rest, True), "restaurant_detail_new": (n_rest, n_rest, True)}


def test_count_gate_names_every_failure(spark, sf0001, scratch):
    paths = refresh.build_all(spark, sf0001, scratch)
    want = {"order_detail": 1, "order_detail_new": 2, "restaurant_detail": tables.restaurants(spark, sf0001).count(),
            "restaurant_detail_new": 3}
    res = refresh.count_gate_results(spark, paths, want)
    with pytest.raises(refresh.QualityGateError) as err:
        refresh.raise_on_failures(res, "warehouse count gate", "table_name")
    assert sorted(err.value.failures) == ["order_detail", "order_detail_new", "restaurant_detail_new"]


def test_validation_with_no_failures(spark, scratch):
    from tiffin.plans.audits import _reasons, _write_outcomes

    # Made-up rows that pass every check.
    df = spark.createDataFrame([("a1", 1), ("a2", 2)], "id string, price int")
    flagged = df.select("*", _reasons({"negative_price": F.col("price") < 0}).alias("reasons"))
    assert _write_outcomes(flagged, scratch).count() == 0


def test_every_job_runs_on_empty_tables(spark, sf0001, scratch):
    from tiffin.jobs import JOBS

    for t in ("order_detail", "restaurant_detail", "order_status_events", "extract_lines", "order_extracts", "restaurant_extracts"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0).write.parquet(f"{scratch}/{t}.parquet")
    failures = {}
    for name, job in JOBS.items():
        try:
            job(spark, scratch).count()
        except Exception as exc:  # collect every failing job, not just the first
            failures[name] = str(exc).splitlines()[0]
    assert failures == {}


def test_steps_retry_once_and_gates_do_not(spark):
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise OSError("storage hiccup")  # made up for the test
        return "done"

    assert refresh.with_retry(flaky, delay_seconds=0) == "done" and len(calls) == 2

    def always_fails():
        calls.append(1)
        raise OSError("still down")  # made up for the test

    calls.clear()
    with pytest.raises(OSError):
        refresh.with_retry(always_fails, delay_seconds=0)
    assert len(calls) == 2

    def gate():
        calls.append(1)
        raise refresh.QualityGateError("count gate", ["order_detail"])

    calls.clear()
    with pytest.raises(refresh.QualityGateError):
        refresh.with_retry(gate, delay_seconds=0)
    assert len(calls) == 1


def test_catalog_publish_job_matches_the_tables(spark, sf0001):
    import pyarrow.parquet as pq

    rows = {r["table_name"]: r for r in refresh.warehouse_catalog_publish(spark, sf0001).collect()}
    o = pq.read_table(f"{sf0001}/order_detail.parquet").to_pylist()
    n_rest = pq.read_metadata(f"{sf0001}/restaurant_detail.parquet").num_rows
    days = {r["order_created_timestamp"].strftime("%Y%m%d") if r["order_created_timestamp"] else None for r in o}
    null_discount = sum(1 for r in o if r["discount"] is None)  # NaN is not NULL
    expected = {
        "order_detail": (len(o), 9, len(days), null_discount, None),
        "order_detail_new": (len(o), 10, len(days), null_discount, 0),
        "restaurant_detail": (n_rest, 7, 1, None, None),
        "restaurant_detail_new": (n_rest, 8, 1, None, None),
    }
    got = {name: (r["row_count"], r["column_count"], r["partition_count"], r["null_discount"],
                  r["null_discount_no_null"]) for name, r in rows.items()}
    assert got == expected


def test_approx_quantiles_rank_error_on_orders(spark, sf001):
    import math

    import pandas as pd

    o = pd.read_parquet(f"{sf001}/order_detail.parquet", columns=["price", "restaurant_id"])
    r = pd.read_parquet(f"{sf001}/restaurant_detail.parquet", columns=["id", "category"]).drop_duplicates("id")
    m = o.merge(r, left_on="restaurant_id", right_on="id").dropna(subset=["price"])
    from tiffin.plans import analytics

    got = {row["category"]: row for row in analytics.approx_price_quantiles_by_category(spark, sf001).collect()}
    for cat, part in m.groupby("category", dropna=False):
        key = None if isinstance(cat, float) else cat
        prices = sorted(int(p) for p in part.price)
        n = len(prices)
        assert got[key]["price_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            pos = [i + 1 for i, v in enumerate(prices) if v == got[key][col]]
            assert pos and min(abs(i - math.ceil(q * n)) for i in pos) <= 0.01 * n


def test_refresh_records_gate_results(spark, sf0001, scratch):
    bad = {"order_detail": 1, "order_detail_new": 1, "restaurant_detail": 1, "restaurant_detail_new": 1}
    refresh.refresh(spark, sf0001, f"{scratch}/wh", "r1", expected=bad).collect()
    recorded = spark.read.parquet(f"{scratch}/wh/runs/r1/attempt-1/checks/count_gate").collect()
    assert sorted(r["table_name"] for r in recorded) == sorted(bad)
    assert not any(r["passed"] for r in recorded)


def _copy_sources(spark, source, target, price):
    """Write the source tables to a new place, every order at one price."""
    tables.orders(spark, source).withColumn("price", F.lit(price)).write.mode("overwrite").parquet(f"{target}/order_detail.parquet")
    tables.restaurants(spark, source).write.mode("overwrite").parquet(f"{target}/restaurant_detail.parquet")


def test_refresh_follows_corrected_sources_and_survives_a_stop(spark, sf0001, scratch, monkeypatch):
    root, source = f"{scratch}/wh", f"{scratch}/sources"

    def run():
        return {r["artifact"]: r["state"] for r in refresh.refresh(spark, source, root, "day", "tiffin_recover", retry_delay_seconds=0).collect()}

    def prices():
        return {r[0] for r in spark.table("tiffin_recover.order_detail_new").select("price").distinct().collect()}

    _copy_sources(spark, sf0001, source, 1)
    assert set(run().values()) == {"published"} and prices() == {1}
    _copy_sources(spark, sf0001, source, 2)
    whole = refresh.warehouse.build_order_detail_new

    def broken(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(refresh.warehouse, "build_order_detail_new", broken)
    stopped = run()
    assert stopped["order_detail_new"] == "failed" and stopped["discount_report"] == "skipped" and len(stopped) == 6
    assert prices() == {1}
    monkeypatch.setattr(refresh.warehouse, "build_order_detail_new", whole)
    assert set(run().values()) == {"published"} and prices() == {2}
    recorded = {r["check_name"]: r for r in spark.read.parquet(f"{root}/runs/day/attempt-2/checks/sources").collect()}
    repeated = tables.orders(spark, source).groupBy("id").count().where("count > 1").count()
    assert recorded["order_detail_repeated_ids"]["actual"] == repeated and recorded["order_detail_rows"]["passed"]
    # Queries over another source leave the published tables alone.
    refresh.catalog_sql_scan(spark, sf0001).collect()
    refresh.warehouse_catalog_publish(spark, sf0001).collect()
    assert prices() == {2}
    # With the expected rows stated, an empty source stops the run before anything is landed.
    tables.orders(spark, sf0001).limit(0).write.mode("overwrite").parquet(f"{source}/order_detail.parquet")
    checks = source_gate.source_expectations({"order_detail": 5})
    stopped = refresh.refresh(spark, source, root, "day", "tiffin_recover", retry_delay_seconds=0, source_checks=checks).collect()
    assert {r["artifact"]: r["state"] for r in stopped}["order_detail"] == "failed" and prices() == {2}
    assert not storage.exists(spark, f"{root}/runs/day/attempt-3/landing")
    # Without, the tables are empty like their source.
    assert set(run().values()) == {"published"} and prices() == set()


def test_landing_keeps_the_empty_marker(spark, scratch):
    # Made-up names: the control character that stands for an empty field, alone and repeated.
    names = ["\u0001", "\u0001\u0001", "", None, "a\u0001", "\r\n"]
    files.text_landing(spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string"), f"{scratch}/land")
    back = files.csv_headerless_scan(spark, f"{scratch}/land", ["i", "n"]).collect()
    assert {int(r["i"]): r["n"] for r in back} == dict(enumerate(names))

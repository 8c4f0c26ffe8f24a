"""The incremental refresh: its laws, stops at every step, and the source checks.
Small orders and restaurants are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.compare import compare, duck
from tiffin.operators.quality import QualityGateError
from tiffin.plans import incremental, source_gate

from tiffin.spec import ORDER_SOURCE, RESTAURANT_SOURCE, WAREHOUSE

START = datetime(2021, 1, 1, 12)


def order(key, day, price=1, discount=None, restaurant="R1"):
    placed = None if day is None else START + timedelta(days=day)
    return (placed, "COMPLETED", price, discount, key, None, "U1", restaurant)


def extracts(spark, rows, source):
    schema = f"row_id long, extracted_at timestamp_ntz, {source.ddl()}"
    return spark.createDataFrame([(i, START + timedelta(days=e), *row) for i, e, row in rows], schema)


@pytest.fixture()
def source(spark, scratch):
    orders = [order("a", 0), order("a", 0), order("b", 0, 2, 0.1), order("c", 1), order("d", 2), order("e", None), order("e", 3)]
    restaurants = [("R1", "One", "THAI", 30.0, 1.0, 2.0), ("R1", "One", "THAI", 30.0, 1.0, 2.0), ("R2", "Two", None, 50.0, None, None)]
    spark.createDataFrame(orders, ORDER_SOURCE.schema).write.parquet(f"{scratch}/order_detail.parquet")
    spark.createDataFrame(restaurants, RESTAURANT_SOURCE.schema).write.parquet(f"{scratch}/restaurant_detail.parquet")
    return scratch


ORDERS = [
    (1, 100, order("new", 0, 5)),  # arrives late, on a day that has other orders
    (2, 100, order("a", 0, 7, 0.5)), (3, 100, order("a", 4, None)),  # a correction moves to another day
    (4, 101, order("c", None, 3)), (5, 101, order("new", 0, 6)), (6, 102, order("c", 1, 4)),
]
RESTAURANTS = [(1, 100, ("R2", "Two", "PIZZA", 50.0, 5.0, 5.0)), (2, 101, ("R2", "Two", "SUSHI", 100.0, 5.0, 5.0)), (3, 101, ("R3", "Three", "THAI", 12.0, 0.0, 1.0))]


def contents(spark, root):
    tables_ = {name: Counter(map(repr, incremental.published_table(spark, root, name).collect())) for name in WAREHOUSE}
    return tables_ | {name: Counter(map(repr, incremental.published_report(spark, root, name).collect())) for name in incremental.REPORTS}


def test_order_of_extracts_does_not_matter(spark, source):
    orders, restaurants = extracts(spark, ORDERS, ORDER_SOURCE), extracts(spark, RESTAURANTS, RESTAURANT_SOURCE)
    root = f"{source}/once"
    incremental.first_load(spark, root, source)
    before = {(p["name"], p["dt"]): p["path"] for p in incremental.published_parts(spark, root)}
    touched = incremental.apply_extracts(spark, root, orders, restaurants)
    days = {"20210101", "20210102", "20210105"}
    assert set(touched) == {f"{t}/{d}" for t in ("order_detail", "order_detail_new") for d in days} | {"restaurant_detail/latest", "restaurant_detail_new/latest"}
    after = {(p["name"], p["dt"]): p["path"] for p in incremental.published_parts(spark, root)}
    assert all(after[key] == path for key, path in before.items() if key[0] in WAREHOUSE and f"{key[0]}/{key[1]}" not in touched)
    once = contents(spark, root)
    rows = [(r["id"], r["dt"], r["price"]) for r in incremental.published_table(spark, root, "order_detail").collect()]
    assert Counter(rows) == Counter([("a", "20210105", None), ("b", "20210101", 2), ("new", "20210101", 6), ("c", "20210102", 4), ("d", "20210103", 1), ("e", None, 1), ("e", "20210104", 1)])
    # Again, and older extracts after newer ones: nothing is written.
    assert incremental.apply_extracts(spark, root, orders, restaurants) == []
    assert incremental.apply_extracts(spark, root, orders.where("row_id <= 2"), restaurants.where("row_id = 1")) == []
    stepwise = f"{source}/stepwise"
    incremental.first_load(spark, stepwise, source)
    for day in (102, 100, 101):
        at = START + timedelta(days=day)
        incremental.apply_extracts(spark, stepwise, orders.where(orders["extracted_at"] == at), restaurants.where(restaurants["extracted_at"] == at))
    assert contents(spark, stepwise) == once


def test_a_stop_at_any_step_leaves_the_published_tables(spark, source, monkeypatch):
    orders, restaurants = extracts(spark, ORDERS, ORDER_SOURCE), extracts(spark, RESTAURANTS, RESTAURANT_SOURCE)
    root = f"{source}/stopped"
    incremental.first_load(spark, root, source)
    first = contents(spark, root)
    for module, name in ((incremental, "_write"), (incremental, "_finish"), (incremental.files, "csv_report_export"), (incremental, "_publish"), (incremental.storage, "rename_replacing")):
        whole, calls = getattr(module, name), []

        def stops(*args, **kwargs):
            # The second write fails: one table is written by then.
            calls.append(name)
            if name != "_write" or len(calls) == 2:
                raise OSError("disk full")
            return whole(*args, **kwargs)

        monkeypatch.setattr(module, name, stops)
        with pytest.raises(OSError):
            incremental.apply_extracts(spark, root, orders, restaurants)
        monkeypatch.setattr(module, name, whole)
        assert contents(spark, root) == first
    incremental.apply_extracts(spark, root, orders, restaurants)
    clean = f"{source}/clean"
    incremental.first_load(spark, clean, source)
    incremental.apply_extracts(spark, clean, orders, restaurants)
    assert contents(spark, root) == contents(spark, clean) != first


def test_wrong_row_counts_are_not_published(spark, source, monkeypatch):
    root = f"{source}/short"
    incremental.first_load(spark, root, source)
    first, whole = contents(spark, root), incremental._write
    monkeypatch.setattr(incremental, "_write", lambda rows, *args: whole(rows.where("id is distinct from 'new'"), *args))
    with pytest.raises(QualityGateError) as error:
        incremental.apply_extracts(spark, root, extracts(spark, ORDERS, ORDER_SOURCE), extracts(spark, [], RESTAURANT_SOURCE))
    assert error.value.failures == ["order_detail", "order_detail_new"] and contents(spark, root) == first


def test_nothing_to_load(spark, source):
    empty = f"{source}/empty"
    for spec in (ORDER_SOURCE, RESTAURANT_SOURCE):
        spark.createDataFrame([], spec.schema).write.parquet(f"{empty}/{spec.name}.parquet")
    incremental.first_load(spark, f"{empty}/root", empty)
    assert not any(contents(spark, f"{empty}/root").values())
    incremental.apply_extracts(spark, f"{empty}/root", extracts(spark, ORDERS, ORDER_SOURCE), extracts(spark, RESTAURANTS, RESTAURANT_SOURCE))
    assert incremental.published_table(spark, f"{empty}/root", "order_detail").count() == 3


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_jobs_match_their_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    for job, sql in ((incremental.daily_incremental_refresh, incremental.DAILY_INCREMENTAL_REFRESH_SQL), (source_gate.source_quality_gate, source_gate.SOURCE_QUALITY_GATE_SQL), (incremental.inactive_customer_erasure, incremental.INACTIVE_CUSTOMER_ERASURE_SQL)):
        same, message = compare(job(spark, folder), duck(folder), sql)
        assert same, message


def test_erasure_keeps_all_orders(spark, scratch, monkeypatch):
    users = [("gone", 0), ("gone", None), ("edge", 10), ("stays", 0), ("stays", 50), ("Gone", 100), (None, 0), ("no time", None)]
    orders = [(*order(str(i), day)[:6], user, "R1") for i, (user, day) in enumerate([*users, ("gone", 0)])]
    spark.createDataFrame(orders, ORDER_SOURCE.schema).write.parquet(f"{scratch}/order_detail.parquet")
    spark.createDataFrame([], RESTAURANT_SOURCE.schema).write.parquet(f"{scratch}/restaurant_detail.parquet")
    root = f"{scratch}/warehouse"
    incremental.first_load(spark, root, scratch)
    before, parts = contents(spark, root), incremental.published_parts(spark, root)
    for module, name in ((incremental, "_write"), (incremental, "_publish")):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(module, name, lambda *args: 1 / 0)
            incremental.erase_inactive_customers(spark, root)
        assert contents(spark, root) == before
    left_over = incremental.erase_inactive_customers(spark, root)
    for name in incremental.ORDER_TABLES:
        found = Counter((r["id"], r["user_id"], r["price"]) for r in incremental.published_table(spark, root, name).collect())
        assert found == Counter((o[4], None if o[6] == "gone" else o[6], o[2]) for o in orders)
    after = contents(spark, root)
    assert all(after[name] == before[name] for name in incremental.REPORTS)
    # Days without inactive customers keep their files; replaced ones are named for removal.
    now = {p["path"] for p in incremental.published_parts(spark, root)}
    replaced = {p["path"] for p in parts} - now
    assert {p["dt"] for p in parts if p["path"] in replaced} == {"20210101", None} and replaced <= set(left_over) and not now & set(left_over)
    published = incremental.published_parts(spark, root)
    incremental.erase_inactive_customers(spark, root)
    assert incremental.published_parts(spark, root) == published


def test_erasure_of_few_customers_moves_no_orders(spark, scratch, monkeypatch):
    orders = [(*order(str(i), day)[:6], user, "R1") for i, (user, day) in enumerate([("gone", 0), ("stays", 0), ("stays", 100)])]
    rows = spark.createDataFrame(orders, ORDER_SOURCE.schema)
    rows.write.parquet(f"{scratch}/order_detail.parquet")
    spark.createDataFrame([], RESTAURANT_SOURCE.schema).write.parquet(f"{scratch}/restaurant_detail.parquet")
    incremental.first_load(spark, f"{scratch}/warehouse", scratch)
    hints, hint = [], type(rows).hint
    monkeypatch.setattr(type(rows), "hint", lambda self, name, *args: hints.append(name) or hint(self, name, *args))
    incremental.erase_inactive_customers(spark, f"{scratch}/warehouse")
    assert "rebalance" not in hints
    assert {r["user_id"] for r in incremental.published_table(spark, f"{scratch}/warehouse", "order_detail_new").collect()} == {None, "stays"}


def test_source_gate_names_every_blocking_failure(spark, source):
    checks = [
        *source_gate.source_expectations({"order_detail": 6, "restaurant_detail": 3}),
        source_gate.Expectation("prices", "SELECT count(*) FROM source_order_detail WHERE price IS NULL", 1),
        source_gate.Expectation("names", "SELECT count(DISTINCT restaurant_name) FROM source_restaurant_detail", 9, blocking=False),
    ]
    with pytest.raises(QualityGateError) as error:
        source_gate.check_sources(spark, source, checks, f"{source}/results")
    assert error.value.failures == ["order_detail_rows", "prices"]
    recorded = {r["check_name"]: (r["expected"], r["actual"], r["passed"], r["blocking"]) for r in spark.read.parquet(f"{source}/results").collect()}
    assert recorded == {
        "order_detail_rows": (6, 7, False, True), "order_detail_repeated_ids": (0, 2, False, False), "restaurant_detail_rows": (3, 3, True, True),
        "restaurant_detail_repeated_ids": (0, 1, False, False), "prices": (1, 0, False, True), "names": (9, 2, False, False),
    }

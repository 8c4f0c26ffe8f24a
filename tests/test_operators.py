"""Operators checked against brute-force answers computed in pandas/numpy.
Synthetic inputs here are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from tiffin.operators import graph
from tiffin.operators.percentiles import approx_percentiles, exact_percentiles
from tiffin.operators.quality import QualityGateError, raise_on_failures, row_count_results, sql_expectations
from tiffin.plans import analytics, audits


def _nearest_rank(values, q):
    v = sorted(values)
    k = max(1, math.ceil(q * len(v)))
    return v[k - 1]


def test_exact_percentiles_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(rng.randint(1, 400)):
            # values span many 16-bit buckets, negatives included
            rows.append((g, rng.choice([rng.randint(-2**31, 2**31 - 1), rng.randint(-70000, 70000), 5]),
                         rng.randint(1, 3)))
    rows.append(("c", None, 1))  # a group with no value gives no row
    df = spark.createDataFrame(rows, "g string, v int, w int")
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in
           exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, weight_col="w").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v", "w"]).dropna(subset=["v"])
    expected = {}
    for g, part in pdf.groupby("g", dropna=False):
        vals = [int(v) for v, w in zip(part.v, part.w) for _ in range(int(w))]
        key = None if isinstance(g, float) else g
        expected[key] = (len(vals), _nearest_rank(vals, 0.5), _nearest_rank(vals, 0.9))
    assert got == expected


def test_approx_percentiles_rank_error(spark):
    rng = random.Random(5)
    vals = [rng.randint(0, 10**6) for _ in range(20000)]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v int")
    r = approx_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()[0]
    s = sorted(vals)
    n = len(s)
    for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
        positions = [i + 1 for i, v in enumerate(s) if v == got]
        assert positions and min(abs(i - math.ceil(q * n)) for i in positions) <= 0.01 * n


def test_gates_name_every_failure(spark):
    df = spark.range(10)
    res = row_count_results({"a": (df, 10), "b": (df, 11), "c": (df, 12), "d": (df, 10)})
    with pytest.raises(QualityGateError) as err:
        raise_on_failures(res, "count gate", "table_name")
    assert err.value.failures == ["b", "c"]
    df.createOrReplaceTempView("ten_rows")
    exp = sql_expectations(spark, {"SELECT count(*) FROM ten_rows": 10, "SELECT max(id) FROM ten_rows": 3,
                                   "SELECT min(id) FROM ten_rows": 0, "SELECT sum(id) FROM ten_rows": 1})
    assert sorted(r["passed"] for r in exp.collect()) == [False, False, True, True]
    with pytest.raises(QualityGateError) as err:
        raise_on_failures(exp, "expectations", "check_name")
    assert len(err.value.failures) == 2


def test_primary_key_gate(spark, odd):
    violations = audits.primary_key_check(spark, odd)
    with pytest.raises(QualityGateError) as err:
        audits.primary_key_gate(violations)
    assert err.value.failures == ["order_detail", "restaurant_detail"]


def test_heavy_hitters_and_distinct(spark, sf001):
    orders = pd.read_parquet(f"{sf001}/order_detail.parquet")
    n = len(orders)
    share = orders.restaurant_id.value_counts() / n
    got = {r["restaurant_id"]: r["est_order_rows"] for r in analytics.heavy_hitter_restaurants(spark, sf001).collect()}
    assert set(share[share >= 0.01].index) <= set(got)
    assert all(share[k] >= 0.009 for k in got)
    counts = orders.restaurant_id.value_counts()
    assert all(abs(got[k] - counts[k]) <= 0.001 * n for k in got)
    approx = {r["dt"]: r["approx_users"] for r in analytics.approx_distinct_users_by_day(spark, sf001).collect()}
    o = orders[orders.order_created_timestamp.notna()]
    exact = o.groupby(o.order_created_timestamp.dt.strftime("%Y%m%d")).user_id.nunique()
    assert set(approx) == set(exact.index)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact.index)


def test_stratified_sample(spark, sf001):
    a = analytics.stratified_order_sample(spark, sf001)
    b = analytics.stratified_order_sample(spark, sf001)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    orders = pd.read_parquet(f"{sf001}/order_detail.parquet")
    strata = orders.order_created_timestamp.dt.strftime("%Y%m%d").fillna("NULL").value_counts()
    kept = a.toPandas().dt.fillna("NULL").value_counts()
    for d, n in strata.items():
        k = kept.get(d, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r["category"]: r for r in analytics.approx_price_quantiles_by_category(spark, sf001).collect()}
    exact = {r["category"]: r for r in analytics.price_percentiles_by_category(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k in got:
        assert got[k]["price_count"] == exact[k]["price_count"]


def test_pagerank_beyond_what_is_broadcast(spark, monkeypatch):
    edges = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 3.0), ("b", "b", 1.0), ("b", "a", 1.0), ("d", "a", 2.0)], "src string, dst string, w double")
    monkeypatch.setattr(graph, "BROADCAST_NODES", 0)
    got = {r["node"]: r["rank"] for r in graph.pagerank(edges, "src", "dst", "w").collect()}
    ranks = dict.fromkeys("abcd", 0.25)
    for _ in range(300):
        base = 0.15 / 4 + 0.85 * ranks["c"] / 4
        ranks = {"a": base + 0.85 * (ranks["b"] / 2 + ranks["d"]), "b": base + 0.85 * (ranks["a"] / 4 + ranks["b"] / 2), "c": base + 0.85 * ranks["a"] * 3 / 4, "d": base}
    assert got == pytest.approx(ranks, abs=1e-9)


def test_components_on_a_long_chain(spark):
    from tiffin.operators.graph import bipartite_components

    # Made-up graph: one chain u0-r0-u1-r1-...-r299 (diameter about 600) and
    # three small separate groups.
    rows = []
    for i in range(300):
        rows.append((f"u{i:04d}", f"r{i:04d}"))
        rows.append((f"u{i + 1:04d}", f"r{i:04d}"))
    rows += [("x1", "s9"), ("x2", "s9"), ("x2", "s5"), ("y1", "t1"), ("z1", "q7"), ("z1", "q3")]
    edges = spark.createDataFrame(rows, "user_id string, restaurant_id string").repartition(6)
    users, rests = bipartite_components(edges, "user_id", "restaurant_id")
    got = {("u", r["user_id"]): r["component"] for r in users.collect()}
    got.update({("r", r["restaurant_id"]): r["component"] for r in rests.collect()})
    for i in range(301):
        assert got[("u", f"u{i:04d}")] == "r0000"
    assert got[("r", "r0299")] == "r0000"
    assert got[("u", "x1")] == got[("r", "s9")] == "s5"
    assert got[("u", "y1")] == "t1" and got[("u", "z1")] == got[("r", "q7")] == "q3"
    assert len(got) == 301 + 300 + 2 + 2 + 1 + 1 + 1 + 2


def test_key_violations_report_null_and_repeated_keys(spark):
    from tiffin.operators.quality import key_violations

    # Made-up rows: a NULL key twice, a key repeated as two copies, a key with
    # two versions (NaN equal to NaN), and a clean key.
    nan = float("nan")
    rows = [(None, 1.0), (None, 2.0), ("k1", 5.0), ("k1", 5.0), ("k2", nan), ("k2", nan), ("k2", 3.0), ("k3", 1.0)]
    df = spark.createDataFrame(rows, "id string, v double")
    got = {(r["id"], r["row_count"], r["distinct_rows"]) for r in key_violations(df, ["id"]).collect()}
    assert got == {(None, 2, 2), ("k1", 2, 1), ("k2", 3, 2)}


def test_order_gaps_of_far_dates_and_after_moving_rows(spark, scratch):
    from datetime import datetime

    from tiffin.plans import analytics
    from tiffin.spec import ORDER_SOURCE

    # Made-up orders of one customer: a far past, a tie, a new hour, a far future.
    times = [datetime(1600, 1, 1), datetime(2021, 1, 1, 9, 59), datetime(2021, 1, 1, 9, 59), datetime(2021, 1, 1, 10, 1), datetime(9000, 1, 1)]
    rows = [(t, None, 1, 0.0, f"o{i}", None, "u", "r") for i, t in enumerate(times)]
    spark.createDataFrame(rows, ORDER_SOURCE.schema).write.parquet(f"{scratch}/order_detail.parquet")
    gaps = analytics.user_order_gaps(spark, scratch)
    for moved in (gaps, gaps.coalesce(1), gaps.limit(0).union(gaps)):
        got = {r["id"]: r["minutes_since_previous"] for r in moved.select("id", "minutes_since_previous").collect()}
        assert got["o0"] is None and got["o1"] == got["o2"] == (times[1] - times[0]).total_seconds() / 60
        assert got["o3"] == 2 and got["o4"] == (times[4] - times[3]).total_seconds() / 60

"""Property-based checks of operators against brute force on random input
(made up by the test generator)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiffin.functions import cooking_bin
from tiffin.operators.percentiles import exact_percentiles

INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(INT32, st.integers(-3, 3), st.none()), st.integers(1, 4)),
    min_size=1,
    max_size=60,
)


def _nearest_rank(values, q):
    v = sorted(values)
    return v[max(1, math.ceil(q * len(v))) - 1]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_exact_percentiles_property(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int, w int")
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in
           exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, weight_col="w").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        vals = [v for gg, v, w in rows if gg == g and v is not None for _ in range(w)]
        if vals:
            expected[g] = (len(vals), _nearest_rank(vals, 0.5), _nearest_rank(vals, 0.9))
    assert got == expected


FLOATS = st.one_of(
    st.floats(min_value=-10, max_value=200, allow_nan=False, width=32),
    st.sampled_from([float("nan"), 10.0, 40.0, 40.5, 41.0, 80.0, 80.5, 81.0, 120.0, 120.5, 9.999]),
    st.none(),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(FLOATS, min_size=1, max_size=40))
def test_cooking_bin_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c float")
    got = [r[0] for r in df.select(cooking_bin(F.col("c"))).collect()]

    def rule(c):
        if c is None:
            return None
        if math.isnan(c) or c > 120:
            return 4
        for low, high, label in ((10, 40, 1), (41, 80, 2), (81, 120, 3)):
            if low <= c <= high:
                return label
        return None

    assert got == [rule(r[0]) for r in df.collect()]

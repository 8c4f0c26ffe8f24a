"""Helpers to compare a job's result with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = (
    "order_detail", "restaurant_detail", "order_status_events", "extract_lines", "order_extracts", "restaurant_extracts",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm_value(v, round_floats: bool = True):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}") if round_floats else v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, round_floats) for x in v)
    return v


def norm_rows(rows, round_floats: bool = True) -> Counter:
    return Counter(tuple(norm_value(v, round_floats) for v in r) for r in rows)


def _coarse(row: tuple) -> tuple:
    return tuple(float(f"{v:.5g}") if isinstance(v, float) else v for v in row)


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def compare(df, con, sql: str) -> tuple[bool, str]:
    """Same multiset of rows; floats equal within a relative 1e-9 (sums of
    doubles depend on the order partial results are combined in)."""
    got_rows = df.collect()
    exp = con.execute(sql)
    exp_cols = [d[0] for d in exp.description]
    exp_rows = exp.fetchall()
    if list(df.columns) != exp_cols:
        return False, f"columns differ: {df.columns} vs {exp_cols}"
    g, e = norm_rows(got_rows), norm_rows(exp_rows)
    if g == e:
        return True, f"{len(got_rows)} rows match"
    raw_g = sorted(norm_rows(got_rows, False).elements(), key=lambda r: repr(_coarse(r)))
    raw_e = sorted(norm_rows(exp_rows, False).elements(), key=lambda r: repr(_coarse(r)))
    if len(raw_g) == len(raw_e) and all(_close(a, b) for a, b in zip(raw_g, raw_e)):
        return True, f"{len(got_rows)} rows match (floats within 1e-9)"
    only_g = list((g - e).elements())
    only_e = list((e - g).elements())
    return False, f"{len(got_rows)} vs {len(exp_rows)} rows; only spark: {only_g[:5]}; only sql: {only_e[:5]}"

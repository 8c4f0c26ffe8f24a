"""Round trips through text landings, CSV loads, Parquet tables and report
files.  The names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tiffin.sources import files
from tiffin.spec import ORDER_SOURCE, RESTAURANT_DETAIL

TRICKY_NAMES = [
    "Plain Kitchen",
    "Comma, Grill",
    'Double "Quote" Bar',
    "Line\nBreak Cafe",
    "  Outer Spaces  ",
    "ร้านอาหารไทย",
    "",
    None,
    "null",
    "x" * 10000,
]


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_text_landing_round_trip(spark, scratch):
    rows = [(f"R{i:010d}", n, 1.5 * i) for i, n in enumerate(TRICKY_NAMES)]
    df = spark.createDataFrame(rows, "id string, restaurant_name string, estimated_cooking_time double").repartition(3)
    files.text_landing(df, f"{scratch}/landing")
    back = files.csv_headerless_scan(spark, f"{scratch}/landing", ["id", "restaurant_name", "estimated_cooking_time"])
    got = sorted((r[0], r[1], float(r[2])) for r in back.collect())
    assert got == sorted((a, b, c) for a, b, c in rows)
    # every part file of the landing folder is read, not only the first
    parts = glob.glob(os.path.join(_local(scratch), "landing", "part-*"))
    assert len(parts) >= 2


def test_source_csv_round_trip(spark, scratch):
    rows = [
        (dt.datetime(2021, 1, 1, 10, 0, 0, 123456), "COMPLETED", 120, 10.25, "a1", "D1", "U1", "R1"),
        (None, None, None, None, "a2", None, None, None),
        (dt.datetime(2021, 2, 28, 23, 59, 59), "Cancelled ", -5, float("nan"), "a3", "", "null", "R, 2"),
    ]
    df = spark.createDataFrame(rows, ORDER_SOURCE.schema)
    files.csv_source_write(df.coalesce(1), f"{scratch}/orders")
    back = files.csv_typed_load(spark, f"{scratch}/orders", ORDER_SOURCE.schema).collect()

    def norm(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(norm, back), key=str) == sorted(map(norm, rows), key=str)


def test_strict_load_fails_on_bad_value(spark, scratch):
    path = f"{_local(scratch)}/bad.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("id,price\nx1,12\nx2,oops\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("price", T.IntegerType())])
    with pytest.raises(Exception):
        files.csv_typed_load(spark, path, schema, strict=True).write.mode("overwrite").parquet(f"{scratch}/out")


def test_report_export_replaces_and_keeps_header(spark, scratch):
    schema = T.StructType([T.StructField("category", T.StringType()), T.StructField("n", T.LongType())])
    target = f"{scratch}/reports/report.csv"
    files.csv_report_export(spark.createDataFrame([("A, b", 1), (None, 2), ("", 3)], schema), target)
    assert sorted(files.csv_report_read(spark, target, schema).collect(), key=str) == sorted(
        [("A, b", 1), (None, 2), ("", 3)], key=str
    )
    files.csv_report_export(spark.createDataFrame([], schema), target)
    with open(_local(target)) as fh:
        assert fh.read().strip() == "category,n"
    assert os.path.isfile(_local(target))
    assert not [p for p in os.listdir(os.path.dirname(_local(target))) if p.startswith("_staging")]


def test_legacy_decimal_encoding(spark, scratch):
    rows = [("R1", "n", "A", 10.0, 13.5, 100.25)]
    df = spark.createDataFrame(rows, "id string, restaurant_name string, category string, estimated_cooking_time float, "
                                     "latitude double, longitude double")
    from tiffin.plans.warehouse import typed_restaurants

    files.parquet_snapshot_write(typed_restaurants(df).drop("dt"), f"{scratch}/rest", legacy=True)
    part = glob.glob(os.path.join(_local(scratch), "rest", "dt=latest", "*.parquet"))[0]
    schema = pq.ParquetFile(part).schema
    assert schema.column(schema.names.index("latitude")).physical_type == "FIXED_LEN_BYTE_ARRAY"
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") in ("false", None)
    back = files.parquet_partitioned_scan(spark, f"{scratch}/rest", RESTAURANT_DETAIL)
    assert back.schema["dt"].dataType == T.StringType()
    assert back.collect()[0]["dt"] == "latest"


def _parse_record(text: str) -> list:
    """RFC 4180 fields of one record; an unquoted empty field is NULL, a
    quoted empty field is the empty string."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            value = []
            while True:
                j = text.index('"', i)
                value.append(text[i:j])
                if j + 1 < n and text[j + 1] == '"':
                    value.append('"')
                    i = j + 2
                    continue
                i = j + 1
                break
            fields.append("".join(value))
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append(text[i:j] if j > i else None)
            i = j
        if i >= n:
            return fields
        i += 1  # skip the comma
        if i == n:
            fields.append(None)
            return fields


def test_source_extract_landing_records_parse_back(spark, sf0001):
    from tiffin.plans.warehouse import source_extract_landing
    from tiffin.sources import tables

    landed = source_extract_landing(spark, sf0001).collect()
    for name, width in (("order_detail", 8), ("restaurant_detail", 6)):
        records = [r["record"] for r in landed if r["source_table"] == name]
        parsed = [_parse_record(rec) for rec in records]
        assert all(len(p) == width for p in parsed)
        source = files.as_text_fields(tables.read_source(spark, sf0001, name)).collect()
        assert sorted(map(tuple, parsed), key=str) == sorted(map(tuple, source), key=str)


def test_landing_keeps_backslash_n_text(spark, scratch):
    # Made-up values that older NULL markers would have swallowed.
    df = spark.createDataFrame([("a", "\\N"), ("b", ""), ("c", None), ("d", "null")], "id string, v string")
    files.text_landing(df, f"{scratch}/landing")
    back = files.csv_headerless_scan(spark, f"{scratch}/landing", ["id", "v"]).collect()
    assert sorted(map(tuple, back)) == [("a", "\\N"), ("b", ""), ("c", None), ("d", "null")]

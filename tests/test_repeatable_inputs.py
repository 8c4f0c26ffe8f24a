"""Reading and sampling give the same rows whatever the line breaks and splits."""

from __future__ import annotations


from tiffin.functions.casts import parse_int_text
from tiffin.operators.sampling import bernoulli_sample
from tiffin.sources import files, tables


def test_carriage_returns_in_landed_names(spark, scratch):
    names = ["a\rb", "c\r\nd", "e\nf", "", None]
    rows = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "id string, name string").coalesce(1)
    files.text_landing(rows, f"{scratch}/names")
    got = files.csv_headerless_scan(spark, f"{scratch}/names", ["id", "name"]).collect()
    assert {r["id"]: r["name"] for r in got} == {str(i): n for i, n in enumerate(names)}


def test_numbers_with_line_breaks_are_not_numbers(spark):
    rows = spark.createDataFrame([("5",), (" 5 ",), ("5\r",), ("5\n",)], "t string")
    assert [r[0] for r in rows.select(parse_int_text("t")).collect()] == [5, 5, None, None]


def test_sample_does_not_depend_on_splits(spark, sf0001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append(sorted(r["id"] for r in bernoulli_sample(tables.orders(spark, sf0001), 0.1, 5).select("id").collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] and found[0] == found[1]

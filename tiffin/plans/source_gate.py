"""Checking the source tables before a refresh extracts anything from them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.quality import QualityGateError
from tiffin.session import run_folder
from tiffin.sources import tables
from tiffin.spec import ORDER_SOURCE, RESTAURANT_SOURCE

RESULT_SCHEMA = "check_name string, expected long, actual long, passed boolean, blocking boolean"
SOURCES = [ORDER_SOURCE.name, RESTAURANT_SOURCE.name]


@dataclass(frozen=True)
class Expectation:
    """What a query must answer.  It reads the source tables as ``source_order_detail`` and
    ``source_restaurant_detail`` and gives one whole number.  Without an ``expected``
    value the answer is recorded and always passes."""

    name: str
    query: str
    expected: int | None = None
    blocking: bool = True


def source_expectations(row_counts: dict[str, int] | None = None) -> list[Expectation]:
    """The usual expectations: each table has its expected rows, which blocks the
    refresh, and no id in more than one row, which is only reported."""
    return [
        check for name in SOURCES for check in (
            Expectation(f"{name}_rows", f"SELECT count(*) FROM source_{name}", (row_counts or {}).get(name)),
            Expectation(
                f"{name}_repeated_ids", f"SELECT count(*) FROM (SELECT id FROM source_{name} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)",
                0, blocking=False,
            ),
        )
    ]


def check_sources(spark: SparkSession, source_dir: str, expectations: Iterable[Expectation], record_to: str) -> DataFrame:
    """Evaluate all expectations, record the results at ``record_to`` and return them;
    then raise one error that names every failed blocking check, if there is any."""
    for name in SOURCES:
        tables.read_source(spark, source_dir, name).createOrReplaceTempView(f"source_{name}")
    rows = []
    for check in expectations:
        actual = spark.sql(check.query).first()[0]
        expected = actual if check.expected is None else check.expected
        rows.append((check.name, expected, actual, actual == expected, check.blocking))
    spark.createDataFrame(rows, RESULT_SCHEMA).write.mode("overwrite").parquet(record_to)
    failed = [name for name, _, _, passed, blocking in rows if blocking and not passed]
    if failed:
        raise QualityGateError("source check", failed)
    return spark.read.parquet(record_to)


def source_quality_gate(spark: SparkSession, source_dir: str, expectations: Iterable[Expectation] | None = None) -> DataFrame:
    """Check both source tables: one row per expectation with its result."""
    checks = source_expectations() if expectations is None else expectations
    return check_sources(spark, source_dir, checks, f"{run_folder(spark, 'source_quality_gate')}/checks/sources")


SOURCE_QUALITY_GATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}_rows' AS check_name, count(*) AS expected, count(*) AS actual, true AS passed, true AS blocking FROM {name}
UNION ALL
SELECT '{name}_repeated_ids', 0, count(*), count(*) = 0, false FROM (SELECT id FROM {name} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"""
    for name in SOURCES
)

"""Data-quality checks.

Each check returns a DataFrame of results and never raises by itself; a
separate gate raises one error naming every failure, after all checks were
evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators.aggregates import union_all

EXPECTATION_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class QualityGateError(RuntimeError):
    """Raised by a gate; ``failures`` names every failed check."""

    def __init__(self, gate: str, failures: list[str]):
        self.failures = failures
        super().__init__(f"{gate} failed for: {', '.join(failures)}")


def sql_expectations(spark: SparkSession, expectations: dict[str, object]) -> DataFrame:
    """Compare the first cell of each query with its expected value.

    Every query runs (each is one small aggregate job); the comparison is
    NULL-safe.  Returns (check_name, expected, actual, passed).
    """
    rows = []
    for sql, expected in expectations.items():
        first = spark.sql(sql).limit(1).collect()
        actual = first[0][0] if first else None
        rows.append((sql, None if expected is None else str(expected), None if actual is None else str(actual),
                     (actual == expected) or (actual is None and expected is None)))
    return spark.createDataFrame(rows, EXPECTATION_SCHEMA)


def row_count_results(tables: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """One row per table: (table_name, expected, actual, passed).

    Every table is counted, each with its own count job; results are
    combined into one small DataFrame.
    """
    parts = []
    for name, (df, expected) in tables.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("actual")).select(
                F.lit(name).alias("table_name"),
                F.lit(int(expected)).cast("bigint").alias("expected"),
                F.col("actual").cast("bigint").alias("actual"),
            )
        )
    return union_all(parts).withColumn("passed", F.col("expected") == F.col("actual"))


def raise_on_failures(results: DataFrame, gate: str, name_col: str, passed_col: str = "passed") -> list:
    """Collect a (small) result table and raise one error naming every row
    whose ``passed`` is not true.  Returns the collected rows otherwise."""
    rows = results.collect()
    failed = [r[name_col] for r in rows if not r[passed_col]]
    if failed:
        raise QualityGateError(gate, failed)
    return rows


def key_violations(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    Returns the key columns plus ``row_count`` (rows holding the key) and
    ``distinct_rows`` (distinct full rows among them; NULLs compare equal,
    NaN equals NaN).  Rows are first collapsed to distinct full rows with a
    map-side combine, so a key repeated in a billion identical rows costs one
    row after the first aggregation.
    """
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = full.groupBy(*key_cols).agg(
        F.sum("__copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    any_null = None
    for c in key_cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return per_key.where(any_null | (F.col("row_count") > 1))


"""Counting and profiling aggregates, each done in one pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_row_count(df: DataFrame) -> int:
    """All rows, repeats included."""
    return df.count()


def null_counts(df: DataFrame, cols: list[str], nan_cols: list[str] = ()) -> DataFrame:
    """One row: total rows, NULLs per listed column, NaNs per listed numeric
    column -- all in a single scan."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols]
    aggs += [F.count_if(F.isnan(F.col(c))).alias(f"nan_{c}") for c in nan_cols]
    return df.agg(*aggs)


def column_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: rows, NULLs and distinct non-NULL values (NaN counts as one
    value, text compares exactly).

    Distinct values are counted exactly by stacking (column, value) pairs and
    grouping them, so no single task ever holds one column's value set: the
    pairs are hash-partitioned across the cluster and pre-aggregated map-side.
    """
    cols = cols or df.columns
    totals = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    stacked_totals = totals.select(
        "row_count",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])).alias("s"),
    ).select(F.col("s.column_name").alias("column_name"), "row_count", F.col("s.null_count").alias("null_count"))
    # Every value is rendered as text for a common stacked type; distinct
    # text equals distinct value for strings, ints, timestamps and doubles
    # (NaN renders as one text).
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])
        ).alias("p")
    ).select("p.column_name", "p.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return (
        stacked_totals.join(distinct, "column_name", "left")
        .select(
            "column_name",
            "row_count",
            "null_count",
            F.coalesce("distinct_count", F.lit(0)).cast(T.LongType()).alias("distinct_count"),
        )
    )


def union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)

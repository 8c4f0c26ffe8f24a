"""Approximate counting: heavy hitters and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, min_share: float, candidate_support: float | None = None) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows.

    Pass 1 runs the frequent-items sketch (Karp, Schenker and Papadimitriou),
    which keeps at most 1/support counters per task and returns every value
    above the support, possibly with false positives.  Pass 2 counts the
    candidates exactly -- at most 1/support of them, so the filter is of
    bounded size -- together with the total row count, in one aggregate.
    Returns (col, est_rows, total_rows) for values with share >= min_share.
    """
    support = candidate_support or min_share / 2
    items = df.freqItems([col], support).collect()[0][0] or []
    candidates = sorted({v for v in items if v is not None})
    k = F.when(F.col(col).isin(candidates), F.col(col)) if candidates else F.lit(None).cast("string")
    counts = df.select(k.alias(col)).groupBy(col).agg(F.count(F.lit(1)).alias("est_rows"))
    # ``counts`` has at most one row per candidate plus one for the rest.
    total = F.sum("est_rows").over(Window.partitionBy())
    return (
        counts.withColumn("total_rows", total)
        .where(F.col(col).isNotNull() & (F.col("est_rows") >= F.lit(min_share) * F.col("total_rows")))
        .select(col, F.col("est_rows").cast("bigint"), F.col("total_rows").cast("bigint"))
    )


def approx_distinct(df: DataFrame, group_cols: list[str], col: str, log_size: int = 14, name: str = "approx") -> DataFrame:
    """Distinct non-NULL values of ``col`` per group, within a few percent.

    Every group gets a HyperLogLog sketch of 2^``log_size`` buckets, merged
    map-side.  The sketch is close to exact for small groups, and its standard
    error stays under 1% for large ones.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(log_size)))
    return df.groupBy(*group_cols).agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias(name))

"""Exact and approximate percentiles per group.

Exact nearest-rank percentiles are found with two rounds of counting over a
two-level radix split of 32-bit integer values (high and low 16 bits).  Each
round is a map-side-combined aggregate, and every window it needs ranks at
most 65,536 buckets of one group, so no task ever sorts a whole group, even
when one group holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.joins import null_safe_join

RADIX_BITS = 16
RADIX = 1 << RADIX_BITS


def _rank_target(n: F.Column, q: float) -> F.Column:
    # ceil(q * n) with q as an exact decimal, never below 1.
    return F.greatest(F.lit(1), F.ceil(F.lit(str(q)).cast("decimal(20,10)") * n).cast("bigint"))


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: dict[str, float],
    weight_col: str | None = None,
    count_name: str = "n",
) -> DataFrame:
    """Nearest-rank percentiles of an integer column per group.

    For each quantile q the result is the smallest value v such that at least
    ceil(q * n) values are <= v.  ``weight_col`` gives a multiplicity per row
    (pre-aggregated counts).  NULL values are ignored; groups with no value
    give no row.
    """
    g = list(group_cols)
    w = F.col(weight_col) if weight_col else F.lit(1)
    vals = df.where(F.col(value_col).isNotNull()).select(
        *g, F.col(value_col).cast("int").alias("__v"), w.cast("bigint").alias("__w")
    )
    vals = vals.withColumn("__hi", F.shiftright("__v", RADIX_BITS))

    # Round 1: counts per (group, high bucket); locate the bucket of each rank.
    hi_counts = vals.groupBy(*g, "__hi").agg(F.sum("__w").alias("__c"))
    by_group = Window.partitionBy(*g)
    ordered = by_group.orderBy("__hi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hi_cum = hi_counts.select(
        *g,
        "__hi",
        "__c",
        F.sum("__c").over(ordered).alias("__cum"),
        F.sum("__c").over(by_group).alias("__n"),
    )
    targets = []
    for name, q in quantiles.items():
        k = _rank_target(F.col("__n"), q)
        targets.append(
            hi_cum.where((F.col("__cum") - F.col("__c") < k) & (F.col("__cum") >= k)).select(
                *g,
                F.lit(name).alias("__q"),
                "__hi",
                "__n",
                (k - (F.col("__cum") - F.col("__c"))).alias("__r"),
            )
        )
    target = targets[0]
    for t in targets[1:]:
        target = target.unionByName(t)

    # Round 2: counts per exact value inside the located buckets only.
    in_bucket = null_safe_join(vals, target.select(*g, "__hi").distinct(), [*g, "__hi"], "left_semi")
    lo_counts = in_bucket.groupBy(*g, "__hi", "__v").agg(F.sum("__w").alias("__c"))
    lo = null_safe_join(lo_counts, target, [*g, "__hi"], "inner")
    lo_ordered = Window.partitionBy(*g, "__q").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        lo.withColumn("__cum", F.sum("__c").over(lo_ordered))
        .where((F.col("__cum") - F.col("__c") < F.col("__r")) & (F.col("__cum") >= F.col("__r")))
        .select(*g, "__q", "__n", "__v")
    )
    return picked.groupBy(*g).agg(
        F.max("__n").cast("bigint").alias(count_name),
        *[F.max(F.when(F.col("__q") == k, F.col("__v"))).cast("int").alias(k) for k in quantiles],
    )


def approx_percentiles(
    df: DataFrame, group_cols: list[str], value_col: str, quantiles: dict[str, float], accuracy: int = 10000,
    count_name: str = "n",
) -> DataFrame:
    """Approximate percentiles per group with a mergeable sketch.

    The rank error is at most n / accuracy; sketches are built map-side and
    merged, so a hot group costs one sketch per task."""
    names = list(quantiles)
    arr = F.percentile_approx(value_col, [quantiles[k] for k in names], accuracy)
    agg = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name), arr.alias("__p")
    )
    return agg.select(
        *group_cols, count_name, *[F.col("__p")[i].cast("int").alias(k) for i, k in enumerate(names)]
    )

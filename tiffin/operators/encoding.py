"""Feature encodings for learning on order data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def target_mean_encoding(train: DataFrame, key: str, target: str, smoothing: float, name: str) -> tuple[DataFrame, float]:
    """Smoothed mean of ``target`` per ``key`` on training rows.

    Keys with few rows are pulled towards the global mean:
    (sum + smoothing * prior) / (n + smoothing).  Returns the per-key table
    (one row per key, built with a map-side-combined aggregate) and the
    prior, used for keys never seen in training."""
    prior = train.agg(F.avg(target)).collect()[0][0] or 0.0
    enc = train.where(F.col(key).isNotNull()).groupBy(key).agg(
        ((F.sum(target) + F.lit(smoothing * prior)) / (F.count(F.lit(1)) + F.lit(smoothing))).alias(name)
    )
    return enc, float(prior)


def apply_encoding(df: DataFrame, enc: DataFrame, key: str, name: str, prior: float) -> DataFrame:
    return df.join(enc, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(prior)))

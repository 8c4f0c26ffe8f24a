"""Row-wise projections and filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.columns import fill_missing_zero


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Name columns by position.  A width mismatch raises."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def fill_null_copy(df: DataFrame, src: str, dst: str, after: str | None = None) -> DataFrame:
    """Copy ``src`` to ``dst`` with NULL and NaN replaced by zero; the original
    column is kept.  ``dst`` is placed right after ``after`` (default: last)."""
    filled = fill_missing_zero(src).alias(dst)
    return insert_after(df, filled, after)


def insert_after(df: DataFrame, column: Column, after: str | None) -> DataFrame:
    """Add a column right after another one (or last)."""
    cols: list[Column] = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == after:
            cols.append(column)
    if after is None or after not in df.columns:
        cols.append(column)
    return df.select(*cols)


def constant_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add (or replace) a constant column."""
    return df.withColumn(name, F.lit(value))


def filter_is_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where a column is NULL (NaN is not NULL)."""
    return df.where(F.col(col).isNull())


def preview_limit(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """A small, repeatable preview: the first ``n`` rows in a total order.

    Ordering by every listed column with NULLs first makes the answer
    repeatable; Spark plans ``orderBy().limit()`` as a distributed top-k
    (each task keeps ``n`` rows), so no full sort or shuffle of the table.
    """
    keys = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)

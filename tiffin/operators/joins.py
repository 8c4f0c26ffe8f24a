"""Joins of a fact table to a dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(dim: DataFrame, key: str, rows_equal_per_key: bool = True) -> DataFrame:
    """One row per key of a dimension.

    When rows sharing a key are copies (the restaurant table promises this),
    a plain ``distinct`` over the selected columns gives one row per key; it
    runs as a hash aggregate with a map-side combine and shuffles only those
    columns.  Otherwise the first row per key is kept, a sort-based
    aggregate."""
    return dim.distinct() if rows_equal_per_key else dim.dropDuplicates([key])


def fact_dimension_join(
    fact: DataFrame, dim: DataFrame, fk: str, pk: str, how: str = "inner", keep_pk: bool = False
) -> DataFrame:
    """Equi-join a fact to a dimension on ``fact[fk] == dim[pk]``.

    Keys compare exactly and NULL never matches.  The dimension key is
    dropped (it equals the foreign key) unless ``keep_pk``.  No join hint is
    given: the planner broadcasts the dimension only when its measured size
    is under the broadcast threshold (adaptive execution re-checks this with
    runtime statistics) and otherwise sort-merge joins, splitting skewed
    partitions such as a hot restaurant.
    """
    d = dim.withColumnRenamed(pk, "__pk")
    joined = fact.join(d, F.col(fk) == F.col("__pk"), how)
    return joined.withColumnRenamed("__pk", pk) if keep_pk else joined.drop("__pk")


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on columns where NULL equals NULL (``<=>``), keeping one copy of
    each join column.  Spark still plans it as an equi-join on the keys."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else (cond & e)
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{c}" for c in cols])

"""Numbering rows and looking up groups without sending a hot key to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group is hot if it holds at least one in so many of all rows.  There can't be
#: more hot groups than this, so they are safe to broadcast at any size.
MOST_HOT_GROUPS = 1000


def look_up(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows with their group, of which ``groups`` holds one row each.

    ``groups`` has the non-null ``keys``, the number of rows ``n`` in each group, and
    more columns, which the result has too (``n`` included).  Rows without a group
    are left out.  Hot groups are broadcast, so their rows stay where they are; only
    the others meet by a shuffle.  Both inputs are read more than once.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    is_hot = F.col("n") * MOST_HOT_GROUPS >= total
    hot = F.broadcast(groups.where(is_hot))
    rest = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(groups.where(~is_hot).hint("merge"), keys)
    return rows.join(hot, keys).unionByName(rest)


def numbered(rows: DataFrame, *order: Column | str, name: str = "number") -> DataFrame:
    """Number rows from 0 without gaps, in the given order if there is one.

    The rows are written to the checkpoint folder once, so that a lost executor can't
    change their numbers.  Sorting is spread over tasks by ranges of all order columns:
    a key that many rows share is divided if a later order column tells its rows apart.
    """
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = rows.withColumn(name, F.monotonically_increasing_id()).checkpoint()
    # The upper bits of these ids are the task's number, the others count its rows.
    task = F.shiftright(F.col(name), 33)
    # One row per task.
    sizes = placed.groupBy(task.alias("task")).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    first = F.broadcast(sizes.select("task", F.coalesce(before, F.lit(0)).alias("first")))
    at = F.col("first") + F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(first, task == F.col("task")).withColumn(name, at).drop("task", "first")

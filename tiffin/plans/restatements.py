"""How each daily extract changed the figures already reported for a day.

The figures of the first load and all later changes are stored, and new extracts add their
changes.  Each addition is named for the time up to which extracts are applied, so a run
skips extracts that were applied before, and one that was stopped is started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions import day_key, normalised_status
from tiffin.session import run_folder
from tiffin.sources import storage, tables
from tiffin.spec import ORDER_SOURCE

CHANGE_SCHEMA = "extracted_at timestamp_ntz, dt string, orders_before long, orders_after long, revenue_before long, revenue_after long"


def day_figures(orders: DataFrame, *by: str) -> DataFrame:
    """Orders and revenue of completed orders per order day and the columns of ``by``."""
    revenue = F.when(normalised_status() == "COMPLETED", F.col("price").cast("long"))
    return orders.withColumn("dt", day_key("order_created_timestamp")).groupBy(*by, "dt").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum(revenue), F.lit(0)).alias("revenue")
    )


def stored_changes(spark: SparkSession, root: str) -> DataFrame:
    """All changes stored so far: one row per extract and day whose figures changed."""
    steps = [f"{root}/changes/{step}" for step in storage.committed_children(spark, f"{root}/changes", "upto=")]
    return spark.read.schema(CHANGE_SCHEMA).parquet(*steps) if steps else spark.createDataFrame([], CHANGE_SCHEMA)


def extract_changes(orders: DataFrame, extracts: DataFrame) -> DataFrame:
    """What each extract adds to the figures of each day, and takes from them.

    An id's last row in an extract replaces all its earlier rows, on whatever day they are."""
    last = extracts.groupBy("id", "extracted_at").agg(F.max_by(F.struct(*[c for c in ORDER_SOURCE.columns if c != "id"]), "row_id").alias("row"))
    first = orders.withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))
    versions = first.unionByName(last.select("id", "extracted_at", "row.*"))
    # A version is small: one entry per day, however often a row is repeated.
    figures = day_figures(versions, "id", "extracted_at").groupBy("id", "extracted_at").agg(F.collect_list(F.struct("dt", "orders", "revenue")).alias("days"))
    replaced_at = F.lead("extracted_at").over(Window.partitionBy("id").orderBy(F.asc_nulls_first("extracted_at")))
    turns = figures.withColumn("replaced_at", replaced_at).select("days", F.inline(F.array(
        F.struct(F.col("extracted_at"), F.lit(1).alias("sign")), F.struct(F.col("replaced_at").alias("extracted_at"), F.lit(-1).alias("sign")),
    )))
    return turns.where("extracted_at is not null").select("extracted_at", "sign", F.inline("days")).groupBy("extracted_at", "dt").agg(
        F.sum(F.col("sign") * F.col("orders")).alias("orders"), F.sum(F.col("sign") * F.col("revenue")).alias("revenue")
    )


def extend_changes(spark: SparkSession, root: str, orders: DataFrame, extracts: DataFrame) -> None:
    """Store the changes of all extracts that are later than the last one applied.

    ``orders`` are those of the first load, and ``extracts`` hold every extract so far, as a
    correction may replace a row of any earlier one."""
    if not storage.exists(spark, f"{root}/first/_SUCCESS"):
        day_figures(orders).write.mode("overwrite").parquet(f"{root}/first")
    steps = storage.committed_children(spark, f"{root}/changes", "upto=")
    stamp = F.date_format("extracted_at", "yyyyMMddHHmmssSSSSSS")
    is_new = stamp > (steps[-1].removeprefix("upto=") if steps else "")
    newest = extracts.where(is_new).agg(F.max(stamp)).first()[0]
    if newest is None:
        return
    ids = extracts.where(is_new).select("id").distinct()
    changes = extract_changes(orders.join(ids, "id", "left_semi"), extracts.join(ids, "id", "left_semi")).where(is_new)
    # The figures so far: one row per day at most for the first load and for each extract.
    stored = stored_changes(spark, root).select("dt", F.expr("orders_after - orders_before").alias("orders"), F.expr("revenue_after - revenue_before").alias("revenue"))
    so_far = spark.read.schema("dt string, orders long, revenue long").parquet(f"{root}/first").unionByName(stored).groupBy("dt").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    in_time = Window.partitionBy("dt").orderBy(F.asc_nulls_first("extracted_at")).rowsBetween(Window.unboundedPreceding, 0)
    figures = changes.unionByName(so_far.withColumn("extracted_at", F.lit(None).cast("timestamp_ntz")))
    figures = figures.withColumns({"orders_after": F.sum("orders").over(in_time), "revenue_after": F.sum("revenue").over(in_time)})
    figures.where("extracted_at is not null and (orders != 0 or revenue != 0)").select(
        "extracted_at", "dt", F.expr("orders_after - orders").alias("orders_before"), "orders_after",
        F.expr("revenue_after - revenue").alias("revenue_before"), "revenue_after",
    ).write.mode("overwrite").parquet(f"{root}/changes/upto={newest}")


def daily_figure_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the changes that all daily extracts made to reported figures, and return them."""
    root = run_folder(spark, "daily_figure_restatements")
    extend_changes(spark, root, tables.orders(spark, source_dir), tables.order_extracts(spark, source_dir))
    return stored_changes(spark, root)


DAILY_FIGURE_RESTATEMENTS_SQL = """
WITH r AS (SELECT id, extracted_at AS since, order_created_timestamp, status, price
           FROM (SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY row_id DESC) = 1)),
     v AS (SELECT *, coalesce(lead(since) OVER (PARTITION BY id ORDER BY since), TIMESTAMP 'infinity') AS until FROM r
           UNION ALL
           SELECT o.id, TIMESTAMP '-infinity', order_created_timestamp, status, price, coalesce(f.since, TIMESTAMP 'infinity')
           FROM order_detail o LEFT JOIN (SELECT id, min(since) AS since FROM r GROUP BY id) f ON o.id = f.id),
     d AS (SELECT since, until, strftime(order_created_timestamp, '%Y%m%d') AS dt, count(*) AS n,
                  coalesce(sum(price) FILTER (WHERE upper(trim(status)) = 'COMPLETED'), 0) AS revenue FROM v GROUP BY ALL)
SELECT e.extracted_at, dt,
       CAST(coalesce(sum(n) FILTER (WHERE since < e.extracted_at AND until >= e.extracted_at), 0) AS BIGINT) AS orders_before,
       CAST(coalesce(sum(n) FILTER (WHERE since <= e.extracted_at AND until > e.extracted_at), 0) AS BIGINT) AS orders_after,
       CAST(coalesce(sum(revenue) FILTER (WHERE since < e.extracted_at AND until >= e.extracted_at), 0) AS BIGINT) AS revenue_before,
       CAST(coalesce(sum(revenue) FILTER (WHERE since <= e.extracted_at AND until > e.extracted_at), 0) AS BIGINT) AS revenue_after
FROM (SELECT DISTINCT extracted_at FROM order_extracts) e CROSS JOIN d
GROUP BY e.extracted_at, dt HAVING orders_before != orders_after OR revenue_before != revenue_after
"""

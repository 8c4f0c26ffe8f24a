"""Quality audits of the source tables: keys, duplicates, conflicting
versions, orphans, profiles and row validation with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import clean_key, cooking_bin, normalised_status, to_float32
from tiffin.operators.aggregates import column_profile as profile_columns
from tiffin.operators.aggregates import union_all
from tiffin.operators.dedup import conflicting_versions, dedup_by_key, exact_duplicates
from tiffin.operators.joins import distinct_by_key
from tiffin.operators.quality import QualityGateError, key_violations
from tiffin.session import run_folder
from tiffin.sources import tables
from tiffin.spec import ORDER_SOURCE, RESTAURANT_SOURCE


# ------------------------------------------------------------------ keys
def primary_key_violations(frames: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Per table and key value that is NULL or repeated: rows holding it and
    distinct full rows among them."""
    parts = []
    for name, df in frames.items():
        k = keys[name]
        v = key_violations(df, k)
        key_text = F.col(k[0]).cast("string") if len(k) == 1 else F.to_json(F.struct(*k))
        parts.append(v.select(F.lit(name).alias("table_name"), key_text.alias("key_value"), "row_count", "distinct_rows"))
    return union_all(parts)


def primary_key_gate(violations: DataFrame) -> None:
    """Raise naming every table with key violations."""
    bad = sorted({r["table_name"] for r in violations.select("table_name").distinct().collect()})
    if bad:
        raise QualityGateError("primary key check", bad)


def primary_key_check(spark: SparkSession, source_dir: str, keys: dict[str, list[str]] | None = None) -> DataFrame:
    """NULL or repeated key values in the order and restaurant tables."""
    keys = keys or {"order_detail": ["id"], "restaurant_detail": ["id"]}
    frames = {"order_detail": tables.orders(spark, source_dir), "restaurant_detail": tables.restaurants(spark, source_dir)}
    return primary_key_violations(frames, keys)


# ------------------------------------------------------------ duplicates
def order_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows occurring more than once, with their copy count."""
    return exact_duplicates(tables.orders(spark, source_dir))


def order_conflicting_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with two or more distinct rows, their row and version counts
    and the sorted distinct statuses among them."""
    v = conflicting_versions(tables.orders(spark, source_dir), "id", "status")
    return v.select("id", "row_count", "versions", F.col("statuses"))


def order_dedup_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order id whose rows are all identical; every row of ids
    with conflicting versions is written to a quarantine table."""
    clean, quarantine = dedup_by_key(tables.orders(spark, source_dir), "id")
    run = run_folder(spark, "order_dedup_clean")
    quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    return clean


# ------------------------------------------------------- keys and orphans
def restaurants_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants whose id is the restaurant_id of no order.  Order keys are
    reduced to distinct values first (map-side), so the anti join never sees
    a hot restaurant's rows."""
    used = tables.orders(spark, source_dir).where(F.col("restaurant_id").isNotNull()).select(
        F.col("restaurant_id").alias("id")
    ).distinct()
    rest = distinct_by_key(tables.restaurants(spark, source_dir).select("id", "restaurant_name", "category"), "id")
    return rest.join(used, "id", "left_anti")


def orphan_orders_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How order rows match restaurants: exact, only after key cleanup,
    unknown, or missing key.  Orders are first counted per key map-side, so
    the matching works on distinct keys."""
    per_key = tables.orders(spark, source_dir).groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    ids = tables.restaurants(spark, source_dir).select("id").distinct()
    exact_ids = ids.select(F.col("id").alias("restaurant_id"), F.lit(True).alias("__exact"))
    clean_ids = ids.select(F.col("id").alias("__clean"), F.lit(True).alias("__cleaned"))
    k = (
        per_key.join(exact_ids, "restaurant_id", "left")
        .join(clean_ids, clean_key("restaurant_id") == F.col("__clean"), "left")
    )
    kind = (
        F.when(F.col("restaurant_id").isNull(), "missing")
        .when(F.col("__exact"), "exact")
        .when(F.col("__cleaned"), "cleaned")
        .otherwise("unknown")
    )
    return k.groupBy(kind.alias("kind")).agg(
        F.sum("n").cast("bigint").alias("order_rows"),
        F.count("restaurant_id").cast("bigint").alias("distinct_keys"),
    )


def order_restaurant_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with its restaurant's attributes, matching keys after
    trimming and upper-casing; unmatched orders keep NULL attributes."""
    orders = tables.orders(spark, source_dir).select("id", "restaurant_id")
    rest = distinct_by_key(
        tables.restaurants(spark, source_dir).select("id", "restaurant_name", "category", "estimated_cooking_time"), "id"
    ).select(
        F.col("id").alias("matched_id"),
        "restaurant_name",
        "category",
        cooking_bin(to_float32("estimated_cooking_time")).alias("cooking_bin"),
    )
    return orders.join(rest, clean_key("restaurant_id") == F.col("matched_id"), "left").select(
        "id", "restaurant_id", "matched_id", "restaurant_name", "category", "cooking_bin"
    )


# --------------------------------------------------------------- profiles
def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every order column."""
    return profile_columns(tables.orders(spark, source_dir), ORDER_SOURCE.columns)


def cooking_bin_gap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why distinct restaurant rows get no cooking bin."""
    r = tables.restaurants(spark, source_dir).distinct()
    c = to_float32("estimated_cooking_time")
    reason = (
        F.when(c.isNull(), "null").when(c < 0, "negative").when(c < 10, "below_10").otherwise("gap")
    )
    return (
        r.where(cooking_bin(c).isNull())
        .groupBy(reason.alias("reason"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("restaurants"))
    )


# ------------------------------------------------- validation, quarantine
def _reasons(checks: dict[str, F.Column]) -> F.Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())])))


def _write_outcomes(flagged: DataFrame, run: str) -> DataFrame:
    """Write valid rows and failing rows (with reasons) in one pass, as two
    folders of one write: ``outcome=clean`` and ``outcome=quarantine``.
    Returns the quarantined rows read back (empty when every row is valid)."""
    out = f"{run}/validated"
    outcome = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    flagged = flagged.withColumn("outcome", outcome)
    flagged.write.mode("overwrite").partitionBy("outcome").parquet(out)
    spark = flagged.sparkSession
    return spark.read.schema(flagged.schema).parquet(out).where(F.col("outcome") == "quarantine")


def _repeated_ids(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(
        "id", F.lit(True).alias("__repeated")
    )


def order_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate order rows; valid rows go to a clean table, failing rows with
    every reason to a quarantine table, which is returned."""
    orders = tables.orders(spark, source_dir)
    known = tables.restaurants(spark, source_dir).select(F.col("id").alias("__rid")).distinct().withColumn("__known", F.lit(True))
    o = orders.join(_repeated_ids(orders), "id", "left").join(known, F.col("restaurant_id") == F.col("__rid"), "left")
    st = normalised_status("status")
    checks = {
        "null_timestamp": F.col("order_created_timestamp").isNull(),
        "null_price": F.col("price").isNull(),
        "negative_price": F.col("price") < 0,
        "unknown_status": st.isNull() | ~st.isin("COMPLETED", "CANCELLED"),
        "null_restaurant": F.col("restaurant_id").isNull(),
        "unknown_restaurant": F.col("restaurant_id").isNotNull() & F.col("__known").isNull(),
        "repeated_id": F.coalesce(F.col("__repeated"), F.lit(False)),
    }
    flagged = o.select(*ORDER_SOURCE.columns, _reasons(checks).alias("reasons"))
    return _write_outcomes(flagged, run_folder(spark, "order_validation")).select("id", "reasons")


def restaurant_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate restaurant rows; failing rows with every reason are
    quarantined and returned, valid rows go to a clean table."""
    r = tables.restaurants(spark, source_dir)
    r = r.join(_repeated_ids(r), "id", "left")
    lat, lon, c = F.col("latitude"), F.col("longitude"), F.col("estimated_cooking_time")
    checks = {
        "null_category": F.col("category").isNull(),
        "null_cooking_time": c.isNull() | F.isnan(c),
        "negative_cooking_time": c < 0,
        "missing_coordinates": lat.isNull() | F.isnan(lat) | lon.isNull() | F.isnan(lon),
        "zero_coordinates": (lat == 0) & (lon == 0),
        "coordinates_out_of_range": ~lat.between(-90, 90) | ~lon.between(-180, 180),
        "repeated_id": F.coalesce(F.col("__repeated"), F.lit(False)),
    }
    checks = {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}
    flagged = r.select(*RESTAURANT_SOURCE.columns, _reasons(checks).alias("reasons"))
    return _write_outcomes(flagged, run_folder(spark, "restaurant_validation")).select("id", "reasons")


# ------------------------------------------- expected-result SQL (DuckDB)
PRIMARY_KEY_CHECK_SQL = """
WITH od AS (SELECT id, count(*) AS n FROM order_detail GROUP BY id),
     odd AS (SELECT id, count(*) AS d FROM (SELECT DISTINCT * FROM order_detail) GROUP BY id),
     rd AS (SELECT id, count(*) AS n FROM restaurant_detail GROUP BY id),
     rdd AS (SELECT id, count(*) AS d FROM (SELECT DISTINCT * FROM restaurant_detail) GROUP BY id)
SELECT 'order_detail' AS table_name, od.id AS key_value, od.n::BIGINT AS row_count, odd.d::BIGINT AS distinct_rows
FROM od JOIN odd ON od.id IS NOT DISTINCT FROM odd.id WHERE od.id IS NULL OR od.n > 1
UNION ALL
SELECT 'restaurant_detail', rd.id, rd.n::BIGINT, rdd.d::BIGINT
FROM rd JOIN rdd ON rd.id IS NOT DISTINCT FROM rdd.id WHERE rd.id IS NULL OR rd.n > 1
"""

ORDER_EXACT_DUPLICATES_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM order_detail GROUP BY ALL HAVING count(*) > 1
"""

ORDER_CONFLICTING_VERSIONS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM order_detail GROUP BY ALL)
SELECT id, sum(c)::BIGINT AS row_count, count(*)::BIGINT AS versions,
       list_sort(list_distinct(list(status))) AS statuses
FROM d GROUP BY id HAVING count(*) >= 2
"""

ORDER_DEDUP_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_detail),
     v AS (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
SELECT d.* FROM d WHERE d.id IN (SELECT id FROM v)
"""

RESTAURANTS_WITHOUT_ORDERS_SQL = """
SELECT id, first(restaurant_name) AS restaurant_name, first(category) AS category
FROM restaurant_detail r
WHERE NOT EXISTS (SELECT 1 FROM order_detail o WHERE o.restaurant_id = r.id)
GROUP BY id
"""

ORPHAN_ORDERS_AUDIT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM restaurant_detail),
     k AS (SELECT o.restaurant_id,
                  CASE WHEN o.restaurant_id IS NULL THEN 'missing'
                       WHEN o.restaurant_id IN (SELECT id FROM ids) THEN 'exact'
                       WHEN upper(trim(o.restaurant_id)) IN (SELECT id FROM ids) THEN 'cleaned'
                       ELSE 'unknown' END AS kind
           FROM order_detail o)
SELECT kind, count(*)::BIGINT AS order_rows, count(DISTINCT restaurant_id)::BIGINT AS distinct_keys
FROM k GROUP BY kind
"""

_BIN = """CASE WHEN {c} BETWEEN 10 AND 40 THEN 1 WHEN {c} BETWEEN 41 AND 80 THEN 2
     WHEN {c} BETWEEN 81 AND 120 THEN 3 WHEN {c} > 120 OR isnan({c}) THEN 4 END"""

ORDER_RESTAURANT_ENRICHED_SQL = f"""
WITH r AS (SELECT id, first(restaurant_name) AS n, first(category) AS c,
                  first(CAST(estimated_cooking_time AS FLOAT)) AS t
           FROM restaurant_detail GROUP BY id)
SELECT o.id, o.restaurant_id, r.id AS matched_id, r.n AS restaurant_name, r.c AS category,
       CAST({_BIN.format(c='r.t')} AS INTEGER) AS cooking_bin
FROM order_detail o LEFT JOIN r ON upper(trim(o.restaurant_id)) = r.id
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, count(DISTINCT {c})::BIGINT AS distinct_count
FROM order_detail"""
    for c in ORDER_SOURCE.columns
)

COOKING_BIN_GAP_AUDIT_SQL = f"""
WITH r AS (SELECT CAST(estimated_cooking_time AS FLOAT) AS c FROM (SELECT DISTINCT * FROM restaurant_detail))
SELECT CASE WHEN c IS NULL THEN 'null' WHEN c < 0 THEN 'negative' WHEN c < 10 THEN 'below_10' ELSE 'gap' END
           AS reason,
       count(*)::BIGINT AS restaurants
FROM r WHERE ({_BIN.format(c='c')}) IS NULL GROUP BY 1
"""

ORDER_VALIDATION_QUARANTINE_SQL = """
WITH ids AS (SELECT DISTINCT id FROM restaurant_detail),
     rep AS (SELECT id FROM order_detail GROUP BY id HAVING count(*) > 1),
     f AS (SELECT o.id, list_sort(list_distinct([
              CASE WHEN o.order_created_timestamp IS NULL THEN 'null_timestamp' END,
              CASE WHEN o.price IS NULL THEN 'null_price' END,
              CASE WHEN o.price < 0 THEN 'negative_price' END,
              CASE WHEN upper(trim(o.status)) IS NULL OR upper(trim(o.status)) NOT IN ('COMPLETED', 'CANCELLED')
                   THEN 'unknown_status' END,
              CASE WHEN o.restaurant_id IS NULL THEN 'null_restaurant' END,
              CASE WHEN o.restaurant_id IS NOT NULL AND o.restaurant_id NOT IN (SELECT id FROM ids)
                   THEN 'unknown_restaurant' END,
              CASE WHEN o.id IN (SELECT id FROM rep) THEN 'repeated_id' END])) AS reasons
           FROM order_detail o)
SELECT id, reasons FROM f WHERE len(reasons) > 0
"""

RESTAURANT_VALIDATION_QUARANTINE_SQL = """
WITH rep AS (SELECT id FROM restaurant_detail GROUP BY id HAVING count(*) > 1),
     f AS (SELECT r.id, list_sort(list_distinct([
              CASE WHEN r.category IS NULL THEN 'null_category' END,
              CASE WHEN r.estimated_cooking_time IS NULL OR isnan(r.estimated_cooking_time)
                   THEN 'null_cooking_time' END,
              CASE WHEN r.estimated_cooking_time < 0 THEN 'negative_cooking_time' END,
              CASE WHEN r.latitude IS NULL OR isnan(r.latitude) OR r.longitude IS NULL OR isnan(r.longitude)
                   THEN 'missing_coordinates' END,
              CASE WHEN r.latitude = 0 AND r.longitude = 0 THEN 'zero_coordinates' END,
              CASE WHEN NOT (r.latitude BETWEEN -90 AND 90) OR NOT (r.longitude BETWEEN -180 AND 180)
                   THEN 'coordinates_out_of_range' END,
              CASE WHEN r.id IN (SELECT id FROM rep) THEN 'repeated_id' END])) AS reasons
           FROM restaurant_detail r)
SELECT id, reasons FROM f WHERE len(reasons) > 0
"""

"""Parsing headerless extract text and merging later extracts into the
warehouse.

Extract lines are split at every comma with no quoting, and the exact word
``null`` stands for NULL.  A line of the wrong width (for example a name that
holds a comma) cannot be typed safely and is quarantined with its line id and
file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import day_key, parse_typed_text
from tiffin.plans.warehouse import order_detail_frame, restaurant_detail_frame
from tiffin.session import run_folder
from tiffin.sources import files, tables
from tiffin.spec import EXTRACT_FIELD_TYPES, ORDER_DETAIL, RESTAURANT_DETAIL

NULL_WORD = "null"


def _field(parts: Column, i: int) -> Column:
    f = F.try_element_at(parts, F.lit(i + 1))
    return F.when(f != F.lit(NULL_WORD), f)


def split_lines(lines: DataFrame, source_table: str) -> DataFrame:
    """Lines of one source table with their comma-split fields and width."""
    return lines.where(F.col("source_table") == source_table).select(
        "line_id", "file_name", "line", F.split("line", ",", -1).alias("__parts")
    ).withColumn("__width", F.size("__parts"))


def typed_fields(split: DataFrame, source_table: str) -> list[Column]:
    fields = EXTRACT_FIELD_TYPES[source_table]
    return [parse_typed_text(_field(F.col("__parts"), i), t).alias(n) for i, (n, t) in enumerate(fields)]


def parse_extract(lines: DataFrame, source_table: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows with line_id, quarantined lines) for one source table."""
    width = len(EXTRACT_FIELD_TYPES[source_table])
    split = split_lines(lines, source_table)
    good = split.where(F.col("__width") == width).select("line_id", *typed_fields(split, source_table))
    bad = split.where(F.col("__width") != width).select("line_id", "file_name", "line", F.col("__width").alias("width"))
    return good, bad


def parse_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    good, bad = parse_extract(lines, "order_detail")
    return good.withColumn("dt", day_key("order_created_timestamp")), bad


def parse_restaurant_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    good, bad = parse_extract(lines, "restaurant_detail")
    return good.withColumn("dt", F.lit("latest")), bad


def order_lines_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order rows from the extract; wrong-width lines are quarantined."""
    good, bad = parse_order_lines(tables.extract_lines(spark, source_dir))
    bad.write.mode("overwrite").parquet(f"{run_folder(spark, 'order_lines_parse')}/quarantine")
    return good


def restaurant_lines_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed restaurant rows from the extract; wrong-width lines are
    quarantined."""
    good, bad = parse_restaurant_lines(tables.extract_lines(spark, source_dir))
    bad.write.mode("overwrite").parquet(f"{run_folder(spark, 'restaurant_lines_parse')}/quarantine")
    return good


# ---------------------------------------------------- schema contract check
def schema_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table and column: values checked and values that would be
    lost when typed; per table ('*'): lines and lines of the wrong width.

    All counters come from one scan: each line is expanded into one small
    record per column and the records are summed per column map-side."""
    lines = tables.extract_lines(spark, source_dir)
    parts = F.split("line", ",", -1)
    per_table = []
    for table, fields in EXTRACT_FIELD_TYPES.items():
        ok_width = F.size(parts) == len(fields)
        recs = [F.struct(F.lit("*").alias("c"), F.lit("line").alias("t"), F.lit(1).alias("k"),
                         (~ok_width).cast("int").alias("l"))]
        for i, (name, type_name) in enumerate(fields):
            raw = F.try_element_at(parts, F.lit(i + 1))
            present = ok_width & (raw != F.lit(NULL_WORD))
            lost = present & parse_typed_text(raw, type_name).isNull() if type_name != "string" else F.lit(False)
            recs.append(F.struct(F.lit(name).alias("c"), F.lit(type_name).alias("t"),
                                 F.coalesce(present, F.lit(False)).cast("int").alias("k"),
                                 F.coalesce(lost, F.lit(False)).cast("int").alias("l")))
        per_table.append((table, F.array(*recs)))
    expr = None
    for table, arr in per_table:
        expr = F.when(F.col("source_table") == table, arr) if expr is None else expr.when(F.col("source_table") == table, arr)
    exploded = lines.select("source_table", F.explode(expr).alias("r"))
    return exploded.groupBy("source_table", F.col("r.c").alias("column_name"), F.col("r.t").alias("declared_type")).agg(
        F.sum("r.k").cast("bigint").alias("checked"), F.sum("r.l").cast("bigint").alias("lost")
    )


# --------------------------------------------------------------- merges
def merge_order_days(spark: SparkSession, fact_path: str, parsed: DataFrame) -> None:
    """Replace exactly the day partitions present among parsed rows (non-NULL
    dt) with those rows; all other day folders are left untouched."""
    rows = parsed.where(F.col("dt").isNotNull()).select(*ORDER_DETAIL.columns)
    files.parquet_days_replace(rows, fact_path, "dt", legacy=True)


def incremental_day_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order fact, merge the later extract into it by day, and
    report rows per day of the resulting table."""
    run = run_folder(spark, "incremental_day_append")
    fact = f"{run}/warehouse/order_detail"
    files.parquet_daily_write(order_detail_frame(spark, source_dir), fact, "dt", legacy=True)
    parsed, _ = parse_order_lines(tables.extract_lines(spark, source_dir))
    merge_order_days(spark, fact, parsed)
    merged = files.parquet_partitioned_scan(spark, fact, ORDER_DETAIL)
    return merged.groupBy("dt").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def merge_restaurant_snapshot(snapshot: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed restaurant lines into a snapshot by id.

    Ids with a parsed line take the values of their line with the largest
    line_id (NULLs included); other ids keep their snapshot row.  The latest
    line per id is found with an aggregate (``max_by``), not a window."""
    cols = [c for c in RESTAURANT_DETAIL.columns if c not in ("id", "dt")]
    latest = parsed.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.col("line_id")).alias("__v")
    ).select("id", *[F.col(f"__v.{c}").alias(c) for c in cols], F.lit("extract").alias("source"))
    kept = snapshot.dropDuplicates(["id"]).join(latest.select("id"), "id", "left_anti").select(
        "id", *cols, F.lit("snapshot").alias("source")
    )
    return latest.unionByName(kept).withColumn("dt", F.lit("latest")).select(
        *[c for c in RESTAURANT_DETAIL.columns], "source"
    )


def restaurant_snapshot_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert restaurants from the later extract into the snapshot.  The
    merged rows are written completely to a staging folder first; only then
    is the dt=latest snapshot replaced from that staged copy."""
    run = run_folder(spark, "restaurant_snapshot_merge")
    snap_path = f"{run}/warehouse/restaurant_detail"
    files.parquet_snapshot_write(restaurant_detail_frame(spark, source_dir).drop("dt"), snap_path)
    snapshot = files.parquet_partitioned_scan(spark, snap_path, RESTAURANT_DETAIL)
    parsed, _ = parse_restaurant_lines(tables.extract_lines(spark, source_dir))
    staged_path = f"{run}/staging/restaurant_detail_merged"
    merge_restaurant_snapshot(snapshot, parsed).write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    files.parquet_snapshot_write(staged.drop("dt", "source"), snap_path)
    return staged.select(*RESTAURANT_DETAIL.columns, "source")


# ------------------------------------------- expected-result SQL (DuckDB)
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _sql_field(i: int) -> str:
    return f"(CASE WHEN len(p) >= {i + 1} AND p[{i + 1}] <> 'null' THEN p[{i + 1}] END)"


def _sql_typed(f: str, type_name: str) -> str:
    t = f"trim({f})"
    if type_name == "string":
        return f
    if type_name == "timestamp":
        return f"CASE WHEN regexp_full_match({t}, '{_TS}') THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END"
    if type_name == "int":
        return f"CASE WHEN regexp_full_match({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END"
    if type_name == "float":
        return (f"CASE WHEN regexp_full_match({t}, '{_NUM}') OR {t} = 'NaN' "
                f"THEN CAST(TRY_CAST({t} AS DOUBLE) AS FLOAT) END")
    # decimal(11,8): exact decimal text rounded half up to 8 places, < 1000
    d = f"round(TRY_CAST(TRY_CAST({t} AS DOUBLE)::VARCHAR AS DECIMAL(38,20)), 8)"
    exact = f"round(TRY_CAST({t} AS DECIMAL(38,20)), 8)"
    v = f"coalesce({exact}, {d})"
    return f"CASE WHEN regexp_full_match({t}, '{_NUM}') AND abs({v}) < 1000 THEN CAST({v} AS DECIMAL(11,8)) END"


def _parse_sql(table: str) -> str:
    fields = EXTRACT_FIELD_TYPES[table]
    cols = ",\n       ".join(f"{_sql_typed(_sql_field(i), t)} AS {n}" for i, (n, t) in enumerate(fields))
    return f"""(SELECT line_id, {cols}
   FROM (SELECT line_id, string_split(line, ',') AS p FROM extract_lines WHERE source_table = '{table}')
   WHERE len(p) = {len(fields)})"""


ORDER_LINES_PARSE_SQL = f"""
SELECT *, strftime(order_created_timestamp, '%Y%m%d') AS dt FROM {_parse_sql('order_detail')}
"""

RESTAURANT_LINES_PARSE_SQL = f"""
SELECT *, 'latest' AS dt FROM {_parse_sql('restaurant_detail')}
"""


def _contract_sql() -> str:
    parts = []
    for table, fields in EXTRACT_FIELD_TYPES.items():
        n = len(fields)
        src = f"(SELECT string_split(line, ',') AS p FROM extract_lines WHERE source_table = '{table}')"
        parts.append(f"SELECT '{table}' AS source_table, '*' AS column_name, 'line' AS declared_type, "
                     f"count(*)::BIGINT AS checked, count(*) FILTER (WHERE len(p) <> {n})::BIGINT AS lost FROM {src}")
        for i, (name, t) in enumerate(fields):
            f = _sql_field(i)
            lost = "0" if t == "string" else f"count(*) FILTER (WHERE ({_sql_typed(f, t)}) IS NULL)"
            parts.append(f"SELECT '{table}', '{name}', '{t}', count(*)::BIGINT, ({lost})::BIGINT "
                         f"FROM {src} WHERE len(p) = {n} AND {f} IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


SCHEMA_CONTRACT_CHECK_SQL = _contract_sql()

INCREMENTAL_DAY_APPEND_SQL = f"""
WITH p AS (SELECT strftime(order_created_timestamp, '%Y%m%d') AS dt FROM {_parse_sql('order_detail')}),
     pd AS (SELECT dt FROM p WHERE dt IS NOT NULL),
     base AS (SELECT strftime(order_created_timestamp, '%Y%m%d') AS dt FROM order_detail)
SELECT dt, count(*)::BIGINT AS row_count
FROM (SELECT dt FROM base WHERE dt IS NULL OR dt NOT IN (SELECT dt FROM pd) UNION ALL SELECT dt FROM pd)
GROUP BY dt
"""

_SNAP_COORD = """CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL
     WHEN abs(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,20)), 8)) >= 1000 THEN NULL
     ELSE CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,20)), 8) AS DECIMAL(11,8)) END"""

RESTAURANT_SNAPSHOT_MERGE_SQL = f"""
WITH p AS {_parse_sql('restaurant_detail')},
     latest AS (SELECT id, arg_max(restaurant_name, line_id) AS restaurant_name,
                       arg_max(category, line_id) AS category,
                       arg_max(estimated_cooking_time, line_id) AS estimated_cooking_time,
                       arg_max(latitude, line_id) AS latitude, arg_max(longitude, line_id) AS longitude
                FROM (SELECT p.* FROM p JOIN (SELECT id, max(line_id) AS m FROM p GROUP BY id) x
                      ON p.id IS NOT DISTINCT FROM x.id AND p.line_id = x.m) GROUP BY id),
     snap AS (SELECT id, first(restaurant_name) AS restaurant_name, first(category) AS category,
                     first(CAST(estimated_cooking_time AS FLOAT)) AS estimated_cooking_time,
                     first({_SNAP_COORD.format(c='latitude')}) AS latitude,
                     first({_SNAP_COORD.format(c='longitude')}) AS longitude
              FROM restaurant_detail GROUP BY id)
SELECT id, restaurant_name, category, estimated_cooking_time, latitude, longitude, 'latest' AS dt,
       'extract' AS source FROM latest
UNION ALL
SELECT id, restaurant_name, category, estimated_cooking_time, latitude, longitude, 'latest', 'snapshot'
FROM snap WHERE id NOT IN (SELECT id FROM latest WHERE id IS NOT NULL)
"""

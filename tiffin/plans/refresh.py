"""The daily warehouse pipeline and its gates.

::

    source CSV -> keyed source tables -> count gate
    source tables -> text landing -> order_detail, restaurant_detail
                  -> order_detail_new, restaurant_detail_new
                  -> count gate -> catalog tables -> two CSV reports

Every run writes into its own run folder.  Tables are checked there and only
then published: the catalog is pointed at the new folders and the reports are
renamed over the published files, so a failed gate leaves the previously
published tables and reports untouched.  Each finished step leaves a marker in
the run folder, so an interrupted run restarted with the same run id skips finished
steps and ends equal to one clean run.  A finished run, a failed gate or changed
source files start the run afresh in a new folder.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators.quality import QualityGateError, raise_on_failures, row_count_results
from tiffin.plans import warehouse
from tiffin.plans.reports import (
    COOKING_REPORT_FILE,
    COOKING_REPORT_SCHEMA,
    DISCOUNT_REPORT_FILE,
    DISCOUNT_REPORT_SCHEMA,
    discount_by_category,
    orders_by_cooking_bin,
)
from tiffin.plans.source_gate import Expectation, check_sources, source_expectations
from tiffin.session import run_folder
from tiffin.sources import catalog, files, storage, tables
from tiffin.spec import (
    ORDER_DETAIL_NEW,
    ORDER_SOURCE,
    RESTAURANT_DETAIL_NEW,
    RESTAURANT_SOURCE,
    WAREHOUSE,
    TableSpec,
)

log = logging.getLogger(__name__)

DATABASE = "warehouse"
RETRY_DELAY_SECONDS = 180


# ---------------------------------------------------------- source loading
LOAD_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("file_rows", T.LongType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("duplicate_keys", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def load_keyed_table(spark: SparkSession, csv_path: str, spec: TableSpec, target: str) -> tuple[int, int, int, bool]:
    """Drop and recreate a keyed table from a CSV file with a header.

    The load is all or nothing: a repeated or NULL key, or a value that does
    not fit its declared type, leaves the recreated table empty.  Returns
    (file rows, loaded rows, keys held by more than one row, load succeeded).
    """
    key = spec.key[0]
    try:
        files.csv_typed_load(spark, csv_path, spec.schema, strict=True).write.mode("overwrite").parquet(target)
        rows, ok = spark.read.schema(spec.schema).parquet(target), True
    except Exception as exc:
        if "MALFORMED_RECORD_IN_PARSING" not in str(exc):
            raise
        log.warning("load of %s failed: %s", spec.name, str(exc).splitlines()[0])
        text = T.StructType([T.StructField(c, T.StringType()) for c in spec.columns])
        rows, ok = files.csv_typed_load(spark, csv_path, text, strict=False), False
    stats = rows.groupBy(key).count().agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("count") > 1)).alias("repeated"),
    ).first()
    ok = ok and not stats["null_keys"] and not stats["repeated"]
    if not ok:
        spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(target)
    return stats["rows"], stats["rows"] if ok else 0, stats["repeated"], ok


def load_source_tables(
    spark: SparkSession, csv_paths: dict[str, str], target_root: str, expected: dict[str, int] | None = None
) -> DataFrame:
    """Load both source CSV files into keyed tables and evaluate every count
    check; returns one result row per table (see ``source_load_gate``)."""
    specs = {"order_detail": ORDER_SOURCE, "restaurant_detail": RESTAURANT_SOURCE}
    rows = []
    for name, path in csv_paths.items():
        file_rows, loaded, dup, ok = load_keyed_table(spark, path, specs[name], f"{target_root}/{name}")
        want = (expected or {}).get(name, file_rows)
        rows.append((name, file_rows, loaded, dup, bool(ok and loaded == want)))
    return record_results(spark.createDataFrame(rows, LOAD_RESULT_SCHEMA), f"{target_root}/load_results")


def source_load_gate(results: DataFrame) -> None:
    """Raise one error naming every source table that failed to load."""
    raise_on_failures(results, "source load", "table_name")


# -------------------------------------------------------------- count gate
def count_gate_results(spark: SparkSession, paths: dict[str, str], expected: dict[str, int]) -> DataFrame:
    """Rows read back from storage per warehouse table against expectations."""
    return row_count_results(
        {name: (files.parquet_partitioned_scan(spark, p, WAREHOUSE[name]), expected[name]) for name, p in paths.items()}
    ).select("table_name", "expected", "actual", "passed")


def record_results(results: DataFrame, path: str) -> DataFrame:
    """Write check results to ``path`` (Parquet) and return them read back,
    so every outcome is kept with the run before anything is raised."""
    results.write.mode("overwrite").parquet(path)
    return results.sparkSession.read.parquet(path)


def default_expectations(spark: SparkSession, source_dir: str) -> dict[str, int]:
    """Expected rows per warehouse table: its source table's row count."""
    n_orders = tables.orders(spark, source_dir).count()
    n_rest = tables.restaurants(spark, source_dir).count()
    return {"order_detail": n_orders, "order_detail_new": n_orders,
            "restaurant_detail": n_rest, "restaurant_detail_new": n_rest}


def build_all(spark: SparkSession, source_dir: str, run: str) -> dict[str, str]:
    """Land the sources and build the four warehouse tables in ``run``."""
    landing = warehouse.land_sources(spark, source_dir, f"{run}/landing")
    paths = {name: f"{run}/warehouse/{name}" for name in WAREHOUSE}
    warehouse.build_order_detail(spark, landing["order_detail"], paths["order_detail"])
    warehouse.build_restaurant_detail(spark, landing["restaurant_detail"], paths["restaurant_detail"])
    warehouse.build_order_detail_new(spark, paths["order_detail"], paths["order_detail_new"])
    warehouse.build_restaurant_detail_new(spark, paths["restaurant_detail"], paths["restaurant_detail_new"])
    return paths


def warehouse_count_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the four tables and check their row counts against the source
    tables' counts; raises naming every failing table."""
    run = run_folder(spark, "warehouse_count_gate")
    paths = build_all(spark, source_dir, run)
    results = record_results(count_gate_results(spark, paths, default_expectations(spark, source_dir)),
                            f"{run}/checks/count_gate")
    raise_on_failures(results, "warehouse count gate", "table_name")
    return results


# ----------------------------------------------------------------- catalog
def publish_tables(spark: SparkSession, paths: dict[str, str], database: str = DATABASE, location: str | None = None) -> None:
    """Register each table by name over its folder and recover partitions."""
    catalog.ensure_database(spark, database, location or paths[next(iter(paths))].rsplit("/", 2)[0] + "/catalog")
    for name, p in paths.items():
        full = f"{database}.{name}"
        catalog.external_table_publish(spark, full, WAREHOUSE[name], p)
        catalog.partition_recovery(spark, full)


def inspect_tables(spark: SparkSession, names: list[str], database: str = DATABASE) -> DataFrame:
    """Per published table: rows and partitions answered by name, column
    count, and NULL counts of the discount columns where present."""
    parts = []
    for name in names:
        t = spark.table(f"{database}.{name}")
        cols = t.columns
        aggs = [
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            (F.count_distinct("dt") + F.max(F.col("dt").isNull().cast("int"))).cast("bigint").alias("partition_count"),
            (F.count_if(F.col("discount").isNull()) if "discount" in cols else F.lit(None)).cast("bigint").alias("null_discount"),
            (F.count_if(F.col("discount_no_null").isNull()) if "discount_no_null" in cols else F.lit(None))
            .cast("bigint").alias("null_discount_no_null"),
        ]
        parts.append(
            t.agg(*aggs).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(cols)).alias("column_count"),
                "partition_count", "null_discount", "null_discount_no_null",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_copy(spark: SparkSession, source_dir: str, job: str) -> tuple[str, list[str]]:
    """Build the four tables and register them in a database of their own, away from
    the published warehouse.  Returns the database and the table names."""
    run = run_folder(spark, job)
    database = run.rsplit("/", 1)[1].replace("-", "_")
    paths = build_all(spark, source_dir, run)
    publish_tables(spark, paths, database, f"{run}/catalog")
    return database, list(paths)


def warehouse_catalog_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, register and inspect the four warehouse tables."""
    database, names = publish_copy(spark, source_dir, "warehouse_catalog_publish")
    return inspect_tables(spark, names, database)


#: ``{warehouse}`` stands for the database that holds the tables.
DEFAULT_CATALOG_SQL = """
SELECT r.category, avg(o.discount) AS avg_discount, avg(o.discount_no_null) AS avg_discount_no_null
FROM {warehouse}.order_detail_new o JOIN {warehouse}.restaurant_detail_new r ON o.restaurant_id = r.id
GROUP BY r.category
"""


def catalog_sql_scan(spark: SparkSession, source_dir: str, sql: str = DEFAULT_CATALOG_SQL) -> DataFrame:
    """Build the warehouse tables from a source and run caller SQL over them by name
    (by default, the discount report written in SQL)."""
    database, _ = publish_copy(spark, source_dir, "catalog_sql_scan")
    return catalog.catalog_sql_scan(spark, sql.replace("{warehouse}", database))


# ------------------------------------------------------------ full refresh
REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("artifact", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("state", T.StringType()),
    ]
)
ARTIFACTS = ["order_detail", "restaurant_detail", "order_detail_new", "restaurant_detail_new",
             "discount_report", "cooking_report"]


def with_retry(step: Callable[[], object], retries: int = 1, delay_seconds: float = RETRY_DELAY_SECONDS):
    """Run a step; on failure wait and retry (once by default).  Gate
    failures are not retried: the data will not change by waiting."""
    for attempt in range(retries + 1):
        try:
            return step()
        except QualityGateError:
            raise
        except Exception:
            if attempt == retries:
                raise
            log.warning("step failed, retrying in %s s", delay_seconds, exc_info=True)
            time.sleep(delay_seconds)


def attempt_folder(spark: SparkSession, source_dir: str, run: str) -> str:
    """The folder of the run's last attempt if that was interrupted and the source
    files are still the same; otherwise a new one."""
    stamp = tables.source_stamp(spark, source_dir, [ORDER_SOURCE.name, RESTAURANT_SOURCE.name])
    number = 1
    while storage.exists(spark, f"{run}/attempt-{number + 1}"):
        number += 1
    last = f"{run}/attempt-{number}"
    if storage.exists(spark, last) and (
        storage.exists(spark, f"{last}/_markers/ended") or not storage.exists(spark, f"{last}/_markers/source-{stamp}")
    ):
        last = f"{run}/attempt-{number + 1}"
    storage.touch(spark, f"{last}/_markers/source-{stamp}")
    return last


def refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_root: str,
    run_id: str | None = None,
    database: str = DATABASE,
    expected: dict[str, int] | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    source_checks: list[Expectation] | None = None,
) -> DataFrame:
    """Rebuild, gate and publish all four tables and both reports.

    ``run_id`` names the run (default: today's date).  Running the same id again
    goes on after the last finished step if the run was interrupted and the source
    files are unchanged, and starts afresh otherwise.  ``source_checks`` are evaluated
    first (default: row counts, and repeated ids, which don't block); if a blocking one
    fails, nothing is extracted.  Returns one row per artifact with the rows published and its
    state: published, failed, or skipped because something before it failed.
    """
    run_id = run_id or date.today().strftime("%Y%m%d")
    run = attempt_folder(spark, source_dir, f"{warehouse_root}/runs/{run_id}")
    paths = {name: f"{run}/warehouse/{name}" for name in WAREHOUSE}
    state = {a: ("skipped", None) for a in ARTIFACTS}

    def outcome() -> DataFrame:
        return spark.createDataFrame([(a, state[a][1], state[a][0]) for a in ARTIFACTS], REFRESH_SCHEMA)

    def step(name: str, artifacts: list[str], fn: Callable[[], object], once: bool = True) -> bool:
        """Run a step unless it has finished before; a failure marks its artifacts."""
        marker = f"{run}/_markers/{name}"
        try:
            if not once or not storage.exists(spark, marker):
                with_retry(fn, delay_seconds=retry_delay_seconds)
                storage.touch(spark, marker)
            return True
        except Exception:
            log.exception("step %s failed", name)
            state.update({a: ("failed", None) for a in artifacts})
            return False

    def run_source_checks() -> None:
        check_sources(spark, source_dir, source_expectations() if source_checks is None else source_checks, f"{run}/checks/sources")

    if not step("sources", [ORDER_SOURCE.name, RESTAURANT_SOURCE.name], run_source_checks):
        return outcome()

    def build(name: str, table: Callable, enriched: Callable) -> bool:
        return (
            step(f"land_{name}", [name], lambda: warehouse.land_source(spark, source_dir, name, f"{run}/landing"))
            and step(name, [name], lambda: table(spark, f"{run}/landing/{name}", paths[name], legacy=None))
            and step(f"{name}_new", [f"{name}_new"], lambda: enriched(spark, paths[name], paths[f"{name}_new"], legacy=None))
        )

    # The two branches are independent, so their Spark jobs run side by side;
    # the legacy decimal encoding is switched on once around both.
    with files.legacy_parquet_format(spark, True), ThreadPoolExecutor(max_workers=2) as pool:
        branches = [
            pool.submit(build, "order_detail", warehouse.build_order_detail, warehouse.build_order_detail_new),
            pool.submit(build, "restaurant_detail", warehouse.build_restaurant_detail, warehouse.build_restaurant_detail_new),
        ]
        built = [branch.result() for branch in branches]
    if not all(built):
        return outcome()

    def record_checks() -> None:
        want = expected or default_expectations(spark, source_dir)
        record_results(count_gate_results(spark, paths, want), f"{run}/checks/count_gate")

    if not step("checks", list(WAREHOUSE), record_checks, once=False):
        return outcome()
    gate = spark.read.parquet(f"{run}/checks/count_gate").collect()
    failed = [r["table_name"] for r in gate if not r["passed"]]
    if failed:
        state.update({name: ("failed", None) for name in failed})
        log.error("warehouse count gate failed for: %s", ", ".join(failed))
        storage.touch(spark, f"{run}/_markers/ended")
        return outcome()

    if not step("publish", list(WAREHOUSE), lambda: publish_tables(spark, paths, database, f"{warehouse_root}/catalog"), once=False):
        return outcome()
    state.update({r["table_name"]: ("published", r["actual"]) for r in gate})

    orders_new = files.parquet_partitioned_scan(spark, paths["order_detail_new"], ORDER_DETAIL_NEW)
    rest_new = files.parquet_partitioned_scan(spark, paths["restaurant_detail_new"], RESTAURANT_DETAIL_NEW)

    def report(name: str, make: Callable[[DataFrame, DataFrame], DataFrame], file_name: str, schema: T.StructType) -> bool:
        staged = f"{run}/reports/{file_name}"

        def publish() -> None:
            written = files.csv_report_read(spark, staged, schema)
            files.csv_report_export(written, f"{warehouse_root}/reports/{file_name}")
            state[name] = ("published", written.count())

        return step(
            f"{name}_export", [name], lambda: files.csv_report_export(make(orders_new, rest_new).select(*schema.names), staged)
        ) and step(f"{name}_publish", [name], publish, once=False)

    reports = [
        report("discount_report", discount_by_category, DISCOUNT_REPORT_FILE, DISCOUNT_REPORT_SCHEMA),
        report("cooking_report", orders_by_cooking_bin, COOKING_REPORT_FILE, COOKING_REPORT_SCHEMA),
    ]
    if all(reports):
        storage.touch(spark, f"{run}/_markers/ended")
    return outcome()


def daily_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One daily refresh of the whole warehouse into a fresh warehouse root."""
    return refresh(spark, source_dir, run_folder(spark, "daily_full_refresh"))


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m tiffin.plans.refresh SOURCE_DIR WAREHOUSE_ROOT [RUN_ID]``."""
    import sys

    from tiffin.session import build_session

    args = argv if argv is not None else sys.argv[1:]
    spark = build_session()
    rows = refresh(spark, args[0], args[1], args[2] if len(args) > 2 else None).collect()
    for r in rows:
        print(f"{r['artifact']:24s} {r['state']:10s} {r['row_count']}")
    if any(r["state"] != "published" for r in rows):
        raise SystemExit(1)  # let the scheduler see the failed run


if __name__ == "__main__":
    main()

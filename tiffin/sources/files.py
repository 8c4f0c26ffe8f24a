"""File sources and sinks: CSV loads, text landings, Parquet warehouse tables
and single-file CSV reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators.transforms import constant_column
from tiffin.sources import storage
from tiffin.spec import TableSpec

# One CSV convention for every text hand-off (RFC 4180): fields are quoted
# where needed with doubled quotes, NULL is an unquoted empty field, the empty
# string is a quoted empty field "", and no whitespace is trimmed.
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On read, a quoted empty field arrives as this control character and is
# turned back into the empty string, while an unquoted empty field is NULL.
# A field made of nothing but that character is written with one more of it.
_EMPTY_MARKER = "\u0001"
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "emptyValue": _EMPTY_MARKER}


def _change_marked(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """Change the strings that consist of the marker only."""

    def field(name: str) -> Column:
        marked = F.col(name).startswith(_EMPTY_MARKER) & (F.replace(F.col(name), F.lit(_EMPTY_MARKER)) == "")
        return F.when(marked, change(F.col(name))).otherwise(F.col(name)).alias(name)

    return df.select(*[field(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def _mark(df: DataFrame) -> DataFrame:
    return _change_marked(df, lambda c: F.concat(F.lit(_EMPTY_MARKER), c))


def _restore_empty(df: DataFrame) -> DataFrame:
    return _change_marked(df, lambda c: F.substring(c, 2, 2**31 - 1))


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None, header: bool, strict: bool = True,
    multiline: bool = True, line_sep: str = "\n",
) -> DataFrame:
    """Read CSV files in the shared convention.

    ``line_sep`` ends a record.  It is never guessed from the data, where a name may
    hold a carriage return; files from elsewhere may need ``"\\r\\n"``.

    ``strict`` fails the job on a value that does not fit its type (only
    actions that parse every column see such values).  ``multiline`` allows
    line breaks inside quoted fields; each file is then read by one task, so
    large inputs should arrive as many files."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("header", str(header).lower())
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE").option("multiLine", str(multiline).lower())
    reader = reader.option("lineSep", line_sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return _restore_empty(reader.csv(path))


# ---------------------------------------------------------------- CSV loads
def csv_typed_load(
    spark: SparkSession, path: str, schema: T.StructType, strict: bool = True, multiline: bool = True
) -> DataFrame:
    """Read comma CSV with a header into typed columns.

    Fields are quoted where needed; an unquoted empty field is NULL, a quoted
    empty field ``""`` is the empty string.  With ``strict`` a value that does
    not fit its type fails the job (FAILFAST)."""
    return read_csv(spark, path, schema, header=True, strict=strict, multiline=multiline)


def csv_source_write(df: DataFrame, path: str) -> None:
    """Write a table as comma CSV with a header in the shared convention
    (the form ``csv_typed_load`` reads)."""
    (
        _mark(df).write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .option("header", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


# ------------------------------------------------------------ text landings
def as_text_fields(df: DataFrame) -> DataFrame:
    """Render every column as text with Spark's canonical cast, which keeps
    full precision: shortest round-tripping doubles, microsecond times."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def text_landing(df: DataFrame, path: str) -> None:
    """Replace a landing folder with headerless comma-separated text.

    Fields that need it are quoted, so every record parses back to exactly its
    source row; NULL (an unquoted empty field) differs from the empty string
    (a quoted empty field).  Each task writes its own file, so a large table
    lands as many files and reads back in parallel."""
    _mark(as_text_fields(df)).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("header", "false").csv(path)


def csv_headerless_scan(spark: SparkSession, path: str, names: list[str], multiline: bool = True) -> DataFrame:
    """Read a landing folder (every file of it) as text columns named by
    position, with no type inference."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return read_csv(spark, path, schema, header=False, strict=True, multiline=multiline)


def landed_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a landing folder as raw text, one row per record.

    Records are read with the CSV reader (so quoted line breaks stay inside
    one record) and rendered back to one line of comma-separated text in the
    shared convention."""
    raw = read_csv(spark, path, None, header=False)
    needs_quotes = '[,"\\r\\n]|^ | $'
    fields = [
        F.when(F.col(c).isNull(), F.lit("")).otherwise(
            F.when(
                F.col(c).rlike(needs_quotes) | (F.col(c) == ""),
                F.concat(F.lit('"'), F.regexp_replace(F.col(c), '"', '""'), F.lit('"')),
            ).otherwise(F.col(c))
        )
        for c in raw.columns
    ]
    return raw.select(F.concat_ws(",", *fields).alias("record"))


# --------------------------------------------------------- Parquet tables
@contextmanager
def legacy_parquet_format(spark: SparkSession, enabled: bool | None = True):
    """Temporarily write decimals in the legacy fixed-length form older Hive
    readers expect.  The switch is a session setting (a writer option is
    ignored), so it is set around the write and restored afterwards.
    ``None`` leaves the session setting as it is -- for writes that run
    concurrently inside one outer setting."""
    if enabled is None:
        yield
        return
    key = "spark.sql.parquet.writeLegacyFormat"
    previous = spark.conf.get(key, "false")
    spark.conf.set(key, "true" if enabled else "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def parquet_daily_write(df: DataFrame, path: str, partition_col: str = "dt", legacy: bool | None = False, by_day: bool = False) -> None:
    """Replace a table with one folder per day.

    The overwrite is static: days absent from the new data disappear.  Rows
    are rebalanced on the day key first so each day is written by a bounded
    number of tasks; adaptive execution splits big days into several files
    instead of sending a whole day through one task.  Rows read from a table that
    is stored by day already (``by_day``) are written where they are read.
    """
    spark = df.sparkSession
    out = df if by_day else df.hint("rebalance", partition_col)
    with legacy_parquet_format(spark, legacy):
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(partition_col)
            .parquet(path)
        )


def parquet_days_replace(df: DataFrame, path: str, partition_col: str = "dt", legacy: bool | None = False) -> None:
    """Replace only the day folders present in ``df``; other days keep their
    files untouched (dynamic partition overwrite)."""
    spark = df.sparkSession
    out = df.hint("rebalance", partition_col)
    with legacy_parquet_format(spark, legacy):
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )


def parquet_snapshot_write(df: DataFrame, path: str, label: str = "latest", legacy: bool | None = True) -> None:
    """Replace a dimension snapshot held in the single partition ``dt=label``."""
    spark = df.sparkSession
    out = constant_column(df, "dt", label).hint("rebalance")
    with legacy_parquet_format(spark, legacy):
        out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dt").parquet(path)


def parquet_partitioned_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table by path with its declared schema, so the partition column
    keeps its declared (text) type instead of an inferred integer."""
    return spark.read.schema(spec.schema).option("basePath", path).parquet(path)


# ------------------------------------------------------- single-file report
def csv_report_export(df: DataFrame, path: str) -> str:
    """Publish a (small, aggregated) result as one CSV file with a header at
    ``path``, replacing the previous file atomically.

    The rows are written by one task into a staging folder beside the target,
    then the single part file is renamed over the target.  An empty result
    still gives a file holding only the header.
    """
    spark = df.sparkSession
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex[:12]}"
    _mark(df).coalesce(1).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).option("header", "true").csv(staging)
    parts = storage.list_files(spark, staging, "part-")
    if parts:
        source = parts[0]
    else:  # no rows and no part file: write the header ourselves
        source = f"{staging}/header.csv"
        storage.write_text(spark, source, ",".join(df.columns) + "\n")
    storage.rename_replacing(spark, source, path)
    storage.delete_own(spark, staging)  # the staging folder was made above
    return path


def csv_report_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported report back with its declared schema."""
    return csv_typed_load(spark, path, schema, strict=True)

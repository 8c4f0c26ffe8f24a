"""Reading the source tables.

Each source table is Parquet at ``<source_dir>/<name>.parquet`` (a file or a
folder of part files).  Reads always pass the declared schema, so no schema
inference runs and column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.spec import SOURCES, TableSpec


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """Read one source table with its declared schema."""
    spec = spec or SOURCES[name]
    return spark.read.schema(spec.schema).parquet(source_path(source_dir, name))


def orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "order_detail")


def restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "restaurant_detail")


def status_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "order_status_events")


def extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "extract_lines")


def order_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "order_extracts")


def restaurant_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "restaurant_extracts")


def source_stamp(spark: SparkSession, source_dir: str, names: list[str]) -> str:
    """A value that changes when a file of the named source tables does (its path,
    size or time); no file is opened."""
    found = spark.read.format("binaryFile").load([source_path(source_dir, name) for name in names])
    return found.agg(F.hex(F.bit_xor(F.xxhash64("path", "modificationTime", "length")))).first()[0]

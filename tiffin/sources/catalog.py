"""External catalog tables over warehouse Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.spec import TableSpec


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def external_table_publish(spark: SparkSession, name: str, spec: TableSpec, path: str) -> None:
    """Drop and recreate a partitioned external table over existing Parquet.

    Dropping an external table leaves its files; the new definition lists the
    columns in the declared order, with the partition columns last.
    """
    parts = [c for c in spec.partition_by]
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    ddl = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields if f.name not in parts
    ) + "".join(f", `{p}` string" for p in parts)
    partitioned = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
    spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING parquet{partitioned} LOCATION '{path}'")


def partition_recovery(spark: SparkSession, name: str) -> None:
    """Make the partition folders on storage visible to queries by name."""
    spark.catalog.recoverPartitions(name)


def catalog_sql_scan(spark: SparkSession, sql: str) -> DataFrame:
    """Run ad hoc SQL over the published tables by name."""
    return spark.sql(sql)


def published_partitions(spark: SparkSession, name: str) -> DataFrame:
    """The partitions the catalog lists for a table."""
    return spark.sql(f"SHOW PARTITIONS {_quote(name)}")

"""Relational sources over JDBC.

The connection URL, table and credentials are arguments supplied by the
caller; nothing here names a particular database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
    num_partitions: int | None = None,
) -> None:
    """Drop, recreate and fill a relational table.

    ``column_types`` declares column types for the created table (for example
    ``"price INT, discount DOUBLE"``); ``num_partitions`` bounds the number of
    concurrent connections used to write.
    """
    writer = df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    custom_schema: str | None = None,
    split_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int = 1,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a whole relational table, with no filter or increment.

    A parallel extract splits the table either on a numeric, date or timestamp
    ``split_column`` between bounds (the bounds only shape the ranges; every
    row is read), or on a list of disjoint ``predicates`` that together cover
    the table -- the way to split on a text key.  ``custom_schema`` fixes the
    Spark types of listed columns.
    """
    opts = {"url": url, "dbtable": table, "preferTimestampNTZ": "true", **(properties or {})}
    if custom_schema:
        opts["customSchema"] = custom_schema
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=opts)
    reader = spark.read.format("jdbc").options(**opts)
    if split_column and num_partitions > 1:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()

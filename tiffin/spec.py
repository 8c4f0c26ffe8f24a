"""Table specifications: one schema per table and layer.

The same spec drives reading, casting, catalog DDL and checks, so the column
list of a table is written down once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self, exclude: tuple[str, ...] = ()) -> str:
        return ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields if f.name not in exclude
        )


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


DEC = T.DecimalType(11, 8)

# Orders as the relational source holds them (8 columns, source order).
ORDER_SOURCE = TableSpec(
    "order_detail",
    _schema(
        ("order_created_timestamp", T.TimestampNTZType()),
        ("status", T.StringType()),
        ("price", T.IntegerType()),
        ("discount", T.DoubleType()),
        ("id", T.StringType()),
        ("driver_id", T.StringType()),
        ("user_id", T.StringType()),
        ("restaurant_id", T.StringType()),
    ),
    key=("id",),
)

# Restaurants as the relational source holds them (6 columns, source order).
RESTAURANT_SOURCE = TableSpec(
    "restaurant_detail",
    _schema(
        ("id", T.StringType()),
        ("restaurant_name", T.StringType()),
        ("category", T.StringType()),
        ("estimated_cooking_time", T.DoubleType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
    ),
    key=("id",),
)

# Warehouse fact: typed orders, one partition per order day.
ORDER_DETAIL = TableSpec(
    "order_detail",
    _schema(
        ("order_created_timestamp", T.TimestampNTZType()),
        ("status", T.StringType()),
        ("price", T.IntegerType()),
        ("discount", T.FloatType()),
        ("id", T.StringType()),
        ("driver_id", T.StringType()),
        ("user_id", T.StringType()),
        ("restaurant_id", T.StringType()),
        ("dt", T.StringType()),
    ),
    partition_by=("dt",),
)

# Warehouse dimension snapshot, held in the single partition dt=latest.
RESTAURANT_DETAIL = TableSpec(
    "restaurant_detail",
    _schema(
        ("id", T.StringType()),
        ("restaurant_name", T.StringType()),
        ("category", T.StringType()),
        ("estimated_cooking_time", T.FloatType()),
        ("latitude", DEC),
        ("longitude", DEC),
        ("dt", T.StringType()),
    ),
    partition_by=("dt",),
)

ORDER_DETAIL_NEW = TableSpec(
    "order_detail_new",
    _schema(
        ("order_created_timestamp", T.TimestampNTZType()),
        ("status", T.StringType()),
        ("price", T.IntegerType()),
        ("discount", T.FloatType()),
        ("discount_no_null", T.FloatType()),
        ("id", T.StringType()),
        ("driver_id", T.StringType()),
        ("user_id", T.StringType()),
        ("restaurant_id", T.StringType()),
        ("dt", T.StringType()),
    ),
    partition_by=("dt",),
)

RESTAURANT_DETAIL_NEW = TableSpec(
    "restaurant_detail_new",
    _schema(
        ("id", T.StringType()),
        ("restaurant_name", T.StringType()),
        ("category", T.StringType()),
        ("estimated_cooking_time", T.FloatType()),
        ("cooking_bin", T.IntegerType()),
        ("latitude", DEC),
        ("longitude", DEC),
        ("dt", T.StringType()),
    ),
    partition_by=("dt",),
)

# Order status stream.
STATUS_EVENTS = TableSpec(
    "order_status_events",
    _schema(
        ("event_id", T.LongType()),
        ("order_id", T.StringType()),
        ("status", T.StringType()),
        ("event_time", T.TimestampNTZType()),
        ("ingest_time", T.TimestampNTZType()),
        ("driver_id", T.StringType()),
        ("restaurant_id", T.StringType()),
    ),
    key=("event_id",),
)

# Text lines of a headerless extract.
EXTRACT_LINES = TableSpec(
    "extract_lines",
    _schema(
        ("line_id", T.LongType()),
        ("source_table", T.StringType()),
        ("file_name", T.StringType()),
        ("line_no", T.LongType()),
        ("line", T.StringType()),
    ),
    key=("line_id",),
)

WAREHOUSE = {s.name: s for s in (ORDER_DETAIL, RESTAURANT_DETAIL, ORDER_DETAIL_NEW, RESTAURANT_DETAIL_NEW)}

def _extracts_of(source: TableSpec, name: str) -> TableSpec:
    """Daily extracts of a source table: its columns after a row key and the extract's time."""
    fields = [T.StructField("row_id", T.LongType()), T.StructField("extracted_at", T.TimestampNTZType())]
    return TableSpec(name, T.StructType(fields + source.schema.fields), key=("row_id",))


ORDER_EXTRACTS = _extracts_of(ORDER_SOURCE, "order_extracts")
RESTAURANT_EXTRACTS = _extracts_of(RESTAURANT_SOURCE, "restaurant_extracts")

SOURCES = {
    s.name: s
    for s in (ORDER_SOURCE, RESTAURANT_SOURCE, STATUS_EVENTS, EXTRACT_LINES, ORDER_EXTRACTS, RESTAURANT_EXTRACTS)
}

# Declared field types of each extract, in field order, as text type names.
EXTRACT_FIELD_TYPES = {
    "order_detail": [
        ("order_created_timestamp", "timestamp"),
        ("status", "string"),
        ("price", "int"),
        ("discount", "float"),
        ("id", "string"),
        ("driver_id", "string"),
        ("user_id", "string"),
        ("restaurant_id", "string"),
    ],
    "restaurant_detail": [
        ("id", "string"),
        ("restaurant_name", "string"),
        ("category", "string"),
        ("estimated_cooking_time", "float"),
        ("latitude", "decimal(11,8)"),
        ("longitude", "decimal(11,8)"),
    ],
}

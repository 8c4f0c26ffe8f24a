"""Column expressions shared by the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tiffin.functions.casts import (
    parse_decimal_text,
    parse_float_text,
    parse_int_text,
    parse_timestamp_text,
    parse_typed_text,
    to_coordinate,
    to_float32,
)
from tiffin.functions.columns import (
    clean_key,
    cooking_bin,
    day_key,
    fill_missing_zero,
    is_missing_number,
    normalised_status,
    range_bin,
)

__all__ = [
    "clean_key",
    "cooking_bin",
    "day_key",
    "fill_missing_zero",
    "is_missing_number",
    "normalised_status",
    "parse_decimal_text",
    "parse_float_text",
    "parse_int_text",
    "parse_timestamp_text",
    "parse_typed_text",
    "range_bin",
    "to_coordinate",
    "to_float32",
]

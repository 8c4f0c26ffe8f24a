"""Typing text and numbers.

Two families:

* ``to_float32`` / ``to_coordinate`` narrow already-typed source numbers to
  the warehouse types.
* ``parse_*_text`` type fields of raw extract text by explicit rules.  A field
  that breaks its rule becomes NULL instead of failing the job, whatever the
  session's ANSI setting, because every cast is a ``try_cast`` behind a
  regular-expression gate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COORDINATE_TYPE = "decimal(11,8)"

# Text forms accepted by the extract rules (Java regular expressions).
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
INT_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_TEXT = "NaN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_float32(c: Column | str) -> Column:
    """Narrow a double to 32-bit float; NULL and NaN are kept."""
    return _col(c).cast("float")


def to_coordinate(c: Column | str) -> Column:
    """A double as decimal(11,8): its shortest decimal text rounded half up to
    8 places; NULL for NULL, NaN, infinities and values of 1000 or more."""
    return _col(c).try_cast(COORDINATE_TYPE)


def parse_timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit fraction, ``T``
    allowed for the space, outer spaces ignored, real calendar times only."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(TIMESTAMP_TEXT), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz")
    )


def parse_int_text(c: Column | str) -> Column:
    """An optional sign and digits within the 32-bit range."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def parse_float_text(c: Column | str) -> Column:
    """Decimal or exponent notation, or NaN, narrowed to 32-bit float.

    The text is read as a double first, so the value equals a double source
    narrowed to float."""
    t = F.trim(_col(c))
    ok = t.rlike(NUMBER_TEXT) | (t == F.lit(NAN_TEXT))
    return F.when(ok, t.try_cast("double").cast("float"))


def parse_decimal_text(c: Column | str) -> Column:
    """Decimal or exponent notation rounded half up to 8 places; values of
    1000 or more in absolute value fail."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast(COORDINATE_TYPE))


_PARSERS = {
    "timestamp": parse_timestamp_text,
    "int": parse_int_text,
    "float": parse_float_text,
    COORDINATE_TYPE: parse_decimal_text,
}


def parse_typed_text(c: Column | str, type_name: str) -> Column:
    """Type one text field by its declared type name; strings pass through."""
    if type_name == "string":
        return _col(c)
    return _PARSERS[type_name](c)

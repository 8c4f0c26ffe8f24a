"""Domain column expressions: day keys, cooking bins, status and key cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cooking-time bins, in minutes: closed ranges mapped to bin numbers.  Values
# between the ranges (such as 40.5 or 80.5) and below the first range get no
# bin; anything above the last range, and NaN, gets the overflow bin.
COOKING_BIN_RANGES = ((10, 40, 1), (41, 80, 2), (81, 120, 3))
COOKING_BIN_OVERFLOW = 4
COOKING_BIN_OVERFLOW_ABOVE = 120


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts: Column) -> Column:
    """The calendar day and hour of a time, as one value that sorts like the time."""
    return F.struct(F.to_date(ts).alias("day"), F.hour(ts).alias("hour"))


def day_key(ts: Column | str) -> Column:
    """The day of a timestamp as ``yyyyMMdd`` text; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyyMMdd")


def range_bin(
    value: Column | str,
    ranges: tuple[tuple[float, float, int], ...],
    overflow_above: float | None = None,
    overflow_label: int | None = None,
) -> Column:
    """Map a value to the label of the first closed range [low, high] that
    holds it; values above ``overflow_above`` (and NaN, which sorts above
    every number) get ``overflow_label``; anything else -- gaps between
    ranges, values below the first range, NULL -- is NULL.  One flat CASE
    expression, so it stays inside generated code."""
    c = _col(value)
    expr = None
    for low, high, label in ranges:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if overflow_above is not None:
        cond = (c > overflow_above) | F.isnan(c)
        expr = F.when(cond, F.lit(overflow_label)) if expr is None else expr.when(cond, F.lit(overflow_label))
    return expr.cast("int")


def cooking_bin(minutes: Column | str) -> Column:
    """Range bin of a 32-bit cooking time.

    The comparison is made on the value as given: callers narrow the time to
    32-bit float first, so 40.000001 becomes 40.0 and lands in bin 1, while
    40.5 and 80.5 fall between the ranges and get no bin.
    """
    return range_bin(minutes, COOKING_BIN_RANGES, COOKING_BIN_OVERFLOW_ABOVE, COOKING_BIN_OVERFLOW)


def is_missing_number(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def fill_missing_zero(c: Column | str) -> Column:
    """The value with NULL and NaN replaced by zero, keeping its type."""
    c = _col(c)
    return F.when(is_missing_number(c), F.lit(0).cast("float")).otherwise(c)


def normalised_status(c: Column | str = "status") -> Column:
    """Status with outer spaces trimmed and upper-cased (NULL stays NULL)."""
    return F.upper(F.trim(_col(c)))


def clean_key(c: Column | str) -> Column:
    """A key with outer spaces trimmed and upper-cased, for loose matching."""
    return F.upper(F.trim(_col(c)))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_to_instant(ts: Column | str) -> Column:
    """A zoneless timestamp read as UTC, as a zoned TIMESTAMP.

    Event-time watermarks need the zoned type.  The conversion goes through
    microseconds since the epoch, so it is exact and independent of the
    session time zone (no daylight-saving gaps)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _col(ts))
    return F.timestamp_micros(micros)


def instant_to_ntz(ts: Column | str) -> Column:
    """Inverse of ``ntz_to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def hour_start(ts: Column | str) -> Column:
    """A zoneless timestamp truncated to its hour, computed on the zoneless
    fields themselves (no session time zone, so no daylight-saving shift)."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def week_monday(ts: Column | str) -> Column:
    """The Monday of a timestamp's (or date's) week, as a date."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)

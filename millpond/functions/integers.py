"""Integer arithmetic that is exact over the whole 64-bit range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Compute floor(value / divisor) for a positive divisor without casting to double."""
    value, divisor = as_column(value), F.lit(divisor)
    return F.call_function("div", value, divisor) - (value % divisor < 0).cast("long")


def epoch_second(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(epoch_ms, 1000)


def round_down(value: Column | str, step: int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return as_column(value) - F.pmod(value, F.lit(step))


def power_of_two_floor(value: Column | str) -> Column:
    """Round a positive `value` down to a power of two."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(value)) - 1
    )


def utc_epoch_ms_ceiling(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp_ntz to epoch milliseconds, rounding up. Independent of the session time zone."""
    since_epoch = as_column(timestamp) - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.ceil(since_epoch.cast("decimal(24,6)") * 1000).cast("long")

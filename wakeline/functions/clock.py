"""Time arithmetic. Timestamps are TIMESTAMP_NTZ in UTC, and results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    expr,
    format_string,
    hour,
    lit,
    minute,
    pmod,
    second,
    try_subtract,
    unix_millis,
    when,
)

from wakeline.functions.columns import ColumnOrName, as_column

MINUTE, HOUR, DAY = 60, 3600, 86400
MICROS_PER_SECOND = 1_000_000


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide an integer by ``divisor``, rounding toward negative infinity."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return try_subtract(value, pmod(value, lit(step)))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", as_column(timestamp) - _epoch(), _microsecond())


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, rounding down."""
    return floor_div(epoch_micros(timestamp), MICROS_PER_SECOND)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + _microsecond() * micros


def subtract_seconds(timestamp: Column, seconds: int) -> Column:
    """Subtract the given number of seconds from a timestamp."""
    return timestamp - _microsecond() * (seconds * MICROS_PER_SECOND)


def processing_time() -> Column:
    """Return the current timestamp truncated to milliseconds. It is constant within a batch query or micro-batch."""
    return from_epoch_micros(unix_millis(current_timestamp()) * 1000)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with microseconds and a UTC offset, e.g. ``2025-03-09T23:45:04.278000+00:00``."""
    timestamp = as_column(timestamp)
    formatted = format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        timestamp.cast("date").cast("string"),
        hour(timestamp),
        minute(timestamp),
        second(timestamp),
        pmod(epoch_micros(timestamp), lit(MICROS_PER_SECOND)),
    )
    return when(timestamp.isNotNull(), formatted)

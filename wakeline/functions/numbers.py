"""Rounding based on the exact binary value of a double.

Spark's ``round`` and ``bround`` first convert a double to its shortest decimal representation, so they
treat 2.675 (actually 2.67499999...) as a tie. These expressions use plain double arithmetic instead,
which is both exact and far cheaper than converting to strings or decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    format_string,
    greatest,
    least,
    lit,
    lpad,
    rint,
    signum,
    when,
)

from wakeline.functions.columns import ColumnOrName, as_column

_SPLITTER = 2.0**27 + 1
_INTEGER_ONLY_THRESHOLD = 2.0**52
_HUNDREDTHS_PRECISION_LIMIT = 2.0**46
_LONG_LIMIT = 2.0**63


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def clamp(value: ColumnOrName, min_value: float, max_value: float) -> Column:
    """Clamp the value to a range. Null maps to ``min_value`` and NaN to ``max_value``."""
    return least(greatest(value, lit(min_value)), lit(max_value))


def _product_error(value: Column, scale: float) -> Column:
    """Return the exact product minus the double ``value * scale`` (Dekker 1971). Requires ``scale`` < 2**26."""
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    return (high * scale - value * scale) + (value - high) * scale


def round_to_hundredths(value: ColumnOrName) -> Column:
    """Round to two decimals, with exact ties to even. Non-finite values become null and -0.0 becomes 0.0."""
    value = as_column(value)
    scaled = value * 100.0
    is_apparent_tie = F.abs(scaled - rint(scaled)) == 0.5
    correction = when(
        is_apparent_tie, signum(_product_error(value, 100.0)) * 0.5
    ).otherwise(0.0)
    rounded = rint(scaled + correction) / 100.0 + 0.0
    return when(F.abs(value) < _HUNDREDTHS_PRECISION_LIMIT, rounded).otherwise(
        finite_or_null(value)
    )


def round_to_long(value: ColumnOrName) -> Column:
    """Round to the nearest long, with ties toward positive infinity. Return null if not finite or on overflow."""
    value = as_column(value)
    floored = floor(value)
    return when(
        F.abs(value) < _LONG_LIMIT, floored + (value - floored >= 0.5).cast("long")
    )


def truncate_to_long(value: ColumnOrName) -> Column:
    """Truncate a number or numeric string to a long. Return null if it is invalid or overflows."""
    value = as_column(value)
    return coalesce(value.try_cast("long"), value.try_cast("double").try_cast("long"))


def format_fixed_decimals(value: ColumnOrName, digits: int) -> Column:
    """Format with 1 to 7 decimals. Exact ties round away from zero, and -0.04 keeps its sign as ``-0.0``."""
    value = as_column(value)
    scale = 10**digits
    magnitude = F.abs(value)
    scaled = magnitude * float(scale)
    fraction = scaled - floor(scaled)
    should_round_up = (fraction > 0.5) | (
        (fraction == 0.5) & (_product_error(magnitude, float(scale)) >= 0)
    )
    rounded = floor(scaled) + should_round_up.cast("long")
    text = concat(
        when(value < 0, "-").otherwise(""),
        call_function("div", rounded, lit(scale)).cast("string"),
        lit("."),
        lpad((rounded % scale).cast("string"), digits, "0"),
    )
    return when(scaled < _INTEGER_ONLY_THRESHOLD, text).when(
        is_finite(value), format_string(f"%.{digits}f", value)
    )

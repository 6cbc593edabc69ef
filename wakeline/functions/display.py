"""Display formatting for served values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_string, lit, when

from wakeline.functions.columns import ColumnOrName, as_column
from wakeline.functions.numbers import is_finite, round_to_long
from wakeline.functions.text import null_if_empty

# Display constants: m/s to knots factor, missing-value placeholder and ground status labels.
KNOTS_PER_METRE_PER_SECOND = 1.944
MISSING_PLACEHOLDER = "—"
ON_GROUND, AIRBORNE = "ON GROUND", "AIRBORNE"


def to_knots(velocity: ColumnOrName) -> Column:
    """Convert a speed from m/s to knots without rounding."""
    return as_column(velocity) * KNOTS_PER_METRE_PER_SECOND


def format_with_unit(text: Column, unit: str = "") -> Column:
    """Append the unit to the text, or return the missing-value placeholder if the text is null."""
    return coalesce(concat(text, lit(unit)), lit(MISSING_PLACEHOLDER))


def format_integer_with_unit(value: ColumnOrName, unit: str) -> Column:
    """Round to the nearest integer and append the unit. Non-finite values give the missing-value placeholder."""
    overflow_fallback = when(is_finite(value), format_string("%.0f", value))
    return format_with_unit(
        coalesce(round_to_long(value).cast("string"), overflow_fallback), unit
    )


def aircraft_label(
    callsign: ColumnOrName = "callsign", address: ColumnOrName = "icao24"
) -> Column:
    """Return the callsign, falling back to the ICAO address if it is null or empty."""
    return coalesce(null_if_empty(callsign), address)


def country_label(country: ColumnOrName = "origin_country") -> Column:
    """Return the country, or the missing-value placeholder if it is null or empty."""
    return format_with_unit(null_if_empty(country))


def ground_label(on_ground: ColumnOrName = "on_ground") -> Column:
    """Return the display label for the aircraft's ground status."""
    return when(as_column(on_ground), ON_GROUND).otherwise(AIRBORNE)

"""Predicates on the columns of a state report."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, isnotnull, when

from wakeline.functions.columns import ColumnOrName, as_column

# In metres, m/s and degrees.
PLAUSIBLE_RANGES = {
    "baro_altitude": (-500.0, 20000.0),
    "geo_altitude": (-500.0, 20000.0),
    "velocity": (0.0, 400.0),
    "true_track": (0.0, 360.0),
    "vertical_rate": (-50.0, 50.0),
}


def is_on_ground(on_ground: ColumnOrName = "on_ground") -> Column:
    """Check whether the aircraft is on the ground. A null flag counts as airborne, so the result is never null."""
    return as_column(on_ground).eqNullSafe(True)


def is_airborne(on_ground: ColumnOrName = "on_ground") -> Column:
    """Return the negation of :func:`is_on_ground`."""
    return ~is_on_ground(on_ground)


def has_position() -> Column:
    """Check that neither coordinate is null or NaN, ignoring range. The null checks push down to the Parquet scan."""
    return (
        isnotnull("latitude")
        & isnotnull("longitude")
        & ~isnan("latitude")
        & ~isnan("longitude")
    )


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range. Null, NaN and infinite values do not pass."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def is_icao_address(text: ColumnOrName = "icao24") -> Column:
    """Check that the text is exactly six lower-case hexadecimal digits."""
    return as_column(text).rlike(r"\A[0-9a-f]{6}\z")


def is_squawk(text: ColumnOrName = "squawk") -> Column:
    """Check that the text is exactly four octal digits."""
    return as_column(text).rlike(r"\A[0-7]{4}\z")


def is_plausible(measure: str) -> Column:
    """Check that the measure is within the plausible range for an aircraft."""
    return col(measure).between(*PLAUSIBLE_RANGES[measure])


def plausible_or_null(measure: str) -> Column:
    """Return the measure, or null if it is outside its plausible range."""
    return when(is_plausible(measure), col(measure))


def known_category() -> Column:
    """Return the category, or null for codes 0 and 1, which both mean unknown."""
    return when(col("category") >= 2, col("category"))

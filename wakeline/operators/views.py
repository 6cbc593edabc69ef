"""Filter, search and format the serving view for the aircraft list, detail cards and map."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, when

from wakeline.functions.display import (
    aircraft_label,
    country_label,
    ground_label,
    to_knots,
    format_integer_with_unit,
    format_with_unit,
)
from wakeline.functions.numbers import format_fixed_decimals
from wakeline.functions.reports import is_airborne
from wakeline.operators.latest import aircraft_list_order


def hide_grounded(view: DataFrame, hide: bool = True) -> DataFrame:
    """Filter out aircraft on the ground. Apply after selecting the latest rows so that landed aircraft are hidden."""
    return view.filter(is_airborne()) if hide else view


def search(view: DataFrame, query: str) -> DataFrame:
    """Return aircraft whose lowercased callsign or unmodified ICAO address contains the lowercased query."""
    search_term = lower(lit(query))
    return view.filter(
        lower("callsign").contains(search_term) | col("icao24").contains(search_term)
    )


def find(view: DataFrame, icao24: str) -> DataFrame:
    """Return at most one aircraft with this exact ICAO address, whether airborne or on the ground."""
    return view.filter(col("icao24") == icao24).orderBy(*aircraft_list_order()).limit(1)


def format_list_entries(view: DataFrame) -> DataFrame:
    """Format rows for the aircraft list. The view must have a ``list_position`` column."""
    return view.select(
        "list_position",
        "icao24",
        aircraft_label().alias("label"),
        country_label().alias("country"),
        format_integer_with_unit("altitude", "m").alias("altitude"),
        format_integer_with_unit(to_knots("velocity"), "kt").alias("speed"),
    )


def format_detail_cards(view: DataFrame) -> DataFrame:
    """Format each aircraft's label and ten detail fields as display strings with units."""
    return view.select(
        "icao24",
        aircraft_label().alias("label"),
        country_label().alias("country"),
        format_integer_with_unit("altitude", " m").alias("altitude"),
        format_integer_with_unit("geo_altitude", " m").alias("geo_altitude"),
        format_integer_with_unit(to_knots("velocity"), " kt").alias("speed"),
        format_integer_with_unit("heading", "°").alias("heading"),
        format_with_unit(format_fixed_decimals("vertical_rate", 1), " m/s").alias(
            "vertical_rate"
        ),
        ground_label().alias("ground"),
        format_with_unit(format_fixed_decimals("lat", 4)).alias("lat"),
        format_with_unit(format_fixed_decimals("lon", 4)).alias("lon"),
    )


def build_map_markers(view: DataFrame, selected_icao24: str | None = None) -> DataFrame:
    """Return each marker's position, rotation and style. The ground style takes precedence over the selected style."""
    is_selected = col("icao24").eqNullSafe(selected_icao24)
    return view.select(
        "icao24",
        "lat",
        "lon",
        coalesce("heading", lit(0.0)).alias("rotation"),
        is_selected.alias("selected"),
        when(col("on_ground"), "ground")
        .when(is_selected, "selected")
        .otherwise("airborne")
        .alias("marker_class"),
    )

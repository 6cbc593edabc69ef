"""Estimate geometric (GNSS) altitude from barometric altitude, position and time.

The two altitudes differ because the real atmosphere deviates from the standard one. Climate scales the air
column by a latitude-dependent factor, which is fitted by regression. Weather adds a local offset lasting a
few hours, which is estimated from the mean residual of other aircraft nearby.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)

from wakeline.functions.clock import HOUR, floor_div
from wakeline.functions.numbers import clamp, finite_or_null, is_finite
from wakeline.functions.reports import (
    PLAUSIBLE_RANGES,
    has_valid_coordinates,
    is_plausible,
)
from wakeline.models.learning import (
    EvaluationResult,
    fit_correction,
    is_held_out,
    approx_median,
    write_report,
)
from wakeline.operators.joins import balanced_join
from wakeline.operators.tracks import aggregate_per_contact
from wakeline.session import materialize
from wakeline.sources.tables import write_table

_WEATHER_KEYS = ("cell_y", "cell_x", "period")
_WEATHER_CELL_DEGREES = 10
_WEATHER_PERIOD = 3 * HOUR
# Pseudo-count of zero-residual readings that shrinks each cell's mean residual towards zero.
_WEATHER_PRIOR_READINGS = 5
# Larger differences, in metres, are treated as sensor faults and excluded from training.
_MAX_PLAUSIBLE_DIFFERENCE = 1500
_ASSUMED_LATITUDE = 40.0


def _get_altitude_readings(history: DataFrame) -> DataFrame:
    """Return one row per aircraft and contact. The position is selected independently of the target ``geo_altitude``."""
    contacts = aggregate_per_contact(
        history.filter(is_finite("baro_altitude")),
        altitudes=struct(
            "baro_altitude", finite_or_null("geo_altitude").alias("geo_altitude")
        ),
        place=when(
            has_valid_coordinates(), struct("baro_altitude", "latitude", "longitude")
        ),
    )
    return contacts.select(
        "icao24",
        "last_contact",
        is_held_out().alias("held_out"),
        "altitudes.*",
        "place.latitude",
        "place.longitude",
    )


def estimate_geo_altitudes(history: DataFrame, output_dir: str) -> EvaluationResult:
    """Estimate geometric altitude per contact, and save the climate model, weather offsets and held-out metrics."""
    altitude_km = clamp("baro_altitude", *PLAUSIBLE_RANGES["baro_altitude"]) / 1000
    normalized_latitude = F.abs(coalesce("latitude", lit(_ASSUMED_LATITUDE))) / 90
    features = {
        f"height_by_latitude_{power}": altitude_km * normalized_latitude**power
        for power in range(3)
    }
    readings = materialize(_get_altitude_readings(history)).withColumns(
        {
            **features,
            "cell_y": floor(col("latitude") / _WEATHER_CELL_DEGREES),
            "cell_x": floor(col("longitude") / _WEATHER_CELL_DEGREES),
            "period": floor_div("last_contact", _WEATHER_PERIOD),
        }
    )
    altitude_diff = col("geo_altitude") - col("baro_altitude")
    is_valid = is_plausible("baro_altitude") & (
        F.abs(altitude_diff) <= _MAX_PLAUSIBLE_DIFFERENCE
    )
    training = readings.filter(~col("held_out") & is_valid)
    climate_correction = fit_correction(
        training, list(features), altitude_diff, f"{output_dir}/model", intercept=True
    )

    offset = F.sum(altitude_diff - climate_correction) / (
        count("*") + _WEATHER_PRIOR_READINGS
    )
    cell_residuals = (
        training.filter(isnotnull("latitude"))
        .groupBy(*_WEATHER_KEYS)
        .agg(offset.alias("weather"))
    )
    weather_offsets = write_table(cell_residuals, f"{output_dir}/weather")

    estimate = col("baro_altitude") + climate_correction + coalesce("weather", lit(0.0))
    predictions = balanced_join(
        readings, weather_offsets, _WEATHER_KEYS, "left"
    ).select(
        "icao24",
        "last_contact",
        "held_out",
        "baro_altitude",
        "geo_altitude",
        estimate.alias("estimate"),
    )
    eval_metrics = predictions.filter(col("held_out") & isnotnull("geo_altitude")).agg(
        count("*").alias("held_out_rows"),
        approx_median(F.abs(col("geo_altitude") - col("estimate"))).alias(
            "median_error"
        ),
        approx_median(F.abs(altitude_diff)).alias("baseline_median_error"),
    )
    return EvaluationResult(
        predictions, write_report(eval_metrics, f"{output_dir}/report")
    )

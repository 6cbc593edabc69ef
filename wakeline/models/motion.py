"""Predict an aircraft's position at its next report.

Dead reckoning provides the initial estimate. Two linear regressions correct its along-track and
cross-track errors based on recent changes in speed and course.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    cos,
    count,
    degrees,
    hypot,
    lit,
    radians,
    sin,
    when,
)

from wakeline.functions.geo import (
    initial_bearing,
    destination_point,
    distance_km,
    wrap_degrees,
)
from wakeline.functions.numbers import clamp
from wakeline.functions.reports import plausible_or_null
from wakeline.models.learning import (
    EvaluationResult,
    fit_correction,
    is_held_out,
    approx_median,
    write_report,
)
from wakeline.operators.sequences import with_neighbours
from wakeline.operators.tracks import (
    MAX_SPEED,
    km_to,
    seconds_to,
    speed_to,
    get_track_points,
)
from wakeline.session import materialize

SHORTEST_STEP, LONGEST_STEP = 30, 120

_ALONG_TRACK_FEATURES = ("reckoned_km", "speeding_up", "climbing")
_CROSS_TRACK_FEATURES = ("turning",)


def _build_step_features(history: DataFrame) -> DataFrame:
    """Build features for each pair of consecutive points, using no measurements from after the first point."""
    motion = {
        name: plausible_or_null(name)
        for name in ("velocity", "true_track", "vertical_rate")
    }
    points = get_track_points(history.withColumns(motion), list(motion))
    linked = with_neighbours(
        points, ["icao24"], "time_position", within=2 * LONGEST_STEP
    )

    seconds = seconds_to("following")
    is_previous_plausible = speed_to("previous") <= MAX_SPEED
    interval_ratio = clamp(seconds / seconds_to("previous"), 0.0, 2.0)
    dead_reckoning_km = (
        coalesce("velocity", speed_to("previous"), lit(0.0)) * seconds / 1000
    )
    turn_angle = radians(wrap_degrees(col("true_track") - col("previous.true_track")))
    features = {
        "reckoned_km": dead_reckoning_km,
        "speeding_up": (col("velocity") - col("previous.velocity"))
        * interval_ratio
        * seconds
        / 1000,
        "climbing": col("vertical_rate") * seconds / 1000,
        "turning": dead_reckoning_km * sin(turn_angle * interval_ratio / 2),
    }
    return (
        linked.filter(seconds.between(SHORTEST_STEP, LONGEST_STEP))
        .withColumn("previous", when(is_previous_plausible, col("previous")))
        .select(
            "icao24",
            "time_position",
            "lat",
            "lon",
            "following",
            coalesce(
                "true_track",
                initial_bearing("previous.lat", "previous.lon", "lat", "lon"),
                lit(0.0),
            ).alias("course"),
            *(
                coalesce(value, lit(0.0)).alias(name)
                for name, value in features.items()
            ),
        )
    )


def predict_next_positions(history: DataFrame, output_dir: str) -> EvaluationResult:
    """Predict the next position for every step in the holdout set, and save the models and error metrics."""
    steps = materialize(_build_step_features(history))
    bearing_error = radians(
        initial_bearing("lat", "lon", "following.lat", "following.lon") - col("course")
    )
    along_error = km_to("following") * cos(bearing_error) - col("reckoned_km")
    cross_error = km_to("following") * sin(bearing_error)

    # Exclude outliers: an error larger than the expected distance indicates a bad position or another aircraft.
    training = steps.filter(
        ~is_held_out() & (hypot(along_error, cross_error) <= col("reckoned_km"))
    )
    along_km = col("reckoned_km") + fit_correction(
        training, _ALONG_TRACK_FEATURES, along_error, f"{output_dir}/model/ahead"
    )
    cross_km = fit_correction(
        training, _CROSS_TRACK_FEATURES, cross_error, f"{output_dir}/model/beside"
    )

    lat, lon = destination_point("lat", "lon", "course", col("km"))
    predicted = (
        steps.filter(is_held_out())
        .withColumns(
            {
                "course": col("course") + degrees(atan2(cross_km, along_km)),
                "km": hypot(along_km, cross_km),
            }
        )
        .withColumns({"predicted_lat": lat, "predicted_lon": lon})
    )
    error_km = distance_km(
        "predicted_lat", "predicted_lon", "following.lat", "following.lon"
    )
    metrics = predicted.agg(
        count("*").alias("held_out_steps"),
        approx_median(error_km).alias("median_error_km"),
        approx_median(km_to("following")).alias("baseline_median_error_km"),
    )
    predictions = predicted.select(
        "icao24",
        "time_position",
        col("following.time_position").alias("next_time"),
        col("following.lat").alias("next_lat"),
        col("following.lon").alias("next_lon"),
        "predicted_lat",
        "predicted_lon",
    )
    return EvaluationResult(predictions, write_report(metrics, f"{output_dir}/report"))

"""Forecast one day of hourly traffic for each monitored bounding box.

The initial estimate is the box's historical mean for that hour of the day. A linear regression,
trained on the same estimates for earlier days, corrects it using the adjacent hours, the box's
overall level and the previous day's traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
)

from wakeline.functions.clock import HOUR, epoch_seconds, floor_div
from wakeline.functions.text import has_text
from wakeline.models.learning import EvaluationResult, fit_correction, write_report
from wakeline.operators.boxes import filter_finite_boxes, join_containing_boxes
from wakeline.session import materialize
from wakeline.sources.tables import write_table

HOURS = 24
_CORRECTION_FEATURES = ("adjacent", "level", "yesterday")


def _build_forecast_inputs(
    traffic: DataFrame, boxes: DataFrame, days: list[int], max_age: int
) -> DataFrame:
    """Return actual traffic per box, day (0 is the latest) and hour, with features computed from earlier days only.

    ``traffic`` is sparse. Its ``age`` column is the number of hours before the latest hour, up to ``max_age``.
    """
    time_spine = (
        filter_finite_boxes(boxes)
        .select("box_id", explode(lit(days).cast("array<long>")).alias("day"))
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS - 1))))
        .withColumn("age", col("day") * HOURS + col("slot"))
        .filter(col("age") <= max(max_age, HOURS - 1))
    )
    slot_window = Window.partitionBy("box_id", "slot").orderBy(-col("day"))
    prior_mean = avg("actual").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_features = (
        time_spine.join(traffic, ["box_id", "age"], "left")
        .fillna(0, "actual")
        .withColumns(
            {
                "first_guess": prior_mean,
                "yesterday": F.sum("actual").over(slot_window.rangeBetween(-1, -1)),
            }
        )
        .withColumn("has_past", isnotnull("first_guess"))
        .fillna(0, "first_guess")
        .withColumn("yesterday", coalesce("yesterday", "first_guess"))
    )
    day_window = Window.partitionBy("box_id", "day")
    profile = map_from_entries(
        collect_list(struct("slot", "first_guess")).over(day_window)
    )
    adjacent_estimates = (
        try_element_at("profile", pmod(col("slot") + shift, lit(HOURS)))
        for shift in (-1, 1)
    )
    adjacent_mean = (
        sum(coalesce(estimate, "first_guess") for estimate in adjacent_estimates) / 2
    )
    features = lag_features.withColumns(
        {"profile": profile, "level": avg("first_guess").over(day_window)}
    )
    return features.withColumn("adjacent", adjacent_mean).drop("profile")


def forecast_last_day(
    history: DataFrame, boxes: DataFrame, output_dir: str
) -> EvaluationResult:
    """Forecast the last 24 ingested hours from earlier data, and save the forecasts, model and error metrics."""
    hour = floor_div(epoch_seconds("ingest_ts"), HOUR)
    hours = [row[0] for row in history.select(hour).distinct().collect()]
    last_hour = max(hours, default=0)
    # Days with no ingested rows are missing data rather than zero traffic, so they are excluded.
    days = sorted({(last_hour - h) // HOURS for h in hours})
    max_age = last_hour - min(hours, default=0)
    age = (last_hour - hour).alias("age")
    reports = history.filter(has_text("icao24")).select(
        "icao24", "latitude", "longitude", age
    )
    traffic = (
        join_containing_boxes(reports, boxes, "latitude", "longitude")
        .groupBy("box_id", "age")
        .agg(count_distinct("icao24").alias("actual"))
    )
    delta_features = {
        f"towards_{name}": col(name) - col("first_guess")
        for name in _CORRECTION_FEATURES
    }
    inputs = materialize(
        _build_forecast_inputs(traffic, boxes, days, max_age)
    ).withColumns(delta_features)

    residual = col("actual") - col("first_guess")
    training = inputs.filter((col("day") > 0) & col("has_past"))
    correction = fit_correction(
        training, list(delta_features), residual, f"{output_dir}/model"
    )
    last_day = inputs.filter(col("day") == 0).withColumns(
        {
            "hour_start": (last_hour - col("slot").cast("long")) * HOUR,
            "forecast": greatest(col("first_guess") + correction, lit(0.0)),
        }
    )
    forecasts = write_table(
        last_day.select("box_id", "hour_start", "actual", "forecast"),
        f"{output_dir}/forecasts",
    )
    metrics = last_day.agg(
        F.sum("actual").alias("actual_traffic"),
        F.sum(F.pow(col("actual") - col("forecast"), 2)).alias("squared_error"),
        F.sum(F.pow(col("actual") - col("yesterday"), 2)).alias(
            "baseline_squared_error"
        ),
    )
    return EvaluationResult(forecasts, write_report(metrics, f"{output_dir}/report"))

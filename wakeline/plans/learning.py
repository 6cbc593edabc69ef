"""Machine learning queries over the history table.

Models and evaluation reports are saved to ``model_dir``, a new directory that defaults to a workspace in the
shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import (
    altitude,
    category,
    corridors,
    forecast,
    motion,
    regimes,
    shared_address,
    unusual,
)
from wakeline.session import new_workspace_path
from wakeline.sources import tables


def predict_category(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each aircraft's category from its flight behaviour and return it alongside the reported category."""
    output_dir = model_dir or new_workspace_path(spark, "category")
    return category.predict_categories(
        tables.history(spark, data_dir), output_dir
    ).predictions


def impute_geo_altitude(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate the geometric (GNSS) altitude for every contact with a barometric altitude."""
    output_dir = model_dir or new_workspace_path(spark, "altitude")
    return altitude.estimate_geo_altitudes(
        tables.history(spark, data_dir), output_dir
    ).predictions


def predict_next_position(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual next positions for the aircraft held out from training."""
    output_dir = model_dir or new_workspace_path(spark, "motion")
    return motion.predict_next_positions(
        tables.history(spark, data_dir), output_dir
    ).predictions


def cluster_flight_regimes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster reports into six flight regimes by altitude, speed and climb rate, and count the reports in each."""
    return regimes.learn_regimes(
        tables.history(spark, data_dir),
        model_dir or new_workspace_path(spark, "regimes"),
    )


def forecast_traffic(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return forecast and actual aircraft counts per watch box for each of the last 24 hours."""
    history_df = tables.history(spark, data_dir)
    boxes_df = tables.boxes(spark, data_dir)
    return forecast.forecast_last_day(
        history_df, boxes_df, model_dir or new_workspace_path(spark, "forecast")
    ).predictions


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICAO addresses used by multiple aircraft at the same time, with supporting evidence."""
    return shared_address.find_shared_addresses(tables.history(spark, data_dir))


def split_shared_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the positions reported under shared ICAO addresses into one track per aircraft."""
    return shared_address.separate_tracks(tables.history(spark, data_dir))


def cluster_flight_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight corridors with representative paths, busiest first. The last row counts flights labelled noise."""
    return corridors.summarise_corridors(
        corridors.assign_corridors(tables.history(spark, data_dir))
    )


def unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with their corridors, ranked by path, speed and altitude deviation from similar flights."""
    return unusual.rank_by_anomaly_score(
        corridors.assign_corridors(tables.history(spark, data_dir))
    )

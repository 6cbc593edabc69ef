"""Queries for regional and fleet-wide traffic metrics."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.extracts import store_aircraft_sketches
from wakeline.operators import boxes, fleet, proximity
from wakeline.session import new_workspace_path
from wakeline.sources import tables


def box_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and distinct aircraft per watch box and hour."""
    return boxes.hourly_traffic(
        tables.history(spark, data_dir), tables.boxes(spark, data_dir)
    )


def box_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per aircraft visit to a watch box."""
    return boxes.find_box_visits(
        tables.history(spark, data_dir), tables.boxes(spark, data_dir)
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent airborne aircraft in each watch box and when it occurred."""
    return boxes.peak_load(
        tables.history(spark, data_dir), tables.boxes(spark, data_dir)
    )


def nearest_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five aircraft whose latest positions are nearest to the centre of each watch box."""
    return proximity.nearest_to_centres(
        tables.history(spark, data_dir), tables.boxes(spark, data_dir)
    )


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of aircraft that came within 5 km, 300 m of altitude and 10 seconds of each other."""
    return proximity.close_pairs(tables.history(spark, data_dir))


def traffic_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of report and aircraft counts per map tile at zoom levels 0 to 12."""
    return fleet.build_tile_pyramid(tables.history(spark, data_dir))


def daily_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of active, new and returning aircraft, and the cumulative fleet size."""
    return fleet.daily_activity(tables.history(spark, data_dir))


def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ground receiver's traffic counts, coverage bounds and number of reports exclusive to it."""
    return fleet.coverage_per_receiver(tables.history(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and country, then merge them to estimate distinct aircraft at each grouping level."""
    sketches_df = store_aircraft_sketches(
        tables.history(spark, data_dir), new_workspace_path(spark, "sketches")
    )
    return fleet.combine_sketches(sketches_df)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of altitude, speed and vertical rate per aircraft category."""
    return fleet.measure_quantiles(tables.history(spark, data_dir))

"""Queries that analyse aircraft movement over time."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import extracts
from wakeline.operators import flights, identity, network, tracks
from wakeline.operators.simplify import simplify
from wakeline.operators.smoothing import smooth_altitudes
from wakeline.session import new_workspace_path
from wakeline.sources import tables


def export_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each aircraft's daily track as a polyline and return the exported rows."""
    return extracts.export_trails(
        tables.history(spark, data_dir), new_workspace_path(spark, "trails")
    )


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a tolerance of 0.01 degrees."""
    return simplify(tables.history(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to aligned 30-second intervals for playback."""
    return tracks.resample(tables.history(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect positions that imply an impossible speed, indicating glitches, spoofing or a shared ICAO address."""
    return tracks.detect_position_jumps(tables.history(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne signal losses per grid cell. These losses leave stale markers on the map."""
    return tracks.count_signal_losses(tables.history(spark, data_dir))


def smooth_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed altitude and climb rate for each reading."""
    return smooth_altitudes(tables.history(spark, data_dir))


def flight_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's flights with their start and end times, distance and maximum altitude."""
    return flights.flights(tables.history(spark, data_dir))


def takeoffs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings, and match each to the smallest watch box that contains it."""
    return flights.detect_takeoffs_and_landings(
        tables.history(spark, data_dir), tables.boxes(spark, data_dir)
    )


def turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground time between each landing and the aircraft's next takeoff."""
    return flights.find_ground_stays(tables.history(spark, data_dir))


def daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's daily time in the ground, climb, level and descent phases."""
    return flights.time_per_phase(tables.history(spark, data_dir))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect contacts at which an aircraft had turned a full circle within the previous ten minutes."""
    return flights.detect_full_circles(tables.history(spark, data_dir))


def fill_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the callsign and squawk at each contact, forward-filling missing values for up to ten minutes."""
    return identity.forward_fill_identity(tables.history(spark, data_dir))


def callsign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callsigns used by multiple ICAO addresses in the same ten-minute window."""
    return identity.find_shared_callsigns(tables.history(spark, data_dir))


def callsign_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity periods of each aircraft's callsigns to a table and return it."""
    return extracts.store_callsign_periods(
        tables.history(spark, data_dir), new_workspace_path(spark, "callsigns")
    )


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which an aircraft transmitted an emergency squawk."""
    return identity.detect_emergencies(tables.history(spark, data_dir))


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields as connected components of on-ground positions."""
    return network.detect_airfields(tables.history(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, aircraft count and median duration for each origin-destination pair."""
    return network.aggregate_routes(tables.history(spark, data_dir))


def rank_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a centrality score for each node in the route network."""
    return network.compute_hub_scores(tables.history(spark, data_dir))


def compute_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count and minimum travel time from the busiest node to each other node."""
    return network.distances_from_busiest(tables.history(spark, data_dir))

"""Datasets derived from the history for downstream use. Each job returns the data it wrote."""

from pyspark.sql import DataFrame

from wakeline.functions.geo import Box
from wakeline.operators.fleet import build_aircraft_sketches, sample_by_aircraft
from wakeline.operators.identity import find_callsign_runs
from wakeline.operators.tracks import build_daily_trails
from wakeline.sources.tables import write_table


def extract_region(history: DataFrame, path: str, box: Box) -> DataFrame:
    """Write the reports inside a bounding box unchanged, or all reports if any bound is unset."""
    return write_table(history.filter(box.holds()), path)


def extract_sample(
    history: DataFrame, path: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Write the complete tracks for a deterministic sample of aircraft."""
    return write_table(sample_by_aircraft(history, fraction, seed), path)


def export_trails(history: DataFrame, path: str) -> DataFrame:
    """Write each aircraft's daily trail as one JSON record, partitioned by day."""
    trails = build_daily_trails(history)
    trails.write.partitionBy("day_start").json(path)
    return (
        history.sparkSession.read.schema(trails.schema)
        .json(path)
        .select(*trails.columns)
    )


def store_callsign_periods(history: DataFrame, path: str) -> DataFrame:
    """Write the time ranges during which each aircraft used each callsign."""
    return write_table(find_callsign_runs(history), path)


def store_aircraft_sketches(history: DataFrame, path: str) -> DataFrame:
    """Write one sketch per day and country. Sketches can be merged to get estimates for longer periods."""
    return write_table(build_aircraft_sketches(history), path)

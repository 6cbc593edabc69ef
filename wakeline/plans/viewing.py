"""Queries for the latest state of each aircraft and for viewer requests against that state."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wakeline.functions.clock import (
    DAY,
    epoch_micros,
    from_epoch_micros,
    subtract_seconds,
)
from wakeline.jobs.serving import LatestTable, export_view, refresh
from wakeline.operators import changes, latest, requests, views
from wakeline.plans.inputs import read_archived_messages
from wakeline.session import new_workspace_path
from wakeline.sources import tables
from wakeline.sources.published import PULL_INTERVAL, PublishedView


def current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each aircraft in the serving schema."""
    return latest.latest_view(tables.history(spark, data_dir))


def visible_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft shown on the map by default, excluding those last reported on the ground."""
    return views.hide_grounded(current_view(spark, data_dir))


def airborne_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airborne aircraft with their latest positions, newest first."""
    return visible_aircraft(spark, data_dir).orderBy(*latest.aircraft_list_order())


def export_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the view as JSON with its status, and return the exported records."""
    return export_view(
        tables.history(spark, data_dir), new_workspace_path(spark, "export")
    ).rows()


def _get_history_as_of(
    history: DataFrame, clock: Column, is_available: bool
) -> DataFrame:
    if not is_available:
        raise OSError("history unavailable")
    return history.filter(col("ingest_ts") <= clock)


def _summarize_published_view(
    spark: SparkSession, path: str, refresh_no: int
) -> DataFrame:
    view_df, status_df = PublishedView(spark, path).current()
    return status_df.select(
        lit(refresh_no).alias("refresh_no"),
        "updated_at",
        col("count").alias("aircraft_count"),
        view_df.agg(F.max("time_position")).scalar().alias("newest_position"),
        "pull_interval",
        "error",
    )


def publish_latest(
    spark: SparkSession, data_dir: str, days: int = 4, outages: Collection[int] = (3,)
) -> DataFrame:
    """Simulate daily refreshes over the last ``days`` days of history and summarize the published view after each.

    The history is unavailable for the refresh numbers in ``outages``. Row 0 is the state before the first refresh.
    """
    history = tables.history(spark, data_dir)
    path = new_workspace_path(spark, "published")
    max_ingest_ts = from_epoch_micros(
        lit(history.agg(epoch_micros(F.max("ingest_ts"))).first()[0]).cast("long")
    )
    summaries = [_summarize_published_view(spark, path, 0)]
    for refresh_no in range(1, days + 1):
        as_of = subtract_seconds(max_ingest_ts, (days - refresh_no) * DAY)
        refresh(
            PublishedView(spark, path),
            partial(_get_history_as_of, history, as_of, refresh_no not in outages),
            refresh_no,
            as_of,
        )
        summaries.append(_summarize_published_view(spark, path, refresh_no))
    return reduce(DataFrame.unionByName, summaries)


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-state table from the history, upsert the archived messages, and return the result."""
    table = LatestTable(spark, new_workspace_path(spark, "latest"))
    table.rebuild(tables.history(spark, data_dir))
    table.upsert(read_archived_messages(spark, data_dir))
    return table.read()


def list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list of airborne aircraft, newest first, formatted for display."""
    airborne_df = views.hide_grounded(
        latest.latest_per_aircraft(tables.history(spark, data_dir))
    )
    return views.format_list_entries(latest.build_aircraft_list(airborne_df))


def detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a detail card for each aircraft, including those on the ground."""
    return views.format_detail_cards(current_view(spark, data_dir))


def map_rows(
    spark: SparkSession, data_dir: str, selected: str | None = "000000"
) -> DataFrame:
    """Return a map marker for each aircraft, including those on the ground, and flag the ``selected`` one."""
    return views.build_map_markers(current_view(spark, data_dir), selected)


def search_aircraft(spark: SparkSession, data_dir: str, text: str = "E") -> DataFrame:
    """Return airborne aircraft whose callsign or ICAO address contains ``text``."""
    matches_df = views.search(visible_aircraft(spark, data_dir), text)
    return matches_df.select(
        "icao24", "callsign", "origin_country", "lat", "lon", "time_position"
    )


def lookup_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current state of the aircraft selected in each viewer request."""
    return requests.look_up_selections(
        tables.read_requests(spark, data_dir), current_view(spark, data_dir)
    )


def answer_viewer_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and top hit for each viewer search."""
    return requests.answer_searches(
        tables.read_requests(spark, data_dir), current_view(spark, data_dir)
    )


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the selected aircraft's position, and the age of that position, as of each request time."""
    return requests.get_positions_as_of_requests(
        tables.read_requests(spark, data_dir), tables.history(spark, data_dir)
    )


def get_previous_refresh_time(history: DataFrame) -> Column:
    """Return the cutoff of the baseline refresh used for diffs: two days before the latest ingest time."""
    return subtract_seconds(latest.max_ingest_time(history), 2 * DAY)


def diff_visible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map markers added, kept and removed over the last two days."""
    history = tables.history(spark, data_dir)
    return changes.changes_since(history, get_previous_refresh_time(history))


def replay_visible_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft tracked, added, kept and removed at each refresh across the full history."""
    return changes.changes_per_refresh(tables.history(spark, data_dir), PULL_INTERVAL)


def count_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracked and visible aircraft, by country and in total."""
    return latest.fleet_counts(
        latest.latest_per_aircraft(tables.history(spark, data_dir))
    )


def stale_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft still shown as airborne although their position is over six hours old."""
    return latest.find_stale_aircraft(tables.history(spark, data_dir))

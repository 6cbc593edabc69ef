"""Queries that run each pipeline stage, from snapshot to display, on a full table to inspect its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from wakeline.functions import display, numbers
from wakeline.functions.clock import (
    MICROS_PER_SECOND,
    from_epoch_micros,
    format_iso_timestamp,
)
from wakeline.functions.geo import DEFAULT_REGION
from wakeline.functions.routing import routing_key
from wakeline.jobs.producer import (
    REGIONAL_CONFIG,
    SNAPSHOT_HEADERS_SCHEMA,
    publish_snapshots,
)
from wakeline.operators import changes, latest, messages, snapshots, views
from wakeline.plans.inputs import (
    read_archived_messages,
    read_fetches,
    read_parsed_snapshots,
)
from wakeline.plans.viewing import get_previous_refresh_time, visible_aircraft
from wakeline.session import new_workspace_path
from wakeline.sources import tables
from wakeline.sources.history import HistoryTable, read_history, write_history
from wakeline.sources.message_log import MessageLog
from wakeline.sources.published import PULL_INTERVAL


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable snapshots with their request times and vector counts."""
    readable_df = read_parsed_snapshots(spark, data_dir).filter(col("status") == "ok")
    return readable_df.select(
        "snapshot_id", "feed_id", "request_time", size("vectors").alias("vectors")
    )


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.explode_vectors(read_parsed_snapshots(spark, data_dir))


def explode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vector, with its index in the snapshot and its length."""
    return _vectors(spark, data_dir).select(
        "snapshot_id", "pos", size("vector").alias("slots")
    )


def name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each vector into named, typed columns."""
    return snapshots.parse_vector_fields(_vectors(spark, data_dir)).drop("request_time")


def stamp_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's snapshot time, falling back to the fetch time if the snapshot has no time key."""
    return _vectors(spark, data_dir).select("snapshot_id", "pos", "request_time")


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vectors inside the default region, reindexed within each snapshot."""
    in_region_df = snapshots.explode_vectors(
        snapshots.filter_vectors_in_box(
            read_parsed_snapshots(spark, data_dir), DEFAULT_REGION
        )
    )
    return snapshots.parse_vector_fields(
        in_region_df, ["icao24", "latitude", "longitude"]
    ).drop("request_time")


def cap_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vectors within the regional producer's bounding box and per-snapshot limit."""
    selected_df = snapshots.explode_vectors(
        REGIONAL_CONFIG.choose(read_parsed_snapshots(spark, data_dir))
    )
    return snapshots.parse_vector_fields(selected_df, ["icao24"]).drop("request_time")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch number to each vector the regional producer sends."""
    return snapshots.assign_batches(
        cap_snapshot(spark, data_dir), REGIONAL_CONFIG.batch_size
    )


def derive_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition key of each vector."""
    addresses_df = snapshots.parse_vector_fields(_vectors(spark, data_dir), ["icao24"])
    return addresses_df.select(
        "snapshot_id", "pos", routing_key().alias("partition_key")
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each vector as a JSON payload."""
    records_df = snapshots.parse_vector_fields(_vectors(spark, data_dir))
    return records_df.select(
        "snapshot_id",
        "pos",
        messages.encode_payload(extra=["request_time"]).alias("payload"),
    )


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the regional producer's log, and return each stored message's key and headers."""
    log = MessageLog(spark, new_workspace_path(spark, "log"), SNAPSHOT_HEADERS_SCHEMA)
    publish_snapshots(read_fetches(spark, data_dir), log)
    return log.read().select(*SNAPSHOT_HEADERS_SCHEMA.names, "partition_key")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fields of each message whose payload is a JSON object."""
    return messages.decode_messages(
        read_archived_messages(spark, data_dir), keep=["sequence_no"]
    )


def project_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert messages to history rows, using each message's arrival time as its ingest time."""
    decoded_df = messages.decode_messages(
        read_archived_messages(spark, data_dir), keep=["arrived_at"]
    )
    return messages.stamp_ingest_time(decoded_df, clock=col("arrived_at"))


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's ICAO address and contact time, with the current time as its ingest time."""
    timestamped_df = messages.stamp_ingest_time(
        messages.decode_messages(read_archived_messages(spark, data_dir))
    )
    return timestamped_df.select("icao24", "last_contact", "ingest_ts")


def create_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a history table in the catalog, load it, and return the row count per partition."""
    table = HistoryTable.in_new_database(
        spark, new_workspace_path(spark, "history")
    ).create()
    table.append(tables.history(spark, data_dir))
    return table.read().groupBy("origin_country").agg(count("*").alias("stored_rows"))


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the messages to a history directory without deduplicating, and return its rows."""
    path = new_workspace_path(spark, "history")
    write_history(project_ingest(spark, data_dir), path, append=True)
    return read_history(spark, path)


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the history columns used by the latest view."""
    return tables.history(spark, data_dir).select(*latest.LATEST_COLUMNS)


def drop_unpositioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports without a position, which are ineligible for the latest view."""
    return latest.drop_unpositioned(scan_history(spark, data_dir))


def latest_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each aircraft, as stored."""
    return latest.latest_per_aircraft(tables.history(spark, data_dir))


def order_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank aircraft by position time, most recent first."""
    latest_df = latest_per_aircraft(spark, data_dir)
    return latest.build_aircraft_list(latest_df).select(
        "list_position", "icao24", "time_position"
    )


def _select_served_reports(
    spark: SparkSession, data_dir: str, *kept: str, **derived: Column
) -> DataFrame:
    reports_df = latest.to_serving_format(tables.history(spark, data_dir))
    return reports_df.select(
        "icao24",
        "time_position",
        *kept,
        *(column.alias(name) for name, column in derived.items())
    )


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's string fields in serving format, with nulls filled and the callsign trimmed."""
    return _select_served_reports(spark, data_dir, "callsign", "origin_country")


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each report's five served measures to two decimals, replacing non-finite values with null."""
    return _select_served_reports(spark, data_dir, *latest.SERVED_MEASURES)


def fill_ground_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's ``on_ground`` flag, defaulting nulls to false."""
    return _select_served_reports(spark, data_dir, "on_ground")


def fallback_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft and country display labels for each report."""
    return _select_served_reports(
        spark, data_dir, label=display.aircraft_label(), country=display.country_label()
    )


def format_integer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each report's altitudes and heading to integers for display."""
    rounded_columns = {
        name: numbers.round_to_long(name)
        for name in ("altitude", "geo_altitude", "heading")
    }
    return _select_served_reports(spark, data_dir, **rounded_columns)


def speed_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each report's speed to knots, rounded to an integer."""
    return _select_served_reports(
        spark, data_dir, speed_knots=numbers.round_to_long(display.to_knots("velocity"))
    )


def format_decimal_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's vertical rate to one decimal place and its coordinates to four."""
    decimals = {"vertical_rate": 1, "lat": 4, "lon": 4}
    return _select_served_reports(
        spark,
        data_dir,
        **{
            name: numbers.format_fixed_decimals(name, decimals[name])
            for name in decimals
        }
    )


def ground_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report's ``on_ground`` flag to its display label."""
    return _select_served_reports(spark, data_dir, ground=display.ground_label())


def coerce_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each message's position time to whole seconds, including fractional values that ingest discards."""
    raw_time_position = messages.extract_field_texts(col("payload"), ["time_position"])[
        "time_position"
    ]
    raw_times_df = read_archived_messages(spark, data_dir).select(
        "sequence_no", raw_time_position.alias("time_position")
    )
    return raw_times_df.withColumn(
        "time_position", numbers.truncate_to_long("time_position")
    )


def refresh_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status timestamp and the number of new reports for each refresh."""
    history_df = tables.history(spark, data_dir)
    refreshes_df = history_df.groupBy(
        changes.next_refresh(PULL_INTERVAL).alias("second")
    ).agg(count("*").alias("reports"))
    return refreshes_df.select(
        format_iso_timestamp(
            from_epoch_micros(col("second") * MICROS_PER_SECOND)
        ).alias("updated_at"),
        "reports",
    )


def visible_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ICAO addresses that currently have a map marker."""
    return changes.visible_keys(visible_aircraft(spark, data_dir))


def _get_markers_by_change(
    change: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    history_df = tables.history(spark, data_dir)
    diff_df = changes.diff_reports_since(
        history_df, get_previous_refresh_time(history_df)
    )
    return latest.to_serving_format(diff_df.filter(col("change") == change))


def diff_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft that are visible now but were not two days ago."""
    return _get_markers_by_change("added", spark, data_dir)


def diff_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft visible both two days ago and now, with their current values."""
    return _get_markers_by_change("kept", spark, data_dir)


def diff_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft visible two days ago but not now, with their previous values."""
    return _get_markers_by_change("removed", spark, data_dir)

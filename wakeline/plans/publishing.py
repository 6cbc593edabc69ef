"""Queries for publishing fetched snapshots to the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from wakeline.jobs.chain import run_pipeline
from wakeline.jobs.producer import (
    BULK_CONFIG,
    REGIONAL_CONFIG,
    SNAPSHOT_HEADERS_SCHEMA,
    Producer,
    publish_snapshots,
    republish_history,
)
from wakeline.operators import snapshots
from wakeline.operators.messages import decode_messages
from wakeline.operators.views import hide_grounded
from wakeline.plans.inputs import read_fetches, read_parsed_snapshots
from wakeline.schema import LONG, STATE, STATE_COLUMNS, build_schema
from wakeline.session import new_workspace_path
from wakeline.sources import tables
from wakeline.sources.history import HistoryTable
from wakeline.sources.message_log import MessageLog


def _publish_and_read_messages(
    spark: SparkSession, data_dir: str, producer: Producer
) -> DataFrame:
    workspace = new_workspace_path(spark, "publish")
    log = MessageLog(spark, f"{workspace}/log", SNAPSHOT_HEADERS_SCHEMA)
    publish_snapshots(
        read_fetches(spark, data_dir), log, producer, f"{workspace}/report"
    )
    parsed_payload = from_json("payload", build_schema(STATE, request_time=LONG))
    return (
        log.read()
        .withColumn("carried", parsed_payload)
        .select(*SNAPSHOT_HEADERS_SCHEMA.names, "partition_key", "carried.*")
    )


def publish_regional_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each snapshot's first 50 vectors in the default region, in batches of 3; return the log."""
    return _publish_and_read_messages(spark, data_dir, REGIONAL_CONFIG)


def publish_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every vector of every snapshot, in batches of 500; return the log."""
    return _publish_and_read_messages(spark, data_dir, BULK_CONFIG)


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the history for a new consumer and return the decoded messages."""
    log = MessageLog(spark, new_workspace_path(spark, "replayed-log"))
    republish_history(tables.history(spark, data_dir), log)
    return decode_messages(log.read(), keep=["partition_key"])


def snapshots_to_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, ingest and export jobs end to end and return the exported airborne aircraft."""
    workspace = new_workspace_path(spark, "chain")
    table = HistoryTable.in_new_database(spark, workspace)
    log_path, checkpoint_path, view_path = (
        f"{workspace}/{name}" for name in ("log", "checkpoint", "view")
    )
    export = run_pipeline(
        read_fetches(spark, data_dir), log_path, table, checkpoint_path, view_path
    )
    return hide_grounded(export.rows()).select(
        "icao24", "callsign", "origin_country", "lat", "lon", "time_position"
    )


def count_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's status and its total, too-short and too-long vector counts."""
    return snapshots.snapshot_sizes(read_parsed_snapshots(spark, data_dir))


def sample_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each snapshot, for spot-checking the feeds."""
    first_vectors_df = snapshots.explode_vectors(
        snapshots.limit_vectors(read_parsed_snapshots(spark, data_dir), 1)
    )
    return snapshots.parse_vector_fields(first_vectors_df).select(
        "snapshot_id", *STATE_COLUMNS, "request_time"
    )


def count_dropped_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each aircraft's vectors dropped by the regional producer's bounding box and per-snapshot limit."""
    return snapshots.count_vector_outcomes(
        read_parsed_snapshots(spark, data_dir), REGIONAL_CONFIG.box, REGIONAL_CONFIG.cap
    )


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's aircraft with the feed's previous snapshot and flag consecutive duplicates."""
    return snapshots.compute_address_churn(read_parsed_snapshots(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive failed or unreadable fetches, which the producer skips without failing."""
    return snapshots.detect_outages(read_parsed_snapshots(spark, data_dir))

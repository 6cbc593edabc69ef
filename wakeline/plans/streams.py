"""Queries that replay the archived tables through a streaming job and return its final output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json
from pyspark.sql.streaming import StreamingQuery

from wakeline.jobs.producer import SNAPSHOT_HEADERS_SCHEMA
from wakeline.operators.fleet import contact_span
from wakeline.operators.messages import decode_messages
from wakeline.plans.inputs import read_archived_messages
from wakeline.schema import LONG, MESSAGES, RECEIPTS, SNAPSHOTS, STATE, build_schema
from wakeline.session import new_workspace_path
from wakeline.sources import tables
from wakeline.sources.history import HistoryTable
from wakeline.sources.message_log import MessageLog
from wakeline.sources.storage import AppendLog
from wakeline.streaming.aggregates import ContactSessions, CountryTraffic, LiveView
from wakeline.streaming.feeds import BoxAlerts, DistinctMessages, MarkerChanges
from wakeline.streaming.ingest import from_latest, start_ingest, start_publishing
from wakeline.streaming.latency import DeliveryLatency
from wakeline.streaming.replay import split_at_time_midpoint, replay
from wakeline.streaming.runner import Run


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stream(spark, data_dir, "state_messages", MESSAGES)


def _run_until_drained(
    start: Callable[..., StreamingQuery], workspace: str, *streams: DataFrame
) -> None:
    start(*streams, Run.until_drained(f"{workspace}/checkpoint")).awaitTermination()


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the message stream and return the decoded state records."""
    workspace = new_workspace_path(spark, "consumer")

    def start_consumer(messages_df: DataFrame, run: Run):
        return run.writer(decode_messages(messages_df)).start(
            f"{workspace}/states", format="parquet"
        )

    _run_until_drained(start_consumer, workspace, _read_message_stream(spark, data_dir))
    return tables.read_table(spark, f"{workspace}/states", STATE)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream into a new history table, and return that table."""
    workspace = new_workspace_path(spark, "ingest")
    table = HistoryTable.in_new_database(spark, workspace)
    _run_until_drained(
        lambda messages_df, run: start_ingest(messages_df, table, run),
        workspace,
        _read_message_stream(spark, data_dir),
    )
    return table.read()


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows ingested per aircraft by a job that first starts halfway through the log's time range."""
    workspace = new_workspace_path(spark, "ingest-from-latest")
    table = HistoryTable.in_new_database(spark, workspace)
    log = AppendLog(spark, f"{workspace}/log", MESSAGES)
    run = Run.until_drained(f"{workspace}/checkpoint")

    for batch_df in split_at_time_midpoint(
        read_archived_messages(spark, data_dir), "arrived_at"
    ):
        log.append(batch_df)
        start_ingest(from_latest(log, run), table, run).awaitTermination()
    return (
        table.read()
        .groupBy("icao24")
        .agg(count("*").alias("stored_rows"), *contact_span())
    )


def stream_publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regional producer on the snapshot stream and summarize its messages per partition key."""
    workspace = new_workspace_path(spark, "publishing")
    log = MessageLog(spark, f"{workspace}/messages", SNAPSHOT_HEADERS_SCHEMA)
    fetches_df = tables.stream(spark, data_dir, "state_snapshots", SNAPSHOTS)
    _run_until_drained(
        lambda stream_df, run: start_publishing(stream_df, log, run),
        workspace,
        fetches_df,
    )
    return (
        log.read()
        .withColumn(
            "request_time",
            from_json("payload", build_schema(request_time=LONG))["request_time"],
        )
        .groupBy("partition_key")
        .agg(
            count("*").alias("messages"),
            F.min("request_time").alias("first_request"),
            F.max("request_time").alias("last_request"),
        )
    )


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's latest state, updated incrementally from the stream without a history table."""
    workspace = new_workspace_path(spark, "live-view")
    view = LiveView(spark, f"{workspace}/view")
    _run_until_drained(view.start, workspace, _read_message_stream(spark, data_dir))
    return view.rows()


def stream_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per country in ten-minute windows that slide by five minutes."""
    workspace = new_workspace_path(spark, "country-traffic")
    traffic = CountryTraffic(spark, f"{workspace}/traffic")
    _run_until_drained(traffic.start, workspace, _read_message_stream(spark, data_dir))
    return traffic.read()


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's contacts, splitting on gaps longer than five minutes."""
    workspace = new_workspace_path(spark, "contact-sessions")
    sessions = ContactSessions(spark, f"{workspace}/sessions")
    _run_until_drained(sessions.start, workspace, _read_message_stream(spark, data_dir))
    return sessions.read()


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message log without the duplicates caused by producer retries."""
    workspace = new_workspace_path(spark, "distinct-messages")
    deduplicator = DistinctMessages(spark, f"{workspace}/distinct")
    replay(
        deduplicator.start, workspace, tables.messages(spark, data_dir), "sequence_no"
    )
    return deduplicator.read()


def stream_box_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when aircraft enter or exit the watch boxes."""
    workspace = new_workspace_path(spark, "box-alerts")
    alerts = BoxAlerts(spark, f"{workspace}/alerts", tables.boxes(spark, data_dir))
    replay(alerts.start, workspace, tables.messages(spark, data_dir), "sequence_no")
    return alerts.read()


def stream_visibility_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marker change feed used to update a map incrementally."""
    workspace = new_workspace_path(spark, "marker-changes")
    feed = MarkerChanges(spark, f"{workspace}/feed")
    replay(feed.start, workspace, tables.messages(spark, data_dir), "sequence_no")
    return feed.read()


def stream_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's latency from batch send to log arrival, or null if no recent batch matches."""
    workspace = new_workspace_path(spark, "delivery-latency")
    latency = DeliveryLatency(spark, f"{workspace}/latency")
    receipts_df = tables.stream(spark, data_dir, "send_receipts", RECEIPTS)
    _run_until_drained(
        latency.start, workspace, _read_message_stream(spark, data_dir), receipts_df
    )
    return latency.read()

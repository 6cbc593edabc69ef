"""Publish state records as keyed JSON messages."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from wakeline.functions.clock import epoch_micros, from_epoch_micros, processing_time
from wakeline.functions.geo import UNBOUNDED_BOX, DEFAULT_REGION, Box
from wakeline.functions.routing import DEFAULT_ROUTING_KEY, routing_key
from wakeline.operators import snapshots
from wakeline.operators.messages import encode_payload
from wakeline.schema import INT, LONG, RECEIPTS, TEXT, build_schema
from wakeline.session import materialize_with_metrics
from wakeline.sources.message_log import MessageLog
from wakeline.sources.storage import AppendLog

logger = logging.getLogger(__name__)

# Headers stored with each payload, giving the record's position in its snapshot.
SNAPSHOT_HEADERS_SCHEMA = build_schema(snapshot_id=LONG, pos=INT, batch_no=INT)
FETCH_REPORT_SCHEMA = build_schema(
    snapshot_id=LONG, status=TEXT, request_time=LONG, records=INT
)


@dataclass(frozen=True)
class Producer:
    """Producer settings: bounding box, per-snapshot limit, batch size and the key for vectors without an address."""

    box: Box
    cap: int | None
    batch_size: int
    fallback_key: str | None = DEFAULT_ROUTING_KEY

    def choose(self, parsed: DataFrame) -> DataFrame:
        """Filter each snapshot's vectors to the bounding box, then limit them to ``cap``."""
        return snapshots.limit_vectors(
            snapshots.filter_vectors_in_box(parsed, self.box), self.cap
        )


# Standard producer configurations.
REGIONAL_CONFIG = Producer(DEFAULT_REGION, cap=50, batch_size=3)
BULK_CONFIG = Producer(UNBOUNDED_BOX, cap=None, batch_size=500, fallback_key=None)


@dataclass(frozen=True)
class PublishSummary:
    """Counts of messages sent and of fetches skipped as failed or unreadable."""

    sent: int
    failed: int
    unreadable: int


def _receipts(records: DataFrame, sent_at: int) -> DataFrame:
    """Build one receipt per batch. Segments are published atomically, so ``failed_count`` is always 0."""
    batches = records.groupBy(
        "publish_id", col("batch_no").cast("long").alias("batch_no"), "request_time"
    )
    delivery_columns = {
        "sent_at": from_epoch_micros(lit(sent_at)),
        "failed_count": lit(0).cast("long"),
    }
    return batches.agg(count("*").alias("batch_size")).withColumns(delivery_columns)


def publish_snapshots(
    fetches: DataFrame,
    log: MessageLog,
    producer_config: Producer = REGIONAL_CONFIG,
    report_path: str | None = None,
    receipts_path: str | None = None,
    segment: int | None = None,
) -> PublishSummary:
    """Append the selected vectors from all readable fetches to the log, in fetch order.

    If ``report_path`` is set, also append each fetch's status, time and record count there.
    If ``receipts_path`` is set, append one receipt per batch there for auditing the log.
    Publishing is idempotent for a given ``segment`` number.
    """
    selected = producer_config.choose(snapshots.parse_snapshots(fetches)).withColumn(
        "records", array_size("vectors")
    )
    vectors = snapshots.explode_vectors(
        selected, keep=["fetched_at", "status", "records"], keep_empty=True
    )
    records, metrics = materialize_with_metrics(
        snapshots.assign_batches(
            snapshots.parse_vector_fields(vectors), producer_config.batch_size
        ),
        sent_at=epoch_micros(F.max(processing_time())),
        sent=count("pos"),
        failed=count_if(col("status") == "failed"),
        unreadable=count_if(col("status") == "unreadable"),
    )
    sent_at = metrics.pop("sent_at")
    summary = PublishSummary(**metrics)
    if summary.sent:
        keyed_records = records.filter(isnotnull("pos")).withColumns(
            {
                "publish_id": col("snapshot_id"),
                "partition_key": routing_key(producer_config.fallback_key),
            }
        )
        log.send(
            keyed_records,
            encode_payload(extra=["request_time"]),
            ["fetched_at", "snapshot_id", "pos"],
            segment,
        )
        if receipts_path:
            AppendLog(log.spark, receipts_path, RECEIPTS).append(
                _receipts(keyed_records, sent_at), segment
            )
    if report_path:
        fetch_report = records.filter(isnull("pos") | (col("pos") == 0))
        AppendLog(log.spark, report_path, FETCH_REPORT_SCHEMA).append(
            fetch_report.hint("rebalance"), segment
        )

    if summary.failed or summary.unreadable:
        logger.warning(
            "passed over %d failed and %d unreadable fetches",
            summary.failed,
            summary.unreadable,
        )
    logger.info("sent %d messages to %s", summary.sent, log.path)
    return summary


def republish_history(history: DataFrame, log: MessageLog) -> None:
    """Replay every stored report to the log as a single publish, ordered by ingest time."""
    publish_id = lit(log.next_number()).cast("long")
    keyed_records = history.withColumns(
        {"publish_id": publish_id, "partition_key": routing_key()}
    )
    log.send(keyed_records, encode_payload(), ["ingest_ts"])

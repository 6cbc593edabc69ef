"""Stateless streaming jobs that publish snapshots as messages and ingest messages into the history table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.jobs.producer import REGIONAL_CONFIG, Producer, publish_snapshots
from wakeline.operators.messages import decode_messages, stamp_ingest_time
from wakeline.sources.history import HistoryTable
from wakeline.sources.message_log import MessageLog
from wakeline.sources.storage import AppendLog, NumberedFolders, make_folder
from wakeline.streaming.runner import Run


def start_publishing(
    snapshots: DataFrame,
    log: MessageLog,
    run: Run,
    producer_config: Producer = REGIONAL_CONFIG,
    report_path: str | None = None,
    receipts_path: str | None = None,
) -> StreamingQuery:
    """Publish a snapshot stream exactly once, writing each micro-batch as a log segment numbered by batch ID."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_snapshots(
            batch_df, log, producer_config, report_path, receipts_path, segment=batch_id
        )

    return run.each_batch(snapshots, publish_batch, log)


def start_ingest(messages: DataFrame, table: HistoryTable, run: Run) -> StreamingQuery:
    """Append every decodable message to the history table exactly once, creating the table if needed.

    ``messages`` can be any stream with a string ``payload`` column, such as a message log or a Kafka topic.
    The table may already contain rows written by batch jobs.
    """
    sink = table.create().streamed_batches()
    return run.each_batch(
        stamp_ingest_time(decode_messages(messages)), sink.append, sink
    )


def from_latest(log: AppendLog, run: Run) -> DataFrame:
    """Stream the log, skipping the segments that existed when this checkpoint was first used.

    The starting offset is stored with the checkpoint, so a restart also reads data that arrived during downtime.
    """
    start_offsets = NumberedFolders(log.spark, f"{run.checkpoint}/first", log.label)
    if not start_offsets.numbers():
        start_offsets.commit(
            lambda folder: make_folder(log.spark, folder), log.next_number()
        )
    return log.read_stream(first_segment=start_offsets.numbers()[0])

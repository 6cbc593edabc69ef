"""End-to-end pipeline: publish snapshots as messages, ingest them into the history and export the view."""

from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.jobs.producer import (
    REGIONAL_CONFIG,
    SNAPSHOT_HEADERS_SCHEMA,
    Producer,
    publish_snapshots,
)
from wakeline.jobs.serving import export_view, refresh
from wakeline.sources.history import HistoryTable
from wakeline.sources.message_log import MessageLog
from wakeline.sources.published import PULL_INTERVAL, PublishedView
from wakeline.streaming.ingest import start_ingest
from wakeline.streaming.runner import Run


def run_pipeline(
    fetches: DataFrame,
    log_path: str,
    table: HistoryTable,
    checkpoint: str,
    export_path: str,
    producer_config: Producer = REGIONAL_CONFIG,
) -> PublishedView:
    """Publish fetches not yet in the log, ingest messages since the checkpoint, and export the view.

    The call is idempotent, so it is safe to retry after a failure. The view is exported only if the streamed row
    count equals the number of messages in the log.
    """
    log = MessageLog(fetches.sparkSession, log_path, SNAPSHOT_HEADERS_SCHEMA)
    published_ids = log.read().filter(col("pos") == 0).select("snapshot_id")
    publish_snapshots(
        fetches.join(published_ids, "snapshot_id", "anti"), log, producer_config
    )
    start_ingest(
        log.read_stream(), table, Run.until_drained(checkpoint)
    ).awaitTermination()

    sent = log.read().count()
    stored = table.streamed_batches().row_count()
    if sent != stored:
        raise RuntimeError(
            f"{log_path} holds {sent} messages, but {stored} rows were streamed into {table.name}"
        )
    return export_view(table.read(), export_path)


def ingest_and_serve(
    messages: DataFrame,
    table: HistoryTable,
    run: Run,
    output_path: str,
    interval: int = PULL_INTERVAL,
    max_refreshes: int | None = None,
) -> PublishedView:
    """Stream messages into the table while publishing its latest view as JSON every ``interval`` seconds.

    Stops after ``max_refreshes`` refreshes, or raises if the ingest query fails. A run that only drains the
    available messages is followed by a single refresh.
    """
    view = PublishedView(
        table.spark, output_path, file_format="json", pull_interval=interval
    )
    query = start_ingest(messages, table, run)
    try:
        if run.interval is None:
            query.awaitTermination()
        for refresh_count in islice(count(), max_refreshes):
            if refresh_count and query.awaitTermination(interval):
                break
            refresh(view, table.read)
    finally:
        query.stop()
    return view

"""Queries that run multiple jobs against the same tables, including the restarts and reruns seen in production."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wakeline.jobs import upkeep
from wakeline.jobs.chain import ingest_and_serve
from wakeline.jobs.ledger import PublishLedger
from wakeline.jobs.producer import SNAPSHOT_HEADERS_SCHEMA
from wakeline.models import category
from wakeline.operators.delivery import with_running_sent
from wakeline.plans.inputs import read_archived_messages, read_fetches
from wakeline.schema import MESSAGES
from wakeline.session import materialize, new_workspace_path
from wakeline.sources import tables
from wakeline.sources.history import HistoryTable, read_history
from wakeline.sources.message_log import MessageLog
from wakeline.sources.storage import AppendLog
from wakeline.streaming.ingest import start_ingest
from wakeline.streaming.replay import split_at_time_midpoint, replay
from wakeline.streaming.runner import Run
from wakeline.streaming.scoring import StreamingCategoryScorer


def maintain_live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a history table's report counts per country after each of six stages.

    The stages are: backfill, stream the earlier messages, merge all messages, compact, stream the later messages
    from the checkpoint, and compact again.
    """
    workspace = new_workspace_path(spark, "live-history")
    table = HistoryTable.in_new_database(spark, workspace)
    messages_df = read_archived_messages(spark, data_dir)
    log = AppendLog(spark, f"{workspace}/log", MESSAGES)
    run = Run.until_drained(f"{workspace}/checkpoint")
    earlier_df, later_df = split_at_time_midpoint(messages_df, "arrived_at")

    def ingest_messages(batch_df: DataFrame) -> None:
        log.append(batch_df)
        start_ingest(log.read_stream(), table, run).awaitTermination()

    def compact() -> None:
        upkeep.compact(
            read_history(spark, table.name, upkeep.COMPACTED_SCHEMA), table.name
        )

    stages = (
        partial(table.append, tables.history(spark, data_dir)),
        partial(ingest_messages, earlier_df),
        partial(upkeep.merge_messages, messages_df, table.name),
        compact,
        partial(ingest_messages, later_df),
        compact,
    )
    stage_counts = []
    for stage_no, stage in enumerate(stages, start=1):
        stage()
        stage_counts.append(
            materialize(
                upkeep.count_reports_by_country(table.read()).select(
                    lit(stage_no).alias("stage"), "*"
                )
            )
        )
    return reduce(DataFrame.unionByName, stage_counts)


def serve_live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON records served before message ingestion, after the earlier messages and after all messages."""
    workspace = new_workspace_path(spark, "live-serving")
    table = HistoryTable.in_new_database(spark, workspace)
    log = AppendLog(spark, f"{workspace}/log", MESSAGES)
    run = Run.until_drained(f"{workspace}/checkpoint")

    def refresh_view(refresh_no: int) -> DataFrame:
        records_df, status_df = ingest_and_serve(
            log.read_stream(), table, run, f"{workspace}/view"
        ).current()
        count, error = status_df.select("count", "error").first()
        if error is not None:
            raise RuntimeError(f"refresh {refresh_no} failed: {error}")
        aircraft_count = lit(count).cast("long").alias("aircraft_count")
        return records_df.select(
            lit(refresh_no).alias("refresh_no"), aircraft_count, "*"
        )

    table.append(tables.history(spark, data_dir))
    refreshes_df = refresh_view(1)
    for refresh_no, batch_df in enumerate(
        split_at_time_midpoint(read_archived_messages(spark, data_dir), "arrived_at"),
        start=2,
    ):
        log.append(batch_df)
        refreshes_df = refreshes_df.unionByName(refresh_view(refresh_no))
    return refreshes_df


def publish_with_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer three times and return each batch receipt with its run number and its publish's logged count.

    The first run reads the earlier snapshots and the other two read all of them, so the third must send nothing.
    """
    workspace = new_workspace_path(spark, "accounted-publish")
    snapshots_df = read_fetches(spark, data_dir)
    ledger = PublishLedger(
        MessageLog(spark, f"{workspace}/log", SNAPSHOT_HEADERS_SCHEMA),
        f"{workspace}/ledger",
    )
    for input_df in (
        split_at_time_midpoint(snapshots_df, "fetched_at")[0],
        snapshots_df,
        snapshots_df,
    ):
        ledger.publish(input_df)
    ledger.audit()

    logged_counts_df = (
        ledger.log.read().groupBy("publish_id").agg(F.count("*").alias("logged"))
    )
    return (
        with_running_sent(ledger.receipts.read())
        .join(
            ledger.claims.read().withColumnRenamed("snapshot_id", "publish_id"),
            "publish_id",
        )
        .join(logged_counts_df, "publish_id", "left")
        .fillna(0, "logged")
        .select(
            "publish_id",
            "batch_no",
            "run_no",
            "batch_size",
            "failed_count",
            "running_sent",
            "logged",
        )
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save a category model on the history, then score streamed aircraft, restarting the stream halfway."""
    workspace = new_workspace_path(spark, "live-categories")
    model_dir = model_dir or f"{workspace}/trained"
    category.train(tables.history(spark, data_dir), model_dir)
    scorer = StreamingCategoryScorer(spark, f"{workspace}/categories", model_dir)
    replay(
        scorer.start,
        workspace,
        tables.messages(spark, data_dir),
        "sequence_no",
        instalments=2,
    )
    scorer.evaluate()
    return scorer.predictions()

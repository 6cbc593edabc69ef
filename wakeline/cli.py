"""Command-line interface: ``python -m wakeline <command>``. All paths are passed as arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline import schema
from wakeline.functions.geo import UNBOUNDED_BOX, Box
from wakeline.jobs import extracts, producer, serving, upkeep
from wakeline.jobs.chain import ingest_and_serve, run_pipeline
from wakeline.jobs.ledger import PublishLedger
from wakeline.models import category
from wakeline.operators import views
from wakeline.operators.latest import with_list_position
from wakeline.plans import (
    history,
    learning,
    messaging,
    movement,
    operations,
    publishing,
    stages,
    streams,
    traffic,
    viewing,
)
from wakeline.session import build_session
from wakeline.sources.history import HistoryTable, read_history, stream_history
from wakeline.sources.landed import read_landed_snapshots
from wakeline.sources.message_log import MessageLog
from wakeline.sources.published import PULL_INTERVAL, PublishedView
from wakeline.sources.storage import AppendLog, list_names
from wakeline.sources.tables import read_table
from wakeline.streaming.aggregates import ContactSessions, CountryTraffic, LiveView
from wakeline.streaming.feeds import BoxAlerts, DistinctMessages, MarkerChanges
from wakeline.streaming.ingest import from_latest, start_ingest, start_publishing
from wakeline.streaming.latency import DeliveryLatency
from wakeline.streaming.runner import CHECKPOINT_INTERVAL, Run
from wakeline.streaming.scoring import StreamingCategoryScorer

Arguments = argparse.Namespace
Options = dict[str, dict]

QUERIES = {
    name: function
    for module in (
        publishing,
        messaging,
        history,
        viewing,
        traffic,
        movement,
        streams,
        learning,
        operations,
        stages,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
STREAMING_JOBS = {
    "latest": LiveView,
    "country-traffic": CountryTraffic,
    "contact-sessions": ContactSessions,
    "distinct-messages": DistinctMessages,
    "marker-changes": MarkerChanges,
}

_COMMANDS: list[tuple[Callable[[SparkSession, Arguments], None], Options]] = []


def _register_command(*option_groups: Options) -> Callable:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def register(handler: Callable[[SparkSession, Arguments], None]) -> Callable:
        _COMMANDS.append(
            (
                handler,
                {
                    name: option
                    for group in option_groups
                    for name, option in group.items()
                },
            )
        )
        return handler

    return register


def _required(**descriptions: str) -> Options:
    return {
        name: {"required": True, "help": text} for name, text in descriptions.items()
    }


def _optional_args(
    arg_type: type = str, default: object = None, **descriptions: str
) -> Options:
    return {
        name: {"type": arg_type, "default": default, "help": text}
        for name, text in descriptions.items()
    }


def _flag_args(**descriptions: str) -> Options:
    return {
        name: {"action": "store_true", "help": text}
        for name, text in descriptions.items()
    }


HISTORY_OPTIONS = _required(
    history="folder of the history, or its name in the catalog as database.table"
)
MESSAGES_OPTIONS = _required(messages="folder of archived messages")
SNAPSHOTS_OPTIONS = _required(snapshots="folder of fetched snapshots") | _flag_args(
    raw="each file there is one JSON response"
)
LOG_OPTIONS = _required(log="folder of the message log")
OUTPUT_OPTIONS = _required(output="folder to write to")
VIEW_OPTIONS = _required(view="folder of a published or exported view")
QUARANTINE_OPTIONS = _required(quarantine="folder for the faulty rows")
REPORT_OPTIONS = _optional_args(
    report="folder for each fetch's status, time and record count",
    receipts="folder for a receipt per batch",
)
BACKLOG_OPTIONS = _optional_args(
    history="folder of existing history", messages="folder of archived messages"
)
BOX_OPTIONS = _optional_args(
    float,
    lamin="south bound",
    lomin="west bound",
    lamax="north bound",
    lomax="east bound",
)
PRODUCER_OPTIONS = (
    _flag_args(
        bulk="start from the bulk settings (no box, no cap, batches of 500) instead of the regional ones"
    )
    | BOX_OPTIONS
    | _optional_args(
        int, cap="most vectors per snapshot", batch_size="records per batch"
    )
)
TABLE_OPTIONS = (
    _required(
        warehouse="folder that holds the database", database="name of the database"
    )
    | _optional_args(default="state_history", table="name of the history table")
    | _optional_args(
        default="parquet", provider="storage format of the table: parquet or orc"
    )
)
RUN_OPTIONS = (
    _required(checkpoint="folder for the job's progress")
    | _optional_args(int, CHECKPOINT_INTERVAL, interval="seconds between checkpoints")
    | _flag_args(drain="take in what has arrived, then stop")
)


def _build_bounding_box(args: Arguments) -> Box:
    return Box(*(getattr(args, bound.name) for bound in fields(Box)))


def _build_producer_config(args: Arguments) -> producer.Producer:
    cli_values = {
        "box": _build_bounding_box(args),
        "cap": args.cap,
        "batch_size": args.batch_size,
    }
    overrides = {
        name: value
        for name, value in cli_values.items()
        if value not in (None, UNBOUNDED_BOX)
    }
    return replace(
        producer.BULK_CONFIG if args.bulk else producer.REGIONAL_CONFIG, **overrides
    )


def _get_history_table(spark: SparkSession, args: Arguments) -> HistoryTable:
    return HistoryTable(spark, args.warehouse, args.database, args.table, args.provider)


def _build_run_config(args: Arguments) -> Run:
    return (
        Run.until_drained(args.checkpoint)
        if args.drain
        else Run(args.checkpoint, args.interval)
    )


def _stream(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    return AppendLog(spark, path, declared).read_stream()


def _read_ordered_messages(spark: SparkSession, path: str) -> DataFrame:
    """Stream a log's messages in order. Files not appended as segments are unordered, so read them in one batch."""
    log = AppendLog(spark, path, schema.MESSAGES)
    return log.read_stream(bounded=bool(log.numbers()) or not list_names(spark, path))


def _read_fetches(
    spark: SparkSession, args: Arguments, stream: bool = False
) -> DataFrame:
    if args.raw:
        return read_landed_snapshots(spark, args.snapshots, stream)
    return (_stream if stream else read_table)(spark, args.snapshots, schema.SNAPSHOTS)


@_register_command(SNAPSHOTS_OPTIONS, LOG_OPTIONS, REPORT_OPTIONS, PRODUCER_OPTIONS)
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish fetched snapshots as keyed JSON messages."""
    log = MessageLog(spark, args.log, producer.SNAPSHOT_HEADERS_SCHEMA)
    print(
        producer.publish_snapshots(
            _read_fetches(spark, args),
            log,
            _build_producer_config(args),
            args.report,
            args.receipts,
        )
    )


@_register_command(
    SNAPSHOTS_OPTIONS,
    LOG_OPTIONS,
    _required(ledger="folder for the claims, receipts and audits of all runs"),
    PRODUCER_OPTIONS,
)
def publish_new(spark: SparkSession, args: Arguments) -> None:
    """Publish snapshots not processed by an earlier run, and reconcile the log with the receipts."""
    ledger = PublishLedger(
        MessageLog(spark, args.log, producer.SNAPSHOT_HEADERS_SCHEMA),
        args.ledger,
        _build_producer_config(args),
    )
    print(
        json.dumps(
            {
                "sent": ledger.publish(_read_fetches(spark, args)),
                "mismatches": ledger.audit().count(),
            }
        )
    )


@_register_command(
    SNAPSHOTS_OPTIONS, LOG_OPTIONS, REPORT_OPTIONS, PRODUCER_OPTIONS, RUN_OPTIONS
)
def keep_publishing(spark: SparkSession, args: Arguments) -> None:
    """Publish snapshots as they land, each exactly once."""
    log = MessageLog(spark, args.log, producer.SNAPSHOT_HEADERS_SCHEMA)
    snapshots_df = _read_fetches(spark, args, stream=True)
    start_publishing(
        snapshots_df,
        log,
        _build_run_config(args),
        _build_producer_config(args),
        args.report,
        args.receipts,
    ).awaitTermination()


@_register_command(HISTORY_OPTIONS, LOG_OPTIONS)
def republish(spark: SparkSession, args: Arguments) -> None:
    """Republish the stored history as messages."""
    producer.republish_history(
        read_history(spark, args.history), MessageLog(spark, args.log)
    )


@_register_command(
    LOG_OPTIONS,
    TABLE_OPTIONS,
    RUN_OPTIONS,
    _flag_args(from_latest="skip what the log holds at the very first start"),
)
def ingest(spark: SparkSession, args: Arguments) -> None:
    """Append the message stream to the history table, exactly once."""
    log = MessageLog(spark, args.log)
    run_config = _build_run_config(args)
    messages_df = (
        from_latest(log, run_config) if args.from_latest else log.read_stream()
    )
    start_ingest(
        messages_df, _get_history_table(spark, args), run_config
    ).awaitTermination()


@_register_command(
    LOG_OPTIONS,
    TABLE_OPTIONS,
    OUTPUT_OPTIONS,
    RUN_OPTIONS,
    _optional_args(int, PULL_INTERVAL, refresh_interval="seconds between refreshes"),
    _optional_args(int, times="stop after this many refreshes"),
)
def serve(spark: SparkSession, args: Arguments) -> None:
    """Ingest the message stream and periodically publish the history table's latest view as JSON."""
    messages_df = MessageLog(spark, args.log).read_stream()
    ingest_and_serve(
        messages_df,
        _get_history_table(spark, args),
        _build_run_config(args),
        args.output,
        args.refresh_interval,
        args.times,
    )


@_register_command(TABLE_OPTIONS, BACKLOG_OPTIONS)
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Create the history table and backfill it in batch mode."""
    reports_df = read_history(spark, args.history) if args.history else None
    messages_df = (
        read_table(spark, args.messages, schema.MESSAGES) if args.messages else None
    )
    upkeep.backfill(_get_history_table(spark, args), reports_df, messages_df)


@_register_command(
    SNAPSHOTS_OPTIONS,
    LOG_OPTIONS,
    TABLE_OPTIONS,
    _required(checkpoint="folder for the ingest's progress"),
    OUTPUT_OPTIONS,
    PRODUCER_OPTIONS,
)
def chain(spark: SparkSession, args: Arguments) -> None:
    """Run the publish, ingest and export pipeline end to end."""
    run_pipeline(
        _read_fetches(spark, args),
        args.log,
        _get_history_table(spark, args),
        args.checkpoint,
        args.output,
        _build_producer_config(args),
    )


@_register_command(HISTORY_OPTIONS, OUTPUT_OPTIONS)
def export(spark: SparkSession, args: Arguments) -> None:
    """Export each aircraft's latest position as JSON, with a status record."""
    serving.export_view(read_history(spark, args.history), args.output)


@_register_command(
    HISTORY_OPTIONS,
    OUTPUT_OPTIONS,
    _optional_args(int, PULL_INTERVAL, interval="seconds between refreshes"),
    _optional_args(int, times="stop after this many refreshes"),
    _flag_args(json="write JSON records instead of Parquet"),
)
def refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh the latest view periodically, keeping the last successful version on failure."""
    file_format = "json" if args.json else "parquet"
    view = PublishedView(
        spark, args.output, file_format=file_format, pull_interval=args.interval
    )
    serving.refresh_periodically(
        view, lambda: read_history(spark, args.history), args.times
    )


@_register_command(HISTORY_OPTIONS, OUTPUT_OPTIONS, RUN_OPTIONS)
def keep_latest(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the latest view from the history, reading each file only once."""
    LiveView(spark, args.output).start_on_reports(
        stream_history(spark, args.history), _build_run_config(args)
    ).awaitTermination()


@_register_command(VIEW_OPTIONS)
def status(spark: SparkSession, args: Arguments) -> None:
    """Print a view's update time, row count, pull interval and error."""
    print(json.dumps(PublishedView(spark, args.view).status().first().asDict()))


@_register_command(
    VIEW_OPTIONS,
    _flag_args(
        exported="the view was written as JSON",
        grounded="list aircraft on the ground too",
    ),
    _optional_args(default="", search="piece of a callsign or address"),
    _optional_args(select="address whose detail card to show instead of the list"),
    _optional_args(int, 20, lines="number of lines to show"),
)
def show(spark: SparkSession, args: Arguments) -> None:
    """Show the first rows of a view's aircraft list, or one aircraft's detail card."""
    view_df = PublishedView(
        spark, args.view, file_format="json" if args.exported else "parquet"
    ).rows()
    if args.select is not None:
        views.format_detail_cards(views.find(view_df, args.select)).show(
            truncate=False, vertical=True
        )
    else:
        matches_df = views.search(
            views.hide_grounded(view_df, not args.grounded), args.search
        )
        views.format_list_entries(with_list_position(matches_df)).show(
            args.lines, truncate=False
        )


@_register_command(OUTPUT_OPTIONS, BACKLOG_OPTIONS)
def upsert(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the table of latest records from history, upsert messages into it, or both."""
    table = serving.LatestTable(spark, args.output)
    if args.history:
        table.rebuild(read_history(spark, args.history))
    if args.messages:
        table.upsert(read_table(spark, args.messages, schema.MESSAGES))


@_register_command(MESSAGES_OPTIONS, HISTORY_OPTIONS)
def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge messages into the history, inserting only reports that are not already present."""
    upkeep.merge_messages(
        read_table(spark, args.messages, schema.MESSAGES), args.history
    )


@_register_command(
    HISTORY_OPTIONS,
    OUTPUT_OPTIONS,
    _flag_args(sort="order each file by aircraft and time"),
)
def compact(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the history and compact it into a few large files. The output may be the same as the input."""
    upkeep.compact(
        read_history(spark, args.history, upkeep.COMPACTED_SCHEMA),
        args.output,
        args.sort,
    )


@_register_command(
    HISTORY_OPTIONS,
    OUTPUT_OPTIONS,
    _required(archive="folder for the old rows"),
    _optional_args(
        int, upkeep.RETENTION_SECONDS, retention="seconds of history to keep"
    ),
)
def expire(spark: SparkSession, args: Arguments) -> None:
    """Archive history older than the retention period, preserving each aircraft's latest position."""
    upkeep.expire(
        read_history(spark, args.history), args.output, args.archive, args.retention
    )


@_register_command(HISTORY_OPTIONS, OUTPUT_OPTIONS, QUARANTINE_OPTIONS)
def screen_states(spark: SparkSession, args: Arguments) -> None:
    """Validate reports and quarantine the invalid ones."""
    upkeep.screen_states(
        read_history(spark, args.history), args.output, args.quarantine
    )


@_register_command(MESSAGES_OPTIONS, OUTPUT_OPTIONS, QUARANTINE_OPTIONS)
def screen_messages(spark: SparkSession, args: Arguments) -> None:
    """Validate messages and quarantine those that ingestion would drop or corrupt."""
    upkeep.screen_messages(
        read_table(spark, args.messages, schema.MESSAGES), args.output, args.quarantine
    )


@_register_command(HISTORY_OPTIONS, OUTPUT_OPTIONS, BOX_OPTIONS)
def extract(spark: SparkSession, args: Arguments) -> None:
    """Write the history within a bounding box, or the full history if any of the four bounds is missing."""
    extracts.extract_region(
        read_history(spark, args.history), args.output, _build_bounding_box(args)
    )


@_register_command(
    HISTORY_OPTIONS,
    OUTPUT_OPTIONS,
    _optional_args(float, 0.1, share="share of the aircraft"),
    _optional_args(int, 1, seed="seed"),
)
def sample(spark: SparkSession, args: Arguments) -> None:
    """Write the complete tracks of a deterministic sample of aircraft."""
    extracts.extract_sample(
        read_history(spark, args.history), args.output, args.share, args.seed
    )


@_register_command(
    {
        "result": {
            "required": True,
            "choices": STREAMING_JOBS,
            "help": "what to keep current",
        }
    },
    LOG_OPTIONS,
    OUTPUT_OPTIONS,
    RUN_OPTIONS,
)
def follow(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table or feed from the message stream."""
    job = STREAMING_JOBS[args.result](spark, args.output)
    job.start(
        _read_ordered_messages(spark, args.log), _build_run_config(args)
    ).awaitTermination()


@_register_command(
    LOG_OPTIONS,
    _required(boxes="table of the watched boxes"),
    OUTPUT_OPTIONS,
    RUN_OPTIONS,
)
def alert(spark: SparkSession, args: Arguments) -> None:
    """Emit alerts when aircraft enter or leave the monitored bounding boxes."""
    alerts = BoxAlerts(spark, args.output, read_table(spark, args.boxes, schema.BOXES))
    alerts.start(
        _read_ordered_messages(spark, args.log), _build_run_config(args)
    ).awaitTermination()


@_register_command(
    LOG_OPTIONS,
    _required(receipts="folder of the receipt log"),
    OUTPUT_OPTIONS,
    RUN_OPTIONS,
)
def time_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Join the message and receipt streams to measure delivery latency."""
    messages_df = _stream(spark, args.log, schema.MESSAGES)
    receipts_df = _stream(spark, args.receipts, schema.RECEIPTS)
    DeliveryLatency(spark, args.output).start(
        messages_df, receipts_df, _build_run_config(args)
    ).awaitTermination()


@_register_command(HISTORY_OPTIONS, _required(model="new folder for the model"))
def train_categories(spark: SparkSession, args: Arguments) -> None:
    """Train an aircraft category classifier on the history and save the model."""
    category.train(read_history(spark, args.history), args.model)


@_register_command(
    LOG_OPTIONS, _required(model="folder of a saved model"), OUTPUT_OPTIONS, RUN_OPTIONS
)
def score_categories(spark: SparkSession, args: Arguments) -> None:
    """Update each aircraft's predicted category from the stream. Once drained, print accuracy on unseen aircraft."""
    scorer = StreamingCategoryScorer(spark, args.output, args.model)
    scorer.start(
        _stream(spark, args.log, schema.MESSAGES), _build_run_config(args)
    ).awaitTermination()
    print(json.dumps(scorer.evaluate()))


@_register_command(
    {
        "name": {
            "required": True,
            "choices": QUERIES,
            "metavar": "NAME",
            "help": "one of: " + ", ".join(QUERIES),
        }
    },
    _required(data="folder of the input tables"),
    _optional_args(
        output="folder for the result; without it, the first rows are shown"
    ),
    _optional_args(
        model="new folder in which a learning query saves its model and its report"
    ),
)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of input tables."""
    query_fn = QUERIES[args.name]
    if args.model and "model_dir" not in inspect.signature(query_fn).parameters:
        raise ValueError(f"{args.name} learns no model")
    result_df = (
        query_fn(spark, args.data, args.model)
        if args.model
        else query_fn(spark, args.data)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Aircraft position reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name, option in options.items():
            subparser.add_argument("--" + name.replace("_", "-"), **option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    with nullcontext(active_session) if active_session else build_session() as spark:
        args.run(spark, args)

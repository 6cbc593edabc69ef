"""Test that streaming results are unaffected by micro-batch boundaries, stops, restarts and batch replays."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    at,
    make_history_df,
    make_messages_df,
    report,
    collect_sorted_rows,
)
from wakeline.jobs import upkeep
from wakeline.jobs.producer import SNAPSHOT_HEADERS_SCHEMA, republish_history
from wakeline.plans import stages, stages_sql, streams, streams_sql
from wakeline.schema import HISTORY, MESSAGES, RECEIPTS
from wakeline.session import session_settings
from wakeline.sources import storage, tables
from wakeline.sources.history import HistoryTable, read_history, stream_history
from wakeline.sources.message_log import MessageLog
from wakeline.sources.storage import BATCH_BYTES_SETTING, AppendLog, FoldedTable
from wakeline.streaming.aggregates import ContactSessions, CountryTraffic, LiveView
from wakeline.streaming.feeds import BoxAlerts, DistinctMessages, MarkerChanges
from wakeline.streaming.ingest import from_latest, start_ingest, start_publishing
from wakeline.streaming.latency import DeliveryLatency
from wakeline.streaming.replay import split_into_ranges, replay
from wakeline.streaming.runner import Run


@pytest.fixture
def log(spark, tmp_path):
    return AppendLog(spark, str(tmp_path / "log"), MESSAGES)


@pytest.fixture
def run(tmp_path):
    return Run.until_drained(str(tmp_path / "checkpoint"))


@pytest.fixture
def table(spark, tmp_path):
    return HistoryTable.in_new_database(spark, str(tmp_path))


def crash_before_commit(start_query):
    """Wrap a job to simulate a crash after its second micro-batch is written but before it is committed."""

    def start_after_crash(*args):
        commits_dir = Path(args[-1].checkpoint) / "commits"
        for name in ("1", ".1.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        return start_query(*args)

    return start_after_crash


def replay_messages(spark, data_dir, work_dir, start_query):
    replay(
        crash_before_commit(start_query),
        str(work_dir),
        tables.messages(spark, data_dir),
        "sequence_no",
        instalments=3,
    )


parametrize_jobs = pytest.mark.parametrize(
    "job, sql",
    [
        (CountryTraffic, streams_sql.STREAM_COUNTRY_TRAFFIC),
        (ContactSessions, streams_sql.STREAM_CONTACT_SESSIONS),
        (DistinctMessages, streams_sql.STREAM_DEDUPE_MESSAGES),
        (MarkerChanges, streams_sql.STREAM_VISIBILITY_CHANGES),
    ],
    ids=["traffic", "sessions", "distinct", "markers"],
)


@parametrize_jobs
def test_backlog_is_processed_in_bounded_batches(
    spark, awkward_dir, tmp_path, log, run, monkeypatch, job, sql
):
    monkeypatch.setattr(FoldedTable, "FAN_IN", 2)
    log.append(tables.messages(spark, awkward_dir).repartitionByRange(5, "sequence_no"))
    output = job(spark, str(tmp_path / "output"))
    with session_settings(spark, {BATCH_BYTES_SETTING: 1}):
        output.start(log.read_stream(), run).awaitTermination()
    assert output.numbers() == [0, 1, 2, 3, 4]
    assert_matches_sql(output.read(), awkward_dir, sql)


@pytest.mark.parametrize(
    "job, folder, rows",
    [
        (CountryTraffic, "", 2),
        (ContactSessions, "", 1),
        (MarkerChanges, "last_accepted", 1),
    ],
)
def test_single_message_batch_writes_only_affected_rows(
    spark, tmp_path, log, run, job, folder, rows
):
    output = job(spark, str(tmp_path / "output"))
    for batch in ([report(f"a{i}", 1000 * i) for i in range(50)], [report("a1", 1001)]):
        log.append(make_messages_df(spark, batch))
        output.start(log.read_stream(), run).awaitTermination()
    assert pq.read_table(tmp_path / "output" / folder / "segment=1").num_rows == rows


@parametrize_jobs
def test_jobs_are_exactly_once_across_a_crash(spark, awkward_dir, tmp_path, job, sql):
    output = job(spark, str(tmp_path / "output"))
    replay_messages(spark, awkward_dir, tmp_path, output.start)
    assert output.numbers() == [0, 1, 2]
    assert_matches_sql(output.read(), awkward_dir, sql)


def test_alerts_recover_from_crash_between_output_and_state_commits(
    spark, awkward_dir, tmp_path, log, run, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    alerts = BoxAlerts(
        spark, str(tmp_path / "alerts"), tables.boxes(spark, awkward_dir)
    )
    first_df, second_df = split_into_ranges(
        tables.messages(spark, awkward_dir), "sequence_no", 2
    )
    log.append(first_df)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(alerts.last_accepted, "apply", simulate_crash)
        alerts.start(log.read_stream(), run).awaitTermination()
    log.append(second_df)
    alerts.start(log.read_stream(), run).awaitTermination()
    assert_matches_sql(alerts.read(), awkward_dir, streams_sql.STREAM_BOX_ALERTS)


def test_ingest_is_exactly_once_across_a_crash(spark, awkward_dir, tmp_path, table):
    replay_messages(
        spark,
        awkward_dir,
        tmp_path,
        lambda messages_df, run: start_ingest(messages_df, table, run),
    )
    assert_matches_sql(
        table.read().drop("ingest_ts"), awkward_dir, streams_sql.INGESTED_STATES
    )


def test_ingest_sets_ingest_ts_to_processing_time(spark, sample_dir):
    start_ts = at(time.time())
    ingested_df = streams.stream_ingest(spark, sample_dir)
    assert (
        ingested_df.dtypes == make_history_df(spark, []).dtypes
        and ingested_df.columns == HISTORY.names
    )
    assert_matches_sql(
        ingested_df.drop("ingest_ts"), sample_dir, streams_sql.INGESTED_STATES
    )
    for (ingest_ts,) in collect_sorted_rows(ingested_df.select("ingest_ts").distinct()):
        assert (
            start_ts <= ingest_ts <= at(time.time())
            and ingest_ts.microsecond % 1000 == 0
        )


def test_messages_in_same_batch_share_ingest_ts(spark, awkward_dir):
    start_ts = at(time.time())
    result_df = stages.stamp_ingest_time(spark, awkward_dir)
    sql = f"SELECT icao24, last_contact FROM ({stages_sql.DECODE_MESSAGES})"
    assert_matches_sql(result_df.drop("ingest_ts"), awkward_dir, sql)
    ((ingest_ts,),) = set(collect_sorted_rows(result_df, "ingest_ts"))
    assert start_ts <= ingest_ts <= at(time.time())


def test_publishing_is_exactly_once_across_a_crash(spark, awkward_dir, tmp_path):
    message_log = MessageLog(spark, str(tmp_path / "sent"), SNAPSHOT_HEADERS_SCHEMA)
    start_query = crash_before_commit(
        lambda snapshots_df, run: start_publishing(snapshots_df, message_log, run)
    )
    replay(
        start_query,
        str(tmp_path),
        tables.snapshots(spark, awkward_dir),
        "snapshot_id",
        instalments=3,
    )
    published_df = message_log.read().select(
        *SNAPSHOT_HEADERS_SCHEMA.names, "partition_key"
    )
    assert_matches_sql(published_df, awkward_dir, stages_sql.WRITE_MESSAGES)


def test_change_feed_reads_producer_log_in_order(spark, tmp_path, run):
    message_log = MessageLog(spark, str(tmp_path / "sent"))
    feed = MarkerChanges(spark, str(tmp_path / "feed"))
    for reports in (
        [report("a", 2), report("a", 1)],
        [],
        [report("a", 3, on_ground=True)],
    ):
        republish_history(make_history_df(spark, reports), message_log)
    feed.start(message_log.read_stream(), run).awaitTermination()
    assert [
        row[1:]
        for row in collect_sorted_rows(
            feed.read(), "sequence_no", "time_position", "change"
        )
    ] == [
        (1, "added"),
        (2, "kept"),
        (3, "removed"),
    ]


def test_from_latest_skips_backlog_only_on_first_start(spark, tmp_path, log, table):
    log.append(make_messages_df(spark, [report("backlog", 1)]))
    # Add a deliberately corrupt file to verify that the backlog is never opened.
    (tmp_path / "log/segment=0/broken.parquet").write_text("no parquet")
    run = Run(str(tmp_path / "checkpoint"), interval=1)

    query = start_ingest(from_latest(log, run), table, run)
    log.append(make_messages_df(spark, [report("while running", 1)]))
    query.processAllAvailable()
    query.stop()
    log.append(make_messages_df(spark, [report("while stopped", 1)]))
    start_ingest(
        from_latest(log, run), table, Run.until_drained(run.checkpoint)
    ).awaitTermination()
    assert collect_sorted_rows(table.read(), "icao24") == [
        ("while running",),
        ("while stopped",),
    ]


def test_micro_batch_writes_one_file_per_small_partition(
    spark, sample_dir, tmp_path, log, run, table
):
    log.append(tables.messages(spark, sample_dir).repartition(6))
    start_ingest(log.read_stream(), table, run).awaitTermination()
    files = list(tmp_path.glob("*/state_history/origin_country=*/*.parquet"))
    assert len(files) == len({file.parent for file in files}) > 5
    assert (
        sum(pq.ParquetFile(file).metadata.num_rows for file in files)
        == table.read().count()
    )


def test_country_partition_values_round_trip_through_all_writers(
    spark, tmp_path, log, run, table
):
    # Synthetic malformed country names. Those on the second line cannot be used in partition directory names.
    countries = ["x" * 240, "/" * 80, "누" * 80, "..", " a\n*?[{#\\ "]
    countries += ["x" * 241, "/" * 81, "누" * 81, "a\0b", "__HIVE_DEFAULT_PARTITION__"]

    def make_reports(timestamp):
        return [
            report(str(i), timestamp, origin_country=country)
            for i, country in enumerate(countries)
        ]

    def collect_countries(history_df):
        return [
            country for (country,) in collect_sorted_rows(history_df, "origin_country")
        ]

    upkeep.backfill(
        table,
        make_history_df(spark, make_reports(1)),
        make_messages_df(spark, make_reports(2)),
    )
    log.append(make_messages_df(spark, make_reports(3)))
    start_ingest(log.read_stream(), table, run).awaitTermination()
    upkeep.merge_messages(make_messages_df(spark, make_reports(4)), table.name)
    assert collect_countries(table.read()) == sorted(countries * 4)
    upkeep.compact(table.read(), table.name)
    upkeep.expire(table.read(), str(tmp_path / "kept"), str(tmp_path / "archive"))
    assert collect_countries(read_history(spark, str(tmp_path / "kept"))) == sorted(
        countries * 3
    )
    assert collect_countries(read_history(spark, str(tmp_path / "archive"))) == sorted(
        countries
    )

    view = LiveView(spark, str(tmp_path / "view"))
    view.start_on_reports(
        stream_history(spark, table.name), Run.until_drained(f"{tmp_path}/live")
    ).awaitTermination()
    assert collect_countries(view.rows()) == sorted(countries)


def test_ingest_recovers_from_crash_before_staged_files_are_moved(
    spark, log, run, table, monkeypatch
):
    def simulate_crash(*_, **__):
        raise OSError("power cut")

    table.append(make_history_df(spark, [report("a", 1, origin_country="X")]))
    log.append(
        make_messages_df(
            spark,
            [report("b", 1, origin_country="X"), report("c", 1, origin_country="Y")],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(storage, "move_partitions", simulate_crash)
        start_ingest(log.read_stream(), table, run).awaitTermination()
    assert table.read().count() == 1
    start_ingest(log.read_stream(), table, run).awaitTermination()
    assert collect_sorted_rows(spark.table(table.name), "icao24") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_new_checkpoint_is_rejected_for_existing_output(
    spark, tmp_path, log, run, table
):
    deduplicator = DistinctMessages(spark, str(tmp_path / "distinct"))
    log.append(make_messages_df(spark, ["a"]))
    for start_query in (
        deduplicator.start,
        lambda messages_df, run: start_ingest(messages_df, table, run),
    ):
        start_query(
            log.read_stream(),
            Run.until_drained(f"{run.checkpoint}/{start_query.__name__}"),
        ).awaitTermination()
        with pytest.raises(ValueError, match="another checkpoint"):
            start_query(log.read_stream(), Run.until_drained(str(tmp_path / "other")))


def test_late_report_does_not_overwrite_newer_report(spark, tmp_path, log, run):
    view = LiveView(spark, str(tmp_path / "view"))
    for batch in (
        [report("a", 200)],
        [report("a", 100), report("a", 300, None, None), report("b", 1)],
    ):
        log.append(make_messages_df(spark, batch))
        view.start(log.read_stream(), run).awaitTermination()
    assert collect_sorted_rows(view.rows(), "icao24", "time_position") == [
        ("a", 200),
        ("b", 1),
    ]
    assert [view.status(version).first()["count"] for version in view.numbers()] == [
        1,
        2,
    ]


@pytest.mark.parametrize("writer", ["stream", "batch"])
def test_live_view_streams_from_initially_empty_history(
    spark, tmp_path, log, run, table, writer
):
    view = LiveView(spark, str(tmp_path / "view"))
    reports_df = stream_history(spark, table.create().name)
    query = view.start_on_reports(
        reports_df, Run(str(tmp_path / "following"), interval=0)
    )
    for batch in (
        [report("a", 2, origin_country="X")],
        [report("a", 1), report("b", 1, origin_country="Y/Z")],
    ):
        if writer == "stream":
            log.append(make_messages_df(spark, batch))
            start_ingest(log.read_stream(), table, run).awaitTermination()
        else:
            table.append(make_history_df(spark, batch))
        query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(view.rows(), "icao24", "origin_country") == [
        ("a", "X"),
        ("b", "Y/Z"),
    ]


def test_late_report_merges_adjacent_sessions(spark, tmp_path, log, run):
    sessions = ContactSessions(spark, str(tmp_path / "sessions"))
    steps = [
        ([0, 600, 901], [(0, 0), (600, 600), (901, 901)]),
        ([300], [(0, 600), (901, 901)]),
    ]
    for contact_times, expected in steps:
        log.append(
            make_messages_df(
                spark, [report("a", contact_ts) for contact_ts in contact_times]
            )
        )
        sessions.start(log.read_stream(), run).awaitTermination()
        assert (
            collect_sorted_rows(sessions.read(), "start_time", "end_time") == expected
        )


@pytest.mark.parametrize("order", ["mrr", "rrm"])
def test_latency_is_independent_of_stream_arrival_order(
    spark, awkward_dir, tmp_path, log, run, order
):
    receipt_log = AppendLog(spark, str(tmp_path / "receipts"), RECEIPTS)
    receipt_batches = iter(
        split_into_ranges(tables.receipts(spark, awkward_dir), "batch_no", 2)
    )
    latency = DeliveryLatency(spark, str(tmp_path / "latency"))
    for source in order:
        if source == "m":
            log.append(tables.messages(spark, awkward_dir))
        else:
            receipt_log.append(next(receipt_batches))
        crash_before_commit(latency.start)(
            log.read_stream(), receipt_log.read_stream(), run
        ).awaitTermination()
    assert_matches_sql(latency.read(), awkward_dir, streams_sql.STREAM_DELIVERY_LATENCY)
    changes_df = latency.outcomes.changes(up_to=2).drop("revision")
    assert changes_df.count() == changes_df.distinct().count()

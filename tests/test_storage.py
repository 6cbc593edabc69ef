import json
import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from tests.support import (
    NAN,
    at,
    make_history_df,
    make_messages_df,
    report,
    collect_sorted_rows,
    shuffle_files,
)
from wakeline.functions.geo import DEFAULT_REGION, Box
from wakeline.jobs import extracts, serving, upkeep
from wakeline.operators.latest import RECENCY_COLUMNS, latest_view
from wakeline.session import IterationCheckpointer, get_shared_folder
from wakeline.sources import tables
from wakeline.sources.history import HistoryTable, read_history, write_history
from wakeline.sources.published import PublishedView


def timestamp_literal(text: str):
    return lit(text).cast("timestamp_ntz")


def with_scan_failure(history_df):
    """Return a history DataFrame that fails inside a task when scanned, simulating a missing file."""
    return history_df.withColumn(
        "callsign", raise_error(concat(lit("disk gone "), "icao24")).cast("string")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    prefix = uuid.uuid4().hex
    checkpointer = IterationCheckpointer(prefix)
    df = spark.range(1, 2)
    for _ in range(3):
        df = checkpointer.store(df.withColumn("id", col("id") * 2))
    assert collect_sorted_rows(df) == [(8,)]
    assert (
        len(
            list(
                Path(get_shared_folder(spark).removeprefix("file:")).glob(f"{prefix}-*")
            )
        )
        == 1
    )


def test_read_repartitions_only_when_input_has_too_few_splits(
    spark, data_root, tmp_path, capsys
):
    single_file_df = tables.messages(spark, str(data_root / "sf0.1"), spread=True)
    parallelism = spark.sparkContext.defaultParallelism
    assert single_file_df.select(spark_partition_id()).distinct().count() == min(
        parallelism, 8
    )

    single_file_df.repartition(parallelism).write.parquet(
        str(tmp_path / "state_messages.parquet")
    )
    tables.messages(spark, str(tmp_path), spread=True).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_create_is_idempotent_and_append_keeps_duplicates(spark, tmp_path):
    countries = [
        "Ixmara/Tolu",
        "Ulmeria, Federation of",
        "Côte d'Ysmer",
        "누리벨",
        "007",
        None,
    ]
    history_df = make_history_df(
        spark, [report("a", 1, origin_country=country) for country in countries]
    )
    table = HistoryTable.in_new_database(spark, str(tmp_path / "it's here"))
    for _ in range(2):
        table.create().append(history_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        history_df.union(history_df)
    )

    spark.sql(f"DROP TABLE {table.name}")
    assert table.create().read().count() == 12


def test_relative_warehouse_path_resolves_against_working_directory(spark, tmp_path):
    table = HistoryTable.in_new_database(spark, os.path.relpath(tmp_path)).create()
    table.append(make_history_df(spark, [report("a", 1)]))
    assert (
        read_history(spark, str(tmp_path / table.database / table.table)).count() == 1
    )


def test_write_splits_only_large_partitions_to_target_file_size(
    spark, sample_dir, tmp_path
):
    country = when(col("category") == 9, "small").otherwise("large")
    history_df = (
        tables.history(spark, sample_dir)
        .withColumn("origin_country", country)
        .repartition(16)
        .checkpoint()
    )
    write_history(history_df, str(tmp_path / "history"), target_bytes=100_000)
    file_sizes = [
        file.stat().st_size
        for file in tmp_path.glob("history/origin_country=large/*.parquet")
    ]
    assert len(file_sizes) > 3 and 50_000 < sum(file_sizes) / len(file_sizes) < 200_000
    assert len(list(tmp_path.glob("history/origin_country=small/*.parquet"))) == 1


def test_merge_is_idempotent_and_preserves_existing_rows(spark, tmp_path):
    path = str(tmp_path / "history")
    write_history(make_history_df(spark, [report("a", 1, callsign="STORED")]), path)
    reports = [
        report("a", 1, callsign="AGAIN"),
        report("b", 2, callsign="FIRST"),
        report("b", 2, callsign="SECOND"),
    ]
    reports += [{}, {}]
    assert collect_sorted_rows(
        upkeep.merge_messages(make_messages_df(spark, reports), path), "sequence_no"
    ) == [(1,), (3,)]
    assert upkeep.merge_messages(make_messages_df(spark, reports), path).isEmpty()
    assert collect_sorted_rows(read_history(spark, path), "callsign") == [
        ("FIRST",),
        ("STORED",),
        (None,),
    ]


def test_compaction_is_atomic_and_rerun_preserves_duplicate_counts(spark, tmp_path):
    duplicates = [
        report("a", 1, velocity=NAN, vertical_rate=rate, ingest_ts=at(i))
        for i, rate in enumerate([0.0, -0.0])
    ]
    table = upkeep.compact(make_history_df(spark, duplicates), str(tmp_path))
    with pytest.raises(Exception, match="disk gone"):
        upkeep.compact(with_scan_failure(table.read()), str(tmp_path))
    assert table.versions().numbers() == [0]
    upkeep.compact(table.read(upkeep.COMPACTED_SCHEMA), str(tmp_path))
    assert collect_sorted_rows(
        table.read(upkeep.COMPACTED_SCHEMA), "ingest_ts", "copies"
    ) == [(at(0), 2)]


def test_compaction_shuffle_overhead_is_bounded(spark, data_root, tmp_path):
    history_df = tables.history(spark, str(data_root / "sf0.1"))
    with shuffle_files(spark) as write_shuffle:
        write_history(history_df, str(tmp_path / "plain"))
    with shuffle_files(spark) as compaction_shuffle:
        upkeep.compact(history_df, str(tmp_path / "compacted"))
    assert 0 < sum(compaction_shuffle.values()) < 1.6 * sum(write_shuffle.values())


def test_country_counts_distinguish_null_and_boundary_timestamps(spark):
    timestamps = [None, -(2**63), -4096, -1, 0, 1, 4095, 4096, 2**63 - 1]
    rows = [
        report("a", 0, time_position=position_ts, last_contact=contact_ts)
        for position_ts in timestamps
        for contact_ts in timestamps
    ]
    assert collect_sorted_rows(
        upkeep.count_reports_by_country(make_history_df(spark, rows + rows))
    ) == [(None, 162, 81, 1)]


def test_compacted_files_can_be_sorted_by_aircraft(spark, sample_dir, tmp_path):
    upkeep.compact(tables.history(spark, sample_dir), str(tmp_path), sort=True)
    addresses_per_file = [
        pq.ParquetFile(file).read(["icao24"])[0].drop_null().to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert addresses_per_file and all(
        addresses == sorted(addresses) for addresses in addresses_per_file
    )


def test_expire_preserves_total_row_count_and_latest_positions(
    spark, awkward_dir, tmp_path
):
    history_df = tables.history(spark, awkward_dir)
    retained_path = str(tmp_path / "kept")
    archive_path = str(tmp_path / "archive")
    upkeep.expire(history_df, retained_path, archive_path)
    assert (
        0
        < read_history(spark, archive_path).count()
        == history_df.count() - read_history(spark, retained_path).count()
    )
    assert collect_sorted_rows(
        latest_view(read_history(spark, retained_path))
    ) == collect_sorted_rows(latest_view(history_df))


@pytest.mark.parametrize(
    "screen, table",
    [(upkeep.screen_states, tables.history), (upkeep.screen_messages, tables.messages)],
)
def test_validation_routes_each_row_to_exactly_one_table(
    spark, awkward_dir, tmp_path, screen, table
):
    screen(table(spark, awkward_dir), str(tmp_path / "sound"), str(tmp_path / "faulty"))
    valid_count, invalid_count = (
        pq.read_table(tmp_path / name).num_rows for name in ("sound", "faulty")
    )
    assert (
        valid_count
        and invalid_count
        and valid_count + invalid_count == table(spark, awkward_dir).count()
    )


def test_extract_region_is_idempotent_and_incomplete_box_keeps_all_rows(
    spark, awkward_dir, tmp_path
):
    history_df = tables.history(spark, awkward_dir)
    region_df = extracts.extract_region(
        history_df, str(tmp_path / "once"), DEFAULT_REGION
    )
    assert (
        extracts.extract_region(
            region_df, str(tmp_path / "twice"), DEFAULT_REGION
        ).count()
        == region_df.count()
    )
    assert (
        extracts.extract_region(
            history_df, str(tmp_path / "open"), Box(36, None, 38, 128.5)
        ).count()
        == history_df.count()
    )


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(directory.glob("*.json"))
        for line in file.read_text().splitlines()
    ]


def test_export_sorts_newest_first_keeps_nulls_and_writes_one_status_record(
    spark, tmp_path
):
    serving.export_view(
        make_history_df(spark, [report("a", 1), report("b", 2)]),
        str(tmp_path),
        timestamp_literal("2025-03-09 02:30"),
    )
    flights = read_json_records(tmp_path / "refresh=0/flights")
    assert [(flight["icao24"], flight["altitude"]) for flight in flights] == [
        ("b", None),
        ("a", None),
    ]
    assert read_json_records(tmp_path / "refresh=0/status") == [
        {
            "updated_at": "2025-03-09T02:30:00.000000+00:00",
            "count": 2,
            "pull_interval": 30,
            "error": None,
        }
    ]

    empty_view = serving.export_view(make_history_df(spark, []), str(tmp_path))
    assert empty_view.rows().isEmpty() and empty_view.status().first()["count"] == 0


def test_failed_refresh_keeps_last_good_view_until_next_success(spark, tmp_path):
    def read_view_state():
        view_df, status_df = PublishedView(spark, str(tmp_path)).current()
        updated_at, count, _, error = status_df.first()
        return (
            view_df.count(),
            updated_at and updated_at[:10],
            count,
            error and "disk gone" in error,
        )

    view = PublishedView(spark, str(tmp_path))
    one_row_df = make_history_df(spark, [report("a", 1)])
    two_row_df = make_history_df(spark, [report("a", 1), report("b", 1)])
    assert read_view_state() == (0, None, 0, None)
    serving.refresh(view, lambda: one_row_df, 1, timestamp_literal("2025-03-01"))
    serving.refresh(view, lambda: two_row_df, 1, timestamp_literal("2025-03-02"))
    assert read_view_state() == (1, "2025-03-01", 1, None)
    serving.refresh(
        view,
        lambda: with_scan_failure(two_row_df.checkpoint()),
        2,
        timestamp_literal("2025-03-02"),
    )
    assert read_view_state() == (1, "2025-03-01", 1, True)
    serving.refresh(view, lambda: two_row_df, 3, timestamp_literal("2025-03-03"))
    assert read_view_state() == (2, "2025-03-03", 2, None)


def test_periodic_refresh_continues_after_failure(spark, tmp_path):
    paths = iter([tmp_path / "missing", tmp_path / "history"])
    write_history(make_history_df(spark, [report("a", 1)]), str(tmp_path / "history"))
    view = PublishedView(spark, str(tmp_path / "view"), pull_interval=0)
    serving.refresh_periodically(
        view, lambda: read_history(spark, str(next(paths))), times=2
    )
    assert view.status(up_to=0).first().error and collect_sorted_rows(
        view.status(), "count", "error"
    ) == [(1, None)]


def test_upsert_applies_only_newer_reports_and_is_idempotent(spark, tmp_path):
    table = serving.LatestTable(spark, str(tmp_path))
    table.rebuild(
        make_history_df(
            spark, [report("a", 5), report("b", 5), report("c", 5), report(None, 5)]
        )
    )
    before_df = table.read()
    messages_df = make_messages_df(
        spark,
        [
            report("a", 4),
            report("b", 5),
            report("c", 6),
            report("d", 1),
            report(None, 6),
        ],
    )
    table.upsert(messages_df)
    expected_actions = [
        ("a", "unchanged"),
        ("b", "unchanged"),
        ("c", "updated"),
        ("d", "inserted"),
        (None, "updated"),
    ]
    assert (
        collect_sorted_rows(table.read(), "icao24", "action") == expected_actions
        and before_df.count() == 4
    )

    merged_rows = collect_sorted_rows(table.read(), "icao24", *RECENCY_COLUMNS)
    table.upsert(messages_df)
    assert collect_sorted_rows(table.read(), "icao24", *RECENCY_COLUMNS) == merged_rows

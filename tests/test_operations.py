"""Tests for jobs that share tables across runs: retries, restarts and saved models."""

import json

import pytest

from tests.support import (
    assert_matches_sql,
    make_fetch_row,
    make_df,
    make_history_df,
    make_messages_df,
    report,
    collect_sorted_rows,
    vector,
)
from wakeline.cli import main
from wakeline.jobs.ledger import PublishLedger
from wakeline.jobs.producer import SNAPSHOT_HEADERS_SCHEMA
from wakeline.plans import operations, operations_sql
from wakeline.schema import MESSAGES, SNAPSHOTS
from wakeline.sources.history import HistoryTable, write_history
from wakeline.sources.message_log import MessageLog
from wakeline.sources.published import PublishedView
from wakeline.sources.storage import AppendLog
from wakeline.streaming.scoring import StreamingCategoryScorer


def make_fetches_df(spark, *snapshot_ids: int):
    body = {"states": [vector(report(f"{i:06x}", 1)) for i in range(4)]}
    return make_df(
        spark,
        SNAPSHOTS,
        [make_fetch_row(snapshot_id, body) for snapshot_id in snapshot_ids],
    )


def test_publish_recovers_from_crash_between_message_and_receipt_writes(
    spark, tmp_path, monkeypatch
):
    ledger = PublishLedger(
        MessageLog(spark, f"{tmp_path}/log", SNAPSHOT_HEADERS_SCHEMA),
        f"{tmp_path}/ledger",
    )

    def raise_storage_error(*_):
        raise OSError("storage unavailable")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("wakeline.jobs.producer._receipts", raise_storage_error)
        ledger.publish(make_fetches_df(spark, 1))
    assert collect_sorted_rows(ledger.audit(), "publish_id", "status") == [
        (1, "no_receipt")
    ]
    with pytest.raises(ValueError, match="interrupted"):
        ledger.publish(make_fetches_df(spark, 2))

    assert (
        ledger.publish(make_fetches_df(spark, 1, 2)) == ledger.log.read().count() == 8
    )
    assert collect_sorted_rows(ledger.receipts.read(), "publish_id", "batch_size") == [
        (1, 1),
        (1, 3),
        (2, 1),
        (2, 3),
    ]
    assert (
        collect_sorted_rows(ledger.runs.read()) == [(1, 4), (2, 4)]
        and ledger.audit().isEmpty()
    )


def test_serves_orc_table_by_name_while_streaming(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path), "served_live", provider="orc")
    table.append(make_history_df(spark, [report("a", 1)]))
    AppendLog(spark, f"{tmp_path}/log", MESSAGES).append(
        make_messages_df(spark, [report("a", 2), report("b", 3)])
    )
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("log", "checkpoint", "output")
    ]
    for options in (["--drain"], ["--refresh-interval=1", "--times=2"]):
        main(
            [
                "serve",
                *path_args,
                f"--warehouse={tmp_path}",
                "--database=served_live",
                *options,
            ]
        )

    view = PublishedView(spark, f"{tmp_path}/output", file_format="json")
    assert view.numbers() == [0, 1, 2] and collect_sorted_rows(
        view.rows(), "icao24", "time_position"
    ) == [("a", 2), ("b", 3)]
    assert collect_sorted_rows(view.status(), "count", "pull_interval", "error") == [
        (2, 1, None)
    ]
    assert table.read().count() == 3 and not spark.streams.active


def test_scoring_uses_all_messages_across_restart_without_label_leakage(
    spark, tmp_path, capsys
):
    training_reports = [
        report(f"{i:06x}", 1, velocity=(50.0, 250.0)[i % 2], category=(2, 6)[i % 2])
        for i in range(41)
    ]
    write_history(make_history_df(spark, training_reports), f"{tmp_path}/history")
    main(
        [
            "train-categories",
            f"--history={tmp_path}/history",
            f"--model={tmp_path}/model",
        ]
    )

    fast_report, null_velocity_report = (
        report("ABCDEF", 1, velocity=speed, category=2) for speed in (250.0, None)
    )
    path_args = [
        f"--{name}={tmp_path}/{name}"
        for name in ("log", "model", "checkpoint", "output")
    ]
    for batch in (
        [fast_report, fast_report],
        [null_velocity_report, report("000000", 1, velocity=50.0)],
    ):
        AppendLog(spark, f"{tmp_path}/log", MESSAGES).append(
            make_messages_df(spark, batch)
        )
        main(["score-categories", *path_args, "--drain"])
    predictions_df = StreamingCategoryScorer(
        spark, f"{tmp_path}/output", f"{tmp_path}/model"
    ).predictions()
    assert collect_sorted_rows(predictions_df) == [
        ("abcdef", True, 3, 2, 6),
        ("000000", False, 1, None, 2),
    ]
    metrics = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert metrics == {"new_aircraft": 1, "accuracy": 0.0, "baseline_accuracy": 1.0}


def test_scorer_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StreamingCategoryScorer(spark, f"{tmp_path}/output", str(tmp_path))


def test_saved_model_beats_majority_baseline_on_unseen_aircraft(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = operations.score_with_saved_model(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted"), data_dir, operations_sql.STREAMED_AIRCRAFT
    )
    rows = predictions_df.collect()
    assert all(row.predicted is not None for row in rows)
    eval_rows = [row for row in rows if row.is_new and row.label is not None]
    baseline_errors = min(
        sum(row.label != candidate.label for row in eval_rows)
        for candidate in eval_rows
    )
    assert (
        len(eval_rows) >= 50
        and sum(row.label != row.predicted for row in eval_rows)
        <= 0.6 * baseline_errors
    )

import json
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NAN,
    at,
    make_fetch_row,
    make_df,
    make_history_df,
    report,
    collect_sorted_rows,
    vector,
)
from wakeline.functions.geo import Box
from wakeline.jobs import producer
from wakeline.operators.messages import encode_payload
from wakeline.plans import stages
from wakeline.schema import SNAPSHOTS, STATE_COLUMNS
from wakeline.session import session_settings
from wakeline.sources.message_log import MessageLog
from wakeline.sources.storage import AppendLog


@pytest.fixture
def log(spark, tmp_path):
    return MessageLog(spark, str(tmp_path / "log"), producer.SNAPSHOT_HEADERS_SCHEMA)


def make_snapshot(*reports, **fields) -> dict:
    return {"states": [vector(row) for row in reports], **fields}


def publish(log, fetches, *args, **kwargs):
    return producer.publish_snapshots(
        make_df(log.spark, SNAPSHOTS, fetches), log, *args, **kwargs
    )


def test_vector_limit_applies_after_bounding_box_filter(log):
    reports = [report(f"{i:06x}", i, lat=37.0 if i % 2 else 50.0) for i in range(102)]
    assert publish(log, [make_fetch_row(1, make_snapshot(*reports))]).sent == 50
    messages = collect_sorted_rows(log.read(), "pos", "batch_no", "partition_key")
    assert messages == [(pos, pos // 3, f"{2 * pos + 1:06x}") for pos in range(50)]


def test_bulk_producer_sends_all_vectors_in_batches_of_500(log):
    publish(
        log,
        [make_fetch_row(1, make_snapshot(*[report(None, 1, None, None)] * 1001))],
        producer.BULK_CONFIG,
    )
    assert Counter(collect_sorted_rows(log.read(), "batch_no", "partition_key")) == {
        (0, None): 500,
        (1, None): 500,
        (2, None): 1,
    }


@pytest.mark.parametrize("box, sent", [(Box(0, 0, 0, 0), 1), (Box(0, None, 0, 0), 3)])
def test_bounding_box_filter_applies_only_with_all_four_bounds(log, box, sent):
    fetches = [
        make_fetch_row(
            1,
            make_snapshot(
                report("a", 1, 0.0, 0.0), report("b", 1), report("c", 1, None, None)
            ),
        )
    ]
    assert publish(log, fetches, replace(producer.BULK_CONFIG, box=box)).sent == sent


def test_failed_and_malformed_fetches_are_reported_and_skipped(log, tmp_path):
    # The truncated response body is synthetic.
    fetches = [
        make_fetch_row(1, make_snapshot(report("a", 1), time=7)),
        make_fetch_row(2, make_snapshot(report("a", 1), report("b", 1))),
        make_fetch_row(3, make_snapshot(time=None)),
        make_fetch_row(4, '{"time":1,"states":[["a"'),
        make_fetch_row(5, make_snapshot(report("a", 1)), http_status=429),
    ]
    report_log = AppendLog(
        log.spark, str(tmp_path / "report"), producer.FETCH_REPORT_SCHEMA
    )
    assert publish(
        log, fetches, report_path=report_log.path
    ) == producer.PublishSummary(sent=3, failed=1, unreadable=1)
    assert collect_sorted_rows(report_log.read()) == [
        (1, "ok", 7, 1),
        (2, "ok", 1002, 2),
        (3, "ok", None, 0),
        (4, "unreadable", None, None),
        (5, "failed", None, None),
    ]


def test_empty_snapshots_write_nothing(log):
    assert (
        publish(
            log,
            [
                make_fetch_row(1, {}),
                make_fetch_row(2, {"states": None}),
                make_fetch_row(3, make_snapshot()),
            ],
        ).sent
        == 0
    )
    assert log.numbers() == []


def test_publishing_same_segment_is_idempotent(log):
    for _ in range(2):
        publish(log, [make_fetch_row(1, make_snapshot(report(None, 1)))], segment=4)
    assert collect_sorted_rows(log.read(), "partition_key") == [("None",)]


def test_payloads_are_compact_valid_json_with_all_columns(spark):
    json_like_callsign = ',"sensors":"[1,2]"'
    rows = [
        report("a", 1, velocity=NAN, sensors="[1,2]", callsign=json_like_callsign),
        report("b", 1, sensors="[31,"),
    ]
    first, second = (
        payload
        for (payload,) in collect_sorted_rows(
            make_history_df(spark, rows).select(encode_payload())
        )
    )
    assert " " not in first and tuple(json.loads(first)) == STATE_COLUMNS
    assert [
        json.loads(first)[name] for name in ("velocity", "sensors", "callsign")
    ] == [None, [1, 2], json_like_callsign]
    assert json.loads(second)["sensors"] == "[31,"


def test_encoding_round_trips_every_vector(spark, awkward_dir):
    expected_vectors = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(stages.name_fields(spark, awkward_dir))
    }
    for snapshot_id, pos, payload in collect_sorted_rows(
        stages.encode_messages(spark, awkward_dir)
    ):
        decoded = json.loads(payload)
        assert tuple(decoded) == (*STATE_COLUMNS, "request_time")
        if isinstance(decoded["sensors"], list):
            decoded["sensors"] = json.dumps(decoded["sensors"], separators=(",", ":"))
        assert tuple(vector(decoded)) == expected_vectors.pop((snapshot_id, pos))
    assert not expected_vectors


def test_hot_key_spans_multiple_files_in_one_shard_and_preserves_order(spark, tmp_path):
    rows = [
        report("000000" if time % 2 else f"{time % 20:06x}", time, ingest_ts=at(-time))
        for time in range(600)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        producer.republish_history(
            make_history_df(spark, rows), MessageLog(spark, str(tmp_path))
        )

    files_by_key = defaultdict(set)
    times_by_key = defaultdict(list)
    for file in sorted(tmp_path.glob("segment=0/shard=*/*.parquet")):
        for message in pq.ParquetFile(file).read().to_pylist():
            files_by_key[message["partition_key"]].add(file)
            times_by_key[message["partition_key"]].append(
                json.loads(message["payload"])["time_position"]
            )
    assert (
        len(files_by_key["000000"]) > 2 and sum(map(len, times_by_key.values())) == 600
    )
    assert all(
        len({file.parent for file in files}) == 1 for files in files_by_key.values()
    )
    assert all(times == sorted(times, reverse=True) for times in times_by_key.values())

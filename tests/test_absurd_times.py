"""A corrupt timestamp must not fail a job, especially a streaming job that would reprocess it on every restart."""

import pytest

from tests.awkward_data import write_data_dir
from tests.support import message, report
from wakeline.cli import QUERIES

EXTREME_TIMES = [-(2**63), -(2**63) + 60, 0, 60, 10**15, 2**63 - 61, 2**63 - 1]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    airborne_fields = {
        "baro_altitude": 900.0,
        "velocity": 90.0,
        "true_track": 10.0,
        "callsign": "A",
        "squawk": "7700",
    }
    history = [
        report(icao24, 0, **airborne_fields)
        | {"time_position": time, "last_contact": time}
        for icao24 in ("aa", "bb")
        for time in EXTREME_TIMES
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("absurd"),
        state_history=history,
        state_messages=[message(seq_no, row) for seq_no, row in enumerate(history)],
        watch_boxes=[
            {"box_id": 1, "lamin": 36.0, "lomin": 126.0, "lamax": 38.0, "lomax": 128.5}
        ],
    )


@pytest.mark.parametrize(
    "name, rows",
    [
        ("close_approaches", 1),
        ("daily_aircraft", 4),
        ("flight_segments", 8),
        ("holding_patterns", 0),
        ("peak_concurrency", 1),
        ("position_jumps", 0),
        ("smooth_altitude", 14),
        ("stream_contact_sessions", 8),
    ],
)
def test_queries_handle_timestamps_at_int64_limits(spark, data_dir, name, rows):
    assert len(QUERIES[name](spark, data_dir).collect()) == rows

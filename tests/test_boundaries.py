"""Hand-computed cases on both sides of each rule's threshold. Every case spans the chunk boundary at epoch second 0."""

import pytest

from tests.awkward_data import write_data_dir
from tests.support import assert_same_rows, at, make_fetch_row, report
from wakeline.plans import movement, publishing, traffic

BOX = {"box_id": 1, "lamin": 36.0, "lomin": 126.0, "lamax": 38.0, "lomax": 128.0}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, history=(), **tables):
        return query(
            spark,
            write_data_dir(
                tmp_path, state_history=history, watch_boxes=[BOX], **tables
            ),
        )

    return run_query


def test_visit_includes_box_boundary_and_allows_900_second_gap(run):
    history = [
        report("a", -1, 38.0),
        report("a", 899),
        report("a", 1800),
        report("a", 2700, 38.001),
    ]
    assert_same_rows(
        run(traffic.box_visits, history),
        [(1, "a", -1, 899, 2, False), (1, "a", 1800, 1800, 1, True)],
    )


def test_presence_expires_after_120_seconds(run):
    history = [report("a", -100), report("b", 20), report("b", 30), report("c", 149)]
    assert_same_rows(run(traffic.peak_concurrency, history), [(1, 2, 149, 369)])


def test_landing_requires_previous_report_within_300_seconds(run):
    states = {-100: False, 200: True, 5000: True, 5300: False, 5601: True}
    history = [
        report("a", time, on_ground=on_ground) for time, on_ground in states.items()
    ]
    assert_same_rows(
        run(movement.turnarounds, history), [("a", 200, 37.0, 127.0, 5300, 5100, 0.0)]
    )


def test_holding_pattern_window_excludes_turns_600_seconds_old(run):
    headings = [0.0, 72.0, 144.0, 216.0, 288.0, 0.9, 71.9]
    history = [
        report("a", 120 * step - 300, true_track=heading)
        for step, heading in enumerate(headings)
    ]
    assert_same_rows(
        run(movement.holding_patterns, history), [("a", 300, 360, "right")]
    )


def test_reused_callsign_starts_new_period(run):
    callsigns = {-5: "X ", 0: " ", 50_000: "X", 50_001: "x", 50_002: "X"}
    history = [
        report("a", time, callsign=callsign) for time, callsign in callsigns.items()
    ]
    closed_periods = [
        ("a", -5, 50_001, "X", 2, False),
        ("a", 50_001, 50_002, "x", 1, False),
    ]
    assert_same_rows(
        run(movement.callsign_periods, history),
        [*closed_periods, ("a", 50_002, None, "X", 1, True)],
    )


def test_emergency_episode_allows_900_second_gap_and_ignores_malformed_squawk(run):
    squawks = {-1: "7700", 5: "7800", 899: "7700", 1800: "7700", 2700: "1200"}
    history = [report("a", time, squawk=squawk) for time, squawk in squawks.items()]
    episodes = [("a", -1, 899, "7700", 2, None), ("a", 1800, 1800, "7700", 1, "1200")]
    assert_same_rows(run(movement.emergency_episodes, history), episodes)


def test_successful_fetch_ends_outage_despite_failure_in_same_second(run):
    responses = [
        (-1, 500, "{}"),
        (0, 200, "{"),
        (1, 500, "{}"),
        (1, 200, "{}"),
        (2, None, None),
    ]
    fetches = [
        make_fetch_row(n, body, fetched_at=at(time), http_status=code)
        for n, (time, code, body) in enumerate(responses)
    ]
    outages = [(1, -1, 0, 1, 1, 1), (1, 2, 2, 1, 0, None)]
    assert_same_rows(run(publishing.feed_outages, state_snapshots=fetches), outages)


def test_signal_loss_requires_gap_over_300_seconds_at_or_above_1000_metres(run):
    altitudes = {-1: 1000.0, 299: 1000.0, 600: 1000.0, 2000: 999.0}
    history = [
        report("a", time, baro_altitude=altitude)
        for time, altitude in altitudes.items()
    ]
    assert_same_rows(run(movement.coverage_gaps, history), [(37, 127, 3, 2, 2, 2 / 3)])

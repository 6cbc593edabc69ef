import random

import pytest

from tests.support import NAN, make_df, make_history_df, report, collect_sorted_rows
from wakeline.operators import changes, latest, requests, views
from wakeline.schema import REQUESTS

REPORTS = [
    report("71aa01", 100, callsign="KAL1 ", on_ground=False),
    report("71aa01", 200, 37.1, 127.1, callsign="KAL1 ", on_ground=False),
    report("71aa01", 300, NAN, 127.2, callsign="KAL1 ", velocity=9.0),
    report("71aa02", 150, callsign="AAR2", on_ground=False),
    report("71aa02", 250, 38.0, 128.5, callsign="AAR2", on_ground=True),
    report("71AA03", None, last_contact=120),
    report("71aa04", 180, 37.2, 127.2, last_contact=181, origin_country="Y"),
    report("71aa04", 180, 38.01, 127.3, last_contact=185, origin_country="Z"),
    report("71aa05", 400, None, None),
    report(None, 10, callsign="N1"),
    report(None, 20, callsign="N2"),
]


@pytest.fixture(scope="module")
def view(spark):
    return latest.latest_view(make_history_df(spark, REPORTS))


def addresses(df) -> list[str]:
    return [address for (address,) in collect_sorted_rows(df, "icao24")]


def test_aircraft_list_returns_latest_report_with_position_sorted_newest_first(spark):
    aircraft_df = latest.build_aircraft_list(
        latest.latest_per_aircraft(make_history_df(spark, REPORTS))
    )
    assert collect_sorted_rows(
        aircraft_df,
        "list_position",
        "icao24",
        "callsign",
        "origin_country",
        "lat",
        "velocity",
        "on_ground",
    ) == [
        (1, "71aa02", "AAR2", "", 38.0, None, True),
        (2, "71aa01", "KAL1", "", 37.1, None, False),
        (3, "71aa04", "", "Z", 38.01, None, False),
        (4, "", "N2", "", 37.0, None, False),
        (5, "71AA03", "", "", 37.0, None, False),
    ]


def test_latest_view_is_invariant_to_row_order_partitioning_and_duplicates(spark, view):
    shuffled = random.Random(1).sample(REPORTS * 3, 3 * len(REPORTS))
    deduplicated_df = latest.latest_per_aircraft(
        make_history_df(spark, shuffled).repartition(5)
    )
    assert collect_sorted_rows(
        latest.latest_view(deduplicated_df)
    ) == collect_sorted_rows(view)


def test_hide_grounded_does_not_fall_back_to_earlier_airborne_report(view):
    assert addresses(views.hide_grounded(view)) == ["", "71AA03", "71aa01", "71aa04"]
    assert views.hide_grounded(view, hide=False).count() == 5


@pytest.mark.parametrize(
    "text, found",
    [
        ("KaL", ["71aa01"]),
        ("71AA", ["71aa01", "71aa04"]),
        ("%", []),
        ("kal1 ", []),
        ("", ["", "71AA03", "71aa01", "71aa04"]),
    ],
)
def test_search_is_literal_and_lowercases_everything_except_address(view, text, found):
    assert addresses(views.search(views.hide_grounded(view), text)) == found


def test_searches_of_any_length_agree_with_substring_matching(spark):
    rng = random.Random(9)
    callsigns = [
        "".join(rng.choices("ab\N{SMALL AIRPLANE}", k=length))
        for length in (0, 1, 7, 8, 9, 30, 400)
    ]
    search_texts = [
        callsign[start : start + length]
        for callsign in callsigns
        for start in (0, 1, 21)
        for length in (1, 8, 9, 300)
    ]
    requests_df = make_df(
        spark,
        REQUESTS,
        ({"request_id": i, "search_text": text} for i, text in enumerate(search_texts)),
    )
    history_df = make_history_df(
        spark,
        [report(str(i), i, callsign=callsign) for i, callsign in enumerate(callsigns)],
    )

    matches_per_request = [
        [str(i) for i, callsign in enumerate(callsigns) if text in callsign]
        for text in search_texts
    ]
    expected = [
        (request_id, len(matches), matches[-1])
        for request_id, matches in enumerate(matches_per_request)
    ]
    assert (
        collect_sorted_rows(
            requests.answer_searches(requests_df, latest.latest_view(history_df))
        )
        == expected
    )


def test_find_matches_exactly_and_includes_grounded_aircraft(view):
    assert collect_sorted_rows(views.find(view, "71aa02"), "time_position") == [(250,)]
    assert views.find(view, "71aa03").isEmpty()


def test_ground_marker_style_takes_precedence_over_selected(view):
    def get_marker_styles(selected_address):
        return collect_sorted_rows(
            views.build_map_markers(view, selected_address).filter("selected"),
            "marker_class",
            "rotation",
        )

    assert (
        get_marker_styles("71aa02"),
        get_marker_styles("71aa01"),
        get_marker_styles(None),
    ) == ([("ground", 0.0)], [("selected", 0.0)], [])


def test_detail_card(spark):
    measures = {
        "baro_altitude": 100.499,
        "velocity": 250.0,
        "true_track": 359.6,
        "vertical_rate": -0.04,
    }
    history_df = make_history_df(
        spark, [report("abc123", 1, 37.03125, -0.00001, **measures)]
    )
    assert collect_sorted_rows(
        views.format_detail_cards(latest.latest_view(history_df))
    ) == [
        (
            "abc123",
            "abc123",
            "—",
            "101 m",
            "—",
            "486 kt",
            "360°",
            "-0.0 m/s",
            "AIRBORNE",
            "37.0313",
            "-0.0000",
        )
    ]


def test_diff_uses_current_values_except_for_removed_markers(spark, view):
    previous_df = latest.latest_view(make_history_df(spark, [REPORTS[0], REPORTS[3]]))
    assert collect_sorted_rows(
        changes.diff_views(previous_df, views.hide_grounded(view)),
        "icao24",
        "change",
        "time_position",
    ) == [
        ("", "added", 20),
        ("71aa01", "kept", 200),
        ("71aa02", "removed", 150),
        ("71aa04", "added", 180),
        ("71AA03", "added", None),
    ]


def test_fleet_counts_returns_total_row_for_empty_history(spark):
    assert collect_sorted_rows(
        latest.fleet_counts(latest.latest_per_aircraft(make_history_df(spark, [])))
    ) == [(None, 0, 0, 0)]

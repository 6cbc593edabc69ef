"""Test that flight-to-corridor and bundle-to-bundle matching do not materialize all candidate pairs."""

import numpy as np
import pytest

from tests.support import collect_sorted_rows, shuffle_files
from wakeline.models import corridors

PATH_TYPE = "array<struct<x: double, y: double, z: double>>"


def line(start_km: float, end_km: float, offset_km: float) -> list[tuple]:
    return [
        (6371.0, y, offset_km)
        for y in np.linspace(start_km, end_km, corridors.WAYPOINTS).tolist()
    ]


def test_partial_flights_match_nearest_corridor_without_shuffling_pairs(spark):
    corridor_rows = [(f"c{i}", line(0, 400, i / 10)) for i in range(200)]
    tracks = [
        (f"t{i}", i, 100.0, line(50, 150, i % 200 / 10 + 0.01)) for i in range(1500)
    ]
    unmatched_tracks = [
        ("backwards", -1, 100.0, line(150, 50, 5.0)),
        ("aside", -2, 100.0, line(50, 150, 45.0)),
    ]
    schema = f"track_id string, start_time long, distance_km double, path {PATH_TYPE}"
    flights_df = spark.createDataFrame(tracks + unmatched_tracks, schema)
    corridors_df = spark.createDataFrame(
        corridor_rows, f"corridor_id string, typical {PATH_TYPE}"
    )
    with shuffle_files(spark) as shuffle_sizes:
        matches = collect_sorted_rows(
            corridors._match_partial_flights(flights_df, corridors_df),
            "start_time",
            "along.corridor_id",
            "along.off",
        )
    assert matches == [(i, f"c{i % 200}", pytest.approx(0.01)) for i in range(1500)]
    assert 0 < sum(shuffle_sizes.values()) < 2 * len(tracks) * len(corridor_rows)


def test_busiest_neighbour_search_uses_hash_aggregation(spark, monkeypatch, capsys):
    def explain_and_find_roots(parents_df):
        parents_df.explain()
        return original_find_roots(parents_df)

    original_find_roots = corridors.find_roots
    monkeypatch.setattr(corridors, "find_roots", explain_and_find_roots)
    offsets_km = {"a": -10.0, "b": -11.0, "c": 10.0, "far": 900.0}
    rows = [
        (track_id, 0, 20, 400.0, line(0, 400, offset_km))
        for track_id, offset_km in offsets_km.items()
    ]
    schema = f"track_id string, start_time long, points long, distance_km double, path {PATH_TYPE}"
    clustered_df = corridors._cluster_flights(spark.createDataFrame(rows, schema))
    assert collect_sorted_rows(clustered_df, "track_id", "corridor_id") == [
        ("a", "a/0"),
        ("b", "a/0"),
        ("c", "a/0"),
        ("far", "far/0"),
    ]
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan

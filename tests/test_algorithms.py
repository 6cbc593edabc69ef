"""Compare the iterative and numerical jobs against single-threaded reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit

from tests.support import (
    NAN,
    assert_same_rows,
    make_history_df,
    report,
    collect_sorted_rows,
    fetch_sql_rows,
)
from wakeline.operators import graph, network
from wakeline.operators.simplify import simplify
from wakeline.operators.smoothing import smooth_altitudes
from wakeline.plans import common_sql, movement, movement_sql
from wakeline.session import session_settings


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def split_where(rows, is_boundary) -> list[list]:
    segments = []
    for prev_row, row in itertools.pairwise([None, *sorted(rows)]):
        if prev_row is None or prev_row[0] != row[0] or is_boundary(prev_row, row):
            segments.append([])
        segments[-1].append(row)
    return segments


def offset(point, start, end) -> float:
    (dy, dx), (py, px) = np.subtract(end[2:], start[2:]), np.subtract(
        point[2:], start[2:]
    )
    projection = (
        min(1, max(0, (px * dx + py * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    )
    return math.sqrt((px - projection * dx) ** 2 + (py - projection * dy) ** 2)


def douglas_peucker(track: list) -> list:
    distances = [offset(point, track[0], track[-1]) for point in track[1:-1]]
    if not distances or max(distances) <= 0.01:
        return [track[0], track[-1]][: len(track)]
    split_index = 1 + distances.index(max(distances))
    return douglas_peucker(track[: split_index + 1])[:-1] + douglas_peucker(
        track[split_index:]
    )


def simplify_tracks(points) -> list[tuple]:
    tracks = split_where(
        points,
        lambda a, b: b[1] - a[1] > 900 or abs(b[2] - a[2]) > 3 or abs(b[3] - a[3]) > 3,
    )
    return [
        (*point[:2], track[0][1], *point[2:])
        for track in tracks
        for point in douglas_peucker(track)
    ]


def test_simplified_tracks_match_douglas_peucker(spark, data_dir):
    points = fetch_sql_rows(data_dir, f"SELECT * FROM {common_sql.points()}")
    assert_same_rows(movement.simplify_tracks(spark, data_dir), simplify_tracks(points))


def test_simplifies_tracks_exceeding_max_points_per_task(spark):
    rng = random.Random(3)
    wave = [
        ("wave", n * 300, round(math.sin(n / 30) + rng.gauss(0, 0.005), 4), n / 64)
        for n in range(200)
    ]
    line = [("line", n * 60, n / 64, n / 32) for n in range(100)]
    parked = [("parked", n, 1.0, 1.0) for n in range(80)]
    history_df = make_history_df(
        spark, [report(*point) for point in wave + line + parked]
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            simplify(history_df, max_points=60), simplify_tracks(wave + line + parked)
        )


def kalman_filter(readings) -> list[tuple]:
    estimates = []
    for segment in split_where(readings, lambda a, b: b[1] - a[1] > 300):
        state = np.array([segment[0][2], 0.0])
        covariance = np.diag([100.0, 100.0])
        estimates.append((*segment[0], 0.0))
        for (_, prev_time, _), (icao24, time, reading) in itertools.pairwise(segment):
            dt = time - prev_time
            transition = np.array([[1, dt], [0, 1]])
            process_noise = 0.01 * np.array([[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]])
            state = transition @ state
            covariance = transition @ covariance @ transition.T + process_noise
            gain = covariance[:, 0] / (covariance[0, 0] + 100)
            state = state + gain * (reading - state[0])
            covariance = covariance - np.outer(gain, covariance[0])
            estimates.append((icao24, time, *state.tolist()))
    return estimates


def test_smoothed_altitudes_match_kalman_filter(spark, data_dir):
    sql = f"""SELECT icao24, last_contact, max(baro_altitude) FROM {common_sql.CONTACTS}
        WHERE baro_altitude BETWEEN -500 AND 20000 GROUP BY ALL"""
    assert_same_rows(
        movement.smooth_altitude(spark, data_dir),
        kalman_filter(fetch_sql_rows(data_dir, sql)),
        tolerance=1e-8,
    )


@pytest.mark.parametrize("chunk_seconds", [300, 21_600])
def test_chunked_smoothing_matches_sequential_filter(spark, monkeypatch, chunk_seconds):
    monkeypatch.setattr("wakeline.operators.smoothing.CHUNK_SECONDS", chunk_seconds)
    rng = random.Random(4)
    gaps_by_aircraft = {
        "slow": [300] * 900,
        "uneven": rng.choices([1, 2, 60, 299, 300], k=2000),
        "fast": [3] * 9000,
    }
    readings = [
        (icao24, time, rng.uniform(0, 20000))
        for icao24, gaps in gaps_by_aircraft.items()
        for time in itertools.accumulate(gaps, initial=-25000)
    ]
    history_df = make_history_df(
        spark,
        [report(icao24, time, baro_altitude=value) for icao24, time, value in readings],
    )
    assert_same_rows(
        smooth_altitudes(history_df), kalman_filter(readings), tolerance=1e-8
    )


def load_trips(data_dir) -> list[tuple]:
    return [
        (row[1:3], row[3:5], row[5])
        for row in fetch_sql_rows(data_dir, movement_sql.TRIPS)
    ]


def test_hub_scores_match_pagerank(spark, data_dir):
    trips = load_trips(data_dir)
    departures = Counter(trip[0] for trip in trips)
    arrivals = Counter(trip[1] for trip in trips)
    nodes = set(departures) | set(arrivals)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not departures[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, _ in trips:
            next_scores[target] += 0.85 * scores[source] / departures[source]
        scores = next_scores
    expected = [
        (*node, departures[node], arrivals[node], scores[node]) for node in nodes
    ]
    assert_same_rows(movement.rank_hubs(spark, data_dir), expected)


def test_hops_and_travel_times_match_bellman_ford(spark, data_dir):
    trips = load_trips(data_dir)
    departures = Counter(trip[0] for trip in trips)
    origin = min(departures, key=lambda node: (-departures[node], node))
    nodes = {node for trip in trips for node in trip[:2]}
    hops, travel_seconds = {origin: 0}, {origin: 0}
    for _, (source, target, duration) in itertools.product(nodes, trips):
        if source in hops:
            hops[target] = min(hops.get(target, math.inf), hops[source] + 1)
            travel_seconds[target] = min(
                travel_seconds.get(target, math.inf), travel_seconds[source] + duration
            )
    expected = [(*node, hops.get(node), travel_seconds.get(node)) for node in nodes]
    assert_same_rows(movement.compute_shortest_routes(spark, data_dir), expected)


def flood_fill_sites(reports) -> list[tuple]:
    reports_by_cell = defaultdict(list)
    for icao24, lat, lon in reports:
        reports_by_cell[math.floor(lat * 64), math.floor(lon * 64)].append(
            (icao24, lat, lon)
        )
    sites, unvisited = [], set(reports_by_cell)
    while unvisited:
        cells = [unvisited.pop()]
        for y, x in cells:
            neighbours = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbours
            cells += neighbours
        aircraft_ids, lats, lons = zip(
            *(row for cell in cells for row in reports_by_cell[cell])
        )
        aircraft_count = len(set(aircraft_ids) - {"", None})
        sites.append(
            (
                *min(cells),
                len(cells),
                len(lats),
                aircraft_count,
                sum(lats) / len(lats),
                sum(lons) / len(lons),
            )
        )
    return [site for site in sites if site[4] >= 2]


def test_airfields_match_flood_fill(spark, sample_dir):
    sql = f"SELECT icao24, latitude, longitude FROM state_history WHERE on_ground AND {common_sql.HAS_VALID_COORDINATES}"
    assert_same_rows(
        movement.discover_airfields(spark, sample_dir),
        flood_fill_sites(fetch_sql_rows(sample_dir, sql)),
    )


def test_detects_irregularly_shaped_airfields(spark):
    rng = random.Random(6)
    grid_lines = [step / 64 for step in range(-15, 15)]
    points = [
        (
            rng.choice(["a", "b", "", None]),
            rng.choice(grid_lines),
            rng.choice(grid_lines),
        )
        for _ in range(430)
    ]
    antimeridian = [("a", 10.0, 180.0), ("b", 10.0, -180.0)]
    excluded = [report("a", 1, lat, 0.0, on_ground=True) for lat in (NAN, 91.0)] + [
        report("b", 1, 0.0, 0.0)
    ]
    history_df = make_history_df(
        spark,
        [
            report(a, None, lat, lon, on_ground=True)
            for a, lat, lon in points + antimeridian
        ]
        + excluded,
    )
    assert_same_rows(
        network.detect_airfields(history_df), flood_fill_sites(points + antimeridian)
    )


def test_find_roots_handles_long_parent_chain(spark):
    chain = spark.range(20_000).select(
        col("id").alias("node"), greatest(col("id") - 1, lit(0)).alias("parent")
    )
    assert collect_sorted_rows(graph.find_roots(chain).groupBy("root").count()) == [
        (0, 20_000)
    ]

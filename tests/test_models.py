"""Evaluate the ML jobs on held-out data or on flights with known ground truth."""

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_history_df,
    report,
    collect_sorted_rows,
    fetch_sql_rows,
)
from wakeline.functions.geo import KM_PER_DEGREE
from wakeline.models import (
    altitude,
    category,
    corridors,
    forecast,
    motion,
    regimes,
    shared_address,
    unusual,
)
from wakeline.models.learning import is_held_out
from wakeline.plans import common_sql
from wakeline.sources import tables


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return tables.history(spark, sample_dir)


def corrupt_holdout_column(history_df, column: str, value):
    """Return the history with `column` set to `value` for the held-out aircraft."""
    return history_df.withColumn(
        column, when(is_held_out(), value).otherwise(col(column))
    )


def test_category_model_beats_majority_baseline_without_label_leakage(
    history, tmp_path
):
    result = category.predict_categories(history, str(tmp_path))
    rows = collect_sorted_rows(result.predictions)
    ((majority_label, _),) = Counter(
        label for _, held_out, label, _ in rows if label and not held_out
    ).most_common(1)
    holdout_pairs = [
        (label, predicted)
        for _, held_out, label, predicted in rows
        if label and held_out
    ]
    error_count = sum(label != predicted for label, predicted in holdout_pairs)
    assert error_count <= 0.5 * sum(
        label != majority_label for label, _ in holdout_pairs
    )
    assert result.report["accuracy"] == pytest.approx(
        1 - error_count / len(holdout_pairs)
    )
    assert json.loads(next(tmp_path.glob("report/*.json")).read_text()) == result.report
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 3

    masked_result = category.predict_categories(
        corrupt_holdout_column(history, "category", 77), str(tmp_path / "blind")
    )
    assert collect_sorted_rows(
        masked_result.predictions, "icao24", "predicted"
    ) == collect_sorted_rows(result.predictions, "icao24", "predicted")


@pytest.mark.parametrize("taught, predicted", [(9, 9), (1, None)])
def test_category_model_retains_aircraft_with_missing_features_or_labels(
    spark, tmp_path, taught, predicted
):
    rows = [
        report("AA", 1, category=taught),
        report("aa", 1, velocity=NAN),
        {"icao24": "b1", "category": 4},
    ]
    result = category.predict_categories(make_history_df(spark, rows), str(tmp_path))
    assert collect_sorted_rows(result.predictions, "icao24", "predicted") == [
        ("aa", predicted),
        ("b1", predicted),
    ]


def test_altitude_model_beats_barometric_baseline_without_label_leakage(
    history, sample_dir, tmp_path
):
    predictions_df = altitude.estimate_geo_altitudes(history, str(tmp_path)).predictions
    sql = f"""SELECT icao24, last_contact, baro_altitude, {common_sql.finite_or_null("geo_altitude")} AS geo
        FROM {common_sql.CONTACTS} WHERE isfinite(baro_altitude)
        QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY baro_altitude DESC, geo DESC) = 1"""
    assert_same_rows(
        predictions_df.drop("held_out", "estimate"), fetch_sql_rows(sample_dir, sql)
    )

    holdout_df = predictions_df.filter("held_out AND geo_altitude IS NOT NULL")
    baro, geo, estimate = np.array(
        collect_sorted_rows(holdout_df, "baro_altitude", "geo_altitude", "estimate")
    ).T
    assert np.median(abs(geo - estimate)) <= 0.3 * np.median(abs(geo - baro))

    masked_predictions_df = altitude.estimate_geo_altitudes(
        corrupt_holdout_column(history, "geo_altitude", 5.0), str(tmp_path / "blind")
    ).predictions
    columns = ("icao24", "last_contact", "estimate")
    assert_same_rows(
        masked_predictions_df.select(*columns),
        collect_sorted_rows(predictions_df, *columns),
        tolerance=1e-7,
    )


def test_altitude_model_falls_back_to_baro_altitude_without_training_data(
    spark, tmp_path
):
    rows = [
        report("aa", 1, baro_altitude=5.0, geo_altitude=INF),
        report("a1", 1, baro_altitude=7.0, geo_altitude=9.0),
    ]
    predictions_df = altitude.estimate_geo_altitudes(
        make_history_df(spark, rows), str(tmp_path)
    ).predictions
    assert collect_sorted_rows(predictions_df, "estimate") == [(5.0,), (7.0,)]


def test_position_model_beats_stationary_baseline(history, sample_dir, tmp_path):
    result = motion.predict_next_positions(history, str(tmp_path))
    sql = f"""SELECT icao24, time_position, lead(time_position) OVER w AS next_time, lead(lat) OVER w, lead(lon) OVER w
        FROM {common_sql.points("icao24 SIMILAR TO '.*[1-4]'")} {common_sql.BY_POSITION_TIME}
        QUALIFY next_time - time_position BETWEEN 30 AND 120"""
    assert_same_rows(
        result.predictions.drop("predicted_lat", "predicted_lon"),
        fetch_sql_rows(sample_dir, sql),
    )
    assert (
        result.report["median_error_km"]
        <= 0.05 * result.report["baseline_median_error_km"]
    )

    lat, lon, predicted_lat, predicted_lon = np.array(
        [row[3:] for row in collect_sorted_rows(result.predictions)]
    ).T
    assert (abs(predicted_lat) <= 90).all() and (abs(predicted_lon) <= 180).all()
    assert (
        np.median(np.hypot(lat - predicted_lat, lon - predicted_lon)) * KM_PER_DEGREE
        < 0.5
    )


def test_position_model_handles_antimeridian_and_missing_velocity(spark, tmp_path):
    eastward = {"velocity": KM_PER_DEGREE * 100 / 60, "true_track": 90.0}
    rows = [
        report("a1", 0, 0.0, 179.95, **eastward),
        report("b2", 0, 5.0, 5.0),
        report("a1", 60),
        report("b2", 60),
    ]
    predictions_df = motion.predict_next_positions(
        make_history_df(spark, rows), str(tmp_path)
    ).predictions
    assert_same_rows(
        predictions_df.select("predicted_lat", "predicted_lon"),
        [(0.0, -179.95), (5.0, 5.0)],
    )


def test_regime_clustering_converges(history, sample_dir, tmp_path):
    regime_rows = collect_sorted_rows(regimes.learn_regimes(history, str(tmp_path)))
    sql = f"""SELECT baro_altitude, velocity, vertical_rate FROM state_history WHERE {common_sql.AIRBORNE}
        AND baro_altitude BETWEEN -500 AND 20000 AND velocity BETWEEN 0 AND 400 AND abs(vertical_rate) <= 50"""
    feature_scales = [1000, 25, 3]
    points = np.array(fetch_sql_rows(sample_dir, sql)) / feature_scales
    centroids = np.array([row[1:4] for row in regime_rows]) / feature_scales
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    cluster_masks = [squared_distances.argmin(axis=1) == i for i in range(6)]

    assert centroids.tolist() == sorted(centroids.tolist())
    expected = [
        (i + 1, int(mask.sum()), float(squared_distances[mask, i].sum()))
        for i, mask in enumerate(cluster_masks)
    ]
    assert_same_rows([(row[0], *row[4:]) for row in regime_rows], expected)
    inertia = squared_distances.min(axis=1).sum()
    assert inertia <= points.var(axis=0).sum() * len(points) / 3
    assert (
        sum(points[mask].var(axis=0).sum() * mask.sum() for mask in cluster_masks)
        >= 0.99 * inertia
    )


def test_regime_count_does_not_exceed_distinct_reports(spark, tmp_path):
    rows = [
        report("a", 1, baro_altitude=0.1 * step, velocity=0.1, vertical_rate=0.0)
        for step in (1, 1, 1, 2, 3)
    ]
    regimes_df = regimes.learn_regimes(make_history_df(spark, rows), str(tmp_path))
    assert_same_rows(
        regimes_df.select("regime", "altitude", "reports"),
        [(1, 0.1, 3), (2, 0.2, 1), (3, 0.3, 1)],
    )


def test_forecast_beats_previous_day_baseline_without_data_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    history_df = tables.history(spark, data_dir)
    boxes_df = tables.boxes(spark, data_dir)
    rows = collect_sorted_rows(
        forecast.forecast_last_day(history_df, boxes_df, str(tmp_path)).predictions
    )
    sql = f"""SELECT box_id, epoch_us(ingest_ts) // 3600000000 * 3600, count(DISTINCT icao24)
        FROM state_history JOIN {common_sql.FINITE_BOXES} ON {common_sql.inside()} WHERE icao24 <> '' GROUP BY ALL"""
    traffic = Counter({row[:2]: row[2] for row in fetch_sql_rows(data_dir, sql)})

    assert len(rows) == 24 * len(
        fetch_sql_rows(data_dir, f"SELECT * FROM {common_sql.FINITE_BOXES}")
    )
    assert all(
        actual == traffic[box, hour] and 0 <= predicted < INF
        for box, hour, actual, predicted in rows
    )
    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
    assert squared_error <= 0.8 * sum(
        (actual - traffic[box, hour - 86400]) ** 2 for box, hour, actual, _ in rows
    )

    is_last_day = (
        col("ingest_ts").cast("date")
        == history_df.agg(F.max("ingest_ts").cast("date")).scalar()
    )
    masked_history_df = history_df.withColumn(
        "icao24", when(~is_last_day, col("icao24"))
    )
    masked_predictions_df = forecast.forecast_last_day(
        masked_history_df, boxes_df, str(tmp_path / "blind")
    ).predictions
    assert_same_rows(
        masked_predictions_df.drop("actual"),
        [(box, hour, predicted) for box, hour, _, predicted in rows],
        tolerance=1e-7,
    )


def test_forecast_fits_on_three_days_of_history(spark, history, sample_dir, tmp_path):
    recent_df = history.filter("ingest_ts >= TIMESTAMP_NTZ '2025-03-07 00:00:00'")
    forecast.forecast_last_day(
        recent_df, tables.boxes(spark, sample_dir), str(tmp_path)
    )
    assert (
        PipelineModel.load(str(tmp_path / "model"))
        .stages[-1]
        .coefficients.numNonzeros()
        > 0
    )


def make_flight_reports(
    address, start_time, route, speed=200.0, height=9000.0, **fields
) -> list[dict]:
    """Generate one report per minute along straight legs between waypoints near the equator."""
    rows, time = [], start_time
    for (lat, lon), (to_lat, to_lon) in zip(route, route[1:]):
        delta_lat, delta_lon = to_lat - lat, to_lon - lon
        minutes = round(
            math.hypot(delta_lat, delta_lon) * KM_PER_DEGREE * 1000 / speed / 60
        )
        state = {
            "velocity": speed,
            "true_track": math.degrees(math.atan2(delta_lon, delta_lat)) % 360,
            "baro_altitude": height,
        }
        for minute in range(minutes):
            position = (
                lat + delta_lat * minute / minutes,
                (lon + delta_lon * minute / minutes + 180) % 360 - 180,
            )
            rows.append(report(address, time, *position, **state, **fields))
            time += 60
    return rows


def test_separates_tracks_despite_crossings_missing_callsigns_and_gaps(spark):
    tracks = [
        make_flight_reports("000000", 0, [(0, -1), (0, 1)], height=9000.0),
        make_flight_reports("000000", 0, [(-1, 0.001), (1, 0.001)], height=9300.0),
        make_flight_reports(
            "000000", 7, [(0, 179), (0, 181)], height=5000.0, callsign="SAME"
        ),
        make_flight_reports(
            "000000", 20, [(2, 50), (3, 52)], height=7000.0, callsign="SAME"
        ),
    ]
    del tracks[3][5:8]
    track_with_outlier = make_flight_reports("abcdef", 0, [(0, 10), (0, 14)])
    track_with_outlier[9]["latitude"] = 40.0
    history_df = make_history_df(
        spark,
        [row for track in tracks for row in track] * 2
        + track_with_outlier
        + [report("000000", 5, NAN)],
    )

    separated_df = shared_address.separate_tracks(history_df)
    point_counts = Counter(
        collect_sorted_rows(separated_df, "track_id", "baro_altitude")
    )
    assert sorted(
        (baro_altitude, count) for (_, baro_altitude), count in point_counts.items()
    ) == sorted((track[0]["baro_altitude"], len(track)) for track in tracks)
    assert len({track_id for track_id, _ in point_counts}) == 4


def test_shared_address_detection_flags_jumps_and_conflicting_positions_but_not_outliers(
    spark,
):
    route = [(0, 0), (0, 3)]
    distant_route = [(1, 50), (1, 53)]
    rows = make_flight_reports("leaping", 0, route) + make_flight_reports(
        "leaping", 30, distant_route
    )
    rows += make_flight_reports("twice", 0, route) + make_flight_reports(
        "twice", 0, distant_route
    )
    rows += make_flight_reports("glitchy", 0, route) + [
        report("glitchy", 90),
        report("glitchy", None),
        report(None, 1),
    ]
    assert collect_sorted_rows(
        shared_address.find_shared_addresses(make_history_df(spark, rows)), "icao24"
    ) == [("leaping",), ("twice",)]


def test_separate_tracks_recovers_aircraft_merged_under_one_address(history):
    subset_df = history.filter(col("icao24").rlike("^[1-9a-f]"))
    address_by_point = {
        row[1:]: row[0]
        for row in collect_sorted_rows(
            subset_df, "icao24", "time_position", "latitude", "longitude"
        )
    }
    separated_df = shared_address.separate_tracks(
        subset_df.withColumn("icao24", lit("shared"))
    )
    address_counts_by_track = defaultdict(Counter)
    for track_id, *point in collect_sorted_rows(
        separated_df, "track_id", "time_position", "lat", "lon"
    ):
        address_counts_by_track[track_id][address_by_point[tuple(point)]] += 1
    total_points = sum(counts.total() for counts in address_counts_by_track.values())
    assert (
        sum(max(counts.values()) for counts in address_counts_by_track.values())
        >= 0.99 * total_points
    )
    assert (
        sum(
            counts.total()
            for counts in address_counts_by_track.values()
            if counts.total() >= 10
        )
        >= 0.9 * total_points
    )


@pytest.fixture(scope="module")
def flights_in_corridors(spark):
    rng = random.Random(8)

    def make_corridor_reports(prefix, flight_count, route):
        jittered_routes = (
            [(lat + rng.gauss(0, 0.04), lon + rng.gauss(0, 0.04)) for lat, lon in route]
            for _ in range(flight_count)
        )
        flights = (
            make_flight_reports(f"{prefix}{i}", 21000, waypoints, rng.uniform(195, 205))
            for i, waypoints in enumerate(jittered_routes)
        )
        return [row for rows in flights for row in rows]

    direct_route = [(0, 178), (0, 182)]
    rows = make_corridor_reports("east", 14, direct_route) + make_corridor_reports(
        "west", 10, direct_route[::-1]
    )
    rows += make_corridor_reports("bent", 9, [(0, 178), (2, 180), (0, 182)])
    rows += make_flight_reports(
        "slow", 0, direct_route, speed=90.0
    ) + make_flight_reports("low", 0, direct_route, height=1500.0)
    rows += make_flight_reports("loop", 0, [(0, 10), (0, 12), (0.5, 12), (0.2, 10.2)])
    rows += make_flight_reports("half", 0, [(0.05, 180), (0.05, 181.9)])
    rows += make_flight_reports("shared", 0, direct_route) + make_flight_reports(
        "shared", 30, direct_route[::-1]
    )
    rows[5]["latitude"] = 50.0
    rows += [report("brief", 1), report("east0", 21030, NAN), report(None, 1)]
    return corridors.assign_corridors(make_history_df(spark, rows))


def test_corridors_cluster_flights_by_shape_and_direction(flights_in_corridors):
    summaries = (
        corridors.summarise_corridors(flights_in_corridors).orderBy("rank").collect()
    )
    assert [(row.flights, row.partial_flights) for row in summaries] == [
        (18, 1),
        (11, 0),
        (9, 0),
        (2, 0),
    ]
    noise_df = flights_in_corridors.filter("corridor_id IS NULL")
    assert summaries[-1].corridor_id is None and collect_sorted_rows(
        noise_df, "icao24"
    ) == [("brief",), ("loop",)]
    assert collect_sorted_rows(flights_in_corridors.filter("is_partial"), "icao24") == [
        ("half",)
    ]
    busiest = summaries[0]
    assert busiest.spread_km < 10 and busiest.lats == pytest.approx(
        [0] * corridors.WAYPOINTS, abs=0.05
    )
    assert [lon % 360 for lon in busiest.lons] == pytest.approx(
        np.linspace(178, 182, corridors.WAYPOINTS), abs=0.15
    )


def test_injected_anomalies_rank_first_with_expected_reasons(flights_in_corridors):
    ranked = collect_sorted_rows(
        unusual.rank_by_anomaly_score(flights_in_corridors), "rank", "icao24", "reason"
    )
    assert [row[0] for row in ranked] == list(range(1, 41))
    assert {row[1:] for row in ranked[:3]} == {
        ("slow", "speed"),
        ("low", "altitude"),
        ("loop", "path"),
    }


def test_assign_corridors_retains_airborne_points_and_assigns_most_flights(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    flights_df = corridors.assign_corridors(tables.history(spark, data_dir)).filter(
        "icao24 = track_id"
    )
    total_points, assigned_fraction = flights_df.selectExpr(
        "sum(points)", "count(corridor_id) / count(*)"
    ).first()
    sql = f"SELECT count(*) FROM {common_sql.points(f"{common_sql.AIRBORNE} AND icao24 <> '000000'")}"
    # Only position outliers are dropped.
    assert total_points == pytest.approx(fetch_sql_rows(data_dir, sql)[0][0], rel=0.01)
    assert assigned_fraction > 0.5, assigned_fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, size

from wakeline.functions.geo import EARTH_RADIUS_KM
from wakeline.operators.joins import SphericalGrid, join_grid_neighbours

# (latitude, longitude, longitude spread) for both poles, the antimeridian, the origin and a mid-latitude location.
SAMPLE_REGIONS = [
    (90, 0, 180),
    (-90, 0, 180),
    (89.5, 180, 20),
    (0, 0, 0.2),
    (-60, 180, 0.4),
    (47, 8, 0.3),
]


def generate_points() -> np.ndarray:
    rng = np.random.default_rng(0)
    points = [(90, 0), (90, 135), (-90, 7), (10, 180), (10, -180)]
    for lat, lon, lon_spread in SAMPLE_REGIONS:
        lats = rng.uniform(max(lat - 0.2, -90), min(lat + 0.2, 90), 80)
        points += zip(
            lats,
            (rng.uniform(lon - lon_spread, lon + lon_spread, 80) + 180) % 360 - 180,
        )
    return np.array(points, dtype=float)


def pairwise_distances_km(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points).T
    unit_vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(
            np.minimum(
                np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2) / 2, 1
            )
        )
    )


@pytest.mark.parametrize("km", [0, 5, 60, 6000])
def test_grid_join_returns_each_pair_within_radius_exactly_once(spark, km):
    points = generate_points()
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    points_df = spark.createDataFrame(rows, "id long, lat double, lon double")
    pairs_df = join_grid_neighbours(
        points_df, points_df, [SphericalGrid(col("lat"), col("lon"), km)]
    )
    pair_ids = (
        pairs_df.select(col("a.id") * len(points) + col("b.id"))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    assert len(pair_ids) == len(set(pair_ids))
    assert set(np.flatnonzero(pairwise_distances_km(points) <= km + 1e-9)) <= set(
        pair_ids
    )


def test_cell_fan_out_is_bounded_at_all_latitudes(spark):
    grid = SphericalGrid(col("id") / 50 - 90, col("id") * 137.508 % 360 - 180, 5)
    cell_count = size(grid.visited())
    avg_cells, max_cells = (
        spark.range(9001).agg(avg(cell_count), F.max(cell_count)).first()
    )
    assert avg_cells < 2.4 and max_cells < 16

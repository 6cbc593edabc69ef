"""Exact nearest-neighbour and close-pair searches, implemented as equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    struct,
    try_subtract,
    when,
)

from wakeline.functions.geo import KM_PER_DEGREE, distance_km
from wakeline.functions.numbers import is_finite
from wakeline.functions.reports import is_airborne, has_valid_coordinates
from wakeline.functions.text import has_text
from wakeline.operators.boxes import filter_finite_boxes, has_ordered_bounds
from wakeline.operators.joins import (
    GridAxis,
    SphericalGrid,
    balanced_join,
    join_grid_neighbours,
)
from wakeline.operators.tracks import get_track_points
from wakeline.session import materialize

# Cell sizes of the nested grids in degrees, coarse to fine. Dividing by a power of two avoids rounding errors.
SEARCH_GRIDS = (8.0, 0.25)
# This cell size splits the map into four quadrants, the initial cells of every search.
_QUADRANT_DEGREES = 256.0


def _cell(lat: str, lon: str, cell_size: float) -> dict[str, Column]:
    return {
        "cell_y": floor(col(lat) / cell_size),
        "cell_x": floor(col(lon) / cell_size),
    }


def _refine_search_cells(
    search_cells: DataFrame, positions: DataFrame, coarse: float, fine: float, k: int
) -> DataFrame:
    """Replace each box's search cells with the subcells that may contain one of its ``k`` nearest aircraft.

    Accumulating cells by centre distance until they contain ``k`` aircraft gives an upper bound
    on the search radius. Cells entirely outside that radius are pruned.
    """
    cell_counts = (
        positions.withColumns(_cell("lat", "lon", fine))
        .groupBy(
            ((col("cell_y") + 0.5) * fine).alias("lat"),
            ((col("cell_x") + 0.5) * fine).alias("lon"),
        )
        .count()
    )
    # The distance from a cell's centre to any point in it is at most half its height plus half its width.
    cell_radius = fine * KM_PER_DEGREE
    box_window = Window.partitionBy("box_id")
    return (
        balanced_join(
            cell_counts.withColumns(_cell("lat", "lon", coarse)),
            search_cells,
            ["cell_y", "cell_x"],
        )
        .withColumn("km", distance_km("centre_lat", "centre_lon", "lat", "lon"))
        .withColumn("enough", F.sum("count").over(box_window.orderBy("km")) >= k)
        .withColumn(
            "reach",
            F.min(when(col("enough"), col("km"))).over(box_window) + cell_radius,
        )
        .filter(isnull("reach") | (col("km") - cell_radius <= col("reach")))
        .withColumns(_cell("lat", "lon", fine))
        .select(*search_cells.columns)
    )


def nearest_to_centres(
    history: DataFrame,
    boxes: DataFrame,
    k: int = 5,
    cell_sizes: Sequence[float] = SEARCH_GRIDS,
) -> DataFrame:
    """Find the ``k`` aircraft whose last positions are nearest to each box's centre, with no distance limit."""
    last_seen = struct("time_position", "last_contact", "latitude", "longitude")
    positions = materialize(
        history.filter(has_text("icao24") & has_valid_coordinates())
        .groupBy("icao24")
        .agg(F.max(last_seen).alias("last_seen"))
        .select(
            "icao24",
            col("last_seen.latitude").alias("lat"),
            col("last_seen.longitude").alias("lon"),
        )
    )
    quadrant_indices = explode(lit([-1, 0]).cast("array<long>"))
    search_cells = (
        filter_finite_boxes(boxes)
        .filter(has_ordered_bounds())
        .select(
            "box_id",
            ((col("lamin") + col("lamax")) / 2).alias("centre_lat"),
            ((col("lomin") + col("lomax")) / 2).alias("centre_lon"),
        )
        .withColumn("cell_y", quadrant_indices)
        .withColumn("cell_x", quadrant_indices)
    )
    for coarse, fine in zip((_QUADRANT_DEGREES, *cell_sizes), cell_sizes):
        search_cells = _refine_search_cells(search_cells, positions, coarse, fine, k)

    distance_rank = row_number().over(
        Window.partitionBy("box_id").orderBy("distance_km", "icao24")
    )
    return (
        balanced_join(
            positions.withColumns(_cell("lat", "lon", cell_sizes[-1])),
            search_cells,
            ["cell_y", "cell_x"],
        )
        .withColumn(
            "distance_km", distance_km("centre_lat", "centre_lon", "lat", "lon")
        )
        .select(
            "box_id",
            distance_rank.alias("nearness"),
            "icao24",
            "lat",
            "lon",
            "distance_km",
        )
        .filter(col("nearness") <= k)
    )


def close_pairs(
    history: DataFrame,
    max_km: float = 5.0,
    max_seconds: int = 10,
    max_metres: float = 300.0,
) -> DataFrame:
    """Find airborne aircraft pairs within ``max_km`` and ``max_seconds``, and under ``max_metres`` apart in altitude.

    Each point is only matched forward in time, so every close pair of points is found exactly once.
    """
    points = materialize(
        get_track_points(
            history.filter(is_airborne() & is_finite("baro_altitude")),
            ["baro_altitude"],
        )
    )
    # Wide altitude bands limit replication while still separating cruising traffic from airfield traffic.
    altitude_axis = GridAxis(col("baro_altitude"), max_metres, max_metres, spans=5)
    axes = [
        SphericalGrid(col("lat"), col("lon"), max_km),
        GridAxis(col("time_position"), 0, max_seconds),
        altitude_axis,
    ]

    a, b = col("a"), col("b")
    time_diff = try_subtract(b["time_position"], a["time_position"])
    is_later = (time_diff > 0) | ((time_diff == 0) & (a["icao24"] < b["icao24"]))
    return (
        join_grid_neighbours(points, points, axes)
        .filter(
            is_later
            & (time_diff <= max_seconds)
            & (F.abs(a["baro_altitude"] - b["baro_altitude"]) < max_metres)
        )
        .withColumn("km", distance_km("a.lat", "a.lon", "b.lat", "b.lon"))
        .filter((a["icao24"] != b["icao24"]) & (col("km") <= max_km))
        .withColumns(
            {
                "icao24_a": least("a.icao24", "b.icao24"),
                "icao24_b": greatest("a.icao24", "b.icao24"),
            }
        )
        .groupBy("icao24_a", "icao24_b")
        .agg(
            count("*").alias("close_pairs"),
            F.min("a.time_position").alias("first_at"),
            F.max("b.time_position").alias("last_at"),
            F.min("km").alias("min_distance_km"),
        )
    )

"""Track simplification with the Douglas-Peucker algorithm in the longitude-latitude plane."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from wakeline.operators.joins import balanced_join
from wakeline.operators.sequences import (
    CHUNK,
    MergeableAggregate,
    map_groups,
    with_running_totals,
    with_neighbours,
)
from wakeline.operators.tracks import MAX_TRACK_GAP, get_track_points
from wakeline.session import materialize, materialize_with_metrics

# Maximum number of points from one track that a task processes at once (a few tens of megabytes).
MAX_SEGMENT_POINTS = 500_000

_SEGMENT_KEY = ("icao24", "piece_start")
_OUTPUT_SCHEMA = (
    "icao24 string, time_position long, track_start long, lat double, lon double"
)
_OUTPUT_COLUMNS = ["icao24", "time_position", "track_start", "lat", "lon"]


def _distances_to_segment(
    x: np.ndarray,
    y: np.ndarray,
    interior: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Return the distance from each ``interior`` point to the segment between its ``first`` and ``last`` points."""
    dx = x[last] - x[first]
    dy = y[last] - y[first]
    px = x[interior] - x[first]
    py = y[interior] - y[first]
    squared_length = dx * dx + dy * dy
    projection = np.clip(
        (px * dx + py * dy) / np.where(squared_length > 0, squared_length, 1.0),
        0.0,
        1.0,
    )
    return np.sqrt((px - projection * dx) ** 2 + (py - projection * dy) ** 2)


def _distance_to_segment_column() -> Column:
    """Return the Column equivalent of :func:`_distances_to_segment`, for rows with ``first`` and ``last`` structs."""
    dx, dy = (col(f"last.{axis}") - col(f"first.{axis}") for axis in ("lon", "lat"))
    px, py = (col(axis) - col(f"first.{axis}") for axis in ("lon", "lat"))
    projection = least(
        greatest(try_divide(px * dx + py * dy, dx * dx + dy * dy), lit(0.0)), lit(1.0)
    )
    return sqrt(
        (px - projection * dx) * (px - projection * dx)
        + (py - projection * dy) * (py - projection * dy)
    )


def _simplify_segments(
    points: pd.DataFrame, starts: np.ndarray, tolerance: float
) -> pd.DataFrame:
    """Simplify a batch of segments, splitting every unfinished segment at its farthest point on each iteration."""
    x = points["lon"].to_numpy()
    y = points["lat"].to_numpy()
    first = starts
    last = np.append(starts[1:], len(points)) - 1
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        offsets = np.cumsum(sizes) - sizes
        interior = np.arange(len(segment_ids)) + (first + 1 - offsets)[segment_ids]
        distances = _distances_to_segment(
            x, y, interior, first[segment_ids], last[segment_ids]
        )
        max_distances = np.maximum.reduceat(distances, offsets)
        farthest = np.minimum.reduceat(
            np.where(distances == max_distances[segment_ids], interior, len(points)),
            offsets,
        )
        split_mask = max_distances > tolerance
        keep_mask[farthest[split_mask]] = True
        first = np.append(first[split_mask], farthest[split_mask])
        last = np.append(farthest[split_mask], last[split_mask])
    return points.loc[keep_mask & ~points["is_copy"].to_numpy(), _OUTPUT_COLUMNS]


def _split_at_farthest(
    points: DataFrame, segments: DataFrame, tolerance: float
) -> DataFrame:
    """Run one Douglas-Peucker iteration on ``segments`` using aggregations, so no task holds an entire segment.

    The farthest point starts the second new segment and is copied to end the first. If it is within
    ``tolerance``, only the segment's endpoints are kept.
    """
    time = col("time_position")
    exceeds_tolerance = -col("farthest.closeness") > tolerance
    split_points = (
        balanced_join(points, segments, _SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.min(
                struct((-_distance_to_segment_column()).alias("closeness"), time)
            ).alias("farthest"),
            F.max(time).alias("end"),
        )
        .select(
            *_SEGMENT_KEY,
            "end",
            when(exceeds_tolerance, col("farthest.time_position")).alias("cut"),
        )
    )
    split_time = col("cut")
    start_time = col("piece_start")
    is_dropped = split_time.isNull() & (time > start_time) & (time < col("end"))
    new_starts = (
        when(time == split_time, array(start_time, split_time))
        .when(time > split_time, array(split_time))
        .when(~is_dropped.eqNullSafe(True), array(start_time))
    )
    return (
        balanced_join(points, split_points, _SEGMENT_KEY, "left")
        .withColumn("piece_start", explode(new_starts))
        .withColumn(
            "is_copy",
            col("is_copy") | (time.eqNullSafe(split_time) & (time > start_time)),
        )
        .select(*points.columns)
    )


def _split_long_tracks(
    points: DataFrame, tolerance: float, max_points: int
) -> DataFrame:
    point = struct("time_position", "lat", "lon")
    while True:
        segment_stats = points.groupBy(*_SEGMENT_KEY).agg(
            count("*").alias("size"),
            F.min(point).alias("first"),
            F.max(point).alias("last"),
        )
        oversized, metrics = materialize_with_metrics(
            segment_stats.where(col("size") > max(max_points, 2)), pieces=count("*")
        )
        if not metrics["pieces"]:
            return points
        points = materialize(_split_at_farthest(points, oversized, tolerance))


def simplify(
    history: DataFrame,
    tolerance: float = 0.01,
    max_jump: float = 3.0,
    max_points: int = MAX_SEGMENT_POINTS,
) -> DataFrame:
    """Return the points needed to approximate each track to within ``tolerance`` degrees.

    A long reporting gap or a position jump of over ``max_jump`` degrees starts a new track. Tracks longer than
    ``max_points`` are first split where the algorithm itself would split them, so the limit does not affect the result.
    """
    time = col("time_position")
    jump_degrees = greatest(
        *(F.abs(col(axis) - col("previous")[axis]) for axis in ("lat", "lon"))
    )
    is_track_start = isnull("previous") | (jump_degrees > max_jump)
    neighbours = with_neighbours(
        get_track_points(history), ["icao24"], "time_position", within=MAX_TRACK_GAP
    )
    marked = neighbours.select(
        "icao24",
        time,
        "lat",
        "lon",
        CHUNK,
        when(is_track_start, time).alias("track_start"),
    )
    tracks = with_running_totals(
        marked,
        ["icao24"],
        ["time_position"],
        CHUNK,
        track_start=MergeableAggregate(F.max, "track_start"),
    )

    points, metrics = materialize_with_metrics(
        tracks.withColumns({"piece_start": col("track_start"), "is_copy": lit(False)}),
        longest_seconds=F.max(time - col("track_start")),
    )
    if (metrics["longest_seconds"] or 0) >= max_points:
        points = _split_long_tracks(points, tolerance, max_points)

    ordered = points.withColumn(
        "starts_piece",
        row_number().over(Window.partitionBy(*_SEGMENT_KEY).orderBy(time)) == 1,
    )
    return map_groups(
        ordered,
        "starts_piece",
        lambda segments, starts: _simplify_segments(segments, starts, tolerance),
        _OUTPUT_SCHEMA,
    )

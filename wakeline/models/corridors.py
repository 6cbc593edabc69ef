"""Detect common flight corridors using density-based clustering of flight paths."""

import inspect

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    asc,
    avg,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.functions.geo import from_cartesian
from wakeline.functions.numbers import clamp
from wakeline.models.shared_address import with_track_ids
from wakeline.operators.graph import find_roots
from wakeline.operators.joins import (
    GridAxis,
    balanced_join,
    join_grid_neighbours,
    prepare_join,
)
from wakeline.operators.sequences import number_rows
from wakeline.operators.shapes import (
    FLIGHT_KEY,
    WAYPOINTS,
    build_flight_shapes,
    mean_path,
    path_distance,
    waypoint_distance,
)
from wakeline.session import materialize, get_shuffle_partitions

MIN_CORRIDOR_FLIGHTS = 3
# Flights below either threshold are too short to seed a corridor, but can still be matched to one.
_FOUNDER_POINTS, _FOUNDER_KM = 5, 10.0
# Partial match thresholds: maximum offset from the corridor, and minimum progress along it as a fraction of distance.
_ALONG_KM, _ONWARD_SHARE = 25.0, 0.8
# Search radius around each corridor sample point. Covers a matching track even midway between two samples.
_REACH_KM = 1.12 * _ALONG_KM
_FLIGHTS_PER_TILE, _PAIRS_PER_STEP = 512, 1 << 15
_TILE = ("cell", "tile")
_PATH = pa.list_(pa.struct(dict.fromkeys("xyz", pa.float64())))
_MATCH = pa.schema(
    {
        "track_id": pa.string(),
        "start_time": pa.int64(),
        "corridor_id": pa.string(),
        "typical": _PATH,
        "off": "double",
    }
)

_RADIUS_SHARE = 0.12
_RADIUS_RANGE_KM = (5.0, 120.0)
# Endpoint tolerance, in clustering radii. It is looser because tracks often start or end mid-flight.
_END_RADII = 1.5
_START = 0
_MIDDLE = WAYPOINTS // 2
_END = WAYPOINTS - 1


def _radius_km(length_class: str = "length_class") -> Column:
    """Return the clustering radius: a fraction of the path length, clamped to ``_RADIUS_RANGE_KM``."""
    return clamp(F.pow(2, length_class) * _RADIUS_SHARE, *_RADIUS_RANGE_KM)


def _scale_by_radius(*waypoints: int) -> list[Column]:
    radius = _radius_km()
    return [col("path")[index][axis] / radius for index in waypoints for axis in "xyz"]


def _assign_parent_bundles(bundles: DataFrame) -> DataFrame:
    """Assign each bundle a ``parent``: the largest bundle, possibly itself, with a nearby path and endpoints.

    ``node`` increases with flight count, so a max aggregation finds the parent without sorting the candidate pairs.
    """
    length_class = col("length_class")
    probes = bundles.withColumn(
        "length_class", explode(sequence(length_class - 1, length_class + 1))
    )
    axes = [
        GridAxis(coordinate, _END_RADII, _END_RADII)
        for coordinate in _scale_by_radius(_START, _END)
    ]
    endpoint_gap = greatest(
        *(
            waypoint_distance(col("a.path")[end], col("b.path")[end])
            for end in (_START, _END)
        )
    )
    radius = _radius_km("b.length_class")
    return (
        join_grid_neighbours(probes, bundles, axes, ["length_class"])
        .where((col("b.node") >= col("a.node")) & (endpoint_gap <= _END_RADII * radius))
        .where(path_distance("a.path", "b.path") <= radius)
        .groupBy("a.node")
        .agg(F.max("b.node").alias("parent"))
    )


def _cluster_flights(shapes: DataFrame) -> DataFrame:
    """Add each flight's cluster as ``corridor_id``, regardless of cluster size. Flights that are too short get null.

    Flights whose start, middle and end share grid cells are pre-aggregated into bundles, so the remaining work scales
    with the number of distinct shapes rather than the number of flights. Each bundle is linked to its largest
    neighbour, and the links are followed to a root. The cluster ID is the key of one of its flights.
    """
    has_shape = (col("points") >= _FOUNDER_POINTS) & (col("distance_km") >= _FOUNDER_KM)
    signature = array(
        "length_class", *map(floor, _scale_by_radius(_START, _MIDDLE, _END))
    )
    shapes = shapes.withColumn(
        "length_class", F.round(log2(greatest("distance_km", lit(1)))).cast("long")
    )
    shapes = materialize(shapes.withColumn("signature", when(has_shape, signature)))
    name = F.min(concat_ws("/", *FLIGHT_KEY)).alias("name")
    grouped = shapes.where(has_shape).groupBy("signature", "length_class")
    bundles = grouped.agg(name, count("*").alias("flights"), mean_path().alias("path"))
    bundles = number_rows(bundles, ["flights", "name"], "node")
    roots = find_roots(
        _assign_parent_bundles(bundles.select("node", "length_class", "path"))
    )
    root_labels = bundles.select(
        col("node").alias("root"), col("name").alias("corridor_id")
    )
    corridor_ids = (
        bundles.join(roots, "node")
        .join(root_labels, "root")
        .select("signature", "corridor_id")
    )
    return balanced_join(shapes, corridor_ids, ["signature"], "left").drop("signature")


def _paths_to_array(paths: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length paths to an array of shape (axis, path, waypoint)."""
    waypoints = paths.combine_chunks().flatten()
    return np.stack(
        [
            waypoints.field(axis).to_numpy(zero_copy_only=False).reshape(len(paths), -1)
            for axis in "xyz"
        ]
    )


def _project_onto_polylines(
    lines: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance to its polyline in km, and its projection as a fractional waypoint index."""
    starts = lines[..., :-1]
    segments = np.diff(lines)
    points = points[..., None]
    dot_product = ((points - starts) * segments).sum(axis=0)
    length_sq = (segments * segments).sum(axis=0)
    fraction = np.divide(
        dot_product, length_sq, out=np.zeros_like(dot_product), where=length_sq > 0
    ).clip(0, 1)
    distances = np.sqrt(np.square(points - (starts + fraction * segments)).sum(axis=0))
    pair_idx = np.arange(len(distances))
    segment_idx = distances.argmin(axis=1)
    return (
        distances[pair_idx, segment_idx],
        segment_idx + fraction[pair_idx, segment_idx],
    )


def _find_closest_corridors(flights: pa.Table, corridors: pa.Table) -> pa.Table:
    """Find the closest matching corridor for each flight in a grid cell, evaluating pairs in bounded batches."""
    corridors = corridors.sort_by("corridor_id")
    closest = np.zeros(len(flights), np.int64)
    min_offset = np.full(len(flights), np.inf)
    if len(flights) and len(corridors):
        lines = _paths_to_array(corridors["typical"])
        points = _paths_to_array(flights["marks"])
        leg_km = corridors["leg_km"].to_numpy()
        min_progress_km = _ONWARD_SHARE * flights["distance_km"].to_numpy()
        # Prune most pairs cheaply with an oriented bounding box around each corridor.
        course = lines[..., _END] - lines[..., _START]
        box_axes = np.stack([course, np.cross(course, lines[..., _START], axis=0)])
        box_axes /= np.maximum(np.linalg.norm(box_axes, axis=1, keepdims=True), 1)
        extent = np.einsum("sac,acw->swc", box_axes, lines)
        low = extent.min(axis=1, keepdims=True) - _REACH_KM
        high = extent.max(axis=1, keepdims=True) + _REACH_KM

        batch_size = max(_PAIRS_PER_STEP // len(corridors), 1)
        for start in range(0, len(flights), batch_size):
            batch = slice(start, start + batch_size)
            projected = points[:, batch].T[:, None] @ box_axes
            flight_idx, corridor_idx = np.nonzero(
                ((low <= projected) & (projected <= high)).all(axis=(0, 1))
            )
            candidates = lines[:, corridor_idx]
            offsets, positions = zip(
                *(
                    _project_onto_polylines(
                        candidates, points[:, start + flight_idx, i]
                    )
                    for i in range(3)
                )
            )
            progress_km = (positions[2] - positions[0]) * leg_km[corridor_idx]
            is_match = (np.max(offsets, axis=0) <= _ALONG_KM) & (
                progress_km > min_progress_km[start + flight_idx]
            )
            mean_offset = np.full(projected.shape[2:], np.inf)
            mean_offset[flight_idx, corridor_idx] = np.where(
                is_match, sum(offsets) / 3, np.inf
            )
            closest[batch], min_offset[batch] = mean_offset.argmin(
                axis=1
            ), mean_offset.min(axis=1)
    matched = np.flatnonzero(min_offset < np.inf)
    keys = {name: flights[name].take(matched) for name in FLIGHT_KEY}
    corridor_columns = {
        name: corridors[name].take(closest[matched])
        for name in ("corridor_id", "typical")
    }
    return pa.table({**keys, **corridor_columns, "off": min_offset[matched]}).cast(
        _MATCH
    )


def _get_corridor_cells(corridors: DataFrame, axes: list[GridAxis]) -> DataFrame:
    """Return the grid cells near each corridor, sampling it at every waypoint and at most ``_ALONG_KM`` apart."""
    segments = arrays_zip(
        F.slice("typical", 1, _END).alias("start"),
        F.slice("typical", 2, _END).alias("end"),
    )
    start, end = col("start"), col("end")
    num_intervals = floor(waypoint_distance(start, end) / _ALONG_KM) + 1
    samples = (
        corridors.select("corridor_id", inline(segments))
        .withColumn("post", explode(sequence(lit(0), num_intervals)))
        .withColumns(
            {
                axis: start[axis]
                + (end[axis] - start[axis]) * col("post") / num_intervals
                for axis in "xyz"
            }
        )
    )
    for name, axis in zip("xyz", axes):
        samples = samples.withColumn(name, explode_outer(axis.visited()))
    return samples.select("corridor_id", xxhash64(*"xyz").alias("cell")).distinct()


def _match_partial_flights(flights: DataFrame, corridors: DataFrame) -> DataFrame:
    """Return the closest corridor and its distance ``off`` for each flight that follows part of a corridor.

    Flights are partitioned by the grid cell of their midpoint and cogrouped with all nearby corridors. Candidate pairs
    are evaluated within the task and never materialized. To limit skew, dense cells are salted into tiles, capped at
    the number of shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(flights.sparkSession)
    axes = [GridAxis(col(axis), _REACH_KM, _REACH_KM) for axis in "xyz"]
    key_points = array(
        *(col("path")[index] for index in (_START, _MIDDLE, _END))
    ).alias("marks")
    cell = xxhash64(*(axis.home() for axis in axes)).alias("cell")
    midpoints = flights.withColumns(
        {axis: col("path")[_MIDDLE][axis] for axis in "xyz"}
    )
    probes = midpoints.select(*FLIGHT_KEY, "distance_km", key_points, cell)
    num_tiles = least(ceil(count("*") / _FLIGHTS_PER_TILE), lit(num_partitions)).alias(
        "tiles"
    )
    join_tile_counts = prepare_join(probes.groupBy("cell").agg(num_tiles), ["cell"])
    probes = join_tile_counts(probes, "inner").withColumn(
        "tile", pmod(xxhash64(*FLIGHT_KEY), "tiles")
    )

    leg_lengths = zip_with(
        F.slice("typical", 1, _END), F.slice("typical", 2, _END), waypoint_distance
    )
    with_leg_km = corridors.withColumn(
        "leg_km", aggregate(leg_lengths, lit(0.0), lambda acc, km: acc + km) / _END
    )
    candidates = join_tile_counts(_get_corridor_cells(corridors, axes), "inner").join(
        with_leg_km, "corridor_id"
    )
    candidates = candidates.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )

    # Pickle the UDF by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(inspect.getmodule(_find_closest_corridors))
    probes, candidates = (
        df.drop("tiles").repartition(num_partitions, *_TILE).groupBy(*_TILE)
        for df in (probes, candidates)
    )
    closest = probes.cogroup(candidates).applyInArrow(
        _find_closest_corridors, from_arrow_schema(_MATCH)
    )
    return closest.select(
        *FLIGHT_KEY, struct("off", "corridor_id", "typical").alias("along")
    )


def assign_corridors(history: DataFrame) -> DataFrame:
    """Return every flight with its ``corridor_id``, the corridor's ``typical`` path and the distance ``path_km`` to it.

    Aircraft that share an address are separated first. A corridor is a cluster of at least ``MIN_CORRIDOR_FLIGHTS``
    full paths. Other flights that follow part of a corridor are assigned to it with ``is_partial`` set. The rest are
    treated as noise and have nulls in all three columns.
    """
    flights = materialize(
        _cluster_flights(build_flight_shapes(with_track_ids(history)))
    )
    clusters = flights.groupBy("corridor_id").agg(
        mean_path().alias("typical"), count("corridor_id").alias("size")
    )
    corridors = materialize(
        clusters.where(col("size") >= MIN_CORRIDOR_FLIGHTS).drop("size")
    )
    flights = balanced_join(flights, corridors, ["corridor_id"], "left")
    is_full_match = isnotnull("typical")
    columns = {
        "corridor_id": col("corridor_id"),
        "typical": col("typical"),
        "off": path_distance("path", "typical"),
    }
    return materialize(
        flights.join(
            _match_partial_flights(flights.where(~is_full_match), corridors),
            list(FLIGHT_KEY),
            "left",
        )
        .withColumns(
            {
                name: when(is_full_match, value).otherwise(col("along")[name])
                for name, value in columns.items()
            }
        )
        .withColumn("is_partial", isnotnull("along"))
        .withColumnRenamed("off", "path_km")
        .drop("along")
    )


def summarise_corridors(flights: DataFrame) -> DataFrame:
    """Return each corridor's traffic counts, spread and typical path, ranked by descending flight count.

    Unassigned flights are aggregated into a final row with a null ID and path.
    """
    corridors = flights.groupBy("corridor_id", "typical").agg(
        count("*").alias("flights"),
        count_if("is_partial").alias("partial_flights"),
        count_distinct("track_id").alias("aircraft"),
        avg("distance_km").alias("mean_distance_km"),
        avg("path_km").alias("spread_km"),
    )

    def to_degrees(coordinate: int) -> Column:
        return transform(
            "typical",
            lambda waypoint: from_cartesian(*(waypoint[axis] for axis in "xyz"))[
                coordinate
            ],
        )

    summary = corridors.withColumns(
        {"lats": to_degrees(0), "lons": to_degrees(1)}
    ).drop("typical")
    sort_order = [isnull("corridor_id"), desc("flights"), asc("corridor_id")]
    return number_rows(summary, sort_order, "rank").select("rank", *summary.columns)

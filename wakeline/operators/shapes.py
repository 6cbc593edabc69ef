"""Resample each flight to a ``path``: a fixed number of waypoints, evenly spaced by distance flown.

The distance between two paths is the mean distance between corresponding waypoints, so it depends on
direction but not on speed. Waypoints are Earth-centred x, y and z coordinates in km.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from wakeline.functions.columns import ColumnOrName
from wakeline.functions.geo import to_cartesian_km
from wakeline.functions.reports import is_airborne, known_category, plausible_or_null
from wakeline.operators.joins import balanced_join
from wakeline.operators.sequences import (
    CHUNK,
    CHUNK_SECONDS,
    IS_OWN,
    assign_overlapping_chunks,
)
from wakeline.operators.tracks import (
    MAX_SPEED,
    MAX_TRACK_GAP,
    km_to,
    seconds_to,
    speed_to,
    get_track_points,
)
from wakeline.session import materialize

WAYPOINTS = 9
FLIGHT_KEY = ("track_id", "start_time")

_SEGMENT_KEY = ("track_id", CHUNK, "takeoff")


def waypoint_distance(first: Column, second: Column) -> Column:
    """Return the Euclidean distance between two waypoints."""
    return sqrt(sum(F.pow(first[axis] - second[axis], 2) for axis in "xyz"))


def path_distance(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the mean distance between corresponding waypoints."""
    distances = zip_with(first, second, waypoint_distance)
    return aggregate(distances, lit(0.0), lambda acc, km: acc + km) / WAYPOINTS


def mean_path() -> Column:
    """Return an aggregate expression for the element-wise mean of a group's paths."""
    waypoints = (col("path")[index] for index in range(WAYPOINTS))
    return array(
        *(
            struct(*(avg(waypoint[axis]).alias(axis) for axis in "xyz"))
            for waypoint in waypoints
        )
    )


def _segment_flight_points(reports: DataFrame) -> DataFrame:
    """Split airborne points into segments, one per flight and time chunk, adding each point's ``step`` distance.

    ``takeoff`` is null if the flight began in an earlier chunk, and ``flown`` is the segment's cumulative distance in
    metres. A point that implies an impossible speed to both neighbours is dropped as an outlier. Any other impossible
    step ends the flight, as does a landing or a long reporting gap.
    """
    extra_cols = {
        "altitude": plausible_or_null("baro_altitude"),
        "category": known_category(),
        "address": col("icao24"),
    }
    points = get_track_points(
        reports.withColumns({**extra_cols, "icao24": col("track_id")}),
        [*extra_cols, "on_ground"],
    )
    points = points.withColumnRenamed("icao24", "track_id")
    chunk_window = Window.partitionBy("track_id", CHUNK).orderBy("time_position")
    running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    position = struct("time_position", "lat", "lon")

    def is_too_fast(neighbour: str, expected: bool) -> Column:
        return when(
            seconds_to(neighbour) <= MAX_TRACK_GAP, speed_to(neighbour) > MAX_SPEED
        ).eqNullSafe(expected)

    continues_flight = is_too_fast("previous", False) & is_airborne(
        "previous.on_ground"
    )
    # Integer metres sum without rounding error, so no waypoint can fall between two steps.
    step_metres = (
        when(continues_flight, rint(km_to("previous") * 1000)).otherwise(0).cast("long")
    )
    metres_at_takeoff = F.max(
        when(col("takeoff") == col("time_position"), col("flown"))
    ).over(running_window)
    return (
        assign_overlapping_chunks(
            points,
            "time_position",
            CHUNK_SECONDS,
            back=2 * MAX_TRACK_GAP,
            ahead=MAX_TRACK_GAP,
        )
        .withColumns(
            {
                "previous": lag(position).over(chunk_window),
                "following": lead(position).over(chunk_window),
            }
        )
        .filter(~(is_too_fast("previous", True) & is_too_fast("following", True)))
        .withColumn(
            "previous",
            lag(position.withField("on_ground", col("on_ground"))).over(chunk_window),
        )
        .filter(col(IS_OWN) & is_airborne())
        .withColumns(
            {
                "step": step_metres,
                "takeoff": when(~continues_flight, col("time_position")),
            }
        )
        .withColumns(
            {
                "takeoff": F.max("takeoff").over(running_window),
                "flown": F.sum("step").over(running_window),
            }
        )
        .withColumn("flown", col("flown") - coalesce(metres_at_takeoff, lit(0)))
        .withColumn("previous", struct("previous.lat", "previous.lon"))
        .drop("following", "on_ground", IS_OWN)
    )


def _summarise_flight_segments(points: DataFrame) -> DataFrame:
    """Return one row per segment with flight-level metrics and ``flown_before``, the metres in earlier segments."""
    segments = points.groupBy(*_SEGMENT_KEY).agg(
        F.max("time_position").alias("end_time"),
        count("*").alias("points"),
        F.sum("altitude").alias("altitudes"),
        count("altitude").alias("readings"),
        F.max("category").alias("category"),
        F.sum("step").alias("metres"),
    )
    flight_window = Window.partitionBy(*FLIGHT_KEY)
    start_time = F.max("takeoff").over(
        Window.partitionBy("track_id").orderBy(CHUNK, "takeoff")
    )
    return segments.withColumn("start_time", start_time).select(
        *_SEGMENT_KEY,
        "start_time",
        *(
            F.max(name).over(flight_window).alias(name)
            for name in ("end_time", "category")
        ),
        *(F.sum(name).over(flight_window).alias(name) for name in ("points", "metres")),
        try_divide(
            F.sum("altitudes").over(flight_window),
            F.sum("readings").over(flight_window),
        ).alias("altitude"),
        (F.sum("metres").over(flight_window.orderBy(CHUNK)) - col("metres")).alias(
            "flown_before"
        ),
    )


def build_flight_shapes(reports: DataFrame) -> DataFrame:
    """Return one row per flight, regardless of length, with its metrics and ``path``.

    ``track_id`` identifies the aircraft that sent each report. All waypoints of a stationary flight are identical.
    """
    points = materialize(_segment_flight_points(reports))

    def to_waypoint_index(metres_flown: Column, default: int) -> Column:
        return coalesce(
            try_divide(
                (col("flown_before") + metres_flown) * (WAYPOINTS - 1), "metres"
            ),
            lit(default),
        )

    step_start = to_waypoint_index(col("flown") - col("step"), 0)
    step_end = to_waypoint_index(col("flown"), WAYPOINTS - 1)
    is_moving = col("step") > 0
    remaining_fraction = (step_end - col("index")) / (step_end - step_start)
    endpoints = zip(
        "xyz",
        to_cartesian_km("previous.lat", "previous.lon"),
        to_cartesian_km("lat", "lon"),
    )
    waypoints = (
        balanced_join(
            points.drop("altitude", "category"),
            _summarise_flight_segments(points),
            _SEGMENT_KEY,
        )
        .filter(
            is_moving
            | ((col("metres") == 0) & (col("time_position") == col("start_time")))
        )
        .filter(ceil(step_start) <= floor(step_end))
        .withColumn("index", explode(sequence(ceil(step_start), floor(step_end))))
        .withColumns(
            {
                axis: end
                + when(is_moving, (start - end) * remaining_fraction).otherwise(0)
                for axis, start, end in endpoints
            }
        )
    )

    def aggregate_waypoint(index: int) -> Column:
        return struct(
            *(
                F.max(when(col("index") == index, col(axis))).alias(axis)
                for axis in "xyz"
            )
        )

    metric_cols = (
        "end_time",
        "points",
        "altitude",
        "category",
        (col("metres") / 1000).alias("distance_km"),
    )
    path = array(*map(aggregate_waypoint, range(WAYPOINTS)))
    return waypoints.groupBy(
        col("address").alias("icao24"), *FLIGHT_KEY, *metric_cols
    ).agg(path.alias("path"))

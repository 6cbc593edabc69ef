"""Separate the tracks of aircraft that transmit the same ICAO address at the same time.

A point is linked to an earlier one if it is close to that point's extrapolated position. Most points
link to the previous point with the same callsign. Only the remaining track endpoints need a spatial
join, first with a narrow gate and then a wider one, which limits the candidate pairs in dense
traffic. Each chain of links forms a track.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    try_subtract,
    upper,
    when,
)

from wakeline.functions.clock import floor_div
from wakeline.functions.geo import cartesian_heading, to_cartesian_km
from wakeline.functions.numbers import clamp
from wakeline.functions.reports import has_valid_coordinates, plausible_or_null
from wakeline.functions.text import has_text, null_if_empty, strip
from wakeline.operators.graph import find_roots
from wakeline.operators.joins import GridAxis, balanced_join, join_grid_neighbours
from wakeline.operators.sequences import with_neighbours
from wakeline.operators.tracks import MAX_SPEED, km_to, seconds_to
from wakeline.session import materialize

# Track endpoints are extrapolated to common timestamps (ticks) at this interval for comparison.
_TICK_SECONDS = 60
# Maximum reporting gap within a track, in ticks.
_MAX_TICKS = 5
# Points at most this many seconds apart are assumed to have no report from the same aircraft between them.
_ONE_REPORT_SECONDS = 90
# Gating thresholds: the maximum distance in km between a point and its predicted position.
_TIGHT_GATE_KM, _GATE_KM = 1.0, 8.0
_POSITION_NOISE_KM = 0.3
_STRAY_KM_PER_SECOND = 0.1

# Link cost penalties, in km of prediction error: per elapsed second, per metre of altitude
# error (capped, because altitude readings can spike) and for a callsign change.
_COST_PER_SECOND = 0.05
_COST_PER_METRE, _MAX_ALTITUDE_COST = 0.005, 5.0
_CALLSIGN_CHANGE_COST = 20.0
_MAX_COST = 25.0

_POINT_KEY = ("icao24", "time_position", "lat", "lon")
_MOTION_COLUMNS = ("x", "y", "z", "vx", "vy", "vz")


def _get_valid_positions(history: DataFrame) -> DataFrame:
    valid_reports = history.filter(
        has_text("icao24") & isnotnull("time_position") & has_valid_coordinates()
    )
    return valid_reports.withColumnsRenamed({"latitude": "lat", "longitude": "lon"})


def find_shared_addresses(
    history: DataFrame, min_conflicts: int = 5, min_conflict_rate: float = 0.1
) -> DataFrame:
    """Find addresses with too many conflicting positions or implausible jumps to be explained by occasional bad data.

    ``seconds`` counts an address's distinct position timestamps, and ``conflicts`` counts those with either problem.
    """
    position = struct("lat", "lon")
    positions_by_second = (
        _get_valid_positions(history)
        .groupBy("time_position", "icao24")
        .agg(F.max(position).alias("place"), F.min(position).alias("rival"))
        .select("icao24", "time_position", "place.*", "rival")
    )
    is_jump = km_to("previous") > _GATE_KM + seconds_to("previous") * MAX_SPEED / 1000
    return (
        with_neighbours(
            positions_by_second,
            ["icao24"],
            "time_position",
            within=_MAX_TICKS * _TICK_SECONDS,
        )
        .groupBy("icao24")
        .agg(
            count("*").alias("seconds"),
            count_if(is_jump | (km_to("rival") > _GATE_KM)).alias("conflicts"),
        )
        .filter(
            (col("conflicts") >= min_conflicts)
            & (col("conflicts") >= col("seconds") * min_conflict_rate)
        )
    )


def _get_address_points(addresses: DataFrame, history: DataFrame) -> DataFrame:
    """Return deduplicated points for these addresses, with a ``node`` ID and Earth-centred position and velocity.

    Velocity defaults to zero when the speed or course is unknown.
    """
    measures = ("baro_altitude", "vertical_rate", "velocity", "true_track")
    reports = _get_valid_positions(history).select(
        *_POINT_KEY,
        "callsign",
        *(plausible_or_null(name).alias(name) for name in measures),
    )
    heading = cartesian_heading("lat", "lon", "true_track")
    km_per_second = (
        coalesce(component * col("velocity") / 1000, lit(0.0)) for component in heading
    )
    return materialize(
        balanced_join(reports, addresses.select("icao24"), ["icao24"])
        .groupBy("time_position", "lat", "lon", "icao24")
        .agg(
            count("*").alias("reports"),
            *(F.max(name).alias(name) for name in ("callsign", *measures)),
        )
        .withColumns(
            dict(zip(_MOTION_COLUMNS, (*to_cartesian_km("lat", "lon"), *km_per_second)))
        )
        .withColumns(
            {
                "callsign": null_if_empty(upper(strip("callsign"))),
                "node": monotonically_increasing_id(),
            }
        )
        .drop("velocity", "true_track")
    )


def _seconds(earlier: Column, later: Column) -> Column:
    return try_subtract(later["time_position"], earlier["time_position"])


def _prediction_error_km(earlier: Column, later: Column) -> Column:
    """Return the later point's distance from its predicted position, averaging both velocities to allow for turns."""
    half_interval = _seconds(earlier, later) / 2
    displacement = {
        axis: (earlier[f"v{axis}"] + later[f"v{axis}"]) * half_interval
        for axis in "xyz"
    }
    return sqrt(
        sum(
            F.pow(earlier[axis] + displacement[axis] - later[axis], 2) for axis in "xyz"
        )
    )


def _is_within_gate(earlier: Column, later: Column, gate_km: float) -> Column:
    """Return whether the prediction error is within both ``gate_km`` and the drift allowed for the elapsed time."""
    max_drift_km = _POSITION_NOISE_KM + _seconds(earlier, later) * _STRAY_KM_PER_SECOND
    return _prediction_error_km(earlier, later) <= least(max_drift_km, lit(gate_km))


def _link_by_callsign(points: DataFrame) -> DataFrame:
    """Link each point to the previous one with the same address and callsign, if it is within the tight gate."""
    unambiguous_points = (
        points.filter(isnotnull("callsign"))
        .groupBy("callsign", "icao24", "time_position")
        .agg(
            count("*").alias("rivals"),
            *(F.max(name).alias(name) for name in ("node", *_MOTION_COLUMNS)),
        )
        .filter(col("rivals") == 1)
    )
    return (
        with_neighbours(
            unambiguous_points,
            ["callsign", "icao24"],
            "time_position",
            within=_ONE_REPORT_SECONDS,
        )
        .filter(
            _is_within_gate(
                col("previous"),
                struct("time_position", *_MOTION_COLUMNS),
                _TIGHT_GATE_KM,
            )
        )
        .select(col("previous.node").alias("parent"), "node")
    )


def _explode_to_ticks(points: DataFrame, ticks_ahead: int) -> DataFrame:
    """Explode each point to its own ``tick`` and the next ``ticks_ahead``, with ``to_tick`` as the offset in seconds."""
    tick_offset = col("ahead")
    return points.withColumn(
        "ahead", explode(sequence(lit(0), lit(ticks_ahead)))
    ).select(
        (floor_div("time_position", _TICK_SECONDS) + tick_offset).alias("tick"),
        (tick_offset * _TICK_SECONDS - pmod("time_position", lit(_TICK_SECONDS))).alias(
            "to_tick"
        ),
        *(
            "icao24",
            "node",
            "time_position",
            "callsign",
            "baro_altitude",
            "vertical_rate",
            *_MOTION_COLUMNS,
        ),
    )


def _link_by_motion(
    points: DataFrame, links: DataFrame, gate_km: float, max_seconds: int
) -> DataFrame:
    """Return new links by matching each track start to its lowest-cost track end, keeping the best match per end."""
    starts = points.join(links, "node", "left_anti")
    ends = materialize(
        points.join(links.select(col("parent").alias("node")), "node", "left_anti")
    )
    axes = [
        GridAxis(col(axis) + col(f"v{axis}") * col("to_tick"), gate_km, gate_km)
        for axis in "xyz"
    ]
    ticks = -(-max_seconds // _TICK_SECONDS)

    later, earlier = col("a"), col("b")
    seconds = _seconds(earlier, later)
    expected_climb = coalesce(earlier["vertical_rate"], lit(0.0)) * seconds
    altitude_error = F.abs(
        later["baro_altitude"] - earlier["baro_altitude"] - expected_climb
    )
    callsign_changed = (later["callsign"] != earlier["callsign"]).eqNullSafe(True)
    cost = (
        _prediction_error_km(earlier, later)
        + seconds * _COST_PER_SECOND
        + clamp(altitude_error * _COST_PER_METRE, 0.0, _MAX_ALTITUDE_COST)
        + when(callsign_changed, _CALLSIGN_CHANGE_COST).otherwise(0.0)
    )
    return (
        join_grid_neighbours(
            _explode_to_ticks(starts, 0),
            _explode_to_ticks(ends, ticks),
            axes,
            ["icao24", "tick"],
        )
        .filter(
            seconds.between(1, max_seconds)
            & _is_within_gate(earlier, later, gate_km)
            & (cost <= _MAX_COST)
        )
        # Proximity alone is ambiguous at airfields, so a callsign change requires altitude data on both points.
        .filter(~callsign_changed | altitude_error.isNotNull())
        .groupBy("a.node")
        .agg(F.min(cost).alias("cost"), min_by(earlier["node"], cost).alias("parent"))
        .groupBy("parent")
        .agg(min_by("node", "cost").alias("node"))
    )


def separate_tracks(history: DataFrame) -> DataFrame:
    """Assign a per-aircraft ``track_id`` to every distinct position of each shared address.

    The ID is the key of the track's first point. ``reports`` is the number of history rows for each position.
    """
    points = _get_address_points(find_shared_addresses(history), history)
    links = materialize(_link_by_callsign(points))
    for gate_km, max_seconds in (
        (_TIGHT_GATE_KM, _ONE_REPORT_SECONDS),
        (_GATE_KM, _MAX_TICKS * _TICK_SECONDS),
    ):
        links = materialize(
            links.unionByName(_link_by_motion(points, links, gate_km, max_seconds))
        )

    parents = (
        points.select("node")
        .join(links, "node", "left")
        .withColumn("parent", coalesce("parent", "node"))
    )
    track_ids = points.select(
        col("node").alias("root"), concat_ws("/", *_POINT_KEY).alias("track_id")
    )
    return (
        points.join(find_roots(parents), "node")
        .join(track_ids, "root")
        .select(
            "icao24",
            "track_id",
            "time_position",
            "lat",
            "lon",
            "baro_altitude",
            "callsign",
            "reports",
        )
    )


def with_track_ids(history: DataFrame) -> DataFrame:
    """Add a per-aircraft ``track_id`` to each report, falling back to ``icao24`` when the address is not shared."""
    tracks = separate_tracks(history).select(*_POINT_KEY, "track_id")
    tracks = tracks.withColumnsRenamed({"lat": "latitude", "lon": "longitude"})
    reports = balanced_join(
        history, tracks, ["icao24", "time_position", "latitude", "longitude"], "left"
    )
    return reports.withColumn("track_id", coalesce("track_id", "icao24"))

"""Operations on time-ordered aircraft positions: trails, jump detection and resampling.

Every operator first deduplicates to one row per aircraft and second. That aggregation is distributed across
all tasks and bounds downstream skew: a chunk of n seconds holds at most n rows, even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_add,
    try_subtract,
    when,
)

from wakeline.functions.clock import DAY, floor_to_multiple
from wakeline.functions.geo import distance_km, wrap_degrees
from wakeline.functions.reports import (
    is_airborne,
    has_valid_coordinates,
    plausible_or_null,
)
from wakeline.functions.text import has_text
from wakeline.operators.sequences import with_neighbours

# Maximum gap between reports, in seconds. A longer gap starts a new track.
MAX_TRACK_GAP = 900
# Maximum plausible speed of a tracked aircraft, in m/s.
MAX_SPEED = 400


def get_track_points(history: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one valid position per aircraft and ``time_position``, as ``lat`` and ``lon`` plus ``extra_cols``.

    Reports for the same second are deduplicated by latest ``last_contact``, with ties broken by the greatest values.
    """
    report = struct(
        "last_contact",
        col("latitude").alias("lat"),
        col("longitude").alias("lon"),
        *extra_cols,
    )
    return (
        history.filter(
            has_text("icao24") & isnotnull("time_position") & has_valid_coordinates()
        )
        # History is stored roughly in time order, so grouping by time first makes the aggregation's sort cheaper.
        .groupBy("time_position", "icao24")
        .agg(F.max(report).alias("report"))
        .select("icao24", "time_position", "report.*")
        .drop("last_contact")
    )


def aggregate_per_contact(history: DataFrame, **values: Column) -> DataFrame:
    """Return one row per aircraft and ``last_contact``, with the maximum of each value across its reports."""
    return (
        history.filter(has_text("icao24") & isnotnull("last_contact"))
        .groupBy("last_contact", "icao24")
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
    )


def km_to(neighbour: str) -> Column:
    """Return the distance in km between a point and its ``previous`` or ``following`` point."""
    return distance_km(f"{neighbour}.lat", f"{neighbour}.lon", "lat", "lon")


def seconds_to(neighbour: str) -> Column:
    """Return the time in seconds between a point and its ``previous`` or ``following`` point."""
    return F.abs(try_subtract("time_position", f"{neighbour}.time_position"))


def speed_to(neighbour: str) -> Column:
    """Return the implied speed in m/s between a point and its ``previous`` or ``following`` point."""
    return km_to(neighbour) * 1000 / seconds_to(neighbour)


def build_daily_trails(history: DataFrame) -> DataFrame:
    """Collect each aircraft's points per UTC day into three parallel arrays of at most 86,400 elements."""
    trail = sort_array(collect_list(struct("time_position", "lat", "lon")))
    return (
        get_track_points(history)
        .groupBy("icao24", floor_to_multiple("time_position", DAY).alias("day_start"))
        .agg(count("*").alias("points"), trail.alias("trail"))
        .withColumns(
            {
                "times": col("trail.time_position"),
                "lats": col("trail.lat"),
                "lons": col("trail.lon"),
            }
        )
        .drop("trail")
    )


def detect_position_jumps(
    history: DataFrame, max_speed: float = MAX_SPEED
) -> DataFrame:
    """Return points whose implied speed from the previous point exceeds ``max_speed``, regardless of the time gap."""
    steps = with_neighbours(
        get_track_points(history), ["icao24"], "time_position"
    ).select(
        "icao24",
        "time_position",
        col("previous.time_position").alias("previous_time"),
        "lat",
        "lon",
        km_to("previous").alias("distance_km"),
        speed_to("previous").alias("implied_speed"),
    )
    return steps.filter(col("implied_speed") > max_speed)


def resample(history: DataFrame, period: int = 30, max_gap: int = 300) -> DataFrame:
    """Resample positions to every multiple of ``period`` seconds, interpolating across gaps up to ``max_gap``."""
    start = col("time_position")
    tick = col("tick")
    first_tick = try_add(start, (period - pmod(start, lit(period))) % period)
    last_second = coalesce(col("following.time_position") - 1, start)
    ticks = when(
        first_tick <= last_second, sequence(first_tick, last_second, lit(period))
    )

    is_interpolated = tick > start
    fraction = (tick - start) / seconds_to("following")
    lat, lon = col("lat"), col("lon")
    delta_lon = col("following.lon") - lon
    antimeridian_lon = wrap_degrees(lon + wrap_degrees(delta_lon) * fraction)
    interpolated_lon = when(F.abs(delta_lon) > 180, antimeridian_lon).otherwise(
        lon + delta_lon * fraction
    )
    return (
        with_neighbours(
            get_track_points(history), ["icao24"], "time_position", within=max_gap
        )
        .withColumn("tick", explode(ticks))
        .select(
            "icao24",
            "tick",
            when(is_interpolated, lat + (col("following.lat") - lat) * fraction)
            .otherwise(lat)
            .alias("lat"),
            when(is_interpolated, interpolated_lon).otherwise(lon).alias("lon"),
            is_interpolated.alias("interpolated"),
        )
    )


def count_signal_losses(
    history: DataFrame, max_gap: int = 300, min_altitude: float = 1000.0
) -> DataFrame:
    """Count signal losses longer than ``max_gap`` seconds, and track resumptions, per one-degree grid cell.

    Only aircraft at or above ``min_altitude`` are counted. They are neither landing nor taking off, so a high
    ``loss_rate`` indicates poor coverage.
    """
    points = get_track_points(history, ["baro_altitude", "on_ground"])
    is_lost = isnull("following")
    return (
        with_neighbours(points, ["icao24"], "time_position", within=max_gap)
        .filter(is_airborne() & (plausible_or_null("baro_altitude") >= min_altitude))
        .groupBy(
            floor("lat").cast("int").alias("cell_y"),
            floor("lon").cast("int").alias("cell_x"),
        )
        .agg(
            count("*").alias("points"),
            count_if(is_lost).alias("lost"),
            count_if(isnull("previous")).alias("resumed"),
            avg(is_lost.cast("int")).alias("loss_rate"),
        )
        .filter(col("lost") + col("resumed") > 0)
    )

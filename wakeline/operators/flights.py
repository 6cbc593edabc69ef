"""Detection of flights, takeoffs and landings, ground stays, flight phases and circling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lag,
    lit,
    struct,
    try_subtract,
    when,
)

from wakeline.functions.clock import DAY, floor_to_multiple
from wakeline.functions.geo import wrap_degrees
from wakeline.functions.numbers import finite_or_null
from wakeline.functions.reports import is_airborne, is_on_ground, is_plausible
from wakeline.operators.boxes import with_smallest_box
from wakeline.operators.sequences import (
    CHUNK,
    CHUNK_SECONDS,
    IS_OWN,
    MergeableAggregate,
    collapse_runs,
    assign_overlapping_chunks,
    with_running_totals,
    second_in_chunk,
    with_neighbours,
)
from wakeline.operators.tracks import (
    MAX_TRACK_GAP,
    km_to,
    aggregate_per_contact,
    get_track_points,
)
from wakeline.session import materialize

PHASES = ("ground", "climb", "level", "descent", "unknown")


def flights(history: DataFrame, max_gap: int = MAX_TRACK_GAP) -> DataFrame:
    """Sessionize airborne points into flights, numbered per aircraft.

    A flight ends at an on-ground point or a gap of more than ``max_gap`` seconds.
    """
    points = get_track_points(history, ["baro_altitude", "on_ground"])
    continues_flight = isnotnull("previous") & is_airborne("previous.on_ground")
    runs = collapse_runs(
        with_neighbours(points, ["icao24"], "time_position", within=max_gap).filter(
            is_airborne()
        ),
        ["icao24"],
        "time_position",
        starts=~continues_flight,
        points=MergeableAggregate(F.sum, lit(1)),
        distance_km=MergeableAggregate(
            F.sum, when(continues_flight, km_to("previous")).otherwise(0.0)
        ),
        max_altitude=MergeableAggregate(F.max, finite_or_null("baro_altitude")),
    )
    day = floor_to_multiple("start_time", DAY)
    numbered = with_running_totals(
        materialize(runs),
        ["icao24"],
        ["start_time"],
        day,
        flight_no=MergeableAggregate(F.sum, lit(1)),
    )
    return numbered.select(
        "icao24",
        "flight_no",
        "start_time",
        "end_time",
        "points",
        "distance_km",
        "max_altitude",
    )


def _find_ground_transitions(history: DataFrame, max_gap: int) -> DataFrame:
    """Return points whose ``on_ground`` differs from that of the previous point within ``max_gap`` seconds."""
    points = get_track_points(history.filter(isnotnull("on_ground")), ["on_ground"])
    points_with_neighbours = with_neighbours(
        points, ["icao24"], "time_position", within=max_gap
    )
    return points_with_neighbours.filter(col("on_ground") != col("previous.on_ground"))


def detect_takeoffs_and_landings(
    history: DataFrame, boxes: DataFrame, max_gap: int = 300
) -> DataFrame:
    """Return takeoff and landing events, each with its on-ground position and the smallest box containing it."""
    is_landing = col("on_ground")
    events = _find_ground_transitions(history, max_gap).select(
        "icao24",
        col("time_position").alias("event_time"),
        when(is_landing, "landing").otherwise("takeoff").alias("event"),
        *(
            when(is_landing, col(name)).otherwise(col("previous")[name]).alias(name)
            for name in ("lat", "lon")
        ),
    )
    return with_smallest_box(events, boxes)


def find_ground_stays(history: DataFrame, max_gap: int = 300) -> DataFrame:
    """Return each landing, paired with the aircraft's next event if that is a takeoff.

    A large ``moved_km`` indicates an unobserved flight between the two.
    """
    events = materialize(
        _find_ground_transitions(history, max_gap).select(
            "icao24", "time_position", "lat", "lon", "on_ground"
        )
    )
    next_is_takeoff = ~col("following.on_ground")
    departed_at = when(next_is_takeoff, col("following.time_position"))
    return (
        with_neighbours(events, ["icao24"], "time_position", width=DAY)
        .filter("on_ground")
        .select(
            "icao24",
            col("time_position").alias("landed_at"),
            "lat",
            "lon",
            departed_at.alias("departed_at"),
            try_subtract(departed_at, "time_position").alias("ground_seconds"),
            when(next_is_takeoff, km_to("following")).alias("moved_km"),
        )
    )


def time_per_phase(
    history: DataFrame, max_gap: int = 300, max_level_rate: float = 1.0
) -> DataFrame:
    """Sum the seconds spent in each flight phase per aircraft and day.

    A report's duration is the time until the next one, or zero if none follows within ``max_gap`` seconds.
    """
    vertical_rate = col("report.vertical_rate")
    phase = (
        when(is_on_ground("report.on_ground"), "ground")
        .when(vertical_rate.isNull(), "unknown")
        .when(vertical_rate > max_level_rate, "climb")
        .when(vertical_rate < -max_level_rate, "descent")
        .otherwise("level")
    )
    reports = aggregate_per_contact(
        history,
        report=struct(
            "on_ground", finite_or_null("vertical_rate").alias("vertical_rate")
        ),
    )
    duration = coalesce(col("following.last_contact") - col("last_contact"), lit(0))
    return (
        with_neighbours(reports, ["icao24"], "last_contact", within=max_gap)
        .groupBy("icao24", floor_to_multiple("last_contact", DAY).alias("day_start"))
        .agg(
            *(
                F.sum(when(phase == name, duration).otherwise(0)).alias(
                    f"{name}_seconds"
                )
                for name in PHASES
            )
        )
    )


def detect_full_circles(
    history: DataFrame, window_seconds: int = 600, max_gap: int = 120
) -> DataFrame:
    """Return observations where an aircraft's net turn reaches 360 degrees or more in under ``window_seconds``."""
    airborne = history.filter(is_airborne() & is_plausible("true_track"))
    headings = aggregate_per_contact(airborne, heading=floor("true_track"))
    chunk_window = Window.partitionBy("icao24", CHUNK).orderBy("second")
    within_max_gap = col("second") - lag("second").over(chunk_window) <= max_gap
    turn = when(
        within_max_gap, wrap_degrees(col("heading") - lag("heading").over(chunk_window))
    ).otherwise(0)

    # Subtracting two cumulative sums takes linear time, whereas a sliding frame is re-aggregated for every row.
    def cumulative_turn(seconds_ago: int) -> Column:
        return coalesce(
            F.sum("turn").over(
                chunk_window.rangeBetween(Window.unboundedPreceding, -seconds_ago)
            ),
            lit(0),
        )

    return (
        assign_overlapping_chunks(
            headings, "last_contact", CHUNK_SECONDS, back=window_seconds + max_gap
        )
        .withColumn("second", second_in_chunk("last_contact", CHUNK_SECONDS))
        .withColumn("turn", turn)
        .withColumn("net_turn", cumulative_turn(0) - cumulative_turn(window_seconds))
        .filter(col(IS_OWN) & (F.abs("net_turn") >= 360))
        .withColumn("direction", when(col("net_turn") > 0, "right").otherwise("left"))
        .select("icao24", "last_contact", "net_turn", "direction")
    )

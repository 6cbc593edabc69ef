"""Traffic metrics for monitored bounding boxes. Spatial joins use a grid index to avoid a cross join."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_add,
    try_multiply,
    when,
)

from wakeline.functions.clock import HOUR, floor_div, floor_to_multiple
from wakeline.functions.columns import ColumnOrName, as_column
from wakeline.functions.numbers import clamp, is_finite
from wakeline.functions.reports import has_position, is_airborne
from wakeline.functions.text import has_text
from wakeline.operators.joins import prepare_join
from wakeline.operators.sequences import (
    CHUNK,
    MergeableAggregate,
    collapse_runs,
    assign_overlapping_chunks,
    second_in_chunk,
    with_neighbours,
)
from wakeline.operators.tracks import MAX_TRACK_GAP, get_track_points

BOUNDS = ("lamin", "lomin", "lamax", "lomax")
GRID_DEGREES = 4

_PRESENCES_PER_CHUNK = 180


def _grid_row(lat: ColumnOrName) -> Column:
    return floor(clamp(lat, -90.0, 90.0) / GRID_DEGREES)


def _grid_column(lon: ColumnOrName) -> Column:
    return floor(clamp(lon, -180.0, 180.0) / GRID_DEGREES)


def _grid_cell(row: Column, column: Column) -> Column:
    return row * 1000 + column


def filter_finite_boxes(boxes: DataFrame) -> DataFrame:
    """Return the boxes whose four bounds are finite."""
    return boxes.filter(
        is_finite("lamin")
        & is_finite("lomin")
        & is_finite("lamax")
        & is_finite("lomax")
    )


def has_ordered_bounds() -> Column:
    """Check that a box has min <= max on both axes."""
    return (col("lamin") <= col("lamax")) & (col("lomin") <= col("lomax"))


def box_contains(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether the row's box contains a position. Bounds are inclusive and do not wrap at the antimeridian."""
    lamin, lomin, lamax, lomax = map(col, BOUNDS)
    return as_column(lat).between(lamin, lamax) & as_column(lon).between(lomin, lomax)


def _prepare_grid_join(
    boxes: DataFrame,
) -> Callable[[DataFrame, str, str, str], DataFrame]:
    box_cells = (
        boxes.filter(has_ordered_bounds())
        .withColumn("_row", explode(sequence(_grid_row("lamin"), _grid_row("lamax"))))
        .withColumn(
            "_column", explode(sequence(_grid_column("lomin"), _grid_column("lomax")))
        )
        .select(*boxes.columns, _grid_cell(col("_row"), col("_column")).alias("_cell"))
    )
    join = prepare_join(box_cells, ["_cell"])

    def join_on_cell(df: DataFrame, lat: str, lon: str, how: str) -> DataFrame:
        return join(
            df.withColumn("_cell", _grid_cell(_grid_row(lat), _grid_column(lon))), how
        ).drop("_cell")

    return join_on_cell


def join_nearby_boxes(
    df: DataFrame, boxes: DataFrame, lat: str, lon: str, how: str = "inner"
) -> DataFrame:
    """Join each row to the boxes that overlap its grid cell. Out-of-range coordinates are clamped to the grid."""
    return _prepare_grid_join(boxes)(df, lat, lon, how)


def prepare_box_join(boxes: DataFrame) -> Callable[[DataFrame, str, str], DataFrame]:
    """Build the grid index once and return a reusable :func:`join_containing_boxes` that takes ``(df, lat, lon)``."""
    join_on_cell = _prepare_grid_join(
        filter_finite_boxes(boxes).select("box_id", *BOUNDS)
    )
    return lambda df, lat, lon: join_on_cell(df, lat, lon, "inner").filter(
        box_contains(lat, lon)
    )


def join_containing_boxes(
    df: DataFrame, boxes: DataFrame, lat: str, lon: str
) -> DataFrame:
    """Join each row to every finite box that contains it, adding the box's id and bounds."""
    return prepare_box_join(boxes)(df, lat, lon)


def with_smallest_box(
    df: DataFrame, boxes: DataFrame, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Deduplicate rows and add the ``box_id`` of the smallest finite box containing each, or null if none does."""
    area = (col("lamax") - col("lamin")) * (col("lomax") - col("lomin"))
    smallest_box = F.min(when(box_contains(lat, lon), struct(area, "box_id")))
    candidates = join_nearby_boxes(
        df, filter_finite_boxes(boxes).select("box_id", *BOUNDS), lat, lon, "left"
    )
    return candidates.groupBy(*df.columns).agg(smallest_box["box_id"].alias("box_id"))


def hourly_traffic(history: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count reports and distinct aircraft per box and hour. A box with a null bound matches every row."""
    is_unbounded = isnull("lamin") | isnull("lomin") | isnull("lamax") | isnull("lomax")
    world_bounds = dict(zip(BOUNDS, (-90.0, -180.0, 90.0, 180.0)))
    normalized_boxes = boxes.select(
        "box_id",
        is_unbounded.alias("is_open"),
        *(
            when(is_unbounded, limit).otherwise(col(name)).alias(name)
            for name, limit in world_bounds.items()
        ),
    ).dropna(subset=BOUNDS)
    reports = history.filter(isnotnull("last_contact")).select(
        "icao24",
        "latitude",
        "longitude",
        "on_ground",
        floor_to_multiple("last_contact", HOUR).alias("hour_start"),
    )
    return (
        join_nearby_boxes(reports, normalized_boxes, "latitude", "longitude")
        .filter(
            col("is_open") | (has_position() & box_contains("latitude", "longitude"))
        )
        .groupBy("box_id", "hour_start")
        .agg(
            count("*").alias("reports"),
            count_if(is_airborne()).alias("airborne_reports"),
            count_distinct(when(has_text("icao24"), col("icao24"))).alias("aircraft"),
        )
    )


def find_box_visits(
    history: DataFrame, boxes: DataFrame, max_gap: int = MAX_TRACK_GAP
) -> DataFrame:
    """Return each continuous visit of an aircraft to a box, flagging whether its track continues right after."""
    points = with_neighbours(
        get_track_points(history), ["icao24"], "time_position", within=max_gap
    )
    was_inside = box_contains("previous.lat", "previous.lon").eqNullSafe(True)
    visits = collapse_runs(
        join_containing_boxes(points, boxes, "lat", "lon"),
        ["icao24", "box_id"],
        "time_position",
        starts=~was_inside,
        points=MergeableAggregate(F.sum, lit(1)),
        seen_leaving=MergeableAggregate(F.min, isnotnull("following")),
    )
    return visits.select(
        "box_id",
        "icao24",
        col("start_time").alias("entered_at"),
        col("end_time").alias("last_inside_at"),
        "points",
        "seen_leaving",
    )


def _compute_presence_deltas(
    reports: DataFrame, presence_seconds: int, chunk_seconds: int
) -> DataFrame:
    """Emit a ``step`` of +1 or -1 at each ``second`` of a chunk where an aircraft's presence in a box starts or ends.

    Presence intervals are clipped to chunk boundaries, so every chunk starts and ends with a count of zero.
    """
    # Reports in the same bucket of ``presence_seconds`` have overlapping intervals, so only the first and last matter.
    intervals = reports.groupBy(
        "box_id", "icao24", floor_div("time_position", presence_seconds)
    ).agg(
        F.max("time_position").alias("last_time"),
        (F.max("time_position") - F.min("time_position")).alias("length"),
    )
    last_seen = second_in_chunk("last_time", chunk_seconds)
    start, end = col("begins"), col("ends")
    chunk_window = Window.partitionBy("icao24", "box_id", CHUNK).orderBy(end)
    overlaps_prev = lag(end).over(chunk_window) >= start
    overlaps_next = lead(start).over(chunk_window) <= end

    def delta(second: Column, step: int, overlaps: Column) -> Column:
        return struct(
            clamp(second, 0, chunk_seconds).alias("second"),
            when(overlaps, 0).otherwise(step).alias("step"),
        )

    return (
        assign_overlapping_chunks(
            intervals, "last_time", chunk_seconds, back=presence_seconds
        )
        .withColumn("begins", last_seen - col("length"))
        .withColumn("ends", last_seen + presence_seconds)
        .select(
            "box_id",
            CHUNK,
            array(delta(start, 1, overlaps_prev), delta(end, -1, overlaps_next)).alias(
                "steps"
            ),
        )
        .select("box_id", CHUNK, inline("steps"))
        .filter(col("step") != 0)
    )


def peak_load(
    history: DataFrame, boxes: DataFrame, presence_seconds: int = 120
) -> DataFrame:
    """Compute each box's peak concurrent airborne aircraft, the time of the first peak and the total occupied time.

    An aircraft counts as present for ``presence_seconds`` after each report. A sweep line runs per time chunk.
    """
    airborne = history.filter(
        has_text("icao24") & isnotnull("time_position") & is_airborne()
    )
    reports = airborne.select("icao24", "time_position", "latitude", "longitude")
    chunk_seconds = presence_seconds * _PRESENCES_PER_CHUNK
    window = Window.partitionBy("box_id", CHUNK).orderBy("second")
    epoch_second = try_add(try_multiply(CHUNK, lit(chunk_seconds)), "second")
    return (
        _compute_presence_deltas(
            join_containing_boxes(reports, boxes, "latitude", "longitude"),
            presence_seconds,
            chunk_seconds,
        )
        .groupBy("box_id", CHUNK, "second")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "present": F.sum("step").over(window),
                "lasts": lead("second").over(window) - col("second"),
            }
        )
        .filter(col("present") > 0)
        .groupBy("box_id")
        .agg(
            F.max("present").alias("peak_aircraft"),
            F.min(struct(-col("present"), epoch_second.alias("at")))["at"].alias(
                "peak_at"
            ),
            F.sum("lasts").alias("occupied_seconds"),
        )
    )

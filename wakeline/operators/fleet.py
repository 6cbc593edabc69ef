"""Fleet-wide statistics by day, map tile, receiver and category."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asinh,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    percentile_approx,
    pmod,
    radians,
    sequence,
    shiftleft,
    size,
    tan,
    try_multiply,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wakeline.functions.clock import DAY, floor_div, floor_to_multiple
from wakeline.functions.columns import eval_once_drop_nulls
from wakeline.functions.documents import parse_json_strict
from wakeline.functions.numbers import is_finite
from wakeline.functions.reports import is_airborne, has_valid_coordinates
from wakeline.functions.text import has_text, null_if_empty
from wakeline.operators.sequences import with_neighbours
from wakeline.schema import LONG

MERCATOR_MAX_LATITUDE = 85.05
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2**14 registers: about 16 KiB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14
# Limits the rank error of approximate quantiles to 0.1% of the group size.
_QUANTILE_ACCURACY = 1000


def _filter_valid_contacts(history: DataFrame) -> DataFrame:
    return history.filter(has_text("icao24") & isnotnull("last_contact"))


def daily_activity(history: DataFrame) -> DataFrame:
    """Count aircraft per day: active, new, retained from the previous day, rolling 3-day active and cumulative."""
    day = col("day")
    aircraft_window = Window.partitionBy("icao24").orderBy(day)
    prev_day = lag(day).over(aircraft_window)
    next_day = lead(day).over(aircraft_window)
    active_days = (
        _filter_valid_contacts(history)
        .select("icao24", floor_div("last_contact", DAY).alias("day"))
        .distinct()
    )
    # Each active day covers itself and the next two, stopping before the next active day to avoid double counting.
    spans = active_days.select(
        day, prev_day.alias("day_before"), least(day + 2, next_day - 1).alias("until")
    )
    is_active = col("counted_on") == day
    daily_counts = (
        spans.withColumn("counted_on", explode(sequence(day, "until")))
        .groupBy(try_multiply("counted_on", lit(DAY)).alias("day_start"))
        .agg(
            count_if(is_active).alias("active"),
            count_if(is_active & isnull("day_before")).alias("first_seen"),
            count_if(is_active & (col("day_before") == day - 1)).alias(
                "also_yesterday"
            ),
            count("*").alias("active_3_days"),
        )
        .filter(col("active") > 0)
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_counts.withColumn(
        "ever_seen", F.sum("first_seen").over(Window.orderBy("day_start"))
    )


def _z_order(x: str, y: str, bits: int) -> Column:
    """Interleave the bits of two tile coordinates into a Z-order index, where each parent tile is a contiguous range."""
    return sum(
        shiftleft(getbit(axis, lit(bit)).cast("long"), 2 * bit + offset)
        for bit in range(bits)
        for offset, axis in enumerate((x, y))
    )


def build_tile_pyramid(history: DataFrame, max_zoom: int = 12) -> DataFrame:
    """Count reports and distinct aircraft per Web Mercator tile at every zoom level up to ``max_zoom``.

    With an aircraft's leaf tiles sorted in Z-order, each diverges from the previous one at some zoom level.
    Counting the aircraft only from that level on turns the distinct count into a sum, so the per-aircraft
    rows do not need to be replicated for every zoom level.
    """
    grid_size = 1 << max_zoom
    x_offset = floor(col("longitude") / 360 * grid_size)
    y_offset = floor(-asinh(tan(radians("latitude"))) / (2 * math.pi) * grid_size)
    in_bounds = (
        col("latitude").between(-MERCATOR_MAX_LATITUDE, MERCATOR_MAX_LATITUDE)
        & has_valid_coordinates()
    )
    leaf_tiles = (
        history.filter(in_bounds)
        .groupBy(
            least(x_offset + grid_size // 2, lit(grid_size - 1)).cast("int").alias("x"),
            (y_offset + grid_size // 2).cast("int").alias("y"),
            null_if_empty("icao24").alias("icao24"),
        )
        .count()
        .withColumn("z", _z_order("x", "y", max_zoom))
    )
    changed_bits = col("z").bitwiseXOR(col("previous.z"))
    new_from_zoom = coalesce(
        max_zoom - floor_div(length(F.bin(changed_bits)) - 1, 2), lit(0)
    )

    def scale_to_zoom(axis: str) -> Column:
        return call_function("shiftright", col(axis), max_zoom - col("zoom")).alias(
            f"tile_{axis}"
        )

    return (
        with_neighbours(leaf_tiles, ["icao24"], "z", width=16 * grid_size)
        .groupBy("x", "y", new_from_zoom.alias("new_from_zoom"))
        .agg(F.sum("count").alias("reports"), count("icao24").alias("aircraft"))
        .withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .groupBy("zoom", scale_to_zoom("x"), scale_to_zoom("y"))
        .agg(
            F.sum("reports").alias("reports"),
            F.sum(
                when(col("zoom") >= col("new_from_zoom"), col("aircraft")).otherwise(0)
            ).alias("aircraft"),
        )
    )


def coverage_per_receiver(history: DataFrame) -> DataFrame:
    """Compute each receiver's report and aircraft counts, bounding box and number of reports exclusive to it."""
    receivers = array_distinct(
        array_compact(parse_json_strict("sensors", ArrayType(LONG)))
    )
    reports = history.filter(isnotnull("sensors")).select(
        null_if_empty("icao24").alias("icao24"),
        when(has_valid_coordinates(), col("latitude")).alias("lat"),
        when(has_valid_coordinates(), col("longitude")).alias("lon"),
        eval_once_drop_nulls(receivers).alias("receivers"),
    )
    return (
        reports.withColumn("is_sole", size("receivers") == 1)
        .withColumn("receiver_id", explode("receivers"))
        .groupBy("receiver_id")
        .agg(
            count("*").alias("reports"),
            count_if("is_sole").alias("sole_reports"),
            count_distinct("icao24").alias("aircraft"),
            F.min("lat").alias("min_lat"),
            F.max("lat").alias("max_lat"),
            F.min("lon").alias("min_lon"),
            F.max("lon").alias("max_lon"),
        )
    )


def build_aircraft_sketches(history: DataFrame) -> DataFrame:
    """Count reports and build a mergeable HyperLogLog sketch of the aircraft per day and country."""
    country = coalesce("origin_country", lit("")).alias("origin_country")
    return (
        _filter_valid_contacts(history)
        .groupBy(floor_to_multiple("last_contact", DAY).alias("day_start"), country)
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg("icao24", _SKETCH_PRECISION).alias("sketch"),
        )
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per day and country, per day, per country and overall. A null key means "all"."""
    aggregates = [
        coalesce(F.sum("reports"), lit(0)).alias("reports"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
    ]
    day, country = "day_start", "origin_country"
    subtotals = sketches.groupingSets(
        [[day, country], [day], [country]], day, country
    ).agg(*aggregates)
    return subtotals.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def measure_quantiles(history: DataFrame) -> DataFrame:
    """Compute approximate quantiles of altitude, velocity and vertical rate for airborne reports, per category."""
    estimates = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        history.filter(is_airborne())
        .unpivot(
            "category",
            ["baro_altitude", "velocity", "vertical_rate"],
            "measure",
            "value",
        )
        .filter(is_finite("value"))
        .groupBy("category", "measure")
        .agg(
            count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def sample_by_aircraft(history: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all reports for a fraction of the aircraft, sampled deterministically by hashing address and seed."""
    num_buckets = 1 << 32
    bucket = pmod(xxhash64(lit(seed).cast("long"), "icao24"), lit(num_buckets))
    return history.filter(has_text("icao24") & (bucket < fraction * num_buckets))


def contact_span() -> list[Column]:
    """Return aggregate expressions for the earliest and latest contact times in a group of reports."""
    return [
        F.min("last_contact").alias("first_contact"),
        F.max("last_contact").alias("final_contact"),
    ]

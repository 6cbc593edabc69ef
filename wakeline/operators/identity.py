"""Analysis of aircraft callsigns and squawk codes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    last,
    lit,
    lower,
    upper,
    when,
)

from wakeline.functions.clock import floor_to_multiple
from wakeline.functions.reports import is_squawk
from wakeline.functions.text import has_text, null_if_empty, strip
from wakeline.operators.sequences import (
    CHUNK,
    CHUNK_SECONDS,
    IS_OWN,
    MergeableAggregate,
    collapse_runs,
    assign_overlapping_chunks,
    with_neighbours,
)
from wakeline.operators.tracks import aggregate_per_contact

# Unlawful interference, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")


def _differs_from_neighbour(name: str, neighbour: str) -> Column:
    return ~col(name).eqNullSafe(col(neighbour)[name])


def forward_fill_identity(history: DataFrame, max_age: int = 600) -> DataFrame:
    """Return callsign and squawk per aircraft and contact, forward-filling values for up to ``max_age`` seconds."""
    identity_columns = ("callsign", "squawk")
    contacts = aggregate_per_contact(
        history, **{name: null_if_empty(strip(name)) for name in identity_columns}
    )
    window = (
        Window.partitionBy("icao24", CHUNK)
        .orderBy("last_contact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    output_columns = []
    for name in identity_columns:
        last_sent_at = F.max(when(isnotnull(name), col("last_contact"))).over(window)
        filled = when(
            col("last_contact") - last_sent_at <= max_age,
            last(name, ignorenulls=True).over(window),
        )
        output_columns += [
            filled.alias(name),
            (isnull(name) & filled.isNotNull()).alias(f"{name}_filled"),
        ]
    return (
        assign_overlapping_chunks(contacts, "last_contact", CHUNK_SECONDS, back=max_age)
        .select("icao24", "last_contact", IS_OWN, *output_columns)
        .filter(IS_OWN)
        .drop(IS_OWN)
    )


def find_shared_callsigns(history: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Return callsigns used by multiple ICAO addresses in the same tumbling window, ignoring case."""
    reports = history.filter(
        has_text("icao24") & isnotnull("last_contact") & isnotnull("callsign")
    ).select(
        upper(strip("callsign")).alias("callsign"),
        lower("icao24").alias("address"),
        "last_contact",
    )
    return (
        reports.filter(has_text("callsign"))
        .distinct()
        .groupBy(
            "callsign",
            floor_to_multiple("last_contact", window_seconds).alias("window_start"),
            "address",
        )
        .count()
        .groupBy("callsign", "window_start")
        .agg(
            count("*").alias("addresses"),
            F.min("address").alias("lowest_icao24"),
            F.max("address").alias("highest_icao24"),
            F.sum("count").alias("reports"),
        )
        .filter(col("addresses") > 1)
    )


def find_callsign_runs(history: DataFrame) -> DataFrame:
    """Build each aircraft's callsign history as SCD Type 2 periods, where each period ends when the next begins."""
    reports = history.withColumn("callsign", strip("callsign")).filter(
        has_text("callsign")
    )
    periods = collapse_runs(
        with_neighbours(
            aggregate_per_contact(reports, callsign=col("callsign")),
            ["icao24"],
            "last_contact",
        ),
        ["icao24", "callsign"],
        "last_contact",
        starts=_differs_from_neighbour("callsign", "previous"),
        valid_to=MergeableAggregate(
            F.max,
            when(
                _differs_from_neighbour("callsign", "following"),
                col("following.last_contact"),
            ),
        ),
        observations=MergeableAggregate(F.sum, lit(1)),
    )
    return periods.select(
        "icao24",
        col("start_time").alias("valid_from"),
        "valid_to",
        "callsign",
        "observations",
        isnull("valid_to").alias("is_current"),
    )


def detect_emergencies(history: DataFrame, max_gap: int = 900) -> DataFrame:
    """Return the periods in which an aircraft sent the same emergency squawk, with the squawk sent right after."""
    squawks = aggregate_per_contact(history.filter(is_squawk()), squawk=col("squawk"))
    squawks_with_neighbours = with_neighbours(
        squawks, ["icao24"], "last_contact", within=max_gap
    )
    episodes = collapse_runs(
        squawks_with_neighbours.filter(col("squawk").isin(*EMERGENCY_SQUAWKS)),
        ["icao24", "squawk"],
        "last_contact",
        starts=_differs_from_neighbour("squawk", "previous"),
        observations=MergeableAggregate(F.sum, lit(1)),
        next_squawk=MergeableAggregate(
            F.max,
            when(
                _differs_from_neighbour("squawk", "following"), col("following.squawk")
            ),
        ),
    )
    return episodes.select(
        "icao24", "start_time", "end_time", "squawk", "observations", "next_squawk"
    )

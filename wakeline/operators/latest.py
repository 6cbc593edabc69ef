"""Compute the latest position of each aircraft and convert it to the serving format."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    try_subtract,
    when,
)

from wakeline.functions.clock import HOUR, epoch_seconds
from wakeline.functions.numbers import truncate_to_long, round_to_hundredths
from wakeline.functions.reports import has_position, is_airborne, is_on_ground
from wakeline.functions.text import empty_if_null, has_text, strip
from wakeline.operators.sequences import number_rows

# Reports are ordered by position time. The other columns are tie-breakers that make the result
# independent of row order; together they cover everything the serving view needs.
RECENCY_COLUMNS = (
    "time_position",
    "last_contact",
    "latitude",
    "longitude",
    "baro_altitude",
    "geo_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
    "on_ground",
    "callsign",
    "origin_country",
)
LATEST_COLUMNS = ("icao24", *RECENCY_COLUMNS)

# Maps each measure's serving column name to its stored column name.
SERVED_MEASURES = {
    "altitude": "baro_altitude",
    "geo_altitude": "geo_altitude",
    "velocity": "velocity",
    "heading": "true_track",
    "vertical_rate": "vertical_rate",
}


def recency_key() -> Column:
    """Return a struct that orders reports by recency, with nulls lowest and NaN highest."""
    return struct(*RECENCY_COLUMNS)


def max_ingest_time(history: DataFrame) -> Column:
    """Return the maximum ingest time as a scalar subquery, used as the history's current time."""
    return history.agg(F.max("ingest_ts")).scalar()


def drop_unpositioned(states: DataFrame) -> DataFrame:
    """Drop reports that are missing either coordinate."""
    return states.filter(has_position())


def latest_per_aircraft(states: DataFrame) -> DataFrame:
    """Return each address's latest positioned report, never mixing rows. Supports batch and streaming.

    Partial aggregation leaves one row per address and task before the shuffle, regardless of skew.
    """
    latest = (
        drop_unpositioned(states)
        .groupBy("icao24")
        .agg(F.max(recency_key()).alias("newest"))
    )
    return latest.select("icao24", "newest.*")


def merge_latest(existing: DataFrame, states: DataFrame) -> DataFrame:
    """Upsert the latest ``states`` into ``existing``, setting ``action`` to inserted, updated or unchanged."""
    old, new = col("old"), col("new")
    incoming = drop_unpositioned(states).select("icao24", recency_key().alias("new"))
    action = (
        when(old.isNull(), "inserted").when(new > old, "updated").otherwise("unchanged")
    )
    return (
        existing.select("icao24", recency_key().alias("old"))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("icao24")
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .select("icao24", action.alias("action"), greatest(old, new).alias("newest"))
        .select("icao24", "action", "newest.*")
    )


@cache
def _served_columns() -> tuple[Column, ...]:
    return (
        empty_if_null("icao24").alias("icao24"),
        strip(empty_if_null("callsign")).alias("callsign"),
        empty_if_null("origin_country").alias("origin_country"),
        col("latitude").alias("lat"),
        col("longitude").alias("lon"),
        *(
            round_to_hundredths(source_col).alias(name)
            for name, source_col in SERVED_MEASURES.items()
        ),
        is_on_ground().alias("on_ground"),
        truncate_to_long("time_position").alias("time_position"),
    )


def to_serving_format(states: DataFrame, *leading_cols: str) -> DataFrame:
    """Format reports for serving: fill null strings, strip the callsign and round measures to two decimals."""
    return states.select(*leading_cols, *_served_columns())


def latest_view(states: DataFrame) -> DataFrame:
    """Return each aircraft's latest row in serving format. Null and empty addresses remain separate rows."""
    return to_serving_format(latest_per_aircraft(states))


def aircraft_list_order() -> list[Column]:
    """Return the aircraft list's sort order: position time descending with nulls last, then address."""
    return [desc_nulls_last("time_position"), asc_nulls_first("icao24")]


def with_list_position(aircraft: DataFrame) -> DataFrame:
    """Add ``list_position``, a 1-based row number ordered newest first."""
    return number_rows(aircraft, aircraft_list_order(), "list_position")


def build_aircraft_list(latest: DataFrame) -> DataFrame:
    """Number the latest rows while null and empty addresses are still distinct, then format them for serving."""
    return to_serving_format(with_list_position(latest), "list_position")


def fleet_counts(latest: DataFrame) -> DataFrame:
    """Count tracked and visible aircraft per country, with a grand total row whose country is null."""
    is_visible = is_airborne()
    # Stored addresses are unique, so only the null and empty addresses can collide on a serving key.
    blank_key_count = least(
        count_if(is_visible & (empty_if_null("icao24") == "")), lit(1)
    )
    counts = [
        count("*").alias("aircraft"),
        count_if(is_visible).alias("visible"),
        (count_if(is_visible & has_text("icao24")) + blank_key_count).alias(
            "visible_keys"
        ),
    ]
    by_country = latest.groupBy(
        empty_if_null("origin_country").alias("origin_country")
    ).agg(*counts)
    return by_country.unionByName(latest.agg(*counts), allowMissingColumns=True)


def find_stale_aircraft(
    history: DataFrame, max_age: int = 6 * HOUR, contact_tolerance: int = 60
) -> DataFrame:
    """Find aircraft shown as airborne whose position is older than ``max_age`` seconds or has no timestamp.

    The ``cause`` is no_position if signals continued after the last position, and silent otherwise.
    """
    fleet = history.groupBy("icao24").agg(
        F.max(when(has_position(), recency_key())).alias("newest"),
        F.max("last_contact").alias("last_heard"),
    )
    position_time = col("newest.time_position")
    now = history.agg(epoch_seconds(F.max("ingest_ts"))).scalar()
    has_later_contact = position_time.isNull() | (
        try_subtract("last_heard", lit(contact_tolerance)) > position_time
    )
    is_stale = position_time.isNull() | (position_time < now - max_age)
    return fleet.filter(
        isnotnull("newest") & is_airborne("newest.on_ground") & is_stale
    ).select(
        "icao24",
        col("newest.latitude").alias("lat"),
        col("newest.longitude").alias("lon"),
        try_subtract(now, position_time).alias("age_seconds"),
        "last_heard",
        when(has_later_contact, "no_position").otherwise("silent").alias("cause"),
    )

"""Change detection for the set of visible aircraft between refreshes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    struct,
    when,
)

from wakeline.functions.clock import DAY, MICROS_PER_SECOND, epoch_micros, floor_div
from wakeline.functions.reports import has_position, is_airborne
from wakeline.operators.latest import RECENCY_COLUMNS
from wakeline.operators.sequences import MergeableAggregate, with_running_totals


def _marker_rank() -> Column:
    """Build the recency sort key for a report with a position, omitting trailing text columns that markers ignore."""
    return when(
        has_position(),
        struct(*RECENCY_COLUMNS[: RECENCY_COLUMNS.index("on_ground") + 1]),
    )


def is_visible(report: Column) -> Column:
    """Check whether an aircraft has a marker, given its latest report as a struct (null if it has no report)."""
    return report.isNotNull() & is_airborne(report["on_ground"])


def classify_marker_change(visible_before: Column, visible_after: Column) -> Column:
    """Classify a marker as added, kept or removed. Return null if it is visible neither before nor after."""
    return (
        when(visible_before & visible_after, "kept")
        .when(visible_after, "added")
        .when(visible_before, "removed")
    )


def visible_keys(visible: DataFrame) -> DataFrame:
    """Return the distinct ICAO addresses that have a marker."""
    return visible.select("icao24").distinct()


def diff_views(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per address in either view with its ``change``. Only removed rows keep their previous values."""
    value_columns = [name for name in current.columns if name != "icao24"]
    before = previous.select(
        col("icao24").alias("_key"), struct(*value_columns).alias("before")
    )
    after = current.select("icao24", struct(*value_columns).alias("after"))
    return (
        before.join(after, col("_key").eqNullSafe(col("icao24")), "full")
        .select(
            coalesce("icao24", "_key").alias("icao24"),
            classify_marker_change(isnotnull("before"), isnotnull("after")).alias(
                "change"
            ),
            coalesce("after", "before").alias("shown"),
        )
        .select("icao24", "change", "shown.*")
    )


def diff_reports_since(
    history: DataFrame, since_ts: Column, sort_key: Column | None = None
) -> DataFrame:
    """Diff the view as of an ingest time against the current one, like :func:`diff_views`, in one history scan.

    ``sort_key`` is the struct used to both rank and return each aircraft's report. It defaults to the
    full report, for reports that have a position.
    """
    before, after = col("before"), col("after")
    sort_key = (
        when(has_position(), struct(*RECENCY_COLUMNS)) if sort_key is None else sort_key
    )
    change = classify_marker_change(is_visible(before), is_visible(after))
    return (
        history.groupBy("icao24")
        .agg(
            F.max(when(col("ingest_ts") <= since_ts, sort_key)).alias("before"),
            F.max(sort_key).alias("after"),
        )
        .filter(is_visible(before) | is_visible(after))
        .select(
            "icao24",
            change.alias("change"),
            when(is_visible(after), after).otherwise(before).alias("shown"),
        )
        .select("icao24", "change", "shown.*")
    )


def changes_since(history: DataFrame, since_ts: Column) -> DataFrame:
    """Return the markers added, kept and removed since an ingest time."""
    coords = col("latitude").alias("lat"), col("longitude").alias("lon")
    return diff_reports_since(history, since_ts, _marker_rank()).select(
        "icao24", "change", *coords, "time_position"
    )


def next_refresh(interval: int) -> Column:
    """Return the epoch second of the first refresh to include a row, given one at every multiple of ``interval``."""
    return (
        -floor_div(-epoch_micros("ingest_ts"), interval * MICROS_PER_SECOND) * interval
    )


def changes_per_refresh(history: DataFrame, interval: int) -> DataFrame:
    """Simulate a refresh every ``interval`` seconds and return the change counts for each one with new rows.

    Totals are running sums of per-aircraft state transitions, which avoids rebuilding the view at each refresh.
    """
    refresh_time = next_refresh(interval).alias("refresh_time")
    day = floor_div("refresh_time", DAY)
    updates = history.groupBy("icao24", refresh_time).agg(
        F.max(_marker_rank()).alias("new")
    )

    before = col("before")
    after = greatest("before", "new")
    transitions = (
        with_running_totals(
            updates,
            ["icao24"],
            ["refresh_time"],
            day,
            before=MergeableAggregate(F.max, "new", "before"),
        )
        .groupBy("refresh_time")
        .agg(
            count_if(before.isNull() & after.isNotNull()).alias("discovered"),
            count_if(~is_visible(before) & is_visible(after)).alias("added"),
            count_if(is_visible(before) & ~is_visible(after)).alias("removed"),
        )
    )
    totals = {
        "aircraft": MergeableAggregate(F.sum, "discovered"),
        "visible": MergeableAggregate(F.sum, col("added") - col("removed")),
    }
    return with_running_totals(transitions, [], ["refresh_time"], day, **totals).select(
        "refresh_time",
        "aircraft",
        "added",
        (col("visible") - col("added")).alias("kept"),
        "removed",
    )

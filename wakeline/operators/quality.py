"""Data quality checks and metrics for stored reports."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.types import StructField

from wakeline.functions.clock import (
    DAY,
    HOUR,
    epoch_seconds,
    floor_div,
    floor_to_multiple,
)
from wakeline.functions.numbers import is_finite
from wakeline.functions.reports import is_icao_address, is_squawk
from wakeline.functions.text import strip
from wakeline.operators.sequences import MergeableAggregate, with_running_totals
from wakeline.schema import DOUBLE, MEASURES, STATE, TEXT

LAG_PERCENTILES = (50, 95, 99)


def _rule_violations() -> dict[str, Column]:
    lat, lon = col("latitude"), col("longitude")
    has_non_finite = reduce(operator.or_, (~is_finite(name) for name in MEASURES))
    return {
        "address": isnull("icao24") | ~is_icao_address(),
        "position": (lat.isNull() != lon.isNull())
        | (F.abs(lat) > 90)
        | (F.abs(lon) > 180),
        "time": isnull("last_contact") | (col("time_position") > col("last_contact")),
        "measure": has_non_finite
        | (col("velocity") < 0)
        | ~col("true_track").between(0, 360),
        "squawk": ~is_squawk(),
    }


def violates_any_rule() -> Column:
    """Return whether a report violates any quality rule. The result is never null."""
    return reduce(operator.or_, _rule_violations().values()).eqNullSafe(True)


def faults() -> Column:
    """Return the comma-separated names of the rules that a report violates."""
    return concat_ws(
        ",",
        *(when(is_violated, name) for name, is_violated in _rule_violations().items()),
    )


def _profile_entry(field: StructField) -> Column:
    """Wrap a field in a struct with one slot per type, so all fields can be unpivoted without casting to string."""
    slot_types = {"text": "string", "real": "double", "integer": "long"}
    field_slot = (
        "text"
        if field.dataType == TEXT
        else "real" if field.dataType == DOUBLE else "integer"
    )
    values = dict.fromkeys(slot_types, lit(None)) | {field_slot: col(field.name)}
    column_name = lit(field.name).alias("column_name")
    return struct(
        column_name,
        *(
            values[slot].cast(data_type).alias(slot)
            for slot, data_type in slot_types.items()
        ),
    )


def profile(history: DataFrame) -> DataFrame:
    """Count null, unusable (blank or non-finite) and distinct values per ingest day and state field."""
    is_null = isnull("text") & isnull("real") & isnull("integer")
    is_unusable = coalesce(strip("text") == "", ~is_finite("real"), lit(False))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        history.withColumn(
            "day_start", floor_to_multiple(epoch_seconds("ingest_ts"), DAY)
        )
        .select("day_start", inline(array(*map(_profile_entry, STATE))))
        .groupBy("day_start", "column_name", "text", "real", "integer")
        .count()
        .groupBy("day_start", "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            count_rows_where(is_null).alias("null_rows"),
            count_rows_where(is_unusable).alias("unusable_rows"),
            count_if(~is_null & ~is_unusable).alias("distinct_values"),
        )
    )


def lag_per_hour(history: DataFrame, late_threshold: int = 60) -> DataFrame:
    """Compute exact percentiles of ingestion lag, in seconds, per ingest hour.

    Percentiles come from a cumulative histogram, which avoids sorting or collecting an hour's rows.
    """
    ingest_time = col("stored")
    lag = col("lag")
    report_count = col("count")
    histogram = (
        history.filter(isnotnull("last_contact"))
        .withColumn("stored", epoch_seconds("ingest_ts"))
        .groupBy(
            floor_to_multiple(ingest_time, HOUR).alias("hour_start"),
            try_subtract(ingest_time, "last_contact").alias("lag"),
        )
        .count()
    )
    totals = {
        "reached": MergeableAggregate(F.sum, report_count),
        "hour_reports": MergeableAggregate(F.sum, report_count, "all"),
    }

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("hour_reports") * percent, lag)
        ).alias(f"p{percent}_lag")

    return (
        with_running_totals(
            histogram, ["hour_start"], ["lag"], floor_div(lag, DAY), **totals
        )
        .groupBy("hour_start")
        .agg(
            F.sum(report_count).alias("reports"),
            F.sum(when(lag > late_threshold, report_count).otherwise(0)).alias(
                "late_reports"
            ),
            *map(percentile, LAG_PERCENTILES),
            F.max(lag).alias("max_lag"),
        )
    )

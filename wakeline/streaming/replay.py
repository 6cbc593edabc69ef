"""Replay archived tables through order-sensitive streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import epoch_micros, floor_div
from wakeline.sources.storage import AppendLog
from wakeline.streaming.runner import Run


def split_at_time_midpoint(
    df: DataFrame, timestamp_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into the rows at or before the midpoint of its time range and the rows after it."""
    time_micros = epoch_micros(timestamp_col)
    midpoint = (
        df.agg(floor_div(F.min(time_micros) + F.max(time_micros), 2)).first()[0] or 0
    )
    return df.filter(time_micros <= midpoint), df.filter(time_micros > midpoint)


def split_into_ranges(
    df: DataFrame, order_col: str, num_ranges: int
) -> list[DataFrame]:
    """Split a DataFrame into ``num_ranges`` consecutive ranges of a numeric column, with similar row counts."""
    if num_ranges == 1:
        return [df]
    quantiles = percentile_approx(
        order_col,
        [index / num_ranges for index in range(1, num_ranges)],
        100 * num_ranges,
    )
    boundaries = df.agg(quantiles).first()[0] or [0] * (num_ranges - 1)
    lower_filters = [lit(True), *(col(order_col) > boundary for boundary in boundaries)]
    upper_filters = [
        *(col(order_col) <= boundary for boundary in boundaries),
        lit(True),
    ]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def replay(
    start_query: Callable[[DataFrame, Run], StreamingQuery],
    work_dir: str,
    df: DataFrame,
    order_col: str,
    instalments: int = 1,
) -> None:
    """Run ``start_query(stream, run)`` on an archived table, in size-limited micro-batches ordered by ``order_col``.

    The table is staged under ``work_dir`` as a log of range-partitioned files. With multiple ``instalments``, the
    query stops after each one and restarts from its checkpoint.
    """
    log = AppendLog(df.sparkSession, f"{work_dir}/log", df.schema)
    run = Run.until_drained(f"{work_dir}/checkpoint")
    for range_df in split_into_ranges(df, order_col, instalments):
        log.append(range_df.repartitionByRange(order_col))
        start_query(log.read_stream(), run).awaitTermination()

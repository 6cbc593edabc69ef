"""Ordered per-key computations that never load all rows of a key into a single task.

A window partitioned by aircraft suffers from skew: a placeholder address may hold a third of all
reports and would be sorted on a single core. These operators split each key's rows into ordered
chunks, process each chunk independently, and exchange only a few summary rows between chunks.
"""

import inspect
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from wakeline.functions.clock import HOUR, MICROS_PER_SECOND, epoch_micros, floor_div
from wakeline.functions.columns import ColumnOrName, as_column
from wakeline.operators.joins import balanced_join
from wakeline.session import materialize, get_shuffle_partitions

CHUNK, IS_OWN = "_chunk", "_is_own"
CHUNK_SECONDS = 6 * HOUR

# Limits the size of the sketch used to estimate quantiles.
_MAX_EVEN_CHUNKS = 4096


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results are merged with the same function: ``F.sum``, ``F.min`` or ``F.max``.

    For :func:`with_running_totals`, ``over`` selects the window frame within a key: rows up to and
    including the current row, rows before it, or all rows.
    """

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    over: Literal["through", "before", "all"] = "through"


def assign_overlapping_chunks(
    df: DataFrame, time_col: str, width: int, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Assign rows to a ``CHUNK`` of ``width`` seconds, copying rows near a boundary into the adjacent chunk.

    Each row's own chunk then contains all rows up to ``back`` seconds earlier and ``ahead``
    seconds later. ``IS_OWN`` is false for the copies, which the caller must drop afterwards.
    """
    if max(back, ahead) > width:
        raise ValueError("a chunk must be at least as wide as its overlap")
    own_chunk = floor_div(time_col, width)
    offset = pmod(time_col, lit(width))
    first_chunk = own_chunk - (offset < ahead).cast("long")
    last_chunk = own_chunk + (offset >= width - back).cast("long")
    return df.withColumn(CHUNK, explode(sequence(first_chunk, last_chunk))).withColumn(
        IS_OWN, col(CHUNK) == own_chunk
    )


def second_in_chunk(time_col: str, width: int) -> Column:
    """Return a row's offset in seconds from its chunk's start, which avoids overflow on extreme timestamps."""
    return (
        pmod(time_col, lit(width)) + (floor_div(time_col, width) - col(CHUNK)) * width
    )


def _chunk_with_boundary_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, width: int, record: Column
) -> DataFrame:
    """Assign chunks, copying each chunk's first row to the key's previous non-empty chunk and its last to the next."""
    chunked = df.withColumn(CHUNK, floor_div(time_col, width))
    boundary_rows = chunked.groupBy(*keys, CHUNK).agg(
        F.min(record).alias("first"), F.max(record).alias("last")
    )
    key_window = Window.partitionBy(*keys).orderBy(CHUNK)
    copy_targets = array(
        struct(lag(CHUNK).over(key_window).alias(CHUNK), col("first").alias("row")),
        struct(lead(CHUNK).over(key_window).alias(CHUNK), col("last").alias("row")),
    )
    exploded = (
        boundary_rows.select(*keys, copy_targets.alias("loans"))
        .select(*keys, inline("loans"))
        .where(isnotnull(CHUNK))
    )
    copies = exploded.select(*keys, "row.*", CHUNK, lit(False).alias(IS_OWN))
    return chunked.withColumn(IS_OWN, lit(True)).unionByName(copies)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within: int | None = None,
    width: int = CHUNK_SECONDS,
) -> DataFrame:
    """Add the ``previous`` (lag) and ``following`` (lead) row per key as structs, along with the chunk column.

    ``time_col`` must hold an integer, usually seconds, that is unique per key. A neighbour is null if
    there is none or if it is more than ``within`` away. Setting ``within`` also saves a pass over the data.
    """
    record = struct(
        time_col, *(name for name in df.columns if name not in (*keys, time_col))
    )
    if within is None:
        chunked = _chunk_with_boundary_rows(df, keys, time_col, width, record)
    else:
        width = max(width, 8 * within)
        chunked = assign_overlapping_chunks(
            df, time_col, width, back=within, ahead=within
        )

    chunk_window = Window.partitionBy(*keys, CHUNK).orderBy(time_col)
    neighbour_cols = {
        "previous": lag(record).over(chunk_window),
        "following": lead(record).over(chunk_window),
    }
    neighbours = chunked.withColumns(neighbour_cols).where(IS_OWN).drop(IS_OWN)
    if within is None:
        return neighbours
    return neighbours.withColumns(
        {
            name: when(F.abs(col(name)[time_col] - col(time_col)) <= within, col(name))
            for name in neighbour_cols
        }
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    starts: Column,
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Return one row per run of consecutive rows of a key, with ``start_time``, ``end_time`` and the given aggregates.

    ``df`` must come from :func:`with_neighbours`, whose partitioning is reused, and ``starts`` marks the
    first row of each run. Runs are first aggregated per chunk. Only a chunk's first and last partial
    runs can span a boundary, so only those are merged across the key's chunks.
    """
    aggregates = {"end_time": MergeableAggregate(F.max, time_col), **aggregates}
    chunk_window = Window.partitionBy(*keys, CHUNK)
    running_window = chunk_window.orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    partial_runs = (
        df.withColumn("_start", F.max(when(starts, col(time_col))).over(running_window))
        .groupBy(*keys, CHUNK, "_start")
        .agg(*(agg.combine(agg.value).alias(name) for name, agg in aggregates.items()))
    )
    ends_in_chunk = lead("_start").over(chunk_window.orderBy("_start")).isNotNull()
    merge_window = (
        Window.partitionBy(*keys, "_whole_run")
        .orderBy(CHUNK, "_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partial_runs.withColumn("_whole_run", when(ends_in_chunk, col("_start")))
        .withColumn("start_time", F.max("_start").over(merge_window))
        .groupBy(*keys, "_whole_run", "start_time")
        .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
        .drop("_whole_run")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: ColumnOrName,
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Add running totals per key. ``chunk`` must be non-decreasing when rows are sorted by ``order_by``.

    Each chunk is aggregated, the results are accumulated across chunks, and the carried-over total is
    prepended to each chunk as a seed row. ``df`` is read twice, so materialize it if it is expensive.
    """
    values = {name: as_column(agg.value) for name, agg in aggregates.items()}
    chunked = df.withColumns({CHUNK: as_column(chunk), **values})
    chunk_totals = chunked.groupBy(*keys, CHUNK).agg(
        *(agg.combine(name).alias(name) for name, agg in aggregates.items())
    )

    key_window = Window.partitionBy(*keys).orderBy(CHUNK)
    chunk_window = Window.partitionBy(*keys, CHUNK).orderBy(IS_OWN, *order_by)
    seed_cols, total_cols = {}, {}
    for name, agg in aggregates.items():
        last_chunk = Window.unboundedFollowing if agg.over == "all" else -1
        last_row = -1 if agg.over == "before" else 0
        agg_input = when(~col(IS_OWN), col(name)) if agg.over == "all" else col(name)
        seed_cols[name] = agg.combine(name).over(
            key_window.rowsBetween(Window.unboundedPreceding, last_chunk)
        )
        total_cols[name] = agg.combine(agg_input).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, last_row)
        )

    seed_rows = chunk_totals.withColumns({**seed_cols, IS_OWN: lit(False)})
    seeded = chunked.withColumn(IS_OWN, lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    return seeded.withColumns(total_cols).where(IS_OWN).drop(IS_OWN, CHUNK)


def assign_quantile_chunks(df: DataFrame, position_col: str) -> DataFrame:
    """Assign chunks for :func:`with_running_totals` by a unique number, such as a log position with arbitrary gaps.

    The boundaries are quantiles, so chunks are roughly equal in size regardless of the distribution.
    """
    num_chunks = min(4 * get_shuffle_partitions(df.sparkSession), _MAX_EVEN_CHUNKS)
    boundaries = df.approxQuantile(
        position_col,
        [index / num_chunks for index in range(1, num_chunks)],
        0.25 / num_chunks,
    )
    splits = sorted({float("-inf"), 0.0, *boundaries, float("inf")})
    bucketed = Bucketizer(
        splits=splits, inputCol=position_col, outputCol="_bucket"
    ).transform(df)
    return bucketed.withColumn(CHUNK, col("_bucket").cast("int")).drop("_bucket")


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    join_key: str,
    probe_time_col: str,
    fact_time_col: str,
    rank: Column,
) -> DataFrame:
    """Add ``match`` to each probe row: the maximum ``rank`` among facts with the same key at or before its time.

    Probes and facts are unioned into one timeline per key, which avoids generating probe-fact pairs.
    Both time columns must be timestamps.
    """
    timeline = (
        facts.select(
            join_key,
            col(fact_time_col).alias(probe_time_col),
            lit(False).alias("_asks"),
            rank.alias("_rank"),
        )
        .unionByName(
            probes.select(join_key, probe_time_col, lit(True).alias("_asks")),
            allowMissingColumns=True,
        )
        .groupBy(join_key, probe_time_col, "_asks")
        .agg(F.max("_rank").alias("_rank"))
    )
    hour = floor_div(epoch_micros(probe_time_col), HOUR * MICROS_PER_SECOND)
    matches = with_running_totals(
        timeline,
        [join_key],
        [probe_time_col, "_asks"],
        hour,
        match=MergeableAggregate(F.max, "_rank"),
    ).where("_asks")
    return balanced_join(
        probes,
        matches.select(join_key, probe_time_col, "match"),
        [join_key, probe_time_col],
        "left",
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort a table of any size and number its rows from 1, without a single-partition window.

    The sorted partitions are materialized, and each is offset by the row count of the preceding partitions.
    """
    position_cols = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted(
        ordered.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    for (partition_id, min_id, _), first_row_number in zip(
        partition_stats, accumulate((size for *_, size in partition_stats), initial=1)
    ):
        offsets[partition_id] = first_row_number - min_id
    return ordered.withColumn(
        output_col, col("_place") + lit(offsets)[col("_part")]
    ).drop(*position_cols)


def map_groups(
    df: DataFrame,
    group_start_col: str,
    kernel: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply a vectorised ``kernel`` to batches of complete groups, rather than once per group.

    Groups must be contiguous within each partition of ``df``, with ``group_start_col`` true on each group's
    first row. The kernel receives a pandas DataFrame of complete groups and their start indices.
    Callers must ensure that each group fits in memory.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def apply_kernel(parts: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            if any(len(part) for part in parts):
                groups = pd.concat(parts, ignore_index=True)
                yield kernel(groups, np.flatnonzero(groups[group_start_col]))

        buffer: list[pd.DataFrame] = []
        for batch in batches:
            starts = np.flatnonzero(batch[group_start_col])
            if len(starts):
                yield from apply_kernel([*buffer, batch.iloc[: starts[-1]]])
                buffer = [batch.iloc[starts[-1] :]]
            else:
                buffer.append(batch)
        yield from apply_kernel(buffer)

    # Pickle the kernel by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(inspect.getmodule(kernel))
    return df.mapInPandas(process_partition, schema)

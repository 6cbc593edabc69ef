"""Chunked operators must return the same results as a window partitioned by the key alone."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    isnull,
    lag,
    lead,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, collect_sorted_rows
from wakeline.operators.joins import (
    GridAxis,
    balanced_join,
    join_grid_neighbours,
    null_safe_join,
)
from wakeline.operators.sequences import (
    CHUNK,
    MergeableAggregate,
    collapse_runs,
    assign_quantile_chunks,
    number_rows,
    assign_overlapping_chunks,
    with_running_totals,
    with_neighbours,
)
from wakeline.session import session_settings


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(5)
    sparse_times = rng.sample(range(-2000, 2000), 40)
    times_by_key = {
        "hot": range(-300, 300, 2),
        "sparse": sparse_times,
        None: range(0, 90, 7),
        "one": [3],
    }
    rows = [
        (key, time, rng.choice([1] * 8 + [5, None]))
        for key, times in times_by_key.items()
        for time in times
    ]
    return spark.createDataFrame(rows, "key string, time long, value long")


def unchunked_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.mark.parametrize("within", [None, 2, 7])
def test_neighbours_match_lag_and_lead_across_chunks(readings, within):
    def get_neighbour_time(offset_fn):
        time = offset_fn("time").over(unchunked_window())
        return (
            time if within is None else when(F.abs(time - col("time")) <= within, time)
        )

    neighbours_df = with_neighbours(readings, ["key"], "time", within, width=10)
    expected_df = readings.select(
        "key", "time", get_neighbour_time(lag), get_neighbour_time(lead)
    )
    assert collect_sorted_rows(
        neighbours_df, "key", "time", "previous.time", "following.time"
    ) == collect_sorted_rows(expected_df)


def test_runs_are_merged_across_any_number_of_chunks(readings):
    is_run_start = isnull("previous") | ~col("value").eqNullSafe(col("previous.value"))
    neighbours_df = with_neighbours(readings, ["key"], "time", width=6)
    runs_df = collapse_runs(
        neighbours_df,
        ["key"],
        "time",
        is_run_start,
        size=MergeableAggregate(F.sum, lit(1)),
    )

    sorted_rows = sorted(readings.collect(), key=lambda row: (str(row.key), row.time))
    groups = (
        list(rows)
        for _, rows in itertools.groupby(
            sorted_rows, key=lambda row: (row.key, row.value)
        )
    )
    assert_same_rows(
        runs_df,
        [(rows[0].key, rows[0].time, rows[-1].time, len(rows)) for rows in groups],
    )


def test_running_totals_carry_over_between_chunks(readings):
    aggregates = {
        "a": MergeableAggregate(F.sum, "value"),
        "b": MergeableAggregate(F.max, "value", "before"),
        "c": MergeableAggregate(F.sum, "value", "all"),
    }
    expected_df = readings.withColumns(
        {
            "a": F.sum("value").over(unchunked_window()),
            "b": F.max("value").over(
                unchunked_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
            "c": F.sum("value").over(Window.partitionBy("key")),
        }
    )
    assert collect_sorted_rows(
        with_running_totals(
            readings, ["key"], ["time"], floor(col("time") / 9), **aggregates
        )
    ) == collect_sorted_rows(expected_df)


def test_quantile_chunks_are_ordered_and_balanced_despite_gaps(spark):
    positions_df = spark.range(4000).select(
        (col("id") * col("id") * col("id")).alias("position")
    )
    chunks = [
        chunk
        for _, chunk in collect_sorted_rows(
            assign_quantile_chunks(positions_df, "position"), "position", CHUNK
        )
    ]
    assert chunks == sorted(chunks) and max(map(chunks.count, set(chunks))) < 4000 / 16


@pytest.mark.parametrize("size", [0, 1000])
def test_rows_are_numbered_across_partitions(spark, size):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(spark.range(size), [desc("id")], "place")
    assert [tuple(row) for row in numbered_df.collect()] == [
        (size - row_number, row_number) for row_number in range(1, size + 1)
    ]


def test_overlap_cannot_exceed_chunk_width(readings):
    with pytest.raises(ValueError):
        assign_overlapping_chunks(readings, "time", width=10, back=11)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_join_spreads_hot_key_across_partitions_without_changing_results(
    spark, without_broadcasts, how
):
    skewed_df = spark.range(0, 6000, numPartitions=8).select(
        "id", when(col("id") % 4 == 0, col("id")).alias("key")
    )
    lookup_df = spark.range(3000).select(
        nullif("id", lit(1)).alias("key"), (-col("id")).alias("value")
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
    ):
        joined_df = balanced_join(skewed_df, lookup_df, ["key"], how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            null_safe_join(skewed_df, lookup_df, ["key"], how)
        )
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 6000 / 4
        )


def test_grid_join_returns_each_nearby_pair_once_with_few_false_positives(spark):
    rng = random.Random(2)
    points = [
        (i, i % 2, rng.randrange(-40, 40), rng.randrange(-40, 40)) for i in range(400)
    ]
    points_df = spark.createDataFrame(points, "id long, side long, x long, y long")
    axes = [GridAxis(col("x"), 2, 2), GridAxis(col("y"), 0, 3)]
    candidates = collect_sorted_rows(
        join_grid_neighbours(points_df, points_df, axes, ["side"]), "a.id", "b.id"
    )
    nearby_pairs = {
        (a[0], b[0])
        for a, b in itertools.product(points, repeat=2)
        if a[1] == b[1] and abs(a[2] - b[2]) <= 2 and 0 <= b[3] - a[3] <= 3
    }
    assert nearby_pairs <= set(candidates) and len(candidates) == len(
        set(candidates)
    ) < 5 * len(nearby_pairs)

"""Skew-resistant joins, and grid-based proximity joins that avoid a cross join."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    asin,
    broadcast,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_if,
    degrees,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    radians,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wakeline.functions.geo import EARTH_RADIUS_KM
from wakeline.session import materialize_with_metrics, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.wakeline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Tiles are hash-partitioned, so each task needs several for the load to balance.
_TILES_PER_TASK = 16
_MIN_TILE_WORK = 50_000
_MAX_TILED_KEYS = 1 << 20
# Prevents rounding errors from excluding a neighbour at exactly the search radius.
_TOLERANCE_DEGREES = 1e-6


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_size_in_bytes(value[field.name], field.dataType) for field in data_type),
            lit(16),
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            lit(16),
            lambda acc, x: acc + _size_in_bytes(x, data_type.elementType),
        )
        return coalesce(total, lit(8))
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 16
    return lit(8)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def measure_for_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether its measured size is within the broadcast limit."""
    row_size = _size_in_bytes(struct(*df.columns), df.schema)
    materialized, metrics = materialize_with_metrics(df, size=F.sum(row_size))
    return materialized, (metrics["size"] or 0) <= broadcast_limit(df.sparkSession)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared key columns, treating null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}

    def key_condition(key: str) -> Column:
        # Plain equality sorts and hashes faster, and is equivalent unless both sides are nullable.
        if left.schema[key].nullable and right.schema[key].nullable:
            return col(key).eqNullSafe(col(right_aliases[key]))
        return col(key) == col(right_aliases[key])

    return left.join(
        right.withColumnsRenamed(right_aliases), list(map(key_condition, keys)), how
    ).drop(*right_aliases.values())


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting hot keys so that none sends a task more than an even share of ``df``.

    Each key above that share is salted across as many tasks as it needs, and only its ``lookup`` rows are
    replicated. There are fewer hot keys than tasks, so they are safe to broadcast.
    """
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    rows_per_task = key_counts.agg(
        F.sum("_rows") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    salt_counts = key_counts.select(
        *keys, ceil(col("_rows") / rows_per_task).cast("int").alias("_salts")
    )
    hot_keys, metrics = materialize_with_metrics(
        salt_counts.filter(col("_salts") > 1), keys=count("*")
    )
    if not metrics["keys"]:
        return null_safe_join(df, lookup.hint("merge"), keys, how)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return null_safe_join(side, broadcast(hot_keys), keys, "left").select(
            *side.columns, salt.alias("_salt")
        )

    num_salts = coalesce("_salts", lit(1))
    # The partition id spreads duplicate rows and, unlike a random salt, is stable across task retries.
    salted = with_salt(df, pmod(F.hash(spark_partition_id(), *df.columns), num_salts))
    replicated = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def prepare_join(
    lookup: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Materialize and measure ``lookup`` once, and return a reusable :func:`balanced_join` taking ``(df, how)``."""
    lookup, can_broadcast = measure_for_broadcast(lookup)

    def join(df: DataFrame, how: str) -> DataFrame:
        return (
            null_safe_join(df, broadcast(lookup), keys, how)
            if can_broadcast
            else salted_join(df, lookup, keys, how)
        )

    return join


def balanced_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``lookup`` table with few rows per key.

    Uses a broadcast join if the lookup table is within the broadcast limit, and a salted join otherwise.
    Null keys match each other.
    """
    return prepare_join(lookup, keys)(df, how)


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, balancing the output pairs across tasks.

    A key's cost is its output pairs plus its input rows. A key costing more than a small fraction of a task's share is
    split into roughly square tiles of left rows by right rows. The number of hot keys is bounded by the task count.
    """
    num_tasks = get_shuffle_partitions(left.sparkSession)
    all_keys = left.select(key, lit(True).alias("_left")).unionByName(
        right.select(key, lit(False).alias("_left"))
    )
    key_counts = all_keys.groupBy(key).agg(
        count_if("_left").alias("_a"), count_if(~col("_left")).alias("_b")
    )
    left_count = col("_a").cast("double")
    right_count = col("_b").cast("double")
    cost = left_count * right_count + left_count + right_count
    cost_per_tile = F.sum(cost) / min(num_tasks * _TILES_PER_TASK, _MAX_TILED_KEYS)
    num_tiles = ceil(
        cost / key_counts.agg(greatest(cost_per_tile, lit(_MIN_TILE_WORK))).scalar()
    )
    tile_rows = ceil(
        least(sqrt(col("_tiles") * (left_count + 1) / (right_count + 1)), "_tiles")
    )
    hot_keys = key_counts.withColumn("_tiles", num_tiles).filter(col("_tiles") > 1)
    hot_keys = hot_keys.select(
        key, tile_rows.alias("_rows"), ceil(col("_tiles") / tile_rows).alias("_columns")
    )
    hot_keys, metrics = materialize_with_metrics(hot_keys, keys=count("*"))
    if not metrics["keys"]:
        return left.join(right.hint("merge"), key)

    def assign_tiles(side: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        num_buckets, num_replicas = (
            coalesce(f"{name}s", lit(1)) for name in (hash_axis, replica_axis)
        )
        # An explicit partition count stops AQE from coalescing tiles, which are small but expensive to join.
        return (
            side.join(broadcast(hot_keys), key, "left")
            .withColumn(
                hash_axis,
                pmod(xxhash64(spark_partition_id(), *side.columns), num_buckets),
            )
            .withColumn(replica_axis, explode(sequence(lit(0), num_replicas - 1)))
            .drop("_rows", "_columns")
            .repartition(num_tasks, key, "_row", "_column")
        )

    tiled_left = assign_tiles(left, "_row", "_column")
    tiled_right = assign_tiles(right, "_column", "_row")
    return tiled_left.join(tiled_right.hint("merge"), [key, "_row", "_column"]).drop(
        "_row", "_column"
    )


class GridAxis(NamedTuple):
    """A linear grid axis: a coordinate and the neighbour search range below and above it.

    A cell is ``spans`` times as wide as that range. Wider cells mean less row replication but more false positives.
    """

    value: Column
    below: float
    above: float
    spans: float = 2

    def _cell(self, offset: float) -> Column:
        return floor(
            (self.value.cast("double") + offset)
            / (self.spans * (self.below + self.above) or 1)
        )

    def home(self) -> Column:
        """Return the cell containing the value."""
        return self._cell(0)

    def visited(self) -> Column:
        """Return the cells that overlap the search range."""
        return sequence(self._cell(-self.below), self._cell(self.above))


class SphericalGrid(NamedTuple):
    """A spherical grid: a valid position in degrees and the great-circle search radius around it.

    Each latitude band is divided into roughly square cells, so bands nearer the poles have fewer cells.
    """

    lat: Column
    lon: Column
    km: float

    @property
    def _reach(self) -> float:
        return math.degrees(self.km / EARTH_RADIUS_KM) + _TOLERANCE_DEGREES

    def _band(self, offset: float) -> Column:
        return floor((self.lat + offset) / (4 * self._reach))

    def _columns(self, band: Column) -> Column:
        band_height = 4 * self._reach
        return greatest(
            floor(360 / band_height * cos(radians((band + 0.5) * band_height))), lit(1)
        )

    def _column(self, band: Column, offset: Column | float) -> Column:
        return floor((self.lon + offset) / 360 * self._columns(band))

    def _cell(self, band: Column, column: Column) -> Column:
        return xxhash64(band, pmod(column, self._columns(band)))

    def home(self) -> Column:
        """Return the cell containing the position."""
        return self._cell(self._band(0), self._column(self._band(0), 0))

    def visited(self) -> Column:
        """Return the cells overlapping the search circle's bounding box, which spans all longitudes around a pole."""
        sine = least(
            math.sin(math.radians(self._reach)) / cos(radians(self.lat)), lit(1.0)
        )
        half_width = when(
            F.abs(self.lat) + self._reach < 90, degrees(asin(sine))
        ).otherwise(180.0)

        def get_band_cells(band: Column) -> Column:
            columns = sequence(
                self._column(band, -half_width), self._column(band, half_width)
            )
            return transform(columns, lambda column: self._cell(band, column))

        bands = sequence(self._band(-self._reach), self._band(self._reach))
        return array_distinct(flatten(transform(bands, get_band_cells)))


def join_grid_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    axes: Sequence[GridAxis | SphericalGrid],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return candidate pairs of query struct ``a`` and target struct ``b``; the caller filters out false positives.

    Every target with the same ``keys`` that is within the query's range on all axes appears exactly once.
    Each target is assigned to one cell, and each query is replicated to all cells that its range overlaps.
    Dense cells are split across tasks according to their pair count.
    """
    cell_cols = [f"_cell_{index}" for index in range(len(axes))]
    probes = queries.withColumns(
        {name: axis.visited() for name, axis in zip(cell_cols, axes)}
    )
    for name in cell_cols:
        # A plain explode would add a size filter on each range, recomputing its coordinate.
        probes = probes.withColumn(name, explode_outer(name))
    probes = probes.select(
        struct(*queries.columns).alias("a"), xxhash64(*keys, *cell_cols).alias("_cell")
    )
    target_cell = xxhash64(*keys, *(axis.home() for axis in axes))
    indexed_targets = targets.select(
        struct(*targets.columns).alias("b"), target_cell.alias("_cell")
    )
    pairs = tiled_join(indexed_targets, probes, "_cell").drop("_cell")
    for key in keys:
        pairs = pairs.filter(col("a")[key] == col("b")[key])
    return pairs

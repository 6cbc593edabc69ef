"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory).

Set ``spread`` before expensive per-row processing to repartition a small table across all cores.
"""

import re
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline import schema
from wakeline.sources.storage import build_bounded_stream_reader, iter_data_files

_SPLIT_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def read_table(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet data with the declared schema, preserving its column order even for partitioned data."""
    return spark.read.schema(declared).parquet(path).select(*declared.names)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def _repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = [
        file.size for file in islice(iter_data_files(df.sparkSession, path), num_cores)
    ]
    num_splits = max(len(file_sizes), sum(file_sizes) // _SPLIT_BYTES)
    num_partitions = min(num_cores, sum(file_sizes) // _MIN_BYTES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > num_splits else df


def read_spread(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read a table, repartitioning it if it has too few input splits. Large tables are not shuffled."""
    return _repartition_for_parallelism(read_table(spark, path, declared), path)


def stream(
    spark: SparkSession, data_dir: str, table_name: str, declared: StructType
) -> DataFrame:
    """Stream a table's files in place, in size-limited micro-batches with no ordering guarantee."""
    path = f"{data_dir}/{table_name}.parquet"
    # The file stream source only accepts a single file if its path is a glob pattern.
    glob_pattern = re.sub(r"[][{}*?\\]", r"\\\g<0>", path[:-1]) + "[t]"
    return _repartition_for_parallelism(
        build_bounded_stream_reader(spark).schema(declared).parquet(glob_pattern), path
    )


def _read_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    declared: StructType,
    spread: bool = False,
) -> DataFrame:
    return (read_spread if spread else read_table)(
        spark, f"{data_dir}/{table_name}.parquet", declared
    )


def history(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read all stored state reports with their ingest times."""
    return _read_input(spark, data_dir, "state_history", schema.HISTORY, spread)


def messages(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the archived message log of keyed JSON payloads in arrival order."""
    return _read_input(spark, data_dir, "state_messages", schema.MESSAGES, spread)


def snapshots(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the raw responses, one row per fetch."""
    return _read_input(spark, data_dir, "state_snapshots", schema.SNAPSHOTS, spread)


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the send receipts recorded for each message batch."""
    return _read_input(spark, data_dir, "send_receipts", schema.RECEIPTS)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read viewer search and selection requests."""
    return _read_input(spark, data_dir, "viewer_requests", schema.REQUESTS)


def boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bounding boxes of the monitored areas."""
    return _read_input(spark, data_dir, "watch_boxes", schema.BOXES)

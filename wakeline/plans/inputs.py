"""Readers for the input tables that contain JSON, partitioned for parallel parsing."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.snapshots import parse_snapshots
from wakeline.sources import tables


def read_archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived messages, partitioned across the available cores."""
    return tables.messages(spark, data_dir, spread=True)


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshots, partitioned across the available cores."""
    return tables.snapshots(spark, data_dir, spread=True)


def read_parsed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots and parse their status, request time and state vectors."""
    return parse_snapshots(read_fetches(spark, data_dir))

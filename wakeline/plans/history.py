"""Queries that load, maintain and validate the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from wakeline.functions.display import to_knots
from wakeline.functions.geo import DEFAULT_REGION
from wakeline.functions.numbers import round_to_long
from wakeline.functions.reports import has_position
from wakeline.functions.text import null_if_empty
from wakeline.jobs import extracts, upkeep
from wakeline.operators import quality
from wakeline.operators.fleet import contact_span
from wakeline.operators.latest import drop_unpositioned, to_serving_format
from wakeline.plans.inputs import read_archived_messages
from wakeline.session import new_workspace_path
from wakeline.sources import tables
from wakeline.sources.history import HistoryTable, read_history, write_history


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new table from the history and the message backlog, and return summary statistics per country."""
    table = HistoryTable.in_new_database(spark, new_workspace_path(spark, "backfill"))
    upkeep.backfill(
        table, tables.history(spark, data_dir), read_archived_messages(spark, data_dir)
    )
    return (
        table.read()
        .groupBy("origin_country")
        .agg(
            count("*").alias("stored_rows"),
            count_if(has_position()).alias("positioned_rows"),
            count_distinct("icao24").alias("aircraft"),
            *contact_span(),
        )
    )


def merge_new_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the message backlog into a copy of the history and return the inserted reports."""
    target_path = new_workspace_path(spark, "merged-history")
    write_history(tables.history(spark, data_dir), target_path)
    return upkeep.merge_messages(read_archived_messages(spark, data_dir), target_path)


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, compact it into large files and return the result."""
    compacted_table = upkeep.compact(
        tables.history(spark, data_dir), new_workspace_path(spark, "compacted-history")
    )
    return compacted_table.read(upkeep.COMPACTED_SCHEMA)


def expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows older than three days, except latest positions, and count rows by country and retention status."""
    workspace = new_workspace_path(spark, "expired-history")
    cutoff = upkeep.expire(
        tables.history(spark, data_dir), f"{workspace}/kept", f"{workspace}/archive"
    )
    retained_df = read_history(spark, f"{workspace}/kept")
    archived_df = read_history(spark, f"{workspace}/archive")
    retained_df = retained_df.withColumn(
        "fate", when(col("ingest_ts") >= cutoff, "recent").otherwise("pinned")
    )
    combined_df = retained_df.unionByName(
        archived_df.withColumn("fate", lit("archived"))
    )
    return combined_df.groupBy(
        null_if_empty("origin_country").alias("origin_country")
    ).agg(
        *(
            count_if(col("fate") == status).alias(f"{status}_rows")
            for status in ("recent", "pinned", "archived")
        )
    )


def extract_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default region's history to a separate dataset and return it."""
    return extracts.extract_region(
        tables.history(spark, data_dir),
        new_workspace_path(spark, "region"),
        DEFAULT_REGION,
    )


def sample_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete tracks for a 10% sample of aircraft and return one summary row per sampled aircraft."""
    sample_df = extracts.extract_sample(
        tables.history(spark, data_dir), new_workspace_path(spark, "sample")
    )
    return sample_df.groupBy("icao24").agg(count("*").alias("reports"), *contact_span())


def normalise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert reports with a position to the serving format and add the speed in whole knots."""
    reports_df = to_serving_format(drop_unpositioned(tables.history(spark, data_dir)))
    return reports_df.withColumn("speed_knots", round_to_long(to_knots("velocity")))


def validate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reports into clean and quarantine tables, and return the validation errors of the quarantined rows."""
    workspace = new_workspace_path(spark, "screened-states")
    upkeep.screen_states(
        tables.history(spark, data_dir), f"{workspace}/clean", f"{workspace}/quarantine"
    )
    invalid_df = tables.read_table(
        spark, f"{workspace}/quarantine", upkeep.INVALID_STATES_SCHEMA
    )
    return invalid_df.select(
        "icao24", "time_position", "last_contact", "ingest_ts", "faults"
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, invalid and distinct values in each state column per ingestion day."""
    return quality.profile(tables.history(spark, data_dir, spread=True))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingestion lag statistics."""
    return quality.lag_per_hour(tables.history(spark, data_dir))

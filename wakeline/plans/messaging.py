"""Queries that audit the message log."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.upkeep import INVALID_MESSAGES_SCHEMA, screen_messages
from wakeline.operators import delivery
from wakeline.operators.messages import profile_payload_fields
from wakeline.plans.inputs import read_archived_messages
from wakeline.session import new_workspace_path
from wakeline.sources import tables


def count_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records delivered by each publish, per batch and in total."""
    return delivery.delivered_per_batch(tables.receipts(spark, data_dir))


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each publish's receipts with the log to find lost messages, duplicates and missing receipts."""
    return delivery.reconcile(
        tables.receipts(spark, data_dir), tables.messages(spark, data_dir)
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into accepted and quarantine tables, and return the quarantined messages."""
    workspace = new_workspace_path(spark, "screened-messages")
    screen_messages(
        read_archived_messages(spark, data_dir),
        f"{workspace}/accepted",
        f"{workspace}/quarantine",
    )
    return tables.read_table(spark, f"{workspace}/quarantine", INVALID_MESSAGES_SCHEMA)


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in payloads to detect schema drift."""
    return profile_payload_fields(read_archived_messages(spark, data_dir))


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrived after a newer position for the same aircraft, with their lag in seconds."""
    return delivery.find_out_of_order_messages(read_archived_messages(spark, data_dir))


def frequent_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot partition keys with at least 2% of an hour's messages, which would overload a single consumer."""
    return delivery.find_hot_keys(tables.messages(spark, data_dir))

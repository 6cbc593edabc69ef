"""Delivery metrics for the message log: reconciliation, message ordering, partition key skew and latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    try_subtract,
    when,
)

from wakeline.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_seconds,
    floor_div,
    floor_to_multiple,
)
from wakeline.functions.text import digest
from wakeline.operators.joins import balanced_join
from wakeline.operators.messages import decode_messages
from wakeline.operators.sequences import (
    CHUNK,
    MergeableAggregate,
    as_of_join,
    assign_quantile_chunks,
    with_running_totals,
)
from wakeline.session import materialize

# A message is not matched to a batch sent more than this many seconds before it arrived.
MAX_DELIVERY_SECONDS = 60

_BATCHES_PER_CHUNK = 1 << 14


def _rejected_count() -> Column:
    return coalesce("failed_count", lit(0))


def delivered_per_batch(receipts: DataFrame) -> DataFrame:
    """Count the accepted records per batch, with running and overall totals for each publish."""
    delivered = col("batch_size") - _rejected_count()
    batches = receipts.select(
        "publish_id", "batch_no", "request_time", delivered.alias("delivered")
    ).distinct()
    return with_running_totals(
        batches,
        ["publish_id"],
        ["batch_no"],
        floor_div("batch_no", _BATCHES_PER_CHUNK),
        running_delivered=MergeableAggregate(F.sum, "delivered"),
        total_delivered=MergeableAggregate(F.sum, "delivered", "all"),
    )


def with_running_sent(receipts: DataFrame) -> DataFrame:
    """Add a running total of accepted records per publish, up to and including each receipt's batch."""
    chunk = floor_div("batch_no", _BATCHES_PER_CHUNK)
    accepted = col("batch_size") - _rejected_count()
    return with_running_totals(
        receipts,
        ["publish_id"],
        ["batch_no"],
        chunk,
        running_sent=MergeableAggregate(F.sum, accepted),
    )


def reconcile(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare producer counts with message log counts and assign each publish a reconciliation ``status``."""
    receipt_counts = (
        receipts.select("publish_id", "batch_no", "batch_size", "failed_count")
        .distinct()
        .groupBy("publish_id")
        .agg(
            F.sum("batch_size").alias("sent"),
            F.sum(_rejected_count()).alias("rejected"),
        )
    )
    log_counts = (
        messages.groupBy("publish_id", "partition_key", digest("payload"))
        .count()
        .groupBy("publish_id")
        .agg(F.sum("count").alias("logged"), count("*").alias("distinct_logged"))
    )
    expected = col("sent") - col("rejected")
    status = (
        when(expected.isNull(), "no_receipt")
        .when(col("logged") < expected, "short")
        .when(col("logged") > expected, "surplus")
        .otherwise("match")
    )
    joined = receipt_counts.join(log_counts, "publish_id", "full").fillna(
        0, ["logged", "distinct_logged"]
    )
    return joined.withColumn("status", status)


def find_out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Return messages whose position time is older than that of an earlier message with the same partition key."""
    decoded = decode_messages(
        messages, ["time_position"], keep=["sequence_no", "partition_key"]
    )
    chunked = assign_quantile_chunks(
        materialize(decoded.filter(isnotnull("time_position"))), "sequence_no"
    )
    max_prior_time = MergeableAggregate(F.max, "time_position", "before")
    return (
        with_running_totals(
            chunked,
            ["partition_key"],
            ["sequence_no"],
            CHUNK,
            newest_before=max_prior_time,
        )
        .filter(col("time_position") < col("newest_before"))
        .withColumn("seconds_behind", try_subtract("newest_before", "time_position"))
    )


def find_hot_keys(messages: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the partition keys with at least ``min_percent`` of an arrival hour's messages, using exact counts."""
    hour_start = floor_to_multiple(epoch_seconds("arrived_at"), HOUR).alias(
        "hour_start"
    )
    key_counts = materialize(
        messages.groupBy(hour_start, "partition_key").agg(count("*").alias("messages"))
    )
    hourly_totals = key_counts.groupBy("hour_start").agg(
        F.sum("messages").alias("hour_messages")
    )
    return (
        balanced_join(key_counts, hourly_totals, ["hour_start"])
        .filter(col("messages") * 100 >= col("hour_messages") * min_percent)
        .select("hour_start", "partition_key", "hour_messages", "messages")
    )


def match_receipts(
    arrivals: DataFrame, receipts: DataFrame, tolerance: int = MAX_DELIVERY_SECONDS
) -> DataFrame:
    """As-of join each message to the latest preceding batch of its publish and compute the delivery latency.

    ``batch_no`` and ``latency_ms`` are null if no batch was sent within ``tolerance`` seconds before arrival.
    """
    matched = as_of_join(
        arrivals,
        receipts,
        "publish_id",
        "arrived_at",
        "sent_at",
        struct("sent_at", "batch_no"),
    )
    latency_micros = epoch_micros("arrived_at") - epoch_micros("match.sent_at")
    is_recent = latency_micros <= tolerance * MICROS_PER_SECOND
    return matched.select(
        *arrivals.columns,
        when(is_recent, col("match.batch_no")).alias("batch_no"),
        when(is_recent, floor_div(latency_micros, 1000)).alias("latency_ms"),
    )

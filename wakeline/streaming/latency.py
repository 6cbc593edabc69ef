"""Measure delivery latency by joining the message stream with the receipt stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import MICROS_PER_SECOND, epoch_micros
from wakeline.operators.delivery import MAX_DELIVERY_SECONDS, match_receipts
from wakeline.schema import LONG, TIMESTAMP, build_schema
from wakeline.session import materialize, materialize_with_metrics
from wakeline.sources.storage import FoldedTable
from wakeline.streaming.runner import Run

_ARRIVAL = build_schema(sequence_no=LONG, publish_id=LONG, arrived_at=TIMESTAMP)
_BATCH = build_schema(publish_id=LONG, batch_no=LONG, sent_at=TIMESTAMP)
_LATENCY_RESULT = build_schema(_ARRIVAL, batch_no=LONG, latency_ms=LONG, revision=LONG)


def _get_latest_revisions(outcomes: DataFrame) -> DataFrame:
    latest_values = (
        max_by(name, "revision").alias(name)
        for name in ("batch_no", "latency_ms", "revision")
    )
    return (
        outcomes.groupBy(*_ARRIVAL.names)
        .agg(*latest_values)
        .sortWithinPartitions("publish_id")
    )


def _deduplicate_batches(batches: DataFrame) -> DataFrame:
    return batches.distinct().sortWithinPartitions("publish_id")


class DeliveryLatency:
    """Track each message's send batch and latency, regardless of how far either stream lags behind the other.

    A watermarked stream-stream join would drop late receipts and pair every message with every batch of its
    publish. Instead, each message is written immediately, matched or not, and updated only if a later receipt
    is a better match.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.outcomes = FoldedTable(
            spark, f"{path}/outcomes", _LATENCY_RESULT, _get_latest_revisions
        )
        self.batches = FoldedTable(
            spark, f"{path}/batches", _BATCH, _deduplicate_batches
        )

    def start(
        self, messages: DataFrame, receipts: DataFrame, run: Run
    ) -> StreamingQuery:
        """Start the query on the union of the message and receipt streams."""
        combined_df = messages.select(*_ARRIVAL.names).unionByName(
            receipts.select(*_BATCH.names), allowMissingColumns=True
        )
        return run.each_batch(combined_df, self._match, self.outcomes)

    def read(self) -> DataFrame:
        """Return one row per processed message; ``batch_no`` and ``latency_ms`` are null until a receipt matches."""
        return self.outcomes.read().drop("arrived_at", "revision")

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        is_receipt = isnull("sequence_no")
        batch_df, bounds = materialize_with_metrics(
            batch_df,
            lowest=F.min("publish_id"),
            highest=F.max("publish_id"),
            first_sent=epoch_micros(F.min("sent_at")),
            last_explained=epoch_micros(F.max("sent_at"))
            + MAX_DELIVERY_SECONDS * MICROS_PER_SECOND,
        )
        self.batches.apply(batch_df.filter(is_receipt), batch_id)

        # Both tables have few segments and are sorted by publish_id, so scans skip Parquet pages outside this range.
        in_publish_range = col("publish_id").between(
            bounds["lowest"], bounds["highest"]
        )
        may_change = in_publish_range & epoch_micros("arrived_at").between(
            bounds["first_sent"], bounds["last_explained"]
        )
        previous_results = _get_latest_revisions(
            self.outcomes.changes(up_to=batch_id - 1).filter(may_change)
        )
        match_result = struct("batch_no", "latency_ms")
        arrivals = materialize(
            batch_df.filter(~is_receipt)
            .select(*_ARRIVAL.names)
            .unionByName(
                previous_results.select(*_ARRIVAL.names, match_result.alias("written")),
                allowMissingColumns=True,
            )
        )
        matched_df = match_receipts(
            arrivals, self.batches.changes(up_to=batch_id).filter(in_publish_range)
        )
        changed_df = matched_df.filter(~match_result.eqNullSafe(col("written")))
        self.outcomes.apply(
            changed_df.withColumn("revision", lit(batch_id).cast("long")), batch_id
        )

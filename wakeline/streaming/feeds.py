"""Append-only feeds that depend on message order.

Micro-batches must arrive in ``sequence_no`` order; messages within a micro-batch may be in any order.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wakeline.functions.reports import has_position, is_airborne, has_valid_coordinates
from wakeline.functions.text import digest, has_text
from wakeline.operators.boxes import prepare_box_join, box_contains
from wakeline.operators.changes import is_visible, classify_marker_change
from wakeline.operators.joins import balanced_join
from wakeline.operators.messages import decode_messages
from wakeline.operators.sequences import (
    CHUNK,
    MergeableAggregate,
    assign_quantile_chunks,
    with_running_totals,
)
from wakeline.schema import DOUBLE, FLAG, LONG, MESSAGES, TEXT, build_schema
from wakeline.session import materialize
from wakeline.sources.storage import AppendLog, FoldedTable
from wakeline.streaming.runner import Run

_POSITION = build_schema(
    icao24=TEXT,
    time_position=LONG,
    last_contact=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    on_ground=FLAG,
)


class DistinctMessages(AppendLog):
    """A message log that drops the duplicates caused by sender retries within a publish."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MESSAGES)

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start deduplicating messages, keeping the first occurrence no matter how late its duplicates arrive.

        ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, the state maps each payload
        digest to its minimum sequence number, and only the message with that number is emitted.
        """
        duplicate_groups = messages.groupBy(
            "publish_id", "partition_key", digest("payload")
        )
        first_occurrences = duplicate_groups.agg(
            F.min("sequence_no").alias("first")
        ).select("first")
        return run.each_batch(
            messages.unionByName(first_occurrences, allowMissingColumns=True),
            self._pass_on,
            self,
            "update",
        )

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        first_occurrences = batch_df.select(col("first").alias("sequence_no"))
        self.append(
            batch_df.join(first_occurrences, "sequence_no", "left_semi"), batch_id
        )


class PositionFeed(AppendLog, ABC):
    """Base class for feeds that emit events for messages newer than the aircraft's last accepted message.

    A per-key stateful function would process all messages for a hot key in one task. Instead, the last accepted
    message per aircraft is stored in a table, and each batch computes a chunked running maximum seeded with the
    rows for its aircraft. Events and state changes are both committed by batch ID, so replays are idempotent.
    """

    NEWER_BY: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, f"{path}/events", schema)
        state_schema = build_schema(_POSITION, sequence_no=LONG)
        self.last_accepted = FoldedTable(
            spark, f"{path}/last_accepted", state_schema, self._last_per_aircraft
        )

    @abstractmethod
    def is_usable(self) -> Column:
        """Return a predicate selecting the decoded messages that are valid for this feed."""

    @abstractmethod
    def events(self, accepted_df: DataFrame) -> DataFrame:
        """Derive events from accepted messages. The ``previous`` column holds the preceding accepted message."""

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start the feed on a message stream with a ``sequence_no`` column."""
        positions = decode_messages(
            messages, _POSITION.names, keep=["sequence_no"]
        ).filter(self.is_usable())
        return run.each_batch(positions, self._advance, self)

    def _rank(self) -> Column:
        """Build a struct whose maximum is the last accepted message: the newest, with ties going to the first sent."""
        value_cols = [
            name
            for name in self.last_accepted.schema.names
            if name not in (*self.NEWER_BY, "icao24")
        ]
        return struct(
            *self.NEWER_BY, bitwise_not("sequence_no").alias("earliness"), *value_cols
        )

    def _last_per_aircraft(self, messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("icao24")
            .agg(F.max(self._rank()).alias("last"))
            .select("icao24", "last.*")
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        df = batch_df.withColumn("is_new", lit(True))
        if batch_id:
            previous_state = self.last_accepted.changes(up_to=batch_id - 1)
            matched_state = balanced_join(
                previous_state, batch_df.select("icao24").distinct(), ["icao24"], "semi"
            )
            df = materialize(
                df.unionByName(matched_state.withColumn("is_new", lit(False)))
            )

        previous_max = MergeableAggregate(F.max, self._rank(), "before")
        with_previous = with_running_totals(
            assign_quantile_chunks(df, "sequence_no"),
            ["icao24"],
            ["sequence_no"],
            CHUNK,
            previous=previous_max,
        )
        is_newer = struct(*self.NEWER_BY) > struct(
            *(f"previous.{name}" for name in self.NEWER_BY)
        )
        self.append(
            self.events(
                with_previous.filter(col("is_new") & (isnull("previous") | is_newer))
            ),
            batch_id,
        )
        self.last_accepted.apply(batch_df, batch_id)


class MarkerChanges(PositionFeed):
    """A change feed of map markers to add, move and remove."""

    NEWER_BY = ("time_position", "last_contact")
    SCHEMA = build_schema(
        sequence_no=LONG,
        icao24=TEXT,
        change=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        time_position=LONG,
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.SCHEMA)

    def is_usable(self) -> Column:
        return has_position()

    def events(self, accepted_df: DataFrame) -> DataFrame:
        changes = accepted_df.withColumn(
            "change", classify_marker_change(is_visible(col("previous")), is_airborne())
        )
        return changes.filter(isnotnull("change")).withColumnsRenamed(
            {"latitude": "lat", "longitude": "lon"}
        )


class BoxAlerts(PositionFeed):
    """Geofence alerts emitted when an aircraft enters or exits a monitored bounding box."""

    NEWER_BY = ("time_position",)
    SCHEMA = build_schema(
        sequence_no=LONG, box_id=LONG, icao24=TEXT, time_position=LONG, alert=TEXT
    )

    def __init__(self, spark: SparkSession, path: str, boxes: DataFrame):
        super().__init__(spark, path, self.SCHEMA)
        self._in_boxes = prepare_box_join(boxes)

    def is_usable(self) -> Column:
        return has_text("icao24") & isnotnull("time_position") & has_valid_coordinates()

    def events(self, accepted_df: DataFrame) -> DataFrame:
        current_pos = struct("latitude", "longitude")
        previous_pos = struct("previous.latitude", "previous.longitude")
        crossings = array(
            struct(
                lit("enter").alias("alert"),
                current_pos.alias("inside"),
                previous_pos.alias("outside"),
            ),
            struct(
                lit("exit").alias("alert"),
                previous_pos.alias("inside"),
                current_pos.alias("outside"),
            ),
        )
        candidates = accepted_df.select(
            "sequence_no", "icao24", "time_position", inline(crossings)
        )
        box_matches = self._in_boxes(candidates, "inside.latitude", "inside.longitude")
        return box_matches.filter(
            ~box_contains("outside.latitude", "outside.longitude").eqNullSafe(True)
        )

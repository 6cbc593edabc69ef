"""Streaming aggregations that handle arbitrarily late and out-of-order messages.

No watermarks are used. Map-side partial aggregation reduces a hot ``icao24`` key to a few rows before
the shuffle, rather than shuffling a third of the batch for that key.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import floor_div, floor_to_multiple
from wakeline.functions.numbers import finite_or_null
from wakeline.functions.reports import is_airborne, is_on_ground
from wakeline.functions.text import empty_if_null, has_text
from wakeline.operators.latest import LATEST_COLUMNS, latest_view
from wakeline.operators.messages import decode_messages
from wakeline.schema import DOUBLE, LONG, TEXT, build_schema
from wakeline.sources.published import PublishedView
from wakeline.sources.storage import FoldedTable
from wakeline.streaming.runner import Run


class LiveView(PublishedView):
    """The latest state of each aircraft, published with its count after every micro-batch."""

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start updating the view from a message stream."""
        return self.start_on_reports(decode_messages(messages, LATEST_COLUMNS), run)

    def start_on_reports(self, reports: DataFrame, run: Run) -> StreamingQuery:
        """Start the query on typed reports, such as the history. State holds one row per aircraft ever seen."""
        return run.each_batch(latest_view(reports), self.publish, self, "complete")


class CountryTraffic(FoldedTable):
    """Traffic per country in sliding event-time windows. Late reports update earlier windows."""

    WINDOW_SECONDS, SLIDE_SECONDS = 600, 300
    SCHEMA = build_schema(
        window_start=LONG,
        origin_country=TEXT,
        reports=LONG,
        airborne_reports=LONG,
        aircraft=LONG,
        mean_velocity=DOUBLE,
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.SCHEMA, self._merge)

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start aggregating a message stream. Each micro-batch writes only the windows it updates.

        Streaming aggregations do not support distinct counts, so the state holds one row per aircraft per window,
        plus the window totals under a null ``icao24``. An aircraft is counted in the batch that creates its row.
        """
        fields = ["icao24", "origin_country", "last_contact", "on_ground", "velocity"]
        latest_start = floor_to_multiple("last_contact", self.SLIDE_SECONDS)
        window_starts = [
            try_subtract(latest_start, lit(offset))
            for offset in range(0, self.WINDOW_SECONDS, self.SLIDE_SECONDS)
        ]
        totals_key = lit(None).cast("string")
        group_keys = when(has_text("icao24"), array(totals_key, "icao24")).otherwise(
            array(totals_key)
        )
        updates = (
            decode_messages(messages, fields)
            .filter(isnotnull("last_contact"))
            .withColumn("batch_time", current_timestamp())
            .withColumn("window_start", explode(array(*window_starts)))
            .withColumn("icao24", explode(group_keys))
            .groupBy(
                "window_start",
                empty_if_null("origin_country").alias("origin_country"),
                "icao24",
            )
            .agg(
                count("*").alias("reports"),
                count_if(is_airborne()).alias("airborne_reports"),
                avg(finite_or_null("velocity")).alias("mean_velocity"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        changes = updates.withColumn(
            "aircraft", (isnotnull("icao24") & col("is_new")).cast("long")
        )
        return run.each_batch(changes, self.apply, self, "update")

    @staticmethod
    def _merge(changes: DataFrame) -> DataFrame:
        # Totals are cumulative and cover all aircraft, so the row with the most reports holds the current totals.
        totals = F.max(struct("reports", "airborne_reports", "mean_velocity"))
        return (
            changes.groupBy("window_start", "origin_country")
            .agg(totals.alias("totals"), F.sum("aircraft").alias("aircraft"))
            .select("*", "totals.*")
        )


class ContactSessions(FoldedTable):
    """Sessions of continuous contact per aircraft. A late report that bridges a gap merges two sessions."""

    SCHEMA = build_schema(
        icao24=TEXT, start_time=LONG, end_time=LONG, reports=LONG, ground_reports=LONG
    )

    def __init__(self, spark: SparkSession, path: str, max_gap: int = 300):
        super().__init__(spark, path, self.SCHEMA, self._merge)
        self.max_gap = max_gap

    def _merge(self, sessions: DataFrame) -> DataFrame:
        """Merge each aircraft's sessions that overlap or are at most ``max_gap`` seconds apart."""
        aircraft_window = Window.partitionBy("icao24").orderBy("start_time")
        previous_max_end = F.max("end_time").over(
            aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = (
            try_subtract("start_time", previous_max_end) <= self.max_gap
        ).eqNullSafe(True)
        return (
            sessions.withColumn("opens", when(~is_same_session, col("start_time")))
            .withColumn("start_time", F.max("opens").over(aircraft_window))
            .groupBy("icao24", "start_time")
            .agg(
                F.max("end_time").alias("end_time"),
                *(F.sum(c).alias(c) for c in ("reports", "ground_reports"))
            )
        )

    def _add(self, contacts: DataFrame, batch_id: int) -> None:
        # Gaps within a time bucket cannot exceed max_gap, so even a hot key reduces to one session per bucket.
        partial_sessions = contacts.groupBy(
            "icao24", floor_div("last_contact", self.max_gap + 1)
        ).agg(
            F.min("last_contact").alias("start_time"),
            F.max("last_contact").alias("end_time"),
            count("*").alias("reports"),
            count_if(is_on_ground()).alias("ground_reports"),
        )
        self.apply(partial_sessions, batch_id)

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start sessionizing a message stream. Each micro-batch writes only its own sessions, merged on read."""
        reports = decode_messages(messages, ["icao24", "last_contact", "on_ground"])
        return run.each_batch(
            reports.filter(has_text("icao24") & isnotnull("last_contact")),
            self._add,
            self,
        )

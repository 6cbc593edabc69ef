"""Publish the serving view from the history, either once or periodically."""

import itertools
import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.operators.latest import (
    LATEST_COLUMNS,
    RECENCY_COLUMNS,
    latest_per_aircraft,
    latest_view,
    build_aircraft_list,
    merge_latest,
)
from wakeline.operators.messages import decode_messages
from wakeline.schema import LONG, SERVED, STATE, TEXT, build_schema
from wakeline.sources.published import PublishedView
from wakeline.sources.storage import VersionedTable

logger = logging.getLogger(__name__)

EXPORT_SCHEMA = build_schema(build_schema(list_position=LONG), SERVED)
LATEST_TABLE_SCHEMA = build_schema(
    icao24=TEXT,
    action=TEXT,
    **{
        name: STATE[name].dataType
        for name in ("callsign", "origin_country", *RECENCY_COLUMNS)
    }
)


def export_view(
    history: DataFrame, path: str, clock: Column | None = None
) -> PublishedView:
    """Publish each aircraft's last position as JSON records, newest first, with one status record."""
    view = PublishedView(history.sparkSession, path, EXPORT_SCHEMA, "json")
    view.publish(build_aircraft_list(latest_per_aircraft(history)), clock=clock)
    return view


def refresh(
    view: PublishedView,
    load_history: Callable[[], DataFrame],
    version: int | None = None,
    clock: Column | None = None,
) -> None:
    """Publish the latest view. On failure, publish the error and keep the last successful view."""
    try:
        view.publish(latest_view(load_history()), version, clock)
    except Exception as error:
        logger.warning("refresh of %s failed: %s", view.path, error)
        view.publish_error(str(error), version)


def refresh_periodically(
    view: PublishedView, load_history: Callable[[], DataFrame], times: int | None = None
) -> None:
    """Run ``times`` refreshes (unlimited if None), sleeping for the view's pull interval between them."""
    for refresh_count in itertools.islice(itertools.count(), times):
        if refresh_count:
            time.sleep(view.pull_interval)
        refresh(view, load_history)


class LatestTable(VersionedTable):
    """Table of the latest row per aircraft, with the ``action`` applied to it by the last merge."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LATEST_TABLE_SCHEMA)

    def rebuild(self, history: DataFrame) -> None:
        """Overwrite the table with the latest row per aircraft from the history."""
        self.replace(latest_per_aircraft(history).withColumn("action", lit("inserted")))

    def upsert(self, messages: DataFrame) -> None:
        """Insert new aircraft and update those with a newer report, without reading the history."""
        self.replace(
            merge_latest(self.read(), decode_messages(messages, LATEST_COLUMNS))
        )

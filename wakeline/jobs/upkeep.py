"""History maintenance: backfill, compaction, retention and validation."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.clock import (
    DAY,
    epoch_micros,
    from_epoch_micros,
    subtract_seconds,
)
from wakeline.functions.reports import has_position
from wakeline.functions.text import null_if_empty
from wakeline.operators.joins import prepare_join
from wakeline.operators.messages import (
    decode_messages,
    validate_messages,
    stamp_ingest_time,
)
from wakeline.operators.quality import faults, violates_any_rule
from wakeline.schema import HISTORY, LONG, STATE, STATE_COLUMNS, TEXT, build_schema
from wakeline.session import materialize, materialize_with_metrics
from wakeline.sources.history import (
    HistoryFiles,
    HistoryTable,
    read_history,
    write_history,
)

logger = logging.getLogger(__name__)

# Reports that match on these columns are duplicates.
DEDUP_KEY = ("icao24", "time_position", "last_contact")
RETENTION_SECONDS = 3 * DAY

# The duplicate-hash bitmap holds at most 2**_BITMAP_WORD_BITS 64-bit words.
_BITMAP_WORD_BITS = 20
# Reports are counted in time buckets of 2**_PERIOD_BITS seconds.
_PERIOD_BITS = 12

COMPACTED_SCHEMA = build_schema(HISTORY, copies=LONG)
INVALID_STATES_SCHEMA = build_schema(HISTORY, faults=TEXT)
INVALID_MESSAGES_SCHEMA = build_schema(
    sequence_no=LONG, partition_key=TEXT, reason=TEXT, bad_fields=TEXT, payload=TEXT
)
SEQUENCED_STATES_SCHEMA = build_schema(build_schema(sequence_no=LONG), STATE)


def backfill(
    table: HistoryTable,
    history: DataFrame | None = None,
    messages: DataFrame | None = None,
) -> None:
    """Create the table if it does not exist, then append existing reports followed by a message backlog."""
    table.create()
    if history is not None:
        table.append(history)
    if messages is not None:
        table.append(stamp_ingest_time(decode_messages(messages)))


def merge_messages(messages: DataFrame, history_path: str) -> DataFrame:
    """Append and return the reports not yet in the history, keeping the first message for each.

    Existing keys and incoming messages share one aggregation, so duplicates are combined before the shuffle.
    """
    existing_keys = read_history(messages.sparkSession, history_path).select(*DEDUP_KEY)
    incoming = decode_messages(messages, keep=["sequence_no"]).select(
        *DEDUP_KEY, struct("*").alias("message")
    )
    new_reports = (
        incoming.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*DEDUP_KEY)
        .agg(
            F.min("message").alias("first"), F.max(isnull("message")).alias("is_stored")
        )
        .filter(~col("is_stored"))
        .select("first.*")
    )
    inserted, metrics = materialize_with_metrics(new_reports, reports=count("*"))
    if metrics["reports"]:
        write_history(stamp_ingest_time(inserted), history_path, append=True)
    logger.info("inserted %d reports into %s", metrics["reports"], history_path)
    return inserted


def _split_duplicate_candidates(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the history into known unique rows and duplicate candidates, shuffling only hashes.

    Duplicate hashes are recorded in a bounded-size bitmap, so collisions can add false positives to the candidates.
    """
    hashed = history.withColumn("_hash", xxhash64(*STATE_COLUMNS))
    word_index = shiftrightunsigned("_hash", 64 - _BITMAP_WORD_BITS)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), col("_hash").bitwiseAND(63).cast("int")
    )
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    join_bitmap = prepare_join(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_marks")
        ),
        ["_word"],
    )
    joined = join_bitmap(hashed.withColumn("_word", word_index), "left")
    is_unique = coalesce("_marks", lit(0)).bitwiseAND(mask) == 0
    return joined.filter(is_unique).select(*history.columns), joined.filter(
        ~is_unique
    ).select(*history.columns)


def compact(history: DataFrame, path: str, sort: bool = False) -> HistoryFiles:
    """Deduplicate the history and publish it as a new version, keeping each report's earliest ingest time.

    ``history`` may be the table's current version, in which case its ``copies`` counts carry over.
    Readers see the old version until the new one is complete. With ``sort``, files are sorted by
    aircraft and time: slower to write, but smaller, and lookups can skip most of their pages.
    """
    copies = coalesce("copies", lit(1)) if "copies" in history.columns else lit(1)
    # Adding zero normalizes -0.0 to 0.0, as groupBy does.
    normalized = {
        name: col(name) + 0.0
        for name, dtype in history.select(*STATE_COLUMNS).dtypes
        if dtype == "double"
    }
    normalized |= {
        "origin_country": null_if_empty("origin_country"),
        "copies": copies.cast("long"),
    }
    unique_rows, candidates = _split_duplicate_candidates(
        history.withColumns(normalized).select(*COMPACTED_SCHEMA.names)
    )
    merged = candidates.groupBy(*STATE_COLUMNS).agg(
        F.min("ingest_ts").alias("ingest_ts"), F.sum("copies").alias("copies")
    )
    deduplicated = unique_rows.unionByName(merged)
    files = HistoryFiles.find(history.sparkSession, path)
    files.replace(deduplicated, sort_by=DEDUP_KEY if sort else ())
    return files


def count_reports_by_country(history: DataFrame) -> DataFrame:
    """Count ``stored_rows``, distinct ``reports`` and distinct ``aircraft`` per country.

    Within a time bucket, a report's two timestamps pack into one int, so each report adds four bytes to the shuffle.
    """
    stored_rows = F.sum("stored_rows").alias("stored_rows")
    time_columns = DEDUP_KEY[1:]
    position_offset, contact_offset = (
        coalesce(pmod(name, lit(1 << _PERIOD_BITS)), lit(0)).cast("int")
        for name in time_columns
    )
    report_count = size(
        collect_set(shiftleft(position_offset, _PERIOD_BITS) + contact_offset)
    )
    return (
        history.groupBy(
            "icao24",
            *(shiftright(name, _PERIOD_BITS) for name in time_columns),
            "origin_country"
        )
        .agg(count("*").alias("stored_rows"), report_count.alias("reports"))
        .groupBy("origin_country", "icao24")
        .agg(stored_rows, F.sum("reports").alias("reports"))
        .groupBy("origin_country")
        .agg(
            stored_rows,
            F.sum("reports").alias("reports"),
            count("icao24").alias("aircraft"),
        )
    )


def expire(
    history: DataFrame,
    retained_path: str,
    archive_path: str,
    retention: int = RETENTION_SECONDS,
) -> Column:
    """Split the history into retained and archived rows, and return the cutoff.

    The cutoff is ``retention`` seconds before the latest ingest time. An older row is retained if it may be its
    aircraft's last known position. One pass finds the cutoff and those positions, and each output takes one more.
    """
    position = when(has_position(), struct("time_position", lit(True).alias("is_last")))
    aircraft = history.groupBy("icao24").agg(
        F.max(position).alias("last"), F.max("ingest_ts").alias("ingest_ts")
    )
    aircraft, metrics = materialize_with_metrics(
        aircraft, newest=epoch_micros(F.max("ingest_ts"))
    )
    cutoff = subtract_seconds(from_epoch_micros(lit(metrics["newest"] or 0)), retention)
    join_last_position = prepare_join(
        aircraft.select("icao24", "last.*").filter("is_last"),
        ["icao24", "time_position"],
    )

    joined = join_last_position(history, "left")
    is_retained = (col("ingest_ts") >= cutoff) | (isnotnull("is_last") & has_position())
    joined.filter(~is_retained).drop("is_last").write.parquet(archive_path)
    write_history(joined.filter(is_retained).drop("is_last"), retained_path)
    return cutoff


def screen_states(history: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid reports unchanged to ``clean_path``, and quarantine invalid ones with their ``faults``."""
    history.filter(~violates_any_rule()).write.parquet(clean_path)
    history.filter(violates_any_rule()).withColumn("faults", faults()).write.parquet(
        quarantine_path
    )


def screen_messages(
    messages: DataFrame, accepted_path: str, quarantine_path: str
) -> None:
    """Write decoded valid messages to ``accepted_path``, and quarantine invalid ones with their reason and payload."""
    is_valid = isnull("reason")
    validated = validate_messages(messages).withColumn(
        "payload", when(~is_valid, col("payload"))
    )
    results = materialize(
        validated.select(*INVALID_MESSAGES_SCHEMA.names, *STATE_COLUMNS)
    )
    results.filter(is_valid).select(*SEQUENCED_STATES_SCHEMA.names).write.parquet(
        accepted_path
    )
    results.filter(~is_valid).select(*INVALID_MESSAGES_SCHEMA.names).hint(
        "rebalance"
    ).write.parquet(quarantine_path)

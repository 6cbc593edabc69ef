"""Parse fetched snapshot documents into state records with named, typed columns.

A snapshot's vectors stay in one array until the bounding box filter and limit have been applied. This
preserves their order without a shuffle and lets every step also run on a streaming DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from wakeline.functions.clock import epoch_seconds, floor_div
from wakeline.functions.columns import once
from wakeline.functions.documents import (
    STRICT_JSON_OPTIONS,
    try_cast_json_value,
    blank_string_values,
    parse_json_strict,
)
from wakeline.functions.geo import Box
from wakeline.functions.text import digest
from wakeline.operators.sequences import (
    MergeableAggregate,
    collapse_runs,
    number_rows,
    with_neighbours,
)
from wakeline.schema import HTTP_OK, LONG, STATE, STATE_COLUMNS, TEXT, build_schema
from wakeline.session import materialize

_SNAPSHOTS_PER_CHUNK = 1000
_VECTOR_TYPE = ArrayType(TEXT)
_DOCUMENT_SCHEMA = build_schema(time=LONG, states=ArrayType(_VECTOR_TYPE))


def _parse_malformed_document(body: Column) -> Column:
    """Parse the time and vectors of a JSON object whose time is not an integer or whose states are not all arrays."""

    def parse_states(json_text: Column) -> Column:
        return from_json(
            json_text, build_schema(states=ArrayType(TEXT)), STRICT_JSON_OPTIONS
        )["states"]

    def parse_vector(item: Column, blanked_item: Column) -> Column:
        return when(blanked_item.startswith("["), from_json(item, _VECTOR_TYPE))

    time = from_json(body, build_schema(time=LONG), STRICT_JSON_OPTIONS)["time"]
    return struct(
        time.alias("time"),
        zip_with(
            parse_states(body), parse_states(blank_string_values(body)), parse_vector
        ).alias("states"),
    )


def _document(body: Column) -> Column:
    """Parse the body's time and vectors; null if it is not a JSON object. Only malformed bodies are reparsed."""
    is_object = parse_json_strict(body, build_schema(time=TEXT)).isNotNull()
    return coalesce(
        parse_json_strict(body, _DOCUMENT_SCHEMA),
        when(is_object, _parse_malformed_document(body)),
    )


def _request_time(body: Column, document_time: Column, fetch_time: Column) -> Column:
    """Return the document's time, or ``fetch_time`` if the key is missing. An explicit null stays null."""
    return coalesce(
        document_time, when(~array_contains(json_object_keys(body), "time"), fetch_time)
    )


def parse_snapshots(fetches: DataFrame) -> DataFrame:
    """Add ``status`` (ok, failed or unreadable) and, where it is ok, ``request_time`` and ``vectors``."""
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    body, document = col("body"), col("_document")
    is_parsed = document.isNotNull()
    parsed = fetches.withColumn("_document", once(when(is_http_ok, _document(body))))
    return parsed.select(
        *fetches.columns,
        when(is_parsed, "ok")
        .when(is_http_ok, "unreadable")
        .otherwise("failed")
        .alias("status"),
        when(
            is_parsed,
            _request_time(body, document["time"], epoch_seconds("fetched_at")),
        ).alias("request_time"),
        when(is_parsed, coalesce(array_compact(document["states"]), array())).alias(
            "vectors"
        ),
    )


def slot(vector: Column, field_name: str) -> Column:
    """Extract a typed field from a positional vector; null if the vector is too short or the cast fails."""
    return try_cast_json_value(
        get(vector, STATE_COLUMNS.index(field_name)), STATE[field_name].dataType
    )


def _in_box(vector: Column, box: Box) -> Column:
    return box.holds(slot(vector, "latitude"), slot(vector, "longitude"))


def filter_vectors_in_box(snapshots: DataFrame, box: Box) -> DataFrame:
    """Keep the vectors inside the bounding box, or all of them if the box is not set."""
    if not box.is_set:
        return snapshots
    return snapshots.withColumn(
        "vectors", F.filter("vectors", lambda vector: _in_box(vector, box))
    )


def limit_vectors(snapshots: DataFrame, limit: int | None) -> DataFrame:
    """Keep each snapshot's first ``limit`` vectors, or all of them if ``limit`` is None."""
    return (
        snapshots
        if limit is None
        else snapshots.withColumn("vectors", F.slice("vectors", 1, limit))
    )


def explode_vectors(
    snapshots: DataFrame, keep: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Return one row per ``vector``, with its zero-based index ``pos`` and its snapshot's id, time and ``keep`` columns.

    An empty snapshot produces no rows, or a single row with a null ``pos`` if ``keep_empty`` is set.
    """
    # A non-outer explode would make Spark check the array's size first, evaluating the box filter and limit twice.
    exploded = snapshots.select(
        "snapshot_id",
        "request_time",
        *keep,
        posexplode_outer("vectors").alias("pos", "vector"),
    )
    return exploded if keep_empty else exploded.filter(isnotnull("pos"))


def parse_vector_fields(
    vectors: DataFrame, fields: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Replace ``vector`` with typed columns. Missing fields are null and extra fields are ignored."""
    return vectors.withColumns(
        {name: slot(col("vector"), name) for name in fields}
    ).drop("vector")


def assign_batches(records: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch_no``, splitting each snapshot into consecutive batches of ``batch_size``. The last may be smaller."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one record")
    return records.withColumn("batch_no", floor_div("pos", batch_size).cast("int"))


def snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    """Return each fetch's status, time and vector count, and how many vectors have too few or too many fields."""
    num_fields = len(STATE_COLUMNS)

    def count_vectors(vectors: Column) -> Column:
        return array_size(vectors).cast("long")

    return snapshots.select(
        "snapshot_id",
        "status",
        "request_time",
        count_vectors(col("vectors")).alias("vectors"),
        count_vectors(
            F.filter("vectors", lambda vector: size(vector) < num_fields)
        ).alias("short_vectors"),
        count_vectors(
            F.filter("vectors", lambda vector: size(vector) > num_fields)
        ).alias("long_vectors"),
    )


def count_vector_outcomes(snapshots: DataFrame, box: Box, limit: int) -> DataFrame:
    """Count the vectors per address that are outside the bounding box, published, or over the limit."""

    def flag_in_box(vector: Column) -> Column:
        return struct(
            slot(vector, "icao24").alias("icao24"),
            _in_box(vector, box).eqNullSafe(True).alias("inside"),
        )

    inside_first = concat(
        F.filter("located", lambda item: item["inside"]),
        F.filter("located", lambda item: ~item["inside"]),
    )
    is_inside = col("item.inside")
    return (
        snapshots.select(transform("vectors", flag_in_box).alias("located"))
        .select(posexplode(inside_first).alias("place", "item"))
        .groupBy("item.icao24")
        .agg(
            count("*").alias("vectors"),
            count_if(~is_inside).alias("outside_box"),
            count_if(is_inside & (col("place") < limit)).alias("published"),
            count_if(is_inside & (col("place") >= limit)).alias("over_cap"),
        )
    )


def compute_address_churn(snapshots: DataFrame) -> DataFrame:
    """Count the addresses added, kept and removed in each readable snapshot since its feed's previous one."""
    addresses = array_distinct(
        array_compact(transform("vectors", lambda vector: slot(vector, "icao24")))
    )
    address_sets = snapshots.filter(col("status") == "ok").select(
        "feed_id",
        "snapshot_id",
        "fetched_at",
        addresses.alias("addresses"),
        digest("body").alias("digest"),
    )
    # Chunk by row number rather than time, so chunks stay small even if all of a feed's fetches share a timestamp.
    numbered = number_rows(
        materialize(address_sets), ["feed_id", "fetched_at", "snapshot_id"], "place"
    )
    neighbours = with_neighbours(
        numbered, ["feed_id"], "place", within=1, width=_SNAPSHOTS_PER_CHUNK
    )
    previous_addresses = coalesce("previous.addresses", array())
    return neighbours.withColumn(
        "kept", size(array_intersect("addresses", previous_addresses)).cast("long")
    ).select(
        "snapshot_id",
        "feed_id",
        col("previous.snapshot_id").alias("previous_id"),
        (size("addresses") - col("kept")).alias("added"),
        "kept",
        (size(previous_addresses) - col("kept")).alias("removed"),
        col("digest").eqNullSafe(col("previous.digest")).alias("repeated"),
    )


def detect_outages(snapshots: DataFrame) -> DataFrame:
    """Return the periods in which a feed delivered no readable snapshot, with the recovery time, if any.

    A feed counts as available in a given second if any of its fetches in that second has status ok.
    """
    status_counts = snapshots.groupBy(
        "feed_id", epoch_seconds("fetched_at").alias("second")
    ).agg(
        *(
            count_if(col("status") == status).alias(status)
            for status in ("ok", "failed", "unreadable")
        )
    )
    return collapse_runs(
        with_neighbours(materialize(status_counts), ["feed_id"], "second").filter(
            col("ok") == 0
        ),
        ["feed_id"],
        "second",
        starts=isnull("previous") | (col("previous.ok") > 0),
        failed=MergeableAggregate(F.sum, "failed"),
        unreadable=MergeableAggregate(F.sum, "unreadable"),
        recovered_at=MergeableAggregate(
            F.max, when(col("following.ok") > 0, col("following.second"))
        ),
    )

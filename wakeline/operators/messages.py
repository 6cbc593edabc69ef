"""Encode and leniently decode keyed JSON messages, and detect data that decoding would silently drop."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    isnull,
    lit,
    map_keys,
    replace,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import MapType

from wakeline.functions.clock import processing_time
from wakeline.functions.columns import let, once, eval_once_drop_nulls
from wakeline.functions.documents import (
    try_cast_json_value,
    is_json,
    blank_string_values,
    parse_json_strict,
)
from wakeline.functions.numbers import finite_or_null
from wakeline.functions.text import empty_if_null, has_text, null_if_empty, strip
from wakeline.schema import DOUBLE, STATE, STATE_COLUMNS, TEXT, build_schema

_COMPACT_ID_LIST = r"\A\[(?:(?:-?[1-9]\d*+|0|null)(?:,(?:-?[1-9]\d*+|0|null))*+)?\]\z"


def encode_payload(extra: Sequence[str] = ()) -> Column:
    """Serialize a record as compact, strict JSON: the state fields in order, then ``extra``, with explicit nulls.

    NaN and infinity are not valid JSON and are encoded as null. A list of receiver ids is encoded as an
    array and any other ``sensors`` value as a string, so that it round-trips unchanged.
    """
    fields = [
        (
            finite_or_null(field.name).alias(field.name)
            if field.dataType == DOUBLE
            else field.name
        )
        for field in STATE
    ]
    payload = to_json(struct(*fields, *extra), {"ignoreNullFields": "false"})
    as_string = concat(lit(',"sensors":"'), "sensors", lit('"'))
    as_array = concat(lit(',"sensors":'), "sensors")
    return when(
        col("sensors").rlike(_COMPACT_ID_LIST), replace(payload, as_string, as_array)
    ).otherwise(payload)


def extract_field_texts(payload: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of strings, or null if the payload is not a JSON object."""
    return parse_json_strict(payload, build_schema(**dict.fromkeys(fields, TEXT)))


@cache
def _decoded(fields: tuple[str, ...]) -> Column:
    """Decode the payload into a typed ``state`` and its ``bad_fields`` names, or null if it is not a JSON object.

    Most payloads parse directly with the typed schema. Only those with a quoted or invalid value are
    reparsed as strings and cast field by field.
    """

    def build_result(state: Column, bad_fields: Column) -> Column:
        return struct(state.alias("state"), bad_fields.alias("bad_fields"))

    def cast_fields(raw_fields: Column) -> Column:
        values = {
            name: try_cast_json_value(raw_fields[name], STATE[name].dataType)
            for name in fields
        }
        state = struct(*(value.alias(name) for name, value in values.items()))
        bad_fields = (
            when(raw_fields[name].isNotNull() & value.isNull(), name)
            for name, value in values.items()
        )
        return when(
            raw_fields.isNotNull(), build_result(state, concat_ws(",", *bad_fields))
        )

    def validate_typed(state: Column) -> Column:
        # A number too large for a double parses as infinity and must be handled like any other overflow.
        doubles = array(
            *(F.abs(state[name]) for name in fields if STATE[name].dataType == DOUBLE),
            lit(0.0),
        )
        return when(
            state.isNotNull() & (array_max(doubles) < float("inf")),
            build_result(state, lit("")),
        )

    payload = col("payload")
    typed_state = parse_json_strict(
        payload, build_schema(**{name: STATE[name].dataType for name in fields})
    )
    return coalesce(
        let(typed_state, validate_typed),
        let(extract_field_texts(payload, fields), cast_fields),
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = STATE_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and typed ``fields`` of each message whose payload is a JSON object.

    Fields that are missing or cannot be cast are null, and unknown fields are ignored.
    """
    decoded = eval_once_drop_nulls(_decoded(tuple(fields))["state"])
    return messages.select(*keep, decoded.alias("state")).select(*keep, "state.*")


def stamp_ingest_time(states: DataFrame, clock: Column | None = None) -> DataFrame:
    """Build history rows from the unfiltered state fields and ``ingest_ts``, which defaults to processing time."""
    return states.select(
        *STATE_COLUMNS,
        (processing_time() if clock is None else clock).alias("ingest_ts"),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return every message with its decoded fields and first validation failure ``reason`` (null if valid).

    The reasons are blank, invalid_json, not_object, bad_field (listed in ``bad_fields``) and no_key.
    """
    payload = col("payload")
    parse_error = (
        when(strip(payload) == "", "blank")
        .when(is_json(payload), "not_object")
        .otherwise("invalid_json")
    )
    reason = (
        when(isnull("_decoded"), parse_error)
        .when(has_text("_decoded.bad_fields"), "bad_field")
        .when(empty_if_null("_decoded.state.icao24") == "", "no_key")
    )
    return messages.withColumn("_decoded", once(_decoded(STATE_COLUMNS))).select(
        *messages.columns,
        "_decoded.state.*",
        reason.alias("reason"),
        null_if_empty("_decoded.bad_fields").alias("bad_fields"),
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the payload count and first and last arrival times per top-level field name and JSON type."""
    fields = from_json(blank_string_values("payload"), MapType(TEXT, TEXT))
    first_char = substring(col("fields")[col("field_name")], 1, 1)
    json_type = (
        when(isnull("initial"), "null")
        .when(col("initial") == "", "string")
        .when(col("initial") == "[", "array")
        .when(col("initial") == "{", "object")
        .when(col("initial").isin("t", "f"), "boolean")
        .otherwise("number")
    )
    is_object = extract_field_texts(col("payload"), ["icao24"]).isNotNull()
    return (
        messages.select(
            "arrived_at", eval_once_drop_nulls(when(is_object, fields)).alias("fields")
        )
        .withColumn("field_name", explode(array_distinct(map_keys("fields"))))
        .withColumn("initial", first_char)
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            col("field_name").isin(*STATE_COLUMNS).alias("declared"),
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )

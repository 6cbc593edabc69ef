"""Shared SQL fragments for the DuckDB reference queries used in the tests.

The queries favour obvious correctness over scalability: they use windows over entire keys and all-pairs comparisons.
"""

from wakeline.schema import DOUBLE, FLAG, STATE, STATE_COLUMNS, TEXT

STATE_LIST = ", ".join(STATE_COLUMNS)
HAS_POSITION = "coalesce(NOT isnan(latitude) AND NOT isnan(longitude), false)"
HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
AIRBORNE = "on_ground IS NOT TRUE"
IN_HOME_REGION = "latitude BETWEEN 36 AND 38 AND longitude BETWEEN 126 AND 128.5"
FINITE_BOXES = """(
    SELECT * FROM watch_boxes WHERE isfinite(lamin) AND isfinite(lomin) AND isfinite(lamax) AND isfinite(lomax))"""

RECENCY_LIST = """time_position, last_contact, latitude, longitude, baro_altitude, geo_altitude, velocity,
    true_track, vertical_rate, on_ground, callsign, origin_country"""


def descending(columns: str) -> str:
    """Build an ORDER BY list that sorts the comma-separated columns in descending order with nulls last."""
    return ", ".join(f"{name.strip()} DESC NULLS LAST" for name in columns.split(","))


def floor_to(expr: str, multiple: int) -> str:
    """Build SQL that rounds an integer down to a multiple of ``multiple``."""
    return f"(({expr}) - ((({expr}) % {multiple}) + {multiple}) % {multiple})"


def seconds(timestamp: str) -> str:
    """Build SQL that converts a timestamp to epoch seconds, rounding down."""
    return f"({floor_to(f'epoch_us({timestamp})', 1000000)} // 1000000)"


def strip_whitespace(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite doubles with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def round_two_decimals(expr: str) -> str:
    """Build SQL that rounds a double to two decimal places based on its exact binary value."""
    return f"(printf('%.2f', {finite_or_null(expr)})::DOUBLE + 0e0)"


def round_half_up(expr: str) -> str:
    """Build SQL that rounds to the nearest integer, with ties toward positive infinity."""
    return f"TRY_CAST(floor({expr} + 0.5e0) AS BIGINT)"


def format_fixed_decimals(expr: str, digits: int) -> str:
    """Build SQL that formats a number to ``digits`` decimal places, rounding exact ties away from zero."""
    tie_rounded = f"CASE WHEN abs({expr}) * {2 ** (digits + 1)} % 2 = 1 THEN round({expr}, {digits}) ELSE {expr} END"
    return f"CASE WHEN isfinite({expr}) THEN printf('%.{digits}f', {tie_rounded} + 0e0) END"


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build SQL for the haversine distance between two positions, in kilometres."""
    haversine = f"""pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    return (
        f"(12742 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END)))"
    )


def inside(lat: str = "latitude", lon: str = "longitude") -> str:
    """Build a predicate that checks whether a position is within the row's bounding box."""
    return f"({lat} BETWEEN lamin AND lamax AND {lon} BETWEEN lomin AND lomax)"


def select_latest_per_aircraft(source: str) -> str:
    """Build a subquery that selects each aircraft's latest row with a position."""
    return f"""(
    SELECT icao24, {RECENCY_LIST} FROM {source} WHERE {HAS_POSITION}
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY {descending(RECENCY_LIST)}) = 1)"""


def _typed_fields(raw_values: str) -> str:
    columns = []
    for index, field in enumerate(STATE, start=1):
        raw_value = value = f"{raw_values}[{index}]"
        if field.dataType != TEXT:
            pattern = {FLAG: "true|false", DOUBLE: "[-+.0-9eE ]+"}.get(
                field.dataType, "[-+0-9 ]+"
            )
            cast = f"TRY_CAST({raw_value} AS {field.dataType.simpleString()})"
            cast = finite_or_null(cast) if field.dataType == DOUBLE else cast
            value = (
                f"CASE WHEN regexp_full_match({raw_value}, '{pattern}') THEN {cast} END"
            )
        columns.append(f"{value} AS {field.name}")
    return ",\n    ".join(columns)


def json_object_or_null(expr: str) -> str:
    """Build SQL that returns the input string if it is a JSON object, or null otherwise."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


LATEST = select_latest_per_aircraft("state_history")

SERVED_LIST = f"""coalesce(icao24, '') AS icao24, {strip_whitespace("coalesce(callsign, '')")} AS callsign,
    coalesce(origin_country, '') AS origin_country, latitude AS lat, longitude AS lon,
    {round_two_decimals("baro_altitude")} AS altitude, {round_two_decimals("geo_altitude")} AS geo_altitude,
    {round_two_decimals("velocity")} AS velocity, {round_two_decimals("true_track")} AS heading,
    {round_two_decimals("vertical_rate")} AS vertical_rate, coalesce(on_ground, false) AS on_ground, time_position"""

VIEW = f"(SELECT {SERVED_LIST} FROM {LATEST})"

_FIELD_PATHS = [f"$.{name}" for name in STATE_COLUMNS]

# All messages with the raw and typed value of each field; ``texts`` is null unless the payload is a JSON object.
PARSED_MESSAGES = f"""(
    SELECT *, {_typed_fields("texts")}
    FROM (SELECT *, json_extract_string({json_object_or_null("payload")}, {_FIELD_PATHS}) AS texts
          FROM state_messages))"""

DECODED = f"(SELECT * FROM {PARSED_MESSAGES} WHERE texts IS NOT NULL)"

READABLE_SNAPSHOTS = f"""(
    SELECT *,
        CASE WHEN NOT json_exists(document, '$.time') THEN {seconds("fetched_at")}
             WHEN json_type(document, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(document ->> '$.time' AS BIGINT)
        END AS request_time,
        list_filter(json_extract(document, '$.states[*]'), lambda item: json_type(item) = 'ARRAY') AS vectors
    FROM (SELECT *, {json_object_or_null("body")} AS document FROM state_snapshots)
    WHERE http_status = 200 AND document IS NOT NULL)"""

VECTORS = f"""(
    SELECT snapshot_id, request_time, pos::INT AS pos, len(slots)::INT AS slots, {_typed_fields("slots")}
    FROM (SELECT snapshot_id, request_time, generate_subscripts(vectors, 1) - 1 AS pos,
                 json_extract_string(unnest(vectors), '$[*]') AS slots
          FROM {READABLE_SNAPSHOTS}))"""

HOME_VECTORS = f"""(
    SELECT * REPLACE ((row_number() OVER (PARTITION BY snapshot_id ORDER BY pos) - 1)::INT AS pos)
    FROM {VECTORS} WHERE {IN_HOME_REGION})"""

REGIONAL_VECTORS = f"(SELECT * FROM {HOME_VECTORS} WHERE pos < 50)"


def points(predicate: str = "true", extra: str = "") -> str:
    """Build SQL for one valid position per aircraft and second. ``extra`` columns (comma-prefixed) break ties."""
    return f"""(
    SELECT icao24, time_position, latitude AS lat, longitude AS lon {extra} FROM state_history
    WHERE icao24 <> '' AND time_position IS NOT NULL AND {HAS_VALID_COORDINATES} AND {predicate}
    QUALIFY row_number() OVER (
        PARTITION BY icao24, time_position ORDER BY {descending("last_contact, latitude, longitude" + extra)}) = 1)"""


BY_POSITION_TIME = "WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)"
BY_CONTACT_TIME = "WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)"
CONTACTS = (
    "(SELECT * FROM state_history WHERE icao24 <> '' AND last_contact IS NOT NULL)"
)

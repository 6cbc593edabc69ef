"""The results of :mod:`wakeline.plans.stages` in DuckDB SQL."""

from wakeline.plans.common_sql import (
    DECODED,
    HOME_VECTORS,
    LATEST,
    PARSED_MESSAGES,
    HAS_POSITION,
    READABLE_SNAPSHOTS,
    RECENCY_LIST,
    REGIONAL_VECTORS,
    SERVED_LIST,
    STATE_LIST,
    VECTORS,
    VIEW,
    format_fixed_decimals,
    round_half_up,
)
from wakeline.plans.viewing_sql import (
    EXPORT_LATEST,
    LABELS,
    NEXT_REFRESH,
    VISIBLE_BEFORE,
    VISIBLE_NOW,
)


def _select_served_reports(columns: str) -> str:
    return f"SELECT icao24, time_position, {columns} FROM (SELECT {SERVED_LIST} FROM state_history)"


def _select_served_markers(left_table: str, join_type: str, right_table: str) -> str:
    return f"SELECT {SERVED_LIST} FROM {left_table} a {join_type} JOIN {right_table} b ON a.icao24 IS NOT DISTINCT FROM b.icao24"


READ_SNAPSHOTS = f"SELECT snapshot_id, feed_id, request_time, len(vectors)::INT AS vectors FROM {READABLE_SNAPSHOTS}"
EXPLODE_STATES = f"SELECT snapshot_id, pos, slots FROM {VECTORS}"
NAME_FIELDS = f"SELECT snapshot_id, pos, {STATE_LIST} FROM {VECTORS}"
STAMP_REQUEST_TIME = f"SELECT snapshot_id, pos, request_time FROM {VECTORS}"
FILTER_BBOX = (
    f"SELECT snapshot_id, pos, icao24, latitude, longitude FROM {HOME_VECTORS}"
)
CAP_SNAPSHOT = f"SELECT snapshot_id, pos, icao24 FROM {REGIONAL_VECTORS}"
ASSIGN_BATCHES = (
    f"SELECT snapshot_id, pos, icao24, pos // 3 AS batch_no FROM {REGIONAL_VECTORS}"
)
DERIVE_PARTITION_KEYS = (
    f"SELECT snapshot_id, pos, coalesce(icao24, 'None') AS partition_key FROM {VECTORS}"
)

WRITE_MESSAGES = f"""
SELECT snapshot_id, pos, pos // 3 AS batch_no, coalesce(icao24, 'None') AS partition_key FROM {REGIONAL_VECTORS}"""

DECODE_MESSAGES = f"SELECT sequence_no, {STATE_LIST} FROM {DECODED}"
PROJECT_INGEST = f"SELECT {STATE_LIST}, arrived_at AS ingest_ts FROM {DECODED}"
APPEND_HISTORY = f"SELECT * REPLACE (nullif(origin_country, '') AS origin_country) FROM ({PROJECT_INGEST})"

CREATE_HISTORY = """
SELECT nullif(origin_country, '') AS origin_country, count(*) AS stored_rows FROM state_history GROUP BY 1"""

SCAN_HISTORY = f"SELECT icao24, {RECENCY_LIST} FROM state_history"
DROP_UNPOSITIONED = f"{SCAN_HISTORY} WHERE {HAS_POSITION}"
LATEST_PER_AIRCRAFT = f"SELECT * FROM {LATEST}"
ORDER_BY_RECENCY = f"SELECT list_position, icao24, time_position FROM ({EXPORT_LATEST})"

CLEAN_STRINGS = _select_served_reports("callsign, origin_country")
ROUND_MEASURES = _select_served_reports(
    "altitude, geo_altitude, velocity, heading, vertical_rate"
)
FILL_GROUND_FLAG = _select_served_reports("on_ground")
FALLBACK_LABELS = _select_served_reports(LABELS)
FORMAT_INTEGER_MEASURES = _select_served_reports(
    ", ".join(
        f"{round_half_up(name)} AS {name}"
        for name in ("altitude", "geo_altitude", "heading")
    )
)
SPEED_KNOTS = _select_served_reports(
    f"{round_half_up('velocity * 1.944e0')} AS speed_knots"
)
GROUND_LABELS = _select_served_reports(
    "if(on_ground, 'ON GROUND', 'AIRBORNE') AS ground"
)

FORMAT_DECIMAL_MEASURES = _select_served_reports(
    f"""{format_fixed_decimals("vertical_rate", 1)} AS vertical_rate,
    {format_fixed_decimals("lat", 4)} AS lat, {format_fixed_decimals("lon", 4)} AS lon"""
)

COERCE_EPOCH = f"""
SELECT sequence_no, coalesce(time_position, TRY_CAST(trunc(TRY_CAST(texts[4] AS DOUBLE)) AS BIGINT)) AS time_position
FROM {PARSED_MESSAGES}"""

REFRESH_TIMESTAMP = f"""
SELECT strftime(make_timestamp({NEXT_REFRESH} * 1000000), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS updated_at,
    count(*) AS reports
FROM state_history GROUP BY 1"""

VISIBLE_KEYS = f"SELECT DISTINCT icao24 FROM {VIEW} WHERE NOT on_ground"
DIFF_ADDED = _select_served_markers(VISIBLE_NOW, "ANTI", VISIBLE_BEFORE)
DIFF_KEPT = _select_served_markers(VISIBLE_NOW, "SEMI", VISIBLE_BEFORE)
DIFF_REMOVED = _select_served_markers(VISIBLE_BEFORE, "ANTI", VISIBLE_NOW)

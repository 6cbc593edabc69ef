"""The results of :mod:`wakeline.plans.viewing` in DuckDB SQL."""

from wakeline.plans.common_sql import (
    AIRBORNE,
    DECODED,
    LATEST,
    HAS_POSITION,
    RECENCY_LIST,
    SERVED_LIST,
    VIEW,
    descending,
    format_fixed_decimals,
    floor_to,
    select_latest_per_aircraft,
    seconds,
    round_half_up,
)

LIST_POSITION = "row_number() OVER (ORDER BY l.time_position DESC NULLS LAST, l.icao24 NULLS FIRST) AS list_position"
LABELS = "coalesce(nullif(callsign, ''), icao24) AS label, coalesce(nullif(origin_country, ''), '—') AS country"
NEXT_REFRESH = f"({floor_to('epoch_us(ingest_ts) + 29999999', 30000000)} // 1000000)"

_OLDER_HISTORY = """(
    SELECT * FROM state_history WHERE ingest_ts <= (SELECT max(ingest_ts) FROM state_history) - INTERVAL 48 HOURS)"""
VISIBLE_BEFORE = f"(SELECT *, true AS is_shown FROM {select_latest_per_aircraft(_OLDER_HISTORY)} WHERE {AIRBORNE})"
VISIBLE_NOW = f"(SELECT *, true AS is_shown FROM {LATEST} WHERE {AIRBORNE})"


def _format_with_unit(value: str, unit: str) -> str:
    return f"coalesce({value} || '{unit}', '—')"


CURRENT_VIEW = f"SELECT * FROM {VIEW}"

VISIBLE_AIRCRAFT = f"SELECT * FROM {VIEW} WHERE NOT on_ground"

AIRBORNE_AIRCRAFT = f"{VISIBLE_AIRCRAFT} ORDER BY time_position DESC NULLS LAST, icao24"

EXPORT_LATEST = f"SELECT {LIST_POSITION}, {SERVED_LIST} FROM {LATEST} l"

PUBLISH_LATEST = f"""
WITH refreshes AS (
    SELECT refresh_no, (SELECT max(ingest_ts) FROM state_history) - to_days(days_back) AS clock
    FROM (VALUES (0, NULL), (1, 3), (2, 2), (3, 2), (4, 0)) last_good(refresh_no, days_back))
SELECT refresh_no, strftime(clock, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS updated_at,
    count(DISTINCT [icao24]) FILTER (ingest_ts IS NOT NULL) AS aircraft_count, max(time_position) AS newest_position,
    30 AS pull_interval, CASE WHEN refresh_no = 3 THEN 'history unavailable' END AS error
FROM refreshes LEFT JOIN (SELECT * FROM state_history WHERE {HAS_POSITION}) ON ingest_ts <= clock
GROUP BY refresh_no, clock"""

UPSERT_LATEST = f"""
SELECT icao24,
    CASE WHEN is_stored THEN 'unchanged' WHEN count(*) OVER (PARTITION BY icao24) = 2 THEN 'updated' ELSE 'inserted' END
        AS action,
    callsign, origin_country, time_position, last_contact, latitude, longitude, baro_altitude, geo_altitude,
    velocity, true_track, vertical_rate, on_ground
FROM (SELECT *, true AS is_stored FROM {LATEST} UNION ALL SELECT *, false FROM {select_latest_per_aircraft(DECODED)})
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY {descending(RECENCY_LIST)}, is_stored DESC) = 1"""

LIST_ROWS = f"""
SELECT list_position, icao24, {LABELS},
    {_format_with_unit(round_half_up("altitude"), "m")} AS altitude, {_format_with_unit(round_half_up("velocity * 1.944e0"), "kt")} AS speed
FROM (SELECT {LIST_POSITION}, {SERVED_LIST} FROM {VISIBLE_NOW} l)"""

DETAIL_ROWS = f"""
SELECT icao24, {LABELS},
    {_format_with_unit(round_half_up("altitude"), " m")} AS altitude, {_format_with_unit(round_half_up("geo_altitude"), " m")} AS geo_altitude,
    {_format_with_unit(round_half_up("velocity * 1.944e0"), " kt")} AS speed, {_format_with_unit(round_half_up("heading"), "°")} AS heading,
    {_format_with_unit(format_fixed_decimals("vertical_rate", 1), " m/s")} AS vertical_rate,
    CASE WHEN on_ground THEN 'ON GROUND' ELSE 'AIRBORNE' END AS ground,
    {_format_with_unit(format_fixed_decimals("lat", 4), "")} AS lat, {_format_with_unit(format_fixed_decimals("lon", 4), "")} AS lon
FROM {VIEW}"""

MAP_ROWS = f"""
SELECT icao24, lat, lon, coalesce(heading, 0) AS rotation, icao24 = '000000' AS selected,
    CASE WHEN on_ground THEN 'ground' WHEN selected THEN 'selected' ELSE 'airborne' END AS marker_class
FROM {VIEW}"""

SEARCH_AIRCRAFT = f"""
SELECT icao24, callsign, origin_country, lat, lon, time_position FROM {VIEW}
WHERE NOT on_ground AND (contains(lower(callsign), 'e') OR contains(icao24, 'e'))"""

LOOKUP_AIRCRAFT = f"""
SELECT request_id, icao24, callsign, lat, lon, on_ground, time_position
FROM viewer_requests JOIN {VIEW} ON selected_icao24 = icao24 WHERE selected_icao24 <> ''"""

ANSWER_VIEWER_SEARCHES = f"""
SELECT request_id, count(icao24) AS matches, first(icao24 ORDER BY time_position DESC NULLS LAST, icao24) AS top_icao24
FROM (SELECT *, lower(coalesce(search_text, '')) AS term FROM viewer_requests)
LEFT JOIN (SELECT *, lower(callsign) AS name FROM {VIEW})
    ON (hide_ground IS FALSE OR NOT on_ground) AND (contains(name, term) OR contains(icao24, term))
GROUP BY request_id"""

LOOKUP_AS_OF = f"""
SELECT request_id, latitude IS NOT NULL AS found, time_position, latitude AS lat, longitude AS lon,
    {seconds("requested_at")} - time_position AS age_seconds
FROM viewer_requests LEFT JOIN (SELECT * FROM state_history WHERE {HAS_POSITION})
    ON selected_icao24 = icao24 AND ingest_ts <= requested_at
WHERE selected_icao24 <> ''
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY {descending("time_position, last_contact, latitude, longitude")}) = 1"""

DIFF_VISIBLE = f"""
SELECT coalesce(c.icao24, p.icao24) AS icao24,
    CASE WHEN p.is_shown AND c.is_shown THEN 'kept' WHEN c.is_shown THEN 'added' ELSE 'removed' END AS change,
    coalesce(c.latitude, p.latitude) AS lat, coalesce(c.longitude, p.longitude) AS lon,
    CASE WHEN c.is_shown THEN c.time_position ELSE p.time_position END AS time_position
FROM {VISIBLE_BEFORE} p FULL JOIN {VISIBLE_NOW} c ON p.icao24 IS NOT DISTINCT FROM c.icao24"""

REPLAY_VISIBLE_CHANGES = f"""
WITH arrivals AS (SELECT *, {NEXT_REFRESH} AS refresh_time FROM state_history),
ranked AS (
    SELECT icao24, refresh_time, {AIRBORNE} AS is_airborne,
        row_number() OVER (PARTITION BY icao24 ORDER BY {descending(RECENCY_LIST)}) AS place
    FROM arrivals WHERE {HAS_POSITION}),
states AS (
    SELECT DISTINCT icao24, refresh_time,
        arg_min(is_airborne, place) OVER (PARTITION BY icao24 ORDER BY refresh_time) AS is_visible
    FROM ranked),
steps AS (SELECT *, lag(is_visible) OVER (PARTITION BY icao24 ORDER BY refresh_time) AS was_visible FROM states),
counts AS (
    SELECT refresh_time, count(is_visible) - count(was_visible) AS discovered,
        count(*) FILTER (is_visible AND was_visible IS NOT TRUE) AS added,
        count(*) FILTER (was_visible AND NOT is_visible) AS removed
    FROM (SELECT DISTINCT refresh_time FROM arrivals) LEFT JOIN steps USING (refresh_time) GROUP BY refresh_time)
SELECT refresh_time, (sum(discovered) OVER w)::BIGINT AS aircraft, added,
    (sum(added - removed) OVER w - added)::BIGINT AS kept, removed
FROM counts WINDOW w AS (ORDER BY refresh_time)"""

COUNT_AIRCRAFT = f"""
SELECT origin_country, count(*) AS aircraft, count(*) FILTER (NOT on_ground) AS visible,
    count(DISTINCT icao24) FILTER (NOT on_ground) AS visible_keys
FROM {VIEW} GROUP BY ROLLUP (origin_country)"""

STALE_AIRCRAFT = f"""
SELECT icao24, latitude AS lat, longitude AS lon,
    (SELECT {seconds("max(ingest_ts)")} FROM state_history) - time_position AS age_seconds, last_heard,
    CASE WHEN time_position IS NULL OR last_heard > time_position + 60 THEN 'no_position' ELSE 'silent' END AS cause
FROM {VISIBLE_NOW}
JOIN (SELECT icao24 AS address, max(last_contact) AS last_heard FROM state_history GROUP BY 1)
    ON address IS NOT DISTINCT FROM icao24
WHERE time_position IS NULL OR time_position < (SELECT {seconds("max(ingest_ts)")} FROM state_history) - 21600"""

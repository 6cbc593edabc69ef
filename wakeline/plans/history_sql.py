"""The results of :mod:`wakeline.plans.history` in DuckDB SQL."""

from wakeline.plans.common_sql import (
    DECODED,
    IN_HOME_REGION,
    HAS_POSITION,
    SERVED_LIST,
    STATE_LIST,
    floor_to,
    seconds,
    strip_whitespace,
    round_half_up,
)
from wakeline.schema import DOUBLE, MEASURES, STATE, TEXT

BACKFILL_HISTORY = f"""
SELECT nullif(origin_country, '') AS origin_country, count(*) AS stored_rows,
    count(*) FILTER ({HAS_POSITION}) AS positioned_rows, count(DISTINCT icao24) AS aircraft,
    min(last_contact) AS first_contact, max(last_contact) AS final_contact
FROM (SELECT {STATE_LIST} FROM state_history UNION ALL SELECT {STATE_LIST} FROM {DECODED}) GROUP BY 1"""

MERGE_NEW_STATES = f"""
SELECT sequence_no, {STATE_LIST} FROM {DECODED} m
WHERE NOT EXISTS (
    SELECT 1 FROM state_history h
    WHERE h.icao24 IS NOT DISTINCT FROM m.icao24 AND h.time_position IS NOT DISTINCT FROM m.time_position
        AND h.last_contact IS NOT DISTINCT FROM m.last_contact)
QUALIFY row_number() OVER (PARTITION BY icao24, time_position, last_contact ORDER BY sequence_no) = 1"""

COMPACT_HISTORY = f"""
SELECT {STATE_LIST}, min(ingest_ts) AS ingest_ts, count(*) AS copies
FROM (SELECT * REPLACE (nullif(origin_country, '') AS origin_country) FROM state_history) GROUP BY ALL"""

EXPIRE_HISTORY = f"""
SELECT nullif(origin_country, '') AS origin_country, count(*) FILTER (is_recent) AS recent_rows,
    count(*) FILTER (NOT is_recent AND is_last) AS pinned_rows,
    count(*) FILTER (NOT is_recent AND NOT is_last) AS archived_rows
FROM (SELECT origin_country, ingest_ts >= max(ingest_ts) OVER () - INTERVAL 72 HOURS AS is_recent,
          {HAS_POSITION} AND rank() OVER (PARTITION BY icao24, {HAS_POSITION} ORDER BY time_position DESC NULLS LAST) = 1
              AS is_last
      FROM state_history)
GROUP BY 1"""

EXTRACT_BOX = f"SELECT * FROM state_history WHERE {IN_HOME_REGION}"

NORMALISE_HISTORY = f"""
SELECT *, {round_half_up("velocity * 1.944e0")} AS speed_knots
FROM (SELECT {SERVED_LIST} FROM state_history WHERE {HAS_POSITION})"""

VALIDATE_STATES = f"""
SELECT icao24, time_position, last_contact, ingest_ts, concat_ws(',',
    CASE WHEN icao24 IS NULL OR NOT regexp_full_match(icao24, '[0-9a-f]{{6}}') THEN 'address' END,
    CASE WHEN (latitude IS NULL) <> (longitude IS NULL) OR isnan(latitude) OR isnan(longitude)
        OR abs(latitude) > 90 OR abs(longitude) > 180 THEN 'position' END,
    CASE WHEN last_contact IS NULL OR time_position > last_contact THEN 'time' END,
    CASE WHEN {" OR ".join(f"NOT isfinite({name})" for name in MEASURES)}
        OR velocity < 0 OR true_track < 0 OR true_track > 360 THEN 'measure' END,
    CASE WHEN NOT regexp_full_match(squawk, '[0-7]{{4}}') THEN 'squawk' END) AS faults
FROM state_history WHERE faults <> ''"""


def _build_column_profile_sql(column: str, invalid_predicate: str) -> str:
    return f"""
SELECT {floor_to(seconds("ingest_ts"), 86400)} AS day_start, '{column}' AS column_name, count(*) AS total_rows,
    count(*) - count({column}) AS null_rows, count(*) FILTER ({invalid_predicate}) AS unusable_rows,
    count(DISTINCT {column}) FILTER (NOT ({invalid_predicate})) AS distinct_values
FROM state_history GROUP BY 1"""


PROFILE_HISTORY = " UNION ALL ".join(
    _build_column_profile_sql(
        field.name,
        {
            TEXT: f"{strip_whitespace(field.name)} = ''",
            DOUBLE: f"NOT isfinite({field.name})",
        }.get(field.dataType, "false"),
    )
    for field in STATE
)

INGEST_LAG = f"""
WITH lags AS (
    SELECT {floor_to(seconds("ingest_ts"), 3600)} AS hour_start, {seconds("ingest_ts")} - last_contact AS lag
    FROM state_history WHERE last_contact IS NOT NULL),
ranked AS (
    SELECT *, 100 * row_number() OVER (PARTITION BY hour_start ORDER BY lag) AS place,
        count(*) OVER (PARTITION BY hour_start) AS n
    FROM lags)
SELECT hour_start, count(*) AS reports, count(*) FILTER (lag > 60) AS late_reports,
    min(lag) FILTER (place >= 50 * n) AS p50_lag, min(lag) FILTER (place >= 95 * n) AS p95_lag,
    min(lag) FILTER (place >= 99 * n) AS p99_lag, max(lag) AS max_lag
FROM ranked GROUP BY hour_start"""

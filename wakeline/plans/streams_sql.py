"""The final results of :mod:`wakeline.plans.streams` as DuckDB batch queries."""

from wakeline.plans.common_sql import (
    AIRBORNE,
    BY_CONTACT_TIME,
    DECODED,
    FINITE_BOXES,
    HAS_VALID_COORDINATES,
    HAS_POSITION,
    REGIONAL_VECTORS,
    SERVED_LIST,
    STATE_LIST,
    finite_or_null,
    floor_to,
    inside,
    select_latest_per_aircraft,
)

_PRECEDING_MESSAGES_WINDOW = "(PARTITION BY icao24 ORDER BY sequence_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

READ_MESSAGES = f"SELECT {STATE_LIST} FROM {DECODED}"

# Rows written by the ingest job, excluding the ingest timestamp.
INGESTED_STATES = f"SELECT * REPLACE (nullif(origin_country, '') AS origin_country) FROM ({READ_MESSAGES})"

STREAM_FROM_LATEST = f"""
SELECT icao24, count(*) AS stored_rows, min(last_contact) AS first_contact, max(last_contact) AS final_contact
FROM {DECODED}
WHERE 2 * epoch_us(arrived_at) > (SELECT epoch_us(min(arrived_at)) + epoch_us(max(arrived_at)) FROM state_messages)
GROUP BY icao24"""

STREAM_PUBLISH_SNAPSHOTS = f"""
SELECT coalesce(icao24, 'None') AS partition_key, count(*) AS messages,
    min(request_time) AS first_request, max(request_time) AS last_request
FROM {REGIONAL_VECTORS} GROUP BY 1"""

STREAM_LATEST = f"SELECT {SERVED_LIST} FROM {select_latest_per_aircraft(DECODED)}"

STREAM_COUNTRY_TRAFFIC = f"""
SELECT {floor_to("last_contact", 300)} - age AS window_start, coalesce(origin_country, '') AS origin_country,
    count(*) AS reports, count(*) FILTER ({AIRBORNE}) AS airborne_reports,
    count(DISTINCT nullif(icao24, '')) AS aircraft, avg({finite_or_null("velocity")}) AS mean_velocity
FROM {DECODED}, (VALUES (0), (300)) ages(age) WHERE last_contact IS NOT NULL GROUP BY 1, 2"""

STREAM_CONTACT_SESSIONS = f"""
WITH marked AS (
    SELECT icao24, last_contact, on_ground, coalesce(last_contact - lag(last_contact) OVER w > 300, true) AS is_new
    FROM {DECODED} WHERE icao24 <> '' AND last_contact IS NOT NULL {BY_CONTACT_TIME})
SELECT icao24, min(last_contact) AS start_time, max(last_contact) AS end_time, count(*) AS reports,
    count(*) FILTER (on_ground) AS ground_reports
FROM (SELECT *, sum(is_new::INT) OVER w AS run FROM marked {BY_CONTACT_TIME}) GROUP BY icao24, run"""

STREAM_DEDUPE_MESSAGES = """
SELECT * FROM state_messages
QUALIFY row_number() OVER (PARTITION BY publish_id, partition_key, payload ORDER BY sequence_no) = 1"""

STREAM_BOX_ALERTS = f"""
WITH accepted AS (
    SELECT sequence_no, icao24, time_position, latitude, longitude FROM {DECODED}
    WHERE icao24 <> '' AND time_position IS NOT NULL AND {HAS_VALID_COORDINATES}
    QUALIFY coalesce(time_position > max(time_position) OVER {_PRECEDING_MESSAGES_WINDOW}, true))
SELECT sequence_no, box_id, icao24, time_position, if({inside()}, 'enter', 'exit') AS alert
FROM accepted, {FINITE_BOXES}
QUALIFY {inside()} <> lag({inside()}, 1, false) OVER (PARTITION BY icao24, box_id ORDER BY sequence_no)"""

STREAM_VISIBILITY_CHANGES = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY time_position NULLS FIRST, last_contact NULLS FIRST) AS newness
    FROM {DECODED} WHERE {HAS_POSITION}),
accepted AS (SELECT * FROM ranked QUALIFY newness > coalesce(max(newness) OVER {_PRECEDING_MESSAGES_WINDOW}, 0)),
steps AS (
    SELECT *, {AIRBORNE} AS is_visible,
        lag({AIRBORNE}, 1, false) OVER (PARTITION BY icao24 ORDER BY sequence_no) AS was_visible
    FROM accepted)
SELECT sequence_no, icao24,
    CASE WHEN NOT was_visible THEN 'added' WHEN is_visible THEN 'kept' ELSE 'removed' END AS change,
    latitude AS lat, longitude AS lon, time_position
FROM steps WHERE is_visible OR was_visible"""

STREAM_DELIVERY_LATENCY = """
SELECT sequence_no, m.publish_id, batch_no, (epoch_us(arrived_at) - epoch_us(sent_at)) // 1000 AS latency_ms
FROM state_messages m LEFT JOIN send_receipts r
    ON m.publish_id = r.publish_id AND sent_at BETWEEN arrived_at - INTERVAL 60 SECONDS AND arrived_at
QUALIFY row_number() OVER (PARTITION BY sequence_no ORDER BY sent_at DESC, batch_no DESC) = 1"""

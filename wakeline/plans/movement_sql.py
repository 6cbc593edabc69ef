"""The results of :mod:`wakeline.plans.movement` in DuckDB SQL, except those of iterative algorithms."""

from wakeline.plans.common_sql import (
    AIRBORNE,
    BY_CONTACT_TIME,
    BY_POSITION_TIME,
    CONTACTS,
    FINITE_BOXES,
    descending,
    finite_or_null,
    floor_to,
    inside,
    km,
    points,
    strip_whitespace,
)

_STEP_KM = km("previous_lat", "previous_lon", "lat", "lon")
_PREVIOUS_POINT = """lag(time_position) OVER w AS previous_time,
    lag(lat) OVER w AS previous_lat, lag(lon) OVER w AS previous_lon"""
_NEXT_POINT = "lead(time_position) OVER w AS next_time, lead(lat) OVER w AS next_lat, lead(lon) OVER w AS next_lon"

_GROUND_TRANSITIONS = f"""(
    SELECT *, {_PREVIOUS_POINT} FROM {points("on_ground IS NOT NULL", ", on_ground")} {BY_POSITION_TIME}
    QUALIFY on_ground <> lag(on_ground) OVER w AND time_position - previous_time <= 300)"""

TRIPS = f"""
SELECT icao24, lag(to_y) OVER w AS from_y, lag(to_x) OVER w AS from_x, to_y, to_x,
    time_position - lag(time_position) OVER w AS duration
FROM (SELECT *, floor(2 * lat)::INT AS to_y, floor(2 * lon)::INT AS to_x FROM {points("on_ground")}) {BY_POSITION_TIME}
QUALIFY duration BETWEEN 600 AND 21600 AND (from_y <> to_y OR from_x <> to_x)"""

EXPORT_TRACKS = f"""
SELECT icao24, {floor_to("time_position", 86400)} AS day_start, count(*) AS points,
    list(time_position ORDER BY time_position) AS times, list(lat ORDER BY time_position) AS lats,
    list(lon ORDER BY time_position) AS lons
FROM {points()} GROUP BY ALL"""

RESAMPLE_TRACKS = f"""
WITH steps AS (SELECT *, {_NEXT_POINT} FROM {points()} {BY_POSITION_TIME}),
ticks AS (
    SELECT *, unnest(range({floor_to("time_position", 30)} + 30, next_time, 30)) AS tick,
        CASE WHEN abs(next_lon - lon) > 180 THEN 360 * sign(next_lon - lon)::INT ELSE 0 END AS turn
    FROM steps WHERE next_time - time_position <= 300),
moved AS (
    SELECT *, (tick - time_position) / (next_time - time_position) AS part, lon + (next_lon - lon - turn) * part AS east
    FROM ticks)
SELECT icao24, time_position AS tick, lat, lon, false AS interpolated FROM steps WHERE time_position % 30 = 0
UNION ALL
SELECT icao24, tick, lat + (next_lat - lat) * part,
    CASE WHEN turn = 0 THEN east WHEN east >= 180 THEN east - 360 WHEN east < -180 THEN east + 360 ELSE east END, true
FROM moved"""

POSITION_JUMPS = f"""
SELECT icao24, time_position, previous_time, lat, lon, {_STEP_KM} AS distance_km,
    distance_km * 1000 / (time_position - previous_time) AS implied_speed
FROM (SELECT *, {_PREVIOUS_POINT} FROM {points()} {BY_POSITION_TIME}) WHERE implied_speed > 400"""

COVERAGE_GAPS = f"""
WITH steps AS (
    SELECT *, coalesce(lead(time_position) OVER w - time_position > 300, true) AS is_lost,
        coalesce(time_position - lag(time_position) OVER w > 300, true) AS is_resumed
    FROM {points(extra=", baro_altitude, on_ground")} {BY_POSITION_TIME})
SELECT floor(lat)::INT AS cell_y, floor(lon)::INT AS cell_x, count(*) AS points, count(*) FILTER (is_lost) AS lost,
    count(*) FILTER (is_resumed) AS resumed, lost / points AS loss_rate
FROM steps WHERE {AIRBORNE} AND baro_altitude BETWEEN 1000 AND 20000 GROUP BY 1, 2 HAVING lost + resumed > 0"""

FLIGHT_SEGMENTS = f"""
WITH steps AS (
    SELECT *, {_PREVIOUS_POINT},
        coalesce(time_position - previous_time <= 900 AND lag(on_ground) OVER w IS NOT TRUE, false) AS continues
    FROM {points(extra=", baro_altitude, on_ground")} {BY_POSITION_TIME}),
numbered AS (
    SELECT *, (sum((NOT continues)::INT) OVER w)::BIGINT AS flight_no FROM steps WHERE {AIRBORNE} {BY_POSITION_TIME})
SELECT icao24, flight_no, min(time_position) AS start_time, max(time_position) AS end_time, count(*) AS points,
    sum(CASE WHEN continues THEN {_STEP_KM} ELSE 0 END) AS distance_km, max({finite_or_null("baro_altitude")}) AS max_altitude
FROM numbered GROUP BY ALL"""

TAKEOFFS_LANDINGS = f"""
WITH events AS (
    SELECT icao24, time_position AS event_time, if(on_ground, 'landing', 'takeoff') AS event,
        if(on_ground, lat, previous_lat) AS lat, if(on_ground, lon, previous_lon) AS lon
    FROM {_GROUND_TRANSITIONS})
SELECT *, (SELECT box_id FROM {FINITE_BOXES} WHERE {inside("lat", "lon")}
           ORDER BY (lamax - lamin) * (lomax - lomin), box_id LIMIT 1) AS box_id
FROM events"""

TURNAROUNDS = f"""
SELECT icao24, time_position AS landed_at, lat, lon, CASE WHEN departs THEN next_time END AS departed_at,
    departed_at - time_position AS ground_seconds,
    CASE WHEN departs THEN {km("lat", "lon", "next_lat", "next_lon")} END AS moved_km
FROM (SELECT *, {_NEXT_POINT}, NOT lead(on_ground) OVER w AS departs FROM {_GROUND_TRANSITIONS} {BY_POSITION_TIME})
WHERE on_ground"""

DAILY_UTILISATION = f"""
WITH reports AS (
    SELECT icao24, last_contact, on_ground, {finite_or_null("vertical_rate")} AS rate FROM {CONTACTS}
    QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY {descending("on_ground, rate")}) = 1),
spells AS (
    SELECT *, lead(last_contact) OVER w - last_contact AS gap, if(gap <= 300, gap, 0) AS lasts,
        CASE WHEN on_ground THEN 'ground' WHEN rate IS NULL THEN 'unknown' WHEN rate > 1 THEN 'climb'
             WHEN rate < -1 THEN 'descent' ELSE 'level' END AS phase
    FROM reports {BY_CONTACT_TIME})
SELECT icao24, {floor_to("last_contact", 86400)} AS day_start,
    sum(if(phase = 'ground', lasts, 0))::BIGINT AS ground_seconds,
    sum(if(phase = 'climb', lasts, 0))::BIGINT AS climb_seconds,
    sum(if(phase = 'level', lasts, 0))::BIGINT AS level_seconds,
    sum(if(phase = 'descent', lasts, 0))::BIGINT AS descent_seconds,
    sum(if(phase = 'unknown', lasts, 0))::BIGINT AS unknown_seconds
FROM spells GROUP BY ALL"""

HOLDING_PATTERNS = f"""
WITH headings AS (
    SELECT icao24, last_contact, floor(max(true_track))::BIGINT AS heading FROM {CONTACTS}
    WHERE {AIRBORNE} AND true_track BETWEEN 0 AND 360 GROUP BY ALL),
turns AS (
    SELECT *, if(last_contact - lag(last_contact) OVER w <= 120, (heading - lag(heading) OVER w + 540) % 360 - 180, 0)
        AS turn
    FROM headings {BY_CONTACT_TIME})
SELECT icao24, last_contact, (sum(turn) OVER (w RANGE 599 PRECEDING))::BIGINT AS net_turn,
    if(net_turn > 0, 'right', 'left') AS direction
FROM turns {BY_CONTACT_TIME} QUALIFY abs(net_turn) >= 360"""

FILL_IDENTITY = f"""
WITH sent AS (
    SELECT icao24, last_contact, max(nullif({strip_whitespace("callsign")}, '')) AS own_callsign,
        max(nullif({strip_whitespace("squawk")}, '')) AS own_squawk
    FROM {CONTACTS} GROUP BY ALL)
SELECT icao24, last_contact,
    last_value(own_callsign IGNORE NULLS) OVER w AS callsign,
    callsign IS NOT NULL AND own_callsign IS NULL AS callsign_filled,
    last_value(own_squawk IGNORE NULLS) OVER w AS squawk,
    squawk IS NOT NULL AND own_squawk IS NULL AS squawk_filled
FROM sent WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact RANGE 600 PRECEDING)"""

CALLSIGN_CONFLICTS = f"""
SELECT callsign, {floor_to("last_contact", 600)} AS window_start, count(DISTINCT address) AS addresses,
    min(address) AS lowest_icao24, max(address) AS highest_icao24, count(DISTINCT (address, last_contact)) AS reports
FROM (SELECT upper({strip_whitespace("callsign")}) AS callsign, lower(icao24) AS address, last_contact FROM {CONTACTS})
WHERE callsign <> '' GROUP BY ALL HAVING addresses > 1"""

CALLSIGN_PERIODS = f"""
WITH seen AS (
    SELECT icao24, last_contact, max({strip_whitespace("callsign")}) AS name FROM {CONTACTS} GROUP BY ALL HAVING name <> ''),
marked AS (SELECT *, name IS DISTINCT FROM lag(name) OVER w AS is_new FROM seen {BY_CONTACT_TIME}),
periods AS (
    SELECT icao24, name, run, min(last_contact) AS valid_from, count(*) AS observations
    FROM (SELECT *, sum(is_new::INT) OVER w AS run FROM marked {BY_CONTACT_TIME}) GROUP BY ALL)
SELECT icao24, valid_from, lead(valid_from) OVER (PARTITION BY icao24 ORDER BY valid_from) AS valid_to,
    name AS callsign, observations, valid_to IS NULL AS is_current
FROM periods"""

EMERGENCY_EPISODES = f"""
WITH seen AS (
    SELECT icao24, last_contact, max(squawk) AS squawk FROM {CONTACTS}
    WHERE regexp_full_match(squawk, '[0-7]{{4}}') GROUP BY ALL),
marked AS (
    SELECT *, (squawk = lag(squawk) OVER w AND last_contact - lag(last_contact) OVER w <= 900) IS NOT TRUE AS is_new,
        CASE WHEN lead(last_contact) OVER w - last_contact <= 900 THEN lead(squawk) OVER w END AS squawk_after
    FROM seen {BY_CONTACT_TIME})
SELECT icao24, min(last_contact) AS start_time, max(last_contact) AS end_time, squawk, count(*) AS observations,
    last(squawk_after ORDER BY last_contact) AS next_squawk
FROM (SELECT *, sum(is_new::INT) OVER w AS run FROM marked {BY_CONTACT_TIME})
WHERE squawk IN ('7500', '7600', '7700') GROUP BY icao24, squawk, run"""

ROUTE_COUNTS = f"""
SELECT from_y, from_x, to_y, to_x, count(*) AS trips, count(DISTINCT icao24) AS aircraft,
    list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds
FROM ({TRIPS}) GROUP BY from_y, from_x, to_y, to_x"""

"""The exact results of :mod:`wakeline.plans.traffic` in DuckDB SQL."""

from wakeline.plans.common_sql import (
    AIRBORNE,
    BY_POSITION_TIME,
    CONTACTS,
    FINITE_BOXES,
    HAS_VALID_COORDINATES,
    HAS_POSITION,
    floor_to,
    inside,
    km,
    select_latest_per_aircraft,
    points,
)

BOX_TRAFFIC = f"""
SELECT box_id, {floor_to("last_contact", 3600)} AS hour_start, count(*) AS reports,
    count(*) FILTER ({AIRBORNE}) AS airborne_reports, count(DISTINCT nullif(icao24, '')) AS aircraft
FROM state_history JOIN watch_boxes
    ON lamin + lomin + lamax + lomax IS NULL OR ({HAS_POSITION} AND NOT isnan(lamax) AND NOT isnan(lomax) AND {inside()})
WHERE last_contact IS NOT NULL GROUP BY ALL"""

BOX_VISITS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w AS n, lead(time_position) OVER w AS next_time FROM {points()} {BY_POSITION_TIME}),
held AS (
    SELECT *, (n = lag(n) OVER v + 1 AND time_position - lag(time_position) OVER v <= 900) IS NOT TRUE AS enters
    FROM numbered JOIN {FINITE_BOXES} ON {inside("lat", "lon")}
    WINDOW v AS (PARTITION BY box_id, icao24 ORDER BY n))
SELECT box_id, icao24, min(time_position) AS entered_at, max(time_position) AS last_inside_at, count(*) AS points,
    last(coalesce(next_time - time_position <= 900, false) ORDER BY n) AS seen_leaving
FROM (SELECT *, sum(enters::INT) OVER (PARTITION BY box_id, icao24 ORDER BY n) AS visit FROM held)
GROUP BY box_id, icao24, visit"""

PEAK_CONCURRENCY = f"""
WITH presence AS (
    SELECT box_id, icao24, unnest(range(time_position, time_position + 120)) AS moment
    FROM state_history JOIN {FINITE_BOXES} ON {inside()} WHERE icao24 <> '' AND {AIRBORNE})
SELECT box_id, max(present) AS peak_aircraft, first(moment ORDER BY present DESC, moment) AS peak_at,
    count(*) AS occupied_seconds
FROM (SELECT box_id, moment, count(DISTINCT icao24) AS present FROM presence GROUP BY ALL) GROUP BY box_id"""

NEAREST_AIRCRAFT = f"""
WITH positions AS (
    SELECT icao24, latitude AS lat, longitude AS lon
    FROM {select_latest_per_aircraft(f"(SELECT * FROM state_history WHERE icao24 <> '' AND {HAS_VALID_COORDINATES})")}),
distances AS (
    SELECT *, {km("((lamin + lamax) / 2)", "((lomin + lomax) / 2)", "lat", "lon")} AS distance_km
    FROM positions, {FINITE_BOXES} WHERE lamin <= lamax AND lomin <= lomax)
SELECT box_id, (row_number() OVER (PARTITION BY box_id ORDER BY distance_km, icao24))::INT AS nearness,
    icao24, lat, lon, distance_km
FROM distances QUALIFY nearness <= 5"""

CLOSE_APPROACHES = f"""
WITH flying AS {points(f"{AIRBORNE} AND isfinite(baro_altitude)", ", baro_altitude")},
pairs AS (
    SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, a.time_position AS time_a, b.time_position AS time_b,
        {km("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_km
    FROM (SELECT *, unnest(range(time_position - 10, time_position + 11)) AS moment FROM flying) a
    JOIN flying b ON a.moment = b.time_position
    WHERE a.icao24 < b.icao24 AND abs(a.baro_altitude - b.baro_altitude) < 300)
SELECT icao24_a, icao24_b, count(*) AS close_pairs, min(least(time_a, time_b)) AS first_at,
    max(greatest(time_a, time_b)) AS last_at, min(distance_km) AS min_distance_km
FROM pairs WHERE distance_km <= 5 GROUP BY ALL"""

TRAFFIC_TILES = """
SELECT zoom::INT AS zoom, least(floor((longitude + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_x,
    floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 2 ** zoom)::INT AS tile_y,
    count(*) AS reports, count(DISTINCT nullif(icao24, '')) AS aircraft
FROM state_history, range(13) zooms(zoom) WHERE abs(latitude) <= 85.05 AND abs(longitude) <= 180 GROUP BY ALL"""

DAILY_AIRCRAFT = f"""
WITH activity AS (SELECT DISTINCT icao24, {floor_to("last_contact", 86400)} AS active_on FROM {CONTACTS}),
pasts AS (
    SELECT day_start, icao24, list((day_start - active_on) // 86400) AS days_ago
    FROM (SELECT DISTINCT active_on AS day_start FROM activity) JOIN activity ON active_on <= day_start GROUP BY ALL)
SELECT day_start, count(*) FILTER (list_min(days_ago) = 0) AS active, count(*) FILTER (days_ago = [0]) AS first_seen,
    count(*) FILTER (list_has_all(days_ago, [0, 1])) AS also_yesterday,
    count(*) FILTER (list_min(days_ago) <= 2) AS active_3_days, count(*) AS ever_seen
FROM pasts GROUP BY day_start"""

RECEIVER_COVERAGE = f"""
WITH arrays AS (
    SELECT *, json_extract(CASE WHEN try(json_type(sensors)) = 'ARRAY' THEN sensors END, '$[*]') AS items
    FROM state_history),
heard AS (
    SELECT *, {HAS_VALID_COORDINATES} AS is_located,
        list_distinct(list_transform(items, lambda item: TRY_CAST(item AS BIGINT))) AS ids
    FROM arrays
    WHERE len(list_filter(items, lambda item: json_type(item) <> 'NULL'
        AND (json_type(item) NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(item AS BIGINT) IS NULL))) = 0)
SELECT receiver_id, count(*) AS reports, count(*) FILTER (len(ids) = 1) AS sole_reports,
    count(DISTINCT nullif(icao24, '')) AS aircraft,
    min(latitude) FILTER (is_located) AS min_lat, max(latitude) FILTER (is_located) AS max_lat,
    min(longitude) FILTER (is_located) AS min_lon, max(longitude) FILTER (is_located) AS max_lon
FROM (SELECT *, unnest(ids) AS receiver_id FROM heard) GROUP BY receiver_id"""

"""The results of :mod:`wakeline.plans.publishing` in DuckDB SQL."""

from wakeline.plans.common_sql import (
    AIRBORNE,
    IN_HOME_REGION,
    READABLE_SNAPSHOTS,
    REGIONAL_VECTORS,
    SERVED_LIST,
    STATE_LIST,
    VECTORS,
    finite_or_null,
    select_latest_per_aircraft,
    seconds,
)
from wakeline.schema import DOUBLE, STATE

PUBLISH_REGIONAL_SNAPSHOTS = f"""
SELECT snapshot_id, pos, pos // 3 AS batch_no, coalesce(icao24, 'None') AS partition_key, {STATE_LIST}, request_time
FROM {REGIONAL_VECTORS}"""

PUBLISH_ALL_SNAPSHOTS = f"""
SELECT snapshot_id, pos, pos // 500 AS batch_no, icao24 AS partition_key, {STATE_LIST}, request_time FROM {VECTORS}"""

_SENT_FIELDS = (
    (
        f"{finite_or_null(field.name)} AS {field.name}"
        if field.dataType == DOUBLE
        else field.name
    )
    for field in STATE
)

REPLAY_HISTORY = f"SELECT coalesce(icao24, 'None') AS partition_key, {', '.join(_SENT_FIELDS)} FROM state_history"

SNAPSHOTS_TO_LATEST = f"""
SELECT icao24, callsign, origin_country, lat, lon, time_position
FROM (SELECT {SERVED_LIST} FROM {select_latest_per_aircraft(REGIONAL_VECTORS)} WHERE {AIRBORNE})"""

COUNT_PER_SNAPSHOT = f"""
SELECT snapshot_id,
    CASE WHEN s.http_status IS DISTINCT FROM 200 THEN 'failed' WHEN document IS NULL THEN 'unreadable' ELSE 'ok' END
        AS status,
    request_time, len(r.vectors) AS vectors,
    len(list_filter(r.vectors, lambda v: json_array_length(v) < 18)) AS short_vectors,
    len(list_filter(r.vectors, lambda v: json_array_length(v) > 18)) AS long_vectors
FROM state_snapshots s LEFT JOIN {READABLE_SNAPSHOTS} r USING (snapshot_id)"""

SAMPLE_SNAPSHOT = (
    f"SELECT snapshot_id, {STATE_LIST}, request_time FROM {VECTORS} WHERE pos = 0"
)

COUNT_DROPPED_VECTORS = f"""
WITH located AS (SELECT *, coalesce({IN_HOME_REGION}, false) AS is_inside FROM {VECTORS}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_id, is_inside ORDER BY pos) AS place FROM located)
SELECT icao24, count(*) AS vectors, count(*) FILTER (NOT is_inside) AS outside_box,
    count(*) FILTER (is_inside AND place <= 50) AS published, count(*) FILTER (is_inside AND place > 50) AS over_cap
FROM ranked GROUP BY icao24"""

SNAPSHOT_CHURN = f"""
WITH fleets AS (
    SELECT *, list_distinct(list_transform(vectors, lambda v: json_extract_string(v, '$[0]'))) AS fleet
    FROM {READABLE_SNAPSHOTS}),
pairs AS (
    SELECT snapshot_id, feed_id, lag(snapshot_id) OVER w AS previous_id, fleet,
        coalesce(lag(fleet) OVER w, []) AS earlier, coalesce(body = lag(body) OVER w, false) AS repeated
    FROM fleets WINDOW w AS (PARTITION BY feed_id ORDER BY fetched_at, snapshot_id))
SELECT snapshot_id, feed_id, previous_id, len(fleet) - kept AS added, kept, len(earlier) - kept AS removed, repeated
FROM (SELECT *, len(list_intersect(fleet, earlier)) AS kept FROM pairs)"""

FEED_OUTAGES = f"""
WITH moments AS (
    SELECT feed_id, {seconds("fetched_at")} AS moment, bool_or(status = 'ok') AS is_good,
        count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'unreadable') AS unreadable
    FROM ({COUNT_PER_SNAPSHOT}) JOIN state_snapshots USING (snapshot_id) GROUP BY ALL)
SELECT feed_id, min(moment) AS start_time, max(moment) AS end_time, sum(failed)::BIGINT AS failed,
    sum(unreadable)::BIGINT AS unreadable, recovered_at
FROM (SELECT *, min(moment) FILTER (is_good) OVER (PARTITION BY feed_id ORDER BY moment DESC) AS recovered_at
      FROM moments)
WHERE NOT is_good GROUP BY feed_id, recovered_at"""

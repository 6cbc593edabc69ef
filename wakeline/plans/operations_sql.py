"""The results of :mod:`wakeline.plans.operations` in DuckDB SQL."""

from wakeline.plans.common_sql import (
    DECODED,
    REGIONAL_VECTORS,
    SERVED_LIST,
    STATE_LIST,
    select_latest_per_aircraft,
)


def _is_in_first_half(timestamp_col: str, table: str) -> str:
    return f"2 * epoch_us({timestamp_col}) <= (SELECT epoch_us(min({timestamp_col})) + epoch_us(max({timestamp_col})) FROM {table})"


_IS_FIRST_HALF_MESSAGE = _is_in_first_half("arrived_at", "state_messages")
_STORED_COLUMNS = "* REPLACE (nullif(origin_country, '') AS origin_country)"

MAINTAIN_LIVE_HISTORY = f"""
WITH messages AS MATERIALIZED (SELECT {_STORED_COLUMNS}, {_IS_FIRST_HALF_MESSAGE} AS is_earlier FROM {DECODED}),
stage1 AS (SELECT {STATE_LIST} FROM (SELECT {_STORED_COLUMNS} FROM state_history)),
stage2 AS (FROM stage1 UNION ALL SELECT {STATE_LIST} FROM messages WHERE is_earlier),
merged AS (
    SELECT {STATE_LIST} FROM messages m
    WHERE NOT EXISTS (
        SELECT 1 FROM stage2 h
        WHERE h.icao24 IS NOT DISTINCT FROM m.icao24 AND h.time_position IS NOT DISTINCT FROM m.time_position
            AND h.last_contact IS NOT DISTINCT FROM m.last_contact)
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position, last_contact ORDER BY sequence_no) = 1),
stage3 AS (FROM stage2 UNION ALL FROM merged),
stage4 AS (SELECT DISTINCT * FROM stage3),
stage5 AS (FROM stage4 UNION ALL SELECT {STATE_LIST} FROM messages WHERE NOT is_earlier),
stage6 AS (SELECT DISTINCT * FROM stage5)
SELECT stage, origin_country, count(*) AS stored_rows, count(DISTINCT (icao24, time_position, last_contact)) AS reports,
    count(DISTINCT icao24) AS aircraft
FROM ({" UNION ALL ".join(f"SELECT {stage} AS stage, * FROM stage{stage}" for stage in range(1, 7))})
GROUP BY stage, origin_country"""

_REFRESHES = (
    f"SELECT {refresh_no} AS refresh_no, {SERVED_LIST} FROM {select_latest_per_aircraft(f'seen{refresh_no}')}"
    for refresh_no in (1, 2, 3)
)

SERVE_LIVE_HISTORY = f"""
WITH seen1 AS (SELECT {STATE_LIST} FROM state_history),
seen2 AS (FROM seen1 UNION ALL SELECT {STATE_LIST} FROM {DECODED} WHERE {_IS_FIRST_HALF_MESSAGE}),
seen3 AS (FROM seen1 UNION ALL SELECT {STATE_LIST} FROM {DECODED})
SELECT refresh_no, count(*) OVER (PARTITION BY refresh_no) AS aircraft_count, * EXCLUDE (refresh_no)
FROM ({" UNION ALL ".join(_REFRESHES)})"""

PUBLISH_WITH_RECEIPTS = f"""
WITH batches AS (SELECT snapshot_id, (pos // 3)::BIGINT AS batch_no, count(*) AS n FROM {REGIONAL_VECTORS} GROUP BY ALL)
SELECT snapshot_id AS publish_id, batch_no,
    CASE WHEN {_is_in_first_half("fetched_at", "state_snapshots")} THEN 1 ELSE 2 END AS run_no,
    n AS batch_size, 0::BIGINT AS failed_count,
    (sum(n) OVER (PARTITION BY snapshot_id ORDER BY batch_no))::BIGINT AS running_sent,
    (sum(n) OVER (PARTITION BY snapshot_id))::BIGINT AS logged
FROM batches JOIN state_snapshots USING (snapshot_id)"""

STREAMED_AIRCRAFT = f"""
SELECT lower(icao24) AS icao24,
    bool_and(lower(icao24) NOT IN (SELECT lower(icao24) FROM state_history WHERE icao24 <> '')) AS is_new,
    count(*) AS messages, max(category) FILTER (category >= 2) AS label
FROM {DECODED} WHERE icao24 <> '' GROUP BY 1"""

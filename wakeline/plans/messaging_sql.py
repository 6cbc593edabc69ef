"""The results of :mod:`wakeline.plans.messaging` in DuckDB SQL."""

from wakeline.plans.common_sql import (
    DECODED,
    PARSED_MESSAGES,
    floor_to,
    json_object_or_null,
    seconds,
    strip_whitespace,
)
from wakeline.schema import STATE_COLUMNS

COUNT_DELIVERED = """
SELECT publish_id, batch_no, request_time, delivered,
    (sum(delivered) OVER (PARTITION BY publish_id ORDER BY batch_no))::BIGINT AS running_delivered,
    (sum(delivered) OVER (PARTITION BY publish_id))::BIGINT AS total_delivered
FROM (SELECT DISTINCT *, batch_size - coalesce(failed_count, 0) AS delivered FROM send_receipts)"""

RECONCILE_DELIVERIES = """
WITH claimed AS (
    SELECT publish_id, sum(batch_size)::BIGINT AS sent, sum(coalesce(failed_count, 0))::BIGINT AS rejected
    FROM (SELECT DISTINCT * FROM send_receipts) GROUP BY publish_id),
arrived AS (
    SELECT publish_id, count(*) AS total, count(DISTINCT (partition_key, payload)) AS different
    FROM state_messages GROUP BY publish_id)
SELECT publish_id, sent, rejected, coalesce(total, 0) AS logged, coalesce(different, 0) AS distinct_logged,
    CASE WHEN sent IS NULL THEN 'no_receipt' WHEN logged = sent - rejected THEN 'match'
         WHEN logged < sent - rejected THEN 'short' ELSE 'surplus' END AS status
FROM claimed FULL JOIN arrived USING (publish_id)"""

_INVALID_FIELDS = ", ".join(
    f"CASE WHEN texts[{index}] IS NOT NULL AND {name} IS NULL THEN '{name}' END"
    for index, name in enumerate(STATE_COLUMNS, start=1)
)

QUARANTINE_MESSAGES = f"""
SELECT sequence_no, partition_key,
    CASE WHEN {strip_whitespace("payload")} = '' THEN 'blank' WHEN NOT json_valid(payload) THEN 'invalid_json'
         WHEN texts IS NULL THEN 'not_object' WHEN bad_fields IS NOT NULL THEN 'bad_field'
         WHEN coalesce(icao24, '') = '' THEN 'no_key' END AS reason,
    bad_fields, payload
FROM (SELECT *, nullif(concat_ws(',', {_INVALID_FIELDS}), '') AS bad_fields FROM {PARSED_MESSAGES})
WHERE reason IS NOT NULL"""

MESSAGE_FIELD_CENSUS = f"""
WITH fields AS (
    SELECT DISTINCT ON (sequence_no, entry.key) entry.key AS field_name, entry.type AS kind, arrived_at
    FROM state_messages, json_each({json_object_or_null("payload")}) entry ORDER BY entry.id)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    field_name IN {STATE_COLUMNS} AS declared,
    count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM fields GROUP BY ALL"""

OUT_OF_ORDER_MESSAGES = f"""
SELECT *, newest_before - time_position AS seconds_behind
FROM (SELECT sequence_no, partition_key, time_position,
          max(time_position) OVER (PARTITION BY partition_key ORDER BY sequence_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM {DECODED})
WHERE time_position < newest_before"""

FREQUENT_MESSAGE_KEYS = f"""
SELECT hour_start, partition_key, (sum(messages) OVER (PARTITION BY hour_start))::BIGINT AS hour_messages, messages
FROM (SELECT {floor_to(seconds("arrived_at"), 3600)} AS hour_start, partition_key, count(*) AS messages
      FROM state_messages GROUP BY ALL)
QUALIFY messages * 50 >= hour_messages"""

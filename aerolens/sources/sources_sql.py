"""Independent DuckDB statements of topic and lake reports, used as test oracles."""

MESSAGE_REPLAYS_SQL = """
SELECT msg_partition, msg_key, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS copies
FROM state_messages
GROUP BY msg_partition, msg_key, msg_value
HAVING count(*) > 1"""

MISFILED_LAKE_ROWS_SQL = """
WITH t AS (
    SELECT make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                          CAST(hour AS BIGINT), 0, 0) AS folder_hour,
           date_trunc('hour', timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ))) AS own_hour
    FROM lake_states
    WHERE regexp_full_match(ingested_at,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
)
SELECT folder_hour, own_hour, count(*) AS rows FROM t
WHERE folder_hour <> own_hour
GROUP BY folder_hour, own_hour"""

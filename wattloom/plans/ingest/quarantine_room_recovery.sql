WITH quarantine AS (
-- include: quarantine_invalid_messages
),
unwrapped AS (
    SELECT seq, ts, topic, 'temperature' AS route,
           nullif(regexp_extract(topic, 'zigbee2mqtt/temp_([^.]+)', 1), '') AS feed_key,
           CASE WHEN json_type(msg_value, '$.payload') = 'VARCHAR'
                THEN msg_value ->> '$.payload' END AS body,
           CASE WHEN feed_key IS NULL THEN 'no_room' END AS reason
    FROM quarantine WHERE quarantine.reason = 'no_room'
),
-- include: decoded_bodies
SELECT * FROM temperature_rows

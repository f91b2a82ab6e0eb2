-- Opens the envelopes of the raw topic. Gives `unwrapped` and all that follows from it.
envelopes AS (
    SELECT seq, epoch_ms(epoch_ms(ts)) AS ts, msg_key, msg_value,
           TRY_CAST(msg_key AS JSON) AS key_json, TRY_CAST(msg_value AS JSON) AS value_json
    FROM telemetry
),
unwrapped AS (
    SELECT seq, ts, msg_key, msg_value,
           CASE WHEN json_type(key_json, '$.payload') = 'VARCHAR'
               THEN key_json ->> '$.payload' END AS topic,
           CASE WHEN json_type(value_json, '$.payload') = 'VARCHAR'
               THEN value_json ->> '$.payload' END AS body,
           CASE
               WHEN starts_with(topic, 'zigbee2mqtt/temp') THEN 'temperature'
               WHEN starts_with(topic, 'zigbee2mqtt/linky') THEN 'meter'
               WHEN topic IS NOT NULL THEN 'unrouted'
           END AS route,
           CASE route
               WHEN 'temperature'
                   THEN nullif(regexp_extract(topic, 'zigbee2mqtt/temp_([^.]+)\.', 1), '')
               WHEN 'meter' THEN 'linky'
           END AS feed_key,
           CASE
               WHEN topic IS NULL THEN 'bad_key'
               WHEN json_type(value_json) IS DISTINCT FROM 'OBJECT' THEN 'bad_envelope'
               WHEN route = 'temperature' AND feed_key IS NULL THEN 'no_room'
           END AS reason
    FROM envelopes
),
-- include: decoded_bodies

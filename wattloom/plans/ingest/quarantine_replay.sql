WITH quarantine AS (
-- include: quarantine_invalid_messages
),
repaired AS (
    SELECT seq, ts, reason AS original_reason, TRY_CAST(msg_value AS JSON) AS value_json,
           if(starts_with(msg_key, 'zigbee2mqtt/'), msg_key, topic) AS topic,
           CASE WHEN json_type(value_json, '$.payload') = 'VARCHAR'
               THEN TRY_CAST(value_json ->> '$.payload' AS JSON) END AS sent
    FROM quarantine
),
unwrapped AS (
    SELECT seq, ts, topic, original_reason,
           if(json_array_length(sent) = 1, sent -> '$[0]', sent)::VARCHAR AS body,
           CASE
               WHEN starts_with(topic, 'zigbee2mqtt/temp') THEN 'temperature'
               WHEN starts_with(topic, 'zigbee2mqtt/linky') THEN 'meter'
               WHEN topic IS NOT NULL THEN 'unrouted'
           END AS route,
           coalesce(
               nullif(regexp_extract(topic, 'zigbee2mqtt/temp_([^.]+)\.', 1), ''),
               nullif(regexp_extract(topic, '^zigbee2mqtt/temp_([^.]+)$', 1), '')
           ) AS feed_key,
           CASE
               WHEN topic IS NULL THEN 'bad_key'
               WHEN json_type(value_json) IS DISTINCT FROM 'OBJECT' THEN 'bad_envelope'
               WHEN route = 'temperature' AND feed_key IS NULL THEN 'no_room'
           END AS reason
    FROM repaired
),
-- include: decoded_bodies
SELECT seq, decoded.ts, original_reason, reason AS remaining_reason,
       if(reason IS NULL, route, 'rejected') AS outcome,
       room, battery, humidity, temperature, link_quality, voltage,
       meter_serial_number, current_summ_delivered, apparent_power
FROM decoded LEFT JOIN temperature_rows USING (seq) LEFT JOIN meter_messages USING (seq)

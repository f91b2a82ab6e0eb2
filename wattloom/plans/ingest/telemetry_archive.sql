WITH
-- include: decoded_telemetry
SELECT seq, ts, coalesce(route, 'no_topic') AS route, ts::DATE AS day, msg_key,
       strlen(msg_value) AS value_bytes, sha256(msg_value) AS value_sha256
FROM unwrapped

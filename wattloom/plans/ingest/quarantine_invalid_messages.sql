WITH
-- include: decoded_telemetry
SELECT seq, ts, topic, reason, msg_key, msg_value FROM decoded WHERE reason IS NOT NULL

WITH
-- include: decoded_telemetry
SELECT * EXCLUDE (topic) FROM meter_messages

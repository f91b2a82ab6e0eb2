WITH
-- include: decoded_telemetry
SELECT * FROM temperature_rows

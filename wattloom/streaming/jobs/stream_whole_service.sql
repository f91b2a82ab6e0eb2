WITH
-- include: decoded_telemetry
, arrivals AS (SELECT *, msg_key AS series FROM meter_messages),
-- include: power_windows
SELECT 'temperatures' AS target, * EXCLUDE (seq) FROM temperature_rows
UNION ALL BY NAME
SELECT 'power' AS target, observed_at, current_summ_delivered, power_consumed, apparent_power
FROM windows WHERE closed

WITH
-- include: decoded_telemetry
, arrivals AS (SELECT *, meter_serial_number AS series FROM meter_messages),
-- include: power_windows
SELECT series AS meter_serial_number, window_start,
       observed_at, current_summ_delivered, power_consumed, apparent_power
FROM windows WHERE closed

WITH changed AS (
-- include: dedup_consecutive
),
arrivals AS (SELECT *, meter_serial_number AS series FROM changed),
-- include: power_windows
SELECT series AS meter_serial_number, window_start, samples,
       observed_at, current_summ_delivered, power_consumed, apparent_power
FROM windows WHERE closed

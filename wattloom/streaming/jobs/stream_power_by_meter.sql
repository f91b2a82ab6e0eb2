WITH
-- include: meter_windows
SELECT series AS meter_serial_number, window_start,
       observed_at, current_summ_delivered, power_consumed, apparent_power
FROM windows WHERE closed

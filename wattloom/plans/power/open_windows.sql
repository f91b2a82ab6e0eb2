WITH
-- include: meter_windows
SELECT series AS meter_serial_number, window_start, samples,
       observed_at, current_summ_delivered, power_consumed, apparent_power,
       greatest((SELECT max(ms) FROM clocked) - epoch_ms(window_start) - 600000, 0) AS waiting_ms
FROM windows WHERE NOT closed

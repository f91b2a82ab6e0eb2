WITH
-- include: meter_windows
SELECT series AS meter_serial_number, window_start,
       observed_at, current_summ_delivered, power_consumed, apparent_power, samples, late_samples,
       CASE late_samples WHEN 0 THEN 'unchanged' WHEN samples THEN 'inserted'
           ELSE 'updated' END AS outcome
FROM windows_with_late WHERE closed

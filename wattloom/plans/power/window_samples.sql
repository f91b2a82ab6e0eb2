WITH
-- include: meter_windows
SELECT series AS meter_serial_number, epoch_ms(start_ms) AS window_start,
       list(wh ORDER BY seq) AS wh_values, list(va ORDER BY seq) AS power_values,
       max(wh) - min(wh) AS power_consumed, avg(va) AS apparent_power
FROM clocked WHERE NOT late GROUP BY ALL

WITH
-- include: meter_windows
SELECT window_minutes, series AS meter_serial_number,
       epoch_ms(ms // (window_minutes * 60000) * window_minutes * 60000) AS window_start,
       count(*) AS samples, epoch_ms(max(ms)) AS observed_at, max(wh) AS current_summ_delivered,
       max(wh) - min(wh) AS power_consumed, avg(va) AS apparent_power
FROM (SELECT *, unnest([10, 60, 1440]) AS window_minutes FROM clocked) GROUP BY ALL

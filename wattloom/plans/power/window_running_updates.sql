WITH
-- include: meter_windows
SELECT seq, series AS meter_serial_number, epoch_ms(start_ms) AS window_start,
       count(*) OVER so_far AS samples,
       epoch_ms(max(ms) OVER so_far) AS observed_at,
       max(wh) OVER so_far AS current_summ_delivered,
       max(wh) OVER so_far - min(wh) OVER so_far AS power_consumed,
       avg(va) OVER so_far AS apparent_power
FROM clocked WHERE NOT late
WINDOW so_far AS (PARTITION BY series, start_ms ORDER BY seq)

WITH
-- include: meter_windows
SELECT seq, series AS meter_serial_number, epoch_ms(ms) AS ts,
       epoch_ms(start_ms + 600000) AS window_end, epoch_ms(clock_ms) AS stream_time,
       clock_ms - start_ms - 600000 AS late_ms
FROM clocked WHERE late

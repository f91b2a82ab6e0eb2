WITH
-- include: counter_steps
, points AS (SELECT meter_serial_number, ms, max(wh) AS wh FROM counters WHERE wh > 0 GROUP BY ALL),
spans AS (
    SELECT *, lag(ms) OVER in_time AS since, wh - lag(wh) OVER in_time AS rise
    FROM points WINDOW in_time AS (PARTITION BY meter_serial_number ORDER BY ms)
),
pieces AS (
    SELECT *, least(ms, start_ms + 1800000) - greatest(since, start_ms) AS overlap
    FROM (SELECT *, unnest(range(since // 1800000 * 1800000, ms, 1800000)) AS start_ms FROM spans)
)
SELECT meter_serial_number, epoch_ms(start_ms) AS interval_start,
       sum(CASE WHEN abs(rise) <= 100000 THEN rise * overlap / (ms - since) ELSE 0 END)
           AS energy_wh,
       sum(overlap)::BIGINT AS covered_ms
FROM pieces GROUP BY ALL

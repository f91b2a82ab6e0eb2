WITH samples AS (
    SELECT room, epoch_ms(observed_at) AS ms, max(battery) AS level
    FROM temperature_log WHERE battery > 0 GROUP BY ALL
),
marked AS (
    SELECT *,
           coalesce(level - lag(level) OVER (PARTITION BY room ORDER BY ms) >= 20, true) AS is_new
    FROM samples
),
current_battery AS (
    SELECT *, max(ms) FILTER (is_new) OVER (PARTITION BY room) AS since_ms
    FROM marked QUALIFY ms >= since_ms
),
lines AS (
    SELECT room, epoch_ms(since_ms) AS since, count(*) AS samples, arg_max(level, ms) AS battery,
           CASE WHEN count(*) > 1 THEN -regr_slope(level, (ms - since_ms) / 86400000) END AS drain
    FROM current_battery GROUP BY ALL
)
SELECT * EXCLUDE (drain),
       CASE WHEN abs(drain) <= 0.0001 THEN 0 ELSE drain END AS drain_per_day,
       CASE WHEN drain > 0.01 THEN battery / drain END AS days_left
FROM lines

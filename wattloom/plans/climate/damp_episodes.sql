WITH samples AS (
    SELECT room, epoch_ms(observed_at) AS ms, max(humidity) AS humidity
    FROM temperature_log
    WHERE humidity > 0 AND room NOT IN (SELECT room FROM rooms WHERE outdoor) GROUP BY ALL
),
linked AS (
    SELECT *, lag(humidity) OVER in_time >= 70 AND ms - lag(ms) OVER in_time <= 7200000 AS continues
    FROM samples WINDOW in_time AS (PARTITION BY room ORDER BY ms)
),
numbered AS (
    SELECT *,
           count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY room ORDER BY ms) AS episode
    FROM linked WHERE humidity >= 70
)
SELECT room, epoch_ms(min(ms)) AS started_at, epoch_ms(max(ms)) AS ended_at,
       count(*) AS samples, max(humidity) AS max_humidity
FROM numbered GROUP BY room, episode HAVING max(ms) - min(ms) >= 3 * 3600000

WITH feed AS (SELECT *, 'temperature' AS route FROM temperature_feed),
-- include: decoded_feed
SELECT room, epoch_ms((epoch_ms(observed_at) // 600000 - back) * 600000) AS window_start,
       count(*) AS samples, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       avg(humidity) AS mean_humidity
FROM (SELECT *, unnest(range(6)) AS back FROM temperature_rows)
WHERE humidity > 0 AND temperature BETWEEN -40 AND 80 GROUP BY ALL

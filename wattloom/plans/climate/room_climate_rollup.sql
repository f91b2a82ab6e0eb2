WITH
-- include: usable_climate
SELECT room, grain, date_trunc(grain, epoch_ms(ms)) AS period_start, count(*) AS samples,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       CASE WHEN abs(avg(temperature)) > 1e-9 THEN avg(temperature) ELSE 0 END AS mean_temperature,
       CASE WHEN avg(humidity) > 1e-9 THEN avg(humidity) ELSE 0 END AS mean_humidity,
       max(humidity) AS max_humidity
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM (SELECT DISTINCT * FROM climate))
GROUP BY ALL

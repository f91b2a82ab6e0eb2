WITH
-- include: meter_windows
, candidates AS (SELECT [0, 1, 5, 10, 60, 1440] AS minutes),
losses AS (
    SELECT grace_minutes, count(*) AS readings,
           count(*) FILTER (clock_ms >= start_ms + 600000 + grace_minutes * 60000) AS dropped
    FROM (SELECT *, unnest((SELECT minutes FROM candidates)) AS grace_minutes FROM clocked)
    GROUP BY grace_minutes, series, start_ms
)
SELECT grace_minutes,
       coalesce(sum(readings), 0)::BIGINT AS readings,
       coalesce(sum(dropped), 0)::BIGINT AS dropped_readings,
       count(readings) AS windows,
       count(*) FILTER (dropped > 0) AS damaged_windows,
       count(*) FILTER (dropped = readings) AS lost_windows
FROM (SELECT unnest(minutes) AS grace_minutes FROM candidates)
LEFT JOIN losses USING (grace_minutes)
GROUP BY grace_minutes

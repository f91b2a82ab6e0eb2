WITH versions AS (SELECT *, count(*) AS copies FROM temperature_log GROUP BY ALL),
instants AS (
    SELECT room, epoch_ms(epoch_ms(observed_at)) AS instant, sum(copies) AS copies,
           count(*) AS versions
    FROM versions GROUP BY ALL
)
SELECT instant::DATE AS day, room, sum(copies)::BIGINT AS rows_in,
       sum(versions)::BIGINT AS rows_kept,
       count(*) FILTER (versions > 1) AS conflicting_instants,
       min(instant) AS first_at, max(instant) AS last_at
FROM instants GROUP BY ALL

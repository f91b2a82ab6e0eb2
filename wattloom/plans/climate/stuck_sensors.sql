WITH
-- include: usable_climate
, pairs AS (SELECT room, ms, max([temperature, humidity]) AS pair FROM climate GROUP BY ALL),
numbered AS (
    SELECT *, ms = max(ms) OVER (PARTITION BY room) AS is_last,
           row_number() OVER (PARTITION BY room ORDER BY ms)
           - row_number() OVER (PARTITION BY room, pair ORDER BY ms) AS run
    FROM pairs
)
SELECT room, epoch_ms(min(ms)) AS started_at, epoch_ms(max(ms)) AS ended_at, count(*) AS samples,
       pair[1] AS temperature, pair[2] AS humidity, bool_or(is_last) AS ongoing
FROM numbered GROUP BY room, pair, run HAVING count(*) >= 5 AND max(ms) - min(ms) >= 6 * 3600000

WITH RECURSIVE
-- include: usable_climate
, numbered AS MATERIALIZED (
    SELECT *, floor(temperature * 100 + 0.5) AS level,
           row_number() OVER (PARTITION BY room ORDER BY ms) AS n,
           count(*) OVER (PARTITION BY room) AS room_samples
    FROM samples
),
kept (room, n, level) AS (
    SELECT room, n, level FROM numbered WHERE n = 1
    UNION ALL
    SELECT later.room, min(later.n), arg_min(later.level, later.n)
    FROM kept JOIN numbered AS later
      ON later.room = kept.room AND later.n > kept.n AND abs(later.level - kept.level) >= 50
    GROUP BY later.room
)
SELECT room, epoch_ms(ms) AS observed_at, temperature,
       coalesce(lead(n) OVER (PARTITION BY room ORDER BY n), room_samples + 1) - n AS represents
FROM kept JOIN numbered USING (room, n)

WITH
-- include: usable_climate
, grid AS (
    SELECT room,
           unnest(range((min(ms) + 599999) // 600000 * 600000, max(ms) + 1, 600000)) AS grid_ms
    FROM samples GROUP BY room
)
SELECT grid.room, epoch_ms(grid_ms) AS grid_at,
       CASE WHEN grid_ms - ms <= 7200000 THEN temperature END AS temperature, grid_ms - ms AS age_ms
FROM grid ASOF JOIN samples ON grid.room = samples.room AND grid_ms >= ms

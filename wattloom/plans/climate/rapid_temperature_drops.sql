WITH
-- include: usable_climate
SELECT room, epoch_ms(ms) AS observed_at, temperature,
       max(temperature) OVER (
           PARTITION BY room ORDER BY ms RANGE BETWEEN 1800000 PRECEDING AND 1 PRECEDING
       ) AS recent_max
FROM samples WHERE room NOT IN (SELECT room FROM rooms WHERE outdoor)
QUALIFY floor(recent_max * 100 + 0.5) - floor(temperature * 100 + 0.5) >= 200

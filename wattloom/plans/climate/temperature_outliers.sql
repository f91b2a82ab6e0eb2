WITH readings AS (
    SELECT DISTINCT room, observed_at, temperature, epoch_ms(observed_at) // 86400000 AS day,
           floor(temperature * 100 + 0.5)::BIGINT AS level
    FROM temperature_log WHERE humidity > 0
),
medians AS (
    SELECT room, day, quantile_disc(level, 0.5) AS median_hundredths
    FROM readings GROUP BY ALL HAVING count(*) >= 10
),
distances AS (
    SELECT *, abs(level - median_hundredths) AS distance
    FROM readings JOIN medians USING (room, day)
)
SELECT room, observed_at, temperature, median_hundredths,
       quantile_disc(distance, 0.5) OVER (PARTITION BY room, day) AS mad_hundredths
FROM distances QUALIFY distance > 100 AND distance > 6 * mad_hundredths

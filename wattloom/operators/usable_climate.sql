-- The plausible rows of the temperature history, and one sample per room and instant.
climate AS (
    SELECT *, epoch_ms(observed_at) AS ms
    FROM temperature_log WHERE humidity > 0 AND temperature BETWEEN -40 AND 80
),
samples AS (SELECT room, ms, max(temperature) AS temperature FROM climate GROUP BY ALL)

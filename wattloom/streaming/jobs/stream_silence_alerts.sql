WITH heartbeats AS (
    SELECT meter_serial_number, epoch_ms(ts) AS ms
    FROM meter_readings WHERE meter_serial_number IS NOT NULL
    QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY meter_serial_number ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
gaps AS (
    SELECT *, lead(ms) OVER (PARTITION BY meter_serial_number ORDER BY ms) AS next_ms
    FROM heartbeats
)
SELECT meter_serial_number, epoch_ms(ms) AS silent_since, epoch_ms(next_ms) AS resumed_at,
       coalesce(next_ms, (SELECT max(ms) FROM heartbeats)) - ms AS silent_ms
FROM gaps WHERE silent_ms > 1800000

WITH advancing AS (
    SELECT meter_serial_number, ts, rms_current, rms_current > available_power AS is_over
    FROM meter_readings
    WHERE meter_serial_number IS NOT NULL AND rms_current IS NOT NULL AND available_power > 0
    QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY meter_serial_number ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
ends AS (
    SELECT *,
           min(ts) FILTER (NOT is_over)
               OVER (PARTITION BY meter_serial_number ORDER BY ts DESC) AS ended_at
    FROM advancing
)
SELECT meter_serial_number, min(ts) AS started_at, ended_at,
       count(*) AS samples, max(rms_current) AS peak_current
FROM ends WHERE is_over AND ended_at IS NOT NULL GROUP BY ALL

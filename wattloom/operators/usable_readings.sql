-- The readings that name their meter and carry a load.
loads AS (
    SELECT seq, meter_serial_number, epoch_ms(ts) AS ms, epoch_ms(ms)::DATE AS day, apparent_power
    FROM meter_readings WHERE meter_serial_number IS NOT NULL AND apparent_power IS NOT NULL
),
hourly_loads AS (
    SELECT meter_serial_number, ms // 3600000 AS hour, avg(apparent_power) AS va
    FROM loads GROUP BY ALL
)

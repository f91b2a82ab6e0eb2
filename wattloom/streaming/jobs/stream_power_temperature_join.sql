WITH
-- include: decoded_telemetry
, power AS (
    SELECT meter_serial_number, date_trunc('hour', ts) AS hour_start,
           count(*) AS samples, avg(apparent_power) AS mean_va
    FROM meter_messages WHERE apparent_power > 0 GROUP BY ALL
),
indoors AS (
    SELECT meter_serial_number, date_trunc('hour', observed_at) AS hour_start, count(*) AS samples,
           min(temperature) AS min_temperature, max(temperature) AS max_temperature
    FROM temperature_rows JOIN rooms USING (room)
    WHERE NOT outdoor AND humidity > 0 AND temperature BETWEEN -40 AND 80 GROUP BY ALL
)
SELECT meter_serial_number, hour_start, coalesce(power.samples, 0) AS power_samples, mean_va,
       coalesce(indoors.samples, 0) AS temperature_samples, min_temperature, max_temperature
FROM power FULL JOIN indoors USING (meter_serial_number, hour_start)
WHERE meter_serial_number IS NOT NULL

WITH
-- include: usable_readings
, instants AS (
    SELECT meter_serial_number, ms, arg_max(apparent_power, seq) AS va FROM loads GROUP BY ALL
),
holds AS (
    SELECT *,
           least(lead(ms) OVER (PARTITION BY meter_serial_number ORDER BY ms), ms + 900000) AS until
    FROM instants
),
pieces AS (
    SELECT *, least(until, hour_ms + 3600000) - greatest(ms, hour_ms) AS held
    FROM (SELECT *, unnest(range(ms // 3600000 * 3600000, until, 3600000)) AS hour_ms FROM holds)
)
SELECT meter_serial_number, epoch_ms(hour_ms) AS hour_start,
       sum(va * held) / sum(held) AS mean_va, sum(held)::BIGINT AS covered_ms
FROM pieces GROUP BY ALL

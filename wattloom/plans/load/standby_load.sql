WITH
-- include: usable_readings
, days AS (
    SELECT meter_serial_number, day, count(*) AS samples,
           list(apparent_power ORDER BY apparent_power)[(count(*) + 9) // 10] AS standby_va,
           avg(apparent_power) AS mean_va
    FROM loads WHERE apparent_power > 0 GROUP BY ALL HAVING samples >= 10
)
SELECT *, (rank() OVER (PARTITION BY day ORDER BY standby_va) - 1)
          / count(*) OVER (PARTITION BY day) AS fleet_share_below
FROM days

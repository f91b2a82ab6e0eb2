WITH
-- include: usable_readings
,
-- include: usable_climate
, weather AS (
    SELECT meter_serial_number, ms // 3600000 AS hour, greatest(15 - avg(temperature), 0) AS cold
    FROM climate JOIN rooms USING (room) WHERE outdoor GROUP BY ALL
)
SELECT meter_serial_number, count(*) AS hours, regr_slope(va, cold) AS va_per_degree,
       regr_intercept(va, cold) AS base_va, corr(va, cold) ** 2 AS r_squared
FROM hourly_loads JOIN weather USING (meter_serial_number, hour)
GROUP BY ALL HAVING hours >= 24 AND max(cold) - min(cold) > 1 AND max(va) - min(va) > 1

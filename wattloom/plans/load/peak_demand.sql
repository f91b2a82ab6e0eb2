WITH
-- include: usable_readings
, half_hours AS (
    SELECT meter_serial_number, epoch_ms((ms // 600000 - back) * 600000) AS window_start,
           avg(apparent_power) AS demand_va, count(*) AS samples
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM loads) GROUP BY ALL HAVING samples >= 2
),
daily_peaks AS (
    SELECT * FROM half_hours
    QUALIFY row_number() OVER (
        PARTITION BY meter_serial_number, window_start::DATE ORDER BY demand_va DESC, window_start
    ) = 1
)
SELECT meter_serial_number,
       row_number() OVER (
           PARTITION BY meter_serial_number ORDER BY demand_va DESC, window_start
       )::INT AS peak_rank,
       window_start, demand_va, samples
FROM daily_peaks QUALIFY peak_rank <= 3

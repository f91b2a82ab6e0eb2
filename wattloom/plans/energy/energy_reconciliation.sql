WITH
-- include: meter_windows
,
-- include: counter_steps
, reported AS (
    SELECT series AS meter_serial_number,
           coalesce(sum(power_consumed) FILTER (closed), 0)::BIGINT AS reported_wh
    FROM windows GROUP BY ALL
),
counted AS (
    SELECT meter_serial_number, sum(step) AS all_steps,
           sum(step) FILTER (ms // 600000 <> previous_ms // 600000) AS crossing_steps
    FROM steps GROUP BY ALL
)
SELECT meter_serial_number, reported_wh,
       coalesce(all_steps, 0)::BIGINT AS counter_wh,
       coalesce(crossing_steps, 0)::BIGINT AS between_windows_wh,
       reported_wh - counter_wh AS difference_wh
FROM reported LEFT JOIN counted USING (meter_serial_number)

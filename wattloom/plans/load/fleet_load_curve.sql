WITH
-- include: usable_readings
, means AS (
    SELECT epoch_ms(ms // 600000 * 600000) AS window_start, meter_serial_number,
           avg(apparent_power) AS va
    FROM loads GROUP BY ALL
)
SELECT window_start, count(*) AS meters, sum(va) AS total_va,
       first(meter_serial_number ORDER BY va DESC, meter_serial_number) AS top_meter,
       max(va) AS top_va
FROM means GROUP BY window_start

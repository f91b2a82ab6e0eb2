WITH
-- include: usable_climate
, outdoors AS (SELECT * FROM samples JOIN rooms USING (room) WHERE outdoor)
SELECT seq, ts, reading.meter_serial_number, apparent_power, room, epoch_ms(ms) AS observed_at,
       temperature
FROM meter_readings AS reading
LEFT JOIN outdoors ON outdoors.meter_serial_number = reading.meter_serial_number
                  AND ms BETWEEN epoch_ms(ts) - 7200000 AND epoch_ms(ts)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY ms DESC, room, temperature DESC) = 1

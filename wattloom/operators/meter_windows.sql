-- The windows of the typed readings, with each meter as a series.
arrivals AS (SELECT *, meter_serial_number AS series FROM meter_readings),
-- include: power_windows
